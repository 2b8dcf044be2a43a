"""A range asymmetric numeral system for token ids: one static frequency table, independent blocks.

A block deals its ids over parallel lanes, so numpy codes one id of every lane at a time.  All lanes write to one word
stream.  Checkpoints keep the lanes' states and the stream position every so many steps, so a reader can start inside
a block; a checksum covers the stream.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
MAX_LANES, STEPS_PER_LANE, CHECKPOINT_STEPS = 2048, 64, 256


@dataclass
class Block:
    n_ids: int
    lanes: int
    words: bytes
    states: bytes        # lanes x checkpoints
    positions: list[int]  # word position of each checkpoint
    checksum: int


class FrequencyTable:
    """Frequencies scaled to a power of two, at least one for every id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = np.asarray(ids, np.int64)[order], np.asarray(counts, np.float64)[order]
        self.bits = max(16, int(4 * len(ids)).bit_length())
        free = (1 << self.bits) - len(ids)
        share = counts / max(counts.sum(), 1) * free
        freq = 1 + np.floor(share).astype(np.int64)
        freq[np.argsort(np.floor(share) - share, kind="stable")[:(1 << self.bits) - freq.sum()]] += 1
        self.freq, self.cum = freq.astype(np.uint64), (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbol = np.zeros(self.ids[-1] + 1 if len(ids) else 0, np.int32)
        self.symbol[self.ids] = np.arange(len(ids))
        self.slot_symbol = np.repeat(np.arange(len(ids), dtype=np.int32), freq)

    def encode(self, ids: np.ndarray) -> Block:
        symbols = self.symbol[ids]
        freq, cum = self.freq[symbols], self.cum[symbols]
        lanes = int(min(MAX_LANES, max(1, len(ids) // STEPS_PER_LANE)))
        state, words, kept = np.full(lanes, LOW, np.uint64), [], []
        bits, limit = np.uint64(self.bits), np.uint64(63 - self.bits)
        for step in range(-(-len(ids) // lanes) - 1, -1, -1):
            f, c = freq[step * lanes:(step + 1) * lanes], cum[step * lanes:(step + 1) * lanes]
            x = state[:len(f)]
            full = x >= f << limit
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            q = x // f
            state[:len(f)] = (q << bits) + (x - q * f) + c
            if step % CHECKPOINT_STEPS == 0:
                kept.append((len(words), state.astype("<u8").tobytes()))
        words.reverse(), kept.reverse()
        starts = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(int)
        data = np.concatenate([np.zeros(0, "<u4"), *words]).tobytes()
        return Block(len(ids), lanes, data, b"".join(s for _, s in kept),
                     [int(starts[len(words) - n]) for n, _ in kept], zlib.crc32(data))

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids ``first`` to ``last`` (all by default), from the nearest checkpoint before them."""
        if zlib.crc32(block.words) != block.checksum:
            raise ValueError("a block's words do not match their checksum")
        last = block.n_ids if last is None else min(last, block.n_ids)
        if first >= last:
            return np.zeros(0, np.int64)
        lanes, at = block.lanes, first // block.lanes // CHECKPOINT_STEPS
        state = np.frombuffer(block.states, "<u8")[at * lanes:(at + 1) * lanes].copy()
        words, position = np.frombuffer(block.words, "<u4"), block.positions[at]
        bits, mask = np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        begin = at * CHECKPOINT_STEPS
        out = np.empty((-(-last // lanes) - begin) * lanes, np.int32)
        for step in range(begin, -(-last // lanes)):
            x = state[:min(lanes, block.n_ids - step * lanes)]
            slot = x & mask
            symbol = self.slot_symbol[slot.astype(np.int64)]
            out[(step - begin) * lanes:(step - begin) * lanes + len(x)] = symbol
            x[:] = self.freq[symbol] * (x >> bits) + slot - self.cum[symbol]
            low = np.nonzero(x < LOW)[0]
            x[low] = (x[low] << WORD) | words[position:position + len(low)]
            position += len(low)
        return self.ids[out[first - begin * lanes:last - begin * lanes]]
