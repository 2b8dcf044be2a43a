"""Byte-level BPE: texts to token ids and back, from a published rank file.

The encoder merges many words at once.  Words of similar byte length share a padded matrix; in every round each row
merges its leftmost pair of lowest rank, looked up in a hash table, and loses one column.  Rows without a mergeable
pair leave the matrix.  A single word longer than the widest matrix is merged by a heap in the same order.

Null and empty texts have no ids.  Rows are independent: repeated rows and repeated ids give repeated results.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.stored import map_batches

#: How texts are cut before merging; merges never cross these pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that ``\\s`` matches in PIECES.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A run of spaces with the run of other characters after it; no piece reaches from one such chunk into the next.
CHUNKS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
NONE, PAD, WIDEST = np.int32(2**31 - 1), np.int32(2**31 - 1), 128
TEXT_SLICE = 500_000
#: Ids of words seen before that a task keeps; a few very long words count as much as many short ones.
MOST_KNOWN_IDS = 1_000_000


class PairTable:
    """Rank of every mergeable pair of ids, by open addressing in numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.bits = max(4, int(4 * len(ranks)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        keys = self._key(left, right)
        slot, open_ = self._slot(keys), np.arange(len(keys))
        while len(open_):
            at = slot[open_]
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[open_[free]]
            won = self.keys[at] == keys[open_]
            self.ranks[at[won]] = ranks[open_[won]]
            open_ = open_[~won]
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 31) | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NONE)
        open_ = np.nonzero((found != keys) & (found != -1))
        while len(open_[0]):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[tuple(x[hit] for x in open_)] = self.ranks[slot[open_][hit]]
            open_ = tuple(x[~hit & (found != -1)] for x in open_)
        return out


class BytePairCodec:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pieces: str = PIECES):
        self.ids = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.pieces = regex.compile(pieces)
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        pairs = [(self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items() for i in range(1, len(t))
                 if t[:i] in self.ids and t[i:] in self.ids]
        self.pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.pair_rank = {(a, b): rank for a, b, rank in pairs}
        tokens = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            tokens[i] = token
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = ragged.offsets(self.token_lengths)[:-1]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.chunks = ragged.WordRows(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [self.pieces.findall(c) for c in chunks]
        ids, lengths = self.encode_words([p for ps in pieces for p in ps])
        return ids, ragged.regroup(lengths, [len(p) for p in pieces])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, merged apart from all others: (flat ids, ids per word)."""
        data = [w.encode() for w in words]
        sizes = np.array([len(d) for d in data], np.int64)
        starts, flat = ragged.offsets(sizes)[:-1], self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        rows, ids, counts = [], [], []
        low = 0
        for width in (1, 2, 4, 8, 16, 32, 64, WIDEST):
            inside = np.nonzero((sizes > low) & (sizes <= width))[0]
            for part in np.array_split(inside, len(inside) * width // 500_000 + 1):
                columns = np.arange(width)
                at = starts[part, None] + columns
                matrix = np.where(columns < sizes[part, None], flat[np.minimum(at, len(flat) - 1)], PAD)
                for kept, merged in self._merge(part, matrix):
                    used = merged != PAD
                    rows.append(kept), ids.append(merged[used]), counts.append(used.sum(1))
            low = width
        for i in np.nonzero(sizes > WIDEST)[0]:
            long = self._merge_long(flat[starts[i]:starts[i] + sizes[i]].tolist())
            rows.append([i]), ids.append(long), counts.append([len(long)])
        if not rows:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        rows, ids, counts = np.concatenate(rows).astype(np.int64), np.concatenate(ids), np.concatenate(counts)
        lengths, begin = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        lengths[rows], begin[rows] = counts, ragged.offsets(counts)[:-1]
        return ragged.take(ids.astype(np.int32), begin, lengths), lengths

    def _merge(self, rows: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        while len(rows) and ids.shape[1] > 1:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NONE
            if done.any():
                yield rows[done], ids[done]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    return
            row = np.arange(len(rows))
            ids[row, at] = best
            ids = self._without(ids, at + 1)
            ranks = self._without(ranks, at)
            for pair, there in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                r, p = row[there], pair[there]
                ranks[r, p] = self.pairs.lookup(ids[r, p], ids[r, p + 1])
        if len(rows):
            yield rows, ids

    @staticmethod
    def _without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
        keep = np.ones(matrix.shape, bool)
        keep[np.arange(len(matrix)), column] = False
        return matrix[keep].reshape(len(matrix), -1)

    def _merge_long(self, ids: list[int]) -> list[int]:
        n, rank_of = len(ids), self.pair_rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank_of[p], i) for i, p in enumerate(zip(ids, ids[1:])) if p in rank_of]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or rank_of.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else n
                if b < n and (new := rank_of.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (new, a))
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(flat ids, ids per text)."""
        chunks = [CHUNKS.findall(t or "") for t in texts]
        ids, lengths = self.chunks.rows_of([c for cs in chunks for c in cs])
        if len(self.chunks.data) > MOST_KNOWN_IDS:
            self.chunks.clear()
        return ids, ragged.regroup(lengths, [len(c) for c in chunks])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(flat bytes, bytes per row) of rows of ids."""
        sizes = self.token_lengths[ids]
        return ragged.take(self.token_bytes, self.token_starts[ids], sizes), ragged.regroup(sizes, lengths)


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (the token ids of the whole text) for every row of ``docs``."""
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks.value)  # goes with the task, and the words it knows with it
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in ragged.slices(texts, TEXT_SLICE):
                ids, lengths = codec.encode(texts[start:end])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], ragged.int_lists(ids, lengths)],
                                                 ["doc_id", "ids"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), encode,
                       "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to rows of ``doc_id`` and ``ids``."""
    with open(rank_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(ranks.value)  # goes with the task, and the words it knows with it
        for batch in batches:
            all_ids = batch.column("ids")
            sizes = np.asarray(all_ids.value_lengths().fill_null(0))
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, max(1, sizes.sum()), TEXT_SLICE // 4))
            for start, end in zip(cuts, [*cuts[1:], len(sizes)]):
                if start == end:
                    continue
                ids = all_ids[start:end]
                data, lengths = codec.decode(np.asarray(ids.flatten()), sizes[start:end])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], ids,
                                                  ragged.binaries(data, lengths)], ["doc_id", "ids", "decoded"])

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document, its number of tokens and SHA-256 digests of its ids (as text) and of the decoded bytes.

    Two runs agree on a corpus exactly when these digests do, so they stand for the ids in reports and comparisons.
    """
    decoded = decode_documents(encode_documents(docs, rank_path), rank_path)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256)
                          .alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
