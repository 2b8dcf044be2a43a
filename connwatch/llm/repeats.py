"""Removing passages that already stand earlier in the corpus, to the byte.

Texts are UTF-8 bytes.  A byte goes if a string of 100 bytes that covers it also starts earlier: in a document of
smaller id, or earlier in the same one.  Strings are judged on the input and never cross documents.

Every 100-byte string is filed under its least 24-byte substring (by hash), so equal strings meet under one key.  Next
to each other, strings with the same key form a stretch.  Most stretches are settled by grouping: a key that occurs once
has no repeat, and a stretch equal to an earlier one repeats it throughout.  What is left are stretches that agree only
in part, at the ends of copied passages.  They are cut into groups of eight strings that share a core of 93 bytes.  The
core becomes a single symbol between its seven neighbours on either side, which turns each 100-byte string into one of
eight symbols, and a suffix array over these short texts finds the strings that occur before.  A core with very many
groups, such as a common line with other text around it, is not searched in one piece: its strings are dealt out by the
seven bytes beside the core, and the first of equal ones is found by grouping.

Null and empty texts, and those under 100 bytes, stay as they are, and so do rows without a ``doc_id``, which also do
not count as earlier text.  Rows that share a ``doc_id`` count as copies of one document.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.stored import map_batches, store
from connwatch.llm.suffix_array import suffix_array
from connwatch.session import ship_package

LENGTH, KEY = 100, 24
STRINGS = LENGTH - KEY + 1  # at most this many strings share one place of their key
BLOCK = 8
CORE = LENGTH - BLOCK + 1
EDGE = BLOCK - 1
SLICE, SYMBOLS = 1 << 18, 60_000
MOST_BLOCKS = SYMBOLS // (2 * BLOCK)  # of one core in one suffix array
ROLL = np.uint64(0x9E3779B97F4A7C15)
STRETCHES = "key bigint, content bigint, doc_id bigint, place bigint, known boolean"
#: place = start << 20 | key position - start << 10 | number of strings
FIELD = 10


def _mix(a: np.ndarray, b: np.ndarray, factor: int) -> np.ndarray:
    x = a * np.uint64(factor) + b
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _power_table(size: int, base: int) -> np.ndarray:
    table = np.full(size, np.uint64(base))
    table[0] = 1
    return np.cumprod(table)


_kept_powers = lru_cache(maxsize=2)(_power_table)


def _powers(n: int, base: int) -> np.ndarray:
    """Powers 0 to n - 1 of ``base``, modulo 2 ** 64; those for a longer text than usual are made for it alone."""
    return _kept_powers(2 * SLICE, base)[:n] if n <= 2 * SLICE else _power_table(n, base)


class Hashes:
    """Hashes of all 24-byte substrings of a byte array, and of any longer stretch through prefix sums."""

    def __init__(self, data: np.ndarray):
        one = _mix(data.astype(np.uint64), np.uint64(0x1234567), 0x94D049BB133111EB)
        two = _mix(one[:-1], one[1:], 0xD6E8FEB86659FD93)
        four = _mix(two[:-2], two[2:], 0xA0761D6478BD642F)
        eight = _mix(four[:-4], four[4:], 0xE7037ED1A0B428DB)
        sixteen = _mix(eight[:-8], eight[8:], 0x8EBC6AF09C88C6E3)
        self.keys = _mix(sixteen[:-8], eight[16:], 0x589965CC75374CC3)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.keys * _powers(len(self.keys), int(ROLL)))])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each stretch; both its bytes and its length count."""
        value = (self.sums[ends - KEY + 1] - self.sums[starts]) * _powers(len(self.keys), pow(int(ROLL), -1, 1 << 64))[starts]
        return _mix(value, (ends - starts).astype(np.uint64), 0x2545F4914F6CDD1D)


def stretches(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, start, key position, strings, key, content hash) of all stretches of texts laid end to end."""
    none = (np.zeros(0, np.int64),) * 6
    if len(data) < LENGTH:
        return none
    hashes = Hashes(data)
    # Hash above position: the least value is the leftmost place of the least key.
    least = hashes.keys & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes.keys), dtype=np.uint64)
    span = 1
    while 2 * span <= STRINGS:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[STRINGS - span:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = ragged.offsets(lengths)[:-1]
    long = lengths >= LENGTH
    marks = np.zeros(len(data) + 1, np.int8)
    np.add.at(marks, begin[long], 1)
    np.add.at(marks, (begin + lengths - LENGTH + 1)[long], -1)
    inside = np.cumsum(marks[:len(at)], dtype=np.int8) > 0
    first = inside.copy()
    first[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
    first[begin[long]] = True
    starts = np.nonzero(first)[0]
    if not len(starts):
        return none
    edges = np.append(np.nonzero(~inside)[0], len(at))
    ends = np.minimum(np.append(starts[1:], len(at)), edges[np.searchsorted(edges, starts)])
    docs = np.searchsorted(begin, starts, "right") - 1
    return (docs, starts - begin[docs], at[starts] - starts, ends - starts, hashes.keys[at[starts]].view(np.int64),
            hashes.of(starts, ends - 1 + LENGTH).view(np.int64))


def _settle(rows: DataFrame) -> DataFrame:
    """Adds ``repeated`` (equal content stands earlier) and ``open`` (the key has other content too)."""
    same = Window.partitionBy("key", "content").orderBy("doc_id", "place")
    every = Window.partitionBy("key")
    return (rows.repartition("key").withColumn("repeated", F.col("known") | (F.row_number().over(same) > 1))
            .withColumn("open", ~F.col("repeated") & (F.min("content").over(every) != F.max("content").over(every))))


def _first_known(doc_ids: np.ndarray, places: np.ndarray, keys: np.ndarray, content: np.ndarray) -> tuple:
    """Mark rows whose content stands earlier in this batch, and file them under keys of their own.

    So a passage with very many copies sends one row per batch to its key, not one per copy.
    """
    order = np.lexsort((places, doc_ids))
    _, first = np.unique((keys ^ content * 31)[order], return_index=True)
    known = np.ones(len(keys), bool)
    known[order[first]] = False
    spread = _mix(doc_ids.astype(np.uint64), places.astype(np.uint64), 0x94D049BB133111EB).view(np.int64)
    return np.where(known, spread, keys), known


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, bytes laid end to end, bytes of each text) of some texts at a time."""
    texts = batch.column("text").to_pylist()
    ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
    for start, end in ragged.slices(texts, SLICE):
        data = [(t or "").encode() for t in texts[start:end]]
        yield ids[start:end], np.frombuffer(b"".join(data), np.uint8), np.array([len(t) for t in data], np.int64)


def _file_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for ids, data, lengths in _texts(batch):
            docs, starts, offset, count, keys, content = stretches(data, lengths)
            found.append((ids[docs], starts << 2 * FIELD | offset << FIELD | count, keys, content))
        if found:
            doc_ids, places, keys, content = map(np.concatenate, zip(*found))
            keys, known = _first_known(doc_ids, places, keys, content)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(content), pa.array(doc_ids), pa.array(places),
                                              pa.array(known)], ["key", "content", "doc_id", "place", "known"])


def _file_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the open stretches of each document into blocks: a core with seven bytes on either side."""
    for batch in batches:
        places = batch.column("places").to_pylist()
        found, at = [], 0
        for ids, data, lengths in _texts(batch):
            own = places[at:at + len(ids)]
            at += len(ids)
            rows = np.array([(d, p) for d, ps in enumerate(own) for p in ps], np.int64).reshape(-1, 2)
            if not len(rows):
                continue
            begin = ragged.offsets(lengths)[rows[:, 0]]
            start, offset, count = rows[:, 1] >> 2 * FIELD, rows[:, 1] >> FIELD & 1023, rows[:, 1] & 1023
            low, high = (offset - count + 1) // BLOCK, offset // BLOCK
            each = high - low + 1
            row = np.repeat(np.arange(len(rows)), each)
            number = low[row] + np.arange(len(row)) - np.repeat(ragged.offsets(each)[:-1], each)
            first = (start + offset)[row] - BLOCK * number - EDGE  # the leftmost string of the block, maybe before 0
            _, once = np.unique(rows[row, 0] << 40 | (first + EDGE), return_index=True)  # neighbours may share a block
            row, first = row[once], first[once]
            left, right = np.minimum(first, 0), np.minimum(lengths[rows[row, 0]] - first - LENGTH - EDGE, 0)
            core = Hashes(data).of(begin[row] + first + EDGE, begin[row] + first + LENGTH).view(np.int64)
            around = np.r_[0:EDGE, LENGTH:LENGTH + EDGE]
            edges = data[np.clip((begin[row] + first)[:, None] + around, 0, len(data) - 1)].astype(np.int16)
            edges[:, :EDGE][np.arange(EDGE) < -left[:, None]] = -1
            edges[:, EDGE:][np.arange(EDGE) >= EDGE + right[:, None]] = -1
            found.append((ids[rows[row, 0]], first, core, edges))
        if found:
            doc_ids, first, core, edges = map(np.concatenate, zip(*found))
            content = np.zeros(len(edges), np.uint64)
            for column in edges.T:
                content = _mix(content, column.astype(np.uint64), 0xA0761D6478BD642F)
            keys, known = _first_known(doc_ids, first, core, content.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(content.view(np.int64)), pa.array(doc_ids), pa.array(first), pa.array(known),
                 ragged.binaries(np.ascontiguousarray(edges).view(np.uint8).reshape(-1), np.full(len(edges), 4 * EDGE))],
                ["key", "content", "doc_id", "place", "known", "edges"])


def repeated_strings(blocks: list[tuple[int, int, int, np.ndarray]]) -> list[tuple[int, int]]:
    """(document, start) of every 100-byte string in the blocks that also stands in an earlier place of them.

    blocks  (core, document, start of the leftmost string, the seven bytes before and after the core, -1 for none).
    """
    text: list[int] = []
    alone = 1 << 40  # symbols from here on occur once, so missing bytes match nothing
    cores: dict[int, int] = {}
    for core, _, _, edges in blocks:
        symbols = [x if x >= 0 else (alone := alone + 1) for x in edges.tolist()]
        text += [*symbols[:EDGE], 256 + cores.setdefault(core, len(cores)), *symbols[EDGE:], -1]
    width, out, same, last = 2 * BLOCK, [], [], None
    for i in [*suffix_array(text), None]:
        string = None
        if i is not None:
            if i % width > EDGE:
                continue
            string = text[i:i + BLOCK]
        if string is None or string != last:
            out += sorted(same)[1:]
            same, last = [], string
        if i is not None and max(string) < 1 << 40:
            _, doc_id, first, _ = blocks[i // width]
            same.append((doc_id, first + i % width))
    return out


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks come ordered by core; equal cores stay together."""
    held: list[tuple] = []

    def found() -> pa.RecordBatch:
        hits = repeated_strings(held)
        return pa.RecordBatch.from_arrays([pa.array([d for d, _ in hits], pa.int64()),
                                           pa.array([s for _, s in hits], pa.int64()),
                                           pa.array([1] * len(hits), pa.int64())], ["doc_id", "start", "strings"])

    for batch in batches:
        edges = [np.frombuffer(e.as_buffer(), np.int16) for e in batch.column("edges")]
        for block in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "place")), edges):
            if len(held) * 2 * BLOCK >= SYMBOLS and held[-1][0] != block[0]:
                yield found()
                held = []
            held.append(block)
    if held:
        yield found()


def _file_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of blocks, each under its core and, as ``content``, its place in the block and its other seven bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        edges = np.frombuffer(b"".join(batch.column("edges").to_pylist()), np.int16).reshape(-1, 2 * EDGE).astype(np.int64)
        core, doc_ids, first = (np.asarray(batch.column(c)) for c in ("key", "doc_id", "place"))
        found = []
        for i in range(BLOCK):
            beside = edges[:, i:i + EDGE]
            whole = (beside >= 0).all(axis=1)
            content = (beside << 8 * np.arange(EDGE)).sum(axis=1) | i << 8 * EDGE
            found.append([x[whole] for x in (core, content, doc_ids, first + i)])
        core, content, doc_ids, starts = map(np.concatenate, zip(*found))
        keys, known = _first_known(doc_ids, starts, core, content)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(content), pa.array(doc_ids), pa.array(starts),
                                          pa.array(known)], ["key", "content", "doc_id", "place", "known"])


def find_repeats(docs: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """Runs of 100-byte strings that stand earlier in the corpus: ``doc_id``, ``start`` and number of ``strings``.

    Cores with more than ``most_blocks`` open blocks are settled by grouping their strings.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    settled = store(_settle(map_batches(texts, _file_stretches, STRETCHES)).where("repeated or open")
                    .select("doc_id", "place", "repeated"), "repeated-stretches")
    start, strings = F.shiftright("place", 2 * FIELD), F.col("place").bitwiseAND(2 ** FIELD - 1)
    whole = settled.where("repeated").select("doc_id", start.alias("start"), strings.alias("strings"))
    places = settled.where("not repeated").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    blocks = map_batches(texts.join(places, "doc_id"), _file_blocks, STRETCHES + ", edges binary")
    crowd = F.count(F.when(F.col("open"), 1)).over(Window.partitionBy("key"))
    blocks = store(_settle(blocks).withColumn("crowd", crowd).where("repeated or open"), "repeated-blocks")
    # The strings of a repeated block that lie outside its document are cut off when the runs are used.
    alike = blocks.where("repeated").select("doc_id", F.col("place").alias("start"), F.lit(BLOCK).cast("bigint"))
    few = F.col("crowd") <= most_blocks
    ordered = blocks.where(F.col("open") & few).repartition("key").sortWithinPartitions("key", "doc_id", "place")
    partly = map_batches(ordered.select("key", "doc_id", "place", "edges"), _search_blocks,
                         "doc_id bigint, start bigint, strings bigint")
    crowded = map_batches(blocks.where(F.col("open") & ~few).select("key", "doc_id", "place", "edges"), _file_strings,
                          STRETCHES)
    same = Window.partitionBy("key", "content").orderBy("doc_id", "place")
    later = (crowded.withColumn("repeated", F.col("known") | (F.row_number().over(same) > 1)).where("repeated")
             .select("doc_id", F.col("place").alias("start"), F.lit(1).cast("bigint").alias("strings")))
    return whole.union(alike).union(partly).union(later)


def cut(text: bytes, runs: np.ndarray | None) -> tuple[bytes, int]:
    """The text without the bytes that runs of (start, strings) cover, and how many separate pieces were taken out."""
    kept, end, pieces = [], 0, 0
    for start, strings in sorted(np.reshape([] if runs is None else runs, (-1, 2)).astype(int).tolist()):
        start, stop = max(start, 0), min(start + strings - 1 + LENGTH, len(text))
        if start > end or not pieces:
            kept.append(text[end:start])
            pieces += 1
        end = max(end, stop)
    return b"".join(kept) + text[end:], pieces


def with_runs(docs: DataFrame) -> DataFrame:
    """``row``, a row of ``docs``, and ``runs``, its repeated runs as one flat list of starts and lengths."""
    runs = store(find_repeats(docs), "repeated-runs").groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "strings"))).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(runs, F.col("row")["doc_id"].cast("bigint") == runs["doc_id"], "left").select("row", "runs")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed pieces, and a SHA-256 digest of what stays."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data = (text.as_py() or "").encode()
                kept, pieces = cut(data, runs.as_py())
                found.append((len(data), len(data) - len(kept), pieces, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, [pa.int64()] * 3 + [pa.string()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_batches(with_runs(texts).select("row.doc_id", "row.text", "runs"), rows,
                       "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages taken out of ``text``; characters cut in half go too."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else cut(t.encode(), r)[0].decode(errors="ignore")
                          for t, r in zip(texts, runs)], dtype=object)

    row = F.col("row")
    return with_runs(docs).select([(shortened(row["text"].cast("string"), "runs") if c == "text" else row[c]).alias(c)
                                   for c in docs.columns])
