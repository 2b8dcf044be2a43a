"""Exact copies, found in an index of the texts seen before.

Texts are equal when they agree after every run of ASCII white space has become one space; what is compared is the
SHA-256 digest of that text.  The distinct digests of the history are dealt out to shards, and each shard gets a minimal
perfect hash: the digests hash into a row of bits, those alone on their bit keep it, the others try the next, smaller
row, and the number of bits set before its own is a digest's slot.  A slot holds the full digest, the document that
stays and the number of copies, so a look-up is checked byte for byte.  New texts that the index knows are copies; the
others are grouped among themselves.

The row with the smallest ``doc_id`` of equal texts stays.  Null texts count as empty, and empty texts equal each other.
A null ``doc_id`` counts as larger than any other; where no row of a group has one, all of them stay.  Rows that share
``doc_id`` and text share their verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch.llm.stored import map_batches, store
from connwatch.session import ship_package

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS = 50_000  # digests in a shard, on average
ROOM = 1.5  # bits in a row for every digest that enters it
NO_ID = 2 ** 63 - 1
INDEX = "shard bigint, rows array<int>, bits binary, digests binary, keep_ids binary, sizes binary"
COUNTED = "digest binary, keep_id bigint, size bigint"


def digest_of(text: Column) -> Column:
    """SHA-256 of a text with single spaces, as binary."""
    single = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, " ")
    return F.unhex(F.sha2(single.cast("binary"), 256))


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _bit(words: np.ndarray, row: int, size: int) -> np.ndarray:
    x = words[:, row % 4] ^ words[:, (row + 1) % 4] * np.uint64(2 * row + 1)
    return ((x ^ x >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers the digests it was built from 0 to n - 1 without gaps; any other digest gets -1 or a number of theirs."""

    def __init__(self, rows: list[int], bits: np.ndarray):
        self.rows, self.bits = rows, bits
        self.slots = np.cumsum(bits) - 1

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        rows, bits = [], []
        while len(words):
            size = int(ROOM * len(words)) + 1
            bit = _bit(words, len(rows), size)
            alone = np.bincount(bit, minlength=size) == 1
            words = words[~alone[bit]]
            rows.append(size), bits.append(alone)
        return cls(rows, np.concatenate(bits))

    def __call__(self, words: np.ndarray) -> np.ndarray:
        found, left, before = np.full(len(words), -1), np.arange(len(words)), 0
        for row, size in enumerate(self.rows):
            bit = before + _bit(words[left], row, size)
            hit = self.bits[bit]
            found[left[hit]] = self.slots[bit[hit]]
            left, before = left[~hit], before + size
        return found


def _build_shard(key: tuple, group: pa.Table) -> pa.Table:
    digests = b"".join(group.column("digest").to_pylist())
    numbers = PerfectHash.build(_words(digests))
    order = np.argsort(numbers(_words(digests)))
    ids, sizes = (np.asarray(group.column(c))[order].astype("<i8").tobytes() for c in ("keep_id", "size"))
    values = [key[0].as_py(), numbers.rows, np.packbits(numbers.bits).tobytes(), _words(digests)[order].tobytes(), ids,
              sizes]
    types = [pa.int64(), pa.list_(pa.int32()), *[pa.binary()] * 4]
    return pa.table({f.split()[0]: pa.array([v], t) for f, v, t in zip(INDEX.split(","), values, types)})


def build_index(digests: DataFrame) -> tuple[DataFrame, int]:
    """(the index, its number of shards) of rows of ``doc_id`` and ``digest``; it is stored and serves many look-ups."""
    ship_package(digests.sparkSession)
    distinct = store(digests.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("keep_id"),
                                                   F.count(F.lit(1)).alias("size")), "seen-digests")
    shards = distinct.count() // SLOTS + 1
    index = distinct.withColumn("shard", _shard(shards)).groupBy("shard").applyInArrow(_build_shard, INDEX)
    return store(index, "digest-index"), shards


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every distinct digest of a batch, so that a text with very many copies sends few rows."""
    for batch in batches:
        table = pa.table({"digest": batch.column("digest"), "keep_id": batch.column("doc_id").fill_null(NO_ID)})
        counted = table.group_by("digest").aggregate([("keep_id", "min"), ("keep_id", "count")])
        yield from counted.select(["digest", "keep_id_min", "keep_id_count"]).rename_columns(
            ["digest", "keep_id", "size"]).to_batches()


class _Shard:
    """The slots of one shard while new digests are looked up in it."""

    def __init__(self, row: dict):
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["rows"])).astype(bool)
        self.numbers, self.words = PerfectHash(row["rows"], bits), _words(row["digests"])
        self.keep_ids, self.sizes = (np.frombuffer(row[c], "<i8").copy() for c in ("keep_ids", "sizes"))

    def take(self, digests: list[bytes], keep_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count the digests that the shard holds; returns which those are."""
        words = _words(b"".join(digests))
        slots = self.numbers(words)
        known = (slots >= 0) & (self.words[slots] == words).all(1)
        np.add.at(self.sizes, slots[known], sizes[known])
        np.minimum.at(self.keep_ids, slots[known], keep_ids[known])
        return known

    def counted(self) -> pa.RecordBatch:
        digests = pa.Array.from_buffers(pa.binary(), len(self.words), [
            None, pa.py_buffer(np.arange(0, 32 * len(self.words) + 1, 32, np.int32)), pa.py_buffer(self.words.tobytes())])
        return _counted(digests, self.keep_ids, self.sizes, True)


def _counted(digests: pa.Array, keep_ids: np.ndarray, sizes: np.ndarray, known: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([digests, pa.array(keep_ids), pa.array(sizes), pa.array([known] * len(sizes))],
                                      ["digest", "keep_id", "size", "known"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, its index first and then the new digests; one shard is held at a time."""
    shard, held = None, None
    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            rows = batch.slice(start, end - start)
            if shards[start] != shard:
                if held:
                    yield held.counted()
                shard, held = shards[start], None
            if rows.column("index")[0].is_valid:
                held, rows = _Shard(rows.column("index")[0].as_py()), rows.slice(1)
            if rows.num_rows:
                digests, keep_ids, sizes = (rows.column(c) for c in ("digest", "keep_id", "size"))
                keep_ids, sizes = np.asarray(keep_ids), np.asarray(sizes)
                new = ~held.take(digests.to_pylist(), keep_ids, sizes) if held else np.ones(len(sizes), bool)
                yield _counted(digests.filter(pa.array(new)), keep_ids[new], sizes[new], False)
    if held:
        yield held.counted()


def count_texts(new: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digest``, ``keep_id`` and ``size`` of every distinct text of the index and of ``new`` rows together."""
    counted = map_batches(new.select("doc_id", "digest"), _count_batches, COUNTED).withColumn("shard", _shard(shards))
    slots = index.select("shard", F.struct(*[c for c in index.columns if c != "shard"]).alias("index"))
    both = slots.unionByName(counted, allowMissingColumns=True).repartition("shard")
    found = store(map_batches(both.sortWithinPartitions("shard", F.col("index").isNull()), _look_up,
                              COUNTED + ", known boolean"), "looked-up-digests")
    unknown = found.where("not known").groupBy("digest").agg(F.min("keep_id").alias("keep_id"),
                                                             F.sum("size").alias("size"))
    return found.where("known").select("digest", "keep_id", "size").union(unknown)


def _judged(digests: DataFrame, newer_than: int | None) -> DataFrame:
    if newer_than is None:
        newer_than = digests.agg(F.floor((F.min("doc_id") / 2 + F.max("doc_id") / 2))).first()[0] or 0
    is_new = F.coalesce(F.col("doc_id") > newer_than, F.lit(True))
    index, shards = build_index(digests.where(~is_new))
    texts = store(count_texts(digests.where(is_new), index, shards), "counted-texts")
    # Both sides come straight from storage, so Spark can split a text with very many copies over several tasks.
    return digests.join(texts, "digest", "left").withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))


def find_copies(docs: DataFrame, newer_than: int | None = None) -> DataFrame:
    """Per document: ``keep_id`` (the copy that stays), ``group_size``, ``kept`` and ``text_sha256``.

    newer_than  documents up to this id are the history that is indexed, the others are looked up in it; by default the
                middle of the ids.  Verdicts do not depend on it.
    """
    digests = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), digest_of(F.col("text")).alias("digest")),
                    "text-digests")
    return _judged(digests, newer_than).select(
        "doc_id", "keep_id", F.col("size").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, newer_than: int | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    gone = find_copies(docs, newer_than).where("not kept").select("doc_id", "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.lower(F.hex(digest_of(F.col("text")))).alias("sha256"))
    same = F.col("row")["doc_id"].cast("bigint").eqNullSafe(gone["doc_id"]) & (F.col("sha256") == gone["text_sha256"])
    return rows.join(gone, same, "left_anti").select([F.col("row")[c].alias(c) for c in docs.columns])
