"""Near-duplicate documents by SimHash, found with Golay-code keys.

A document's 64-bit fingerprint is the bitwise majority of its word shingles' hashes.  Documents link when their
fingerprints differ in few bits, and linked documents form groups.

To find links, a fingerprint is cut into three segments.  If two fingerprints differ in two bits at most, then going
round the segments there is one that agrees and is followed by one with at most one error.  The second segment is
replaced by the perfect Golay code's indices of the codewords within distance 4 of it: segments one bit apart share at
least one.  So each pair of neighbours shares a key of an exact segment and a codeword index.  Candidates with a
common key are joined and verified.  Where a key has many fingerprints, they are linked through the words one bit away
instead, which needs no pairs: all fingerprints within one bit of the same word are neighbours.

Null and empty texts have fingerprint zero and link like any other.  Rows that share a ``doc_id`` are kept apart by
their fingerprints; a null ``doc_id`` counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.components import components
from connwatch.llm.stored import map_batches, store
from connwatch.session import ship_package

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS_UP_TO = 32
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Majority of the 64 bits over all shingles of the lower-cased words; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    n, counts = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start:start + (1 << 16) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), rows,
                       "doc_id bigint, fingerprint bigint")


def _syndrome(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY << (bit - 11), 0)
    return words


@cache
def _errors() -> np.ndarray:
    """For every syndrome, the error patterns of weight up to 4 that lead to a codeword (-1 where there are fewer)."""
    table, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, int)
    for weight in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for syndrome, pattern in zip(_syndrome(patterns).tolist(), patterns.tolist()):
            table[syndrome, used[syndrome]] = pattern
            used[syndrome] += 1
    return table


def codeword_indices(segments: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within distance 4 of each 23-bit word, padded with -1 to six."""
    errors = _errors()[_syndrome(segments)]
    return np.where(errors >= 0, (segments[:, None] ^ errors) >> 11, -1)


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """Up to 18 keys per fingerprint; fingerprints that differ in two bits at most share one."""
    parts = [(prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
             for first, width in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        near = codeword_indices(parts[(i + 1) % 3])
        keys.append(np.where(near >= 0, (i << 40 | exact << 12)[:, None] | near, -1))
    return np.concatenate(keys, axis=1)


def links(prints: DataFrame, max_bits: int = MAX_BITS, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """Links (``a``, ``b``) that join exactly the distinct fingerprints reachable within ``max_bits`` steps."""
    if max_bits != 2:
        raise ValueError("the keys are made for fingerprints that differ in two bits at most")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints_ = np.asarray(batch.column("fingerprint"))
            keys = golay_keys(prints_)
            row, column = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, column]), pa.array(prints_[row])],
                                             ["key", "fingerprint"])

    keys = store(map_batches(prints.select("fingerprint"), keyed, "key bigint, fingerprint bigint"), "golay-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("least")).where("n > 1")
    shared = store(sizes, "shared-golay-keys")
    small = keys.join(shared.where(F.col("n") <= pairs_up_to), "key").select("key", "fingerprint")
    pairs = (small.select("key", F.col("fingerprint").alias("a")).join(
        small.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)))
    crowded = keys.join(shared.where(F.col("n") > pairs_up_to), "key", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.shiftleft(F.lit(1).cast("bigint"), b) for b in range(64)])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"), "fingerprint")
    centres = around.groupBy("word").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(centres, "word").where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.select("a", "b").union(stars).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and ``leads``: the fingerprint is that of the group's first row."""
    prints = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                     "distinct-fingerprints")
    groups = components(links(distinct, max_bits))  # of fingerprints: node, component
    linked = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
    first_row = F.min(F.when(F.col("first").isNotNull(), F.struct("first", "fingerprint")))
    firsts = linked.where("component is not null").groupBy("component").agg(
        F.min("first").alias("component_id"), first_row["fingerprint"].alias("lead"))
    named = store(linked.join(firsts, "component", "left")
                  .select("fingerprint", F.coalesce("component_id", "first").alias("component_id"),
                          F.coalesce(F.col("fingerprint") == F.col("lead"), F.lit(True)).alias("leads")),
                  "named-fingerprints")
    return prints.join(named, "fingerprint", "left")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of its group."""
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for every group, that with the smallest ``doc_id``; rows without an id stay.

    Where rows share an id, their fingerprints tell them apart.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def print_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    stays = (F.col("doc_id") == F.col("component_id")) & F.col("leads")
    judged = store(_grouped(docs, shingle_words, max_bits).where("doc_id is not null")
                   .select("doc_id", "fingerprint", stays.alias("stays")), "judged-rows")
    ids = judged.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.max("stays").alias("any"))
    special = store(ids.where("n > 1 or not any"), "near-duplicates")
    single = docs.join(special, docs["doc_id"].cast("bigint") == special["doc_id"], "left_anti")
    shared = special.where("n > 1 and any").select("doc_id")
    staying = (judged.where("stays").join(shared, "doc_id", "left_semi").distinct()
               .select(F.col("doc_id").alias("id"), F.col("fingerprint").alias("print")))
    again = (docs.join(shared, docs["doc_id"].cast("bigint") == shared["doc_id"], "left_semi")
             .select(F.struct("*").alias("row"), docs["doc_id"].cast("bigint").alias("id"),
                     print_of(docs["text"].cast("string")).alias("print"))
             .join(staying, ["id", "print"]).dropDuplicates(["id", "print"]))
    return single.union(again.select([F.col("row")[c].alias(c) for c in docs.columns]))
