"""Drawing documents whose words are distributed like those of a target corpus.

Features are words and pairs of neighbouring words, hashed into buckets.  How much more often the target uses a bucket
than the corpus does is the bucket's gain, a document's weight is its mean gain, and adding Gumbel noise to the weights
makes the highest scores a random draw without replacement in which likely documents come first.

Texts are counted many at a time: a batch is joined with separators, one regular expression finds the words of all, and
the place of each word among the documents' offsets tells which pairs would join two documents.

Letters A to Z count as lower case.  Null and empty texts have no features: their weight is 0, and like other short texts
they are never drawn.  Equal scores rank by ``doc_id``, null last.  Repeated rows count and are drawn like any others.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.stored import map_batches, store

BUCKETS = 10_000
LEAST_WORDS = 20
SLICE = 1 << 20  # bytes of text counted at a time
SEPARATOR = b"\n"
#: Words are all that is neither below "0", between "9" and "a", nor between "z" and the end of ASCII.
WORDS = re.compile(rb"([0-9a-z\x80-\xff]+)")


def features(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of every word and word pair, its document, words per document) for a batch of texts."""
    parts = WORDS.split(SEPARATOR.join(texts).lower())
    places = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[:-1:2]  # where each word starts
    words = parts[1::2]
    offsets = ragged.offsets(np.array([len(t) + len(SEPARATOR) for t in texts], np.int64))
    document = np.searchsorted(offsets, places, "right") - 1
    crcs = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    spaced = map(zlib.crc32, repeat(b" "), crcs[:-1].tolist())  # a checksum goes on from that of the bytes before
    pairs = np.fromiter(map(zlib.crc32, words[1:], spaced), np.uint32)
    inside = document[1:] == document[:-1]
    return (np.concatenate([crcs, pairs[inside]]) % np.uint32(buckets), np.concatenate([document, document[1:][inside]]),
            np.bincount(document, minlength=len(texts)))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[bytes]]]:
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    for start, end in ragged.slices(texts, SLICE):
        yield start, end, texts[start:end]


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task adds up its own texts first."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, part in _slices(batch):
                counts += np.bincount(features(part, buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = map_batches(texts.select(F.col("text").cast("string").alias("text")), rows, "bucket bigint, n bigint")
    counts = np.zeros(buckets, np.int64)
    for r in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed share of the target and of the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()) + len(corpus), float(target.sum()) + len(corpus)
    return np.array([math.floor(1000 * math.log((float(target[i]) + 1) * all_corpus / ((float(corpus[i]) + 1) * all_target)))
                     for i in range(n)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, part in _slices(batch):
                bucket, document, n_words = features(part, len(gains))
                n = np.bincount(document, minlength=len(part))
                total = np.bincount(document, gains[bucket], len(part)).astype(np.int64)  # whole numbers below 2 ** 53
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], pa.array(n_words), pa.array(n),
                                                  pa.array(total // np.maximum(n, 1))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")),
                       rows, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank`` by falling ``score``, then ``doc_id``: sorted ranges are numbered apart, then moved to their place."""
    sort = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    numbered = (rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                .withColumn("range", F.spark_partition_id())
                .withColumn("place", F.monotonically_increasing_id().bitwiseAND(2 ** 33 - 1) + 1))
    numbered = store(numbered, "sorted-scores")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = numbered.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(  # one row for each range
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return numbered.join(F.broadcast(ranges), "range").withColumn("rank", F.col("earlier") + F.col("place"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents of at least 20 words so that they resemble the ``target`` texts.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn (null if it
    is not one of them).  The same seed gives the same draw.
    """
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                       .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296.0)))
    scored = store(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "scored-documents")
    able = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(able).count() * percent // 100
    ranked = _ranked(scored.where(able)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).union(scored.where(~able).withColumn("rank", F.lit(None).cast("bigint")).select(columns))
