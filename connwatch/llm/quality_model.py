"""A document quality classifier over random-indexing word vectors.

Every word part (letters, digits or signs) has a sparse random index vector, fixed by a hash.  Its word vector is the
sum of the index vectors of its neighbours over the whole corpus.  A document is the mean of its parts' vectors and of
the change from part to part.  A two-layer network over these features, trained on labelled documents, gives the
score; a temperature fitted on labelled documents set aside makes it a probability.

Null and empty texts have zero features and get the score the network gives those.  Rows are scored alone.  Without
labelled documents of both classes, every score is the share of label 1 (0.5 without any label).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.stored import map_batches, store

PART = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|[^A-Za-z0-9\x80-\xff]+")
PARTS, SIZE, NONZEROS = 1 << 14, 32, 4
TEXT_SLICE = 2_000_000
#: At most so many labelled documents train the network, picked by a hash of their ids.
MAX_TRAINING_DOCS = 20_000
#: The table of word vectors is added up in so many ranges, each by up to so many tasks first.
RANGES, TASKS_PER_RANGE = 32, 64
HIDDEN, EPOCHS, BATCH, RATE, DECAY = 32, 40, 256, 0.003, 1e-4
ACCEPT = 0.7


def _parts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    parts = [PART.findall(w) for w in words]
    codes = np.array([zlib.crc32(p) % PARTS for ps in parts for p in ps], np.int32)
    return codes, np.array([len(ps) for ps in parts], np.int64)


_words = ragged.WordRows(_parts)


def _batch_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, the codes of all their parts, and the number of parts per document."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in ragged.slices(texts, TEXT_SLICE):
            words = [(t or "").encode().split() for t in texts[start:end]]
            codes, lengths = _words.rows_of([w for ws in words for w in ws])
            yield batch.column("doc_id")[start:end], codes, ragged.regroup(lengths, [len(ws) for ws in words])


def index_vectors(seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero components of every part's index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (PARTS, NONZEROS)), rng.choice([-1.0, 1.0], (PARTS, NONZEROS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of unit length for all parts, from the neighbours they have in all of ``docs``."""
    places, signs = index_vectors()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PARTS * SIZE)
        for _, codes, lengths in _batch_parts(batches):
            inside = np.ones(max(len(codes) - 1, 0), bool)
            ends = np.cumsum(lengths)[:-1]
            inside[ends[(ends > 0) & (ends < len(codes))] - 1] = False
            left, right = codes[:-1][inside].astype(np.int64), codes[1:][inside].astype(np.int64)
            for a, b in ((left, right), (right, left)):
                for k in range(NONZEROS):
                    total += np.bincount(a * SIZE + places[b, k], signs[b, k], PARTS * SIZE)
        yield from ranges(enumerate(total.reshape(RANGES, -1)))

    def ranges(totals: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for place, total in totals:
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([total.astype("<f4").tobytes()])],
                                             ["place", "sums"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for place, value in zip(batch.column("place").to_pylist(), batch.column("sums")):
                totals[place] = totals.get(place, 0) + np.frombuffer(value.as_buffer(), "<f4").astype(np.float64)
        yield from ranges(totals.items())

    # Two steps, so that what a task reads of a range stays small however many tasks read the documents.
    schema = "place int, sums binary"
    partial = map_batches(docs.select("doc_id", "text"), sums, schema).withColumn(
        "task", F.spark_partition_id() % TASKS_PER_RANGE)
    partial = map_batches(partial.repartition("place", "task").select("place", "sums"), fold, schema)
    whole = sorted(map_batches(partial.repartition("place"), fold, schema).collect())  # as large as the vectors
    vectors = np.frombuffer(b"".join(r["sums"] for r in whole), "<f4").reshape(PARTS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``doc_id`` and ``features`` (little-endian 32-bit floats) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))  # fixed size

    def means(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        out, full = np.zeros((len(lengths), SIZE), np.float32), lengths > 0
        if full.any():
            out[full] = np.add.reduceat(values, ragged.offsets(lengths)[:-1][full]) / lengths[full, None]
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, codes, lengths in _batch_parts(batches):
            values = shared.value[codes]
            change = np.abs(np.diff(values, axis=0, prepend=values[:1]))
            starts = ragged.offsets(lengths)[:-1]
            change[starts[lengths > 0]] = 0
            features = np.hstack([means(values, lengths), means(change, lengths)]).astype("<f4")
            size = np.full(len(doc_ids), features.shape[1] * 4)
            yield pa.RecordBatch.from_arrays([doc_ids, ragged.binaries(np.ascontiguousarray(features).view(np.uint8)
                                                                       .reshape(-1), size)], ["doc_id", "features"])

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id bigint, features binary")


@dataclass
class Network:
    """Standardized features, a hidden layer of rectified units, and a calibrated logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 3) -> Network:
    """Fit on four fifths of the rows by Adam, and the temperature on the rest by log loss."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    aside, used = order[:len(x) // 5], order[len(x) // 5:]
    if len(np.unique(y)) < 2:
        share = float(np.mean(y)) if len(y) else 0.5
        bias = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        n = x.shape[1]
        return Network(np.zeros(n), np.ones(n), [np.zeros((n, 1)), np.zeros(1), np.zeros((1, 1)), np.array([bias])])
    net = Network(x[used].mean(0), x[used].std(0) + 1e-6,
                  [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)])
    data = (x - net.mean) / net.scale
    first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(EPOCHS):
        rng.shuffle(used)
        for rows in np.array_split(used, max(1, len(used) // BATCH)):
            w1, b1, w2, b2 = net.weights
            hidden = np.maximum(data[rows] @ w1 + b1, 0)
            error = (_sigmoid((hidden @ w2 + b2)[:, 0]) - y[rows])[:, None] / len(rows)
            back = error @ w2.T * (hidden > 0)
            slopes = [data[rows].T @ back + DECAY * w1, back.sum(0), hidden.T @ error + DECAY * w2, error.sum(0)]
            step += 1
            for w, g, m, v in zip(net.weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        logits, grid = net.logits(x[aside]), np.geomspace(0.25, 8, 60)
        # A few rows say little about it: they move it away from 1 only by strong evidence.
        loss = [np.mean(np.logaddexp(0, logits / t) - y[aside] * logits / t) + 10 * np.log(t) ** 2 / len(aside) for t in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of label 1) and ``predicted`` of every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    features = store(document_features(texts, word_vectors(texts)), "document-features")
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").cast("bigint"), F.col(label).alias("label"))
    labelled = store(features.where(~held_out()).join(known, "doc_id").withColumn(
        "draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)), "labelled-features")
    # Only about as many as are wanted pass the first filter, so no task or driver sorts more than those.
    share = 1.2 * MAX_TRAINING_DOCS / max(labelled.count(), 1)
    rows = (labelled.where(F.col("draw") <= share).orderBy("draw", "doc_id", "label").limit(MAX_TRAINING_DOCS)
            .select("features", "label").collect())
    x = np.array([np.frombuffer(r["features"], "<f4") for r in rows], np.float64).reshape(len(rows), 2 * SIZE)
    net = train_network(x, np.array([r["label"] for r in rows], np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([np.frombuffer(v.as_buffer(), "<f4") for v in batch.column("features")], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(net.predict(x.reshape(len(batch), 2 * SIZE)))], ["doc_id", "score"])

    scored = map_batches(features, score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
