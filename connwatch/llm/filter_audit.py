"""How filters of a corpus work together: what each removes in every order they could run in.

A document is described by the set of filters it fails, so a part of the corpus is a table of at most 32 cells.  From it
follow the survivors of every subset of the filters.  The subsets are walked in Gray-code order, so that one filter is
switched on or off at a time: each cell counts its active failures, and enters or leaves the running survivors when that
count leaves or reaches zero.  A filter's step in any order is then the difference between two stored states.

The filters: A, under 50 words; B, fewer than 65 distinct words in 100; C, more than 5 capitals A to Z in 100 characters;
D, any of the characters ``#$%&*|``; E, the same text as a document with a smaller ``doc_id``, anywhere in the table.

Null texts count as empty.  A null ``doc_id`` counts as larger than any other; of rows that share ``doc_id`` and text, one
counts as the first.  Labels of one document given more than once count if any of them does.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm.stored import map_batches, store
from connwatch.session import ship_package

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, MARKS = string.ascii_uppercase.encode(), b"#$%&*|"
NO_ID = 2 ** 63 - 1
AUDIT = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
           unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def failed_rules(text: str) -> int:
    """The filters A to D that a text fails, as bits."""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
            | any(mark in data for mark in MARKS) << 3)


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source), ``digest`` of the text and ``mask`` (failed rules) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"),
                 pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
                 pa.array([failed_rules(t) for t in texts], pa.int32())], ["doc_id", "part", "digest", "mask"])

    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    return map_batches(docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"),
                                   source.alias("part"), F.col("text").cast("string").alias("text")), rows,
                       "doc_id bigint, part string, digest binary, mask int")


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good and toxic ones per ``part`` and ``mask``, the set of filters they fail.

    Of equal texts only the first passes filter E.  So all documents are counted as copies, and one row for every
    distinct text is moved over: no document is joined to its copies, and a text with very many is counted within tasks.
    """
    known = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = store(judge_texts(docs).join(known, "doc_id", "left").select(
        "doc_id", "digest", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic")), "judged-texts")
    cell = ["part", "mask", "good", "toxic"]
    firsts = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*")
    ones = firsts.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    copies = judged.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).withColumn("mask", F.col("mask") + COPY)
    moved = ones.withColumn("mask", F.col("mask") + COPY).withColumn("n", -F.col("n"))
    return copies.union(moved).union(ones).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What every subset of the filters leaves: row s sums the rows of ``cells`` (one per mask) that fail none of s."""
    masks = np.arange(len(cells))
    failures, left, active = np.zeros(len(cells), int), cells.sum(0), 0
    states = np.zeros_like(cells)
    states[0] = left
    for step in range(1, len(cells)):
        toggled = step & -step
        failing = masks & toggled > 0
        active ^= toggled
        if active & toggled:
            left = left - cells[failing & (failures == 0)].sum(0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            left = left + cells[failing & (failures == 0)].sum(0)
        states[active] = left
    return states


def audit_part(cells: np.ndarray, filters: str = FILTERS) -> Iterator[tuple]:
    """Every step of every order: (order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).

    cells  documents, good and toxic ones by mask.
    """
    states, every, n = survivors(cells), len(cells) - 1, len(filters)
    bits = {f: 1 << i for i, f in enumerate(filters)}
    shapley = {f: sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(states[s, 0] - states[s | b, 0])
                      for s in range(len(cells)) if not s & b) for f, b in bits.items()}
    for order in permutations(filters):
        active = 0
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | bits[f]]
            removed, good, toxic = (before - after).tolist()
            fails = int(states[0, 0] - states[bits[f], 0])
            alone = int(states[every ^ bits[f], 0] - states[every, 0])
            active |= bits[f]
            yield "".join(order), step, int(after[0]), removed, fails - removed, alone, good, toxic, shapley[f]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, per source, at each step of each order of the five filters; zeros are included."""
    ship_package(docs.sparkSession)
    names = [c.split()[0] for c in AUDIT.split(",")]

    def rows(key: tuple, group: pa.Table) -> pa.Table:
        cells = np.zeros((1 << len(FILTERS), 3), np.int64)
        cells[np.asarray(group.column("mask"))] = np.stack([np.asarray(group.column(c)) for c in ("n", "good", "toxic")], 1)
        columns = list(zip(*audit_part(cells)))
        types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
        return pa.table([pa.array([key[0].as_py()] * len(columns[0])), *map(pa.array, columns, types)], names=names)

    return failure_cells(docs, labels).groupBy("part").applyInArrow(rows, AUDIT)
