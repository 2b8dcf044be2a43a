"""Nearest neighbours by inner product over sharded, robust-pruned proximity graphs.

Every distinct vector is a node of one shard's directed graph.  Nodes join the graph in growing batches: a greedy
search proposes neighbours, and pruning keeps those that no closer neighbour already covers within a relaxed distance,
so edges point in many directions.  A query runs a beam search in every shard, and the shards' answers are merged.  A
search costs little more in a large shard than in a small one, so shards first grow with the table, up to a size at which
they still find nearly all neighbours, and only then become more.  Queries travel to the shards.  Scores are inner products of the original vectors in double precision.

Vectors that are null, zero, or hold nulls or non-finite components take no part; vectors of different length are never
compared.  Equal vectors share a node that names their smallest ids, as many as an answer can hold, so ties go to the
smaller id however often a vector repeats.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from connwatch.llm.stored import store
from connwatch.session import ship_package

NODES_PER_SHARD, LEAST_SHARDS, QUERIES_PER_TASK = 20_000, 8, 50_000
DEGREE, BEAM, EXPAND, RELAX, ENTRIES = 32, 96, 4, 1.2, 8
SLICE = 256


class ProximityGraph:
    """Neighbour lists over points whose inner product with a query ranks them; -1 marks a free place."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None, degree: int = DEGREE, beam: int = BEAM):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.degree, self.beam = degree, beam
        norms = (self.vectors.astype(np.float64) ** 2).sum(1)
        # One more component gives all points the same length; the nearest point is then that of largest product.
        self.points = np.hstack([self.vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]]).astype(np.float32)
        self.length = float(norms.max())
        self.edges = np.full((len(vectors), degree), -1, np.int32) if edges is None else edges
        if edges is None:
            self._build()

    def search(self, queries: np.ndarray, known: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The beam (node numbers, -1 where it is not full) and products of each query, best first."""
        known = len(self.points) if known is None else known
        n, row = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, known + 1), bool)  # the last column takes free places
        entries = np.unique(np.linspace(0, known - 1, min(ENTRIES, known)).astype(int))
        ids = np.full((n, self.beam), -1, np.int64)
        products, open_ = np.full((n, self.beam), -np.inf, np.float32), np.zeros((n, self.beam), bool)
        new = np.broadcast_to(entries, (n, len(entries)))
        while True:
            fresh = (new >= 0) & ~seen[row, new]
            seen[row, new] = True
            value = np.where(fresh, np.einsum("qd,qkd->qk", queries, self.points[new]), -np.inf)
            ids, products = np.hstack([ids, np.where(fresh, new, -1)]), np.hstack([products, value])
            open_ = np.hstack([open_, fresh])
            best = np.argsort(-products, axis=1, kind="stable")[:, :self.beam]
            ids, products, open_ = ids[row, best], products[row, best], open_[row, best]
            if not open_.any():
                return ids, products
            chosen = np.argsort(~open_, axis=1, kind="stable")[:, :EXPAND]
            valid = open_[row, chosen]
            open_[row, chosen] = False
            new = np.where(valid[:, :, None], self.edges[ids[row, chosen]], -1).reshape(n, -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1

    def _prune(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The diverse neighbours of each node among its candidates ``near`` (-1 for none)."""
        near = np.where(near == nodes[:, None], -1, near)
        points = self.points[near]
        away = 2 * (self.length - np.einsum("nd,nkd->nk", self.points[nodes], points))
        away = np.where(near >= 0, away, np.inf)
        order = np.argsort(away, axis=1, kind="stable")
        row = np.arange(len(nodes))[:, None]
        near, away, points = near[row, order], away[row, order], points[row, order]
        between = 2 * (self.length - points @ points.transpose(0, 2, 1)) * RELAX ** 2
        alive, kept = near >= 0, np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            take = alive[:, i] & (kept.sum(1) < self.degree)
            kept[:, i] = take
            alive &= ~(take[:, None] & (between[:, i] <= away))
        out = np.full((len(nodes), self.degree), -1, np.int32)
        at = np.cumsum(kept, axis=1) - 1
        r, c = np.nonzero(kept)
        out[r, at[r, c]] = near[r, c]
        return out

    def _build(self) -> None:
        known, total = min(len(self.points), self.degree + 1), len(self.points)
        first = np.arange(known)
        self.edges[:known] = self._prune(first, np.tile(first, (known, 1)))
        while known < total:
            nodes = np.arange(known, min(total, known + min(known, SLICE)))
            self.edges[nodes] = self._prune(nodes, self.search(self.points[nodes], known)[0])
            source, target = np.repeat(nodes, self.degree), self.edges[nodes].reshape(-1)
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            changed, begin, counts = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(changed), min(int(counts.max()), 2 * self.degree)), -1, np.int64)
            for k in range(back.shape[1]):
                back[counts > k, k] = source[begin[counts > k] + k]
            self.edges[changed] = self._prune(changed, np.hstack([self.edges[changed], back]))
            known = nodes[-1] + 1


def is_searchable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, most_copies: int, nodes_per_shard: int = NODES_PER_SHARD) -> tuple[DataFrame, int]:
    """One row per shard (their number comes second): its distinct ``vectors``, their ids (up to ``most_copies`` each) and the graph's edges."""
    ship_package(vectors.sparkSession)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    nodes = store(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= most_copies)
                  .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(LEAST_SHARDS, -(-nodes.count() // nodes_per_shard))
    placed = nodes.select("*", F.size("vector").alias("dimensions"),
                          F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"))

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", kind="stable")
        points = np.array(rows["vector"].tolist(), np.float32)
        graph = ProximityGraph(points)
        return pd.DataFrame({"dimensions": rows["dimensions"][:1].to_numpy(), "shard": rows["shard"][:1].to_numpy(),
                             "vectors": [points.tobytes()], "edges": [graph.edges.tobytes()],
                             "ids": [rows["ids"].tolist()]})

    shuffled = placed.withColumn("first", F.xxhash64(F.lit(5), F.col("ids")[0]))  # nodes join in random order
    return store(shuffled.groupBy("dimensions", "shard").applyInPandas(
        graph, "dimensions int, shard int, vectors binary, edges binary, ids array<array<bigint>>"), "vector-graphs"), shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int, nodes_per_shard: int = NODES_PER_SHARD,
            queries_per_task: int = QUERIES_PER_TASK) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each row of ``queries`` (both vec_id, embedding), itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, by falling score and then rising ``vec_id``.  A task
    holds one shard and about ``queries_per_task`` queries.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & is_searchable(F.col("vector")))

    index, shards = build_index(usable(vectors), k + 1, nodes_per_shard)
    wanted = usable(queries)
    parts = max(1, -(-wanted.count() // queries_per_task))
    asked = (wanted.withColumn("dimensions", F.size("vector"))
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    offered = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        for row in shard.itertuples() if len(asked) else ():
            points = np.frombuffer(row.vectors, np.float32).reshape(len(row.ids), row.dimensions)
            graph = ProximityGraph(points, np.frombuffer(row.edges, np.int32).reshape(len(points), -1))
            ids, own = asked["vec_id"].to_numpy(), np.array(asked["vector"].tolist(), np.float32)
            found += [answers(graph, row.ids, ids[i:i + SLICE], own[i:i + SLICE]) for i in range(0, len(ids), SLICE)]
        return pd.concat(found[1:] or found, ignore_index=True)

    def answers(graph: ProximityGraph, node_ids, ids: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        found, _ = graph.search(np.hstack([own, np.zeros((len(own), 1), np.float32)]))
        scores = (own[:, None].astype(np.float64) * graph.vectors[found]).sum(2)
        rows = []
        for q, nodes, values in zip(ids.tolist(), found, scores):
            hits = [(-s, v) for n, s in zip(nodes.tolist(), values.tolist()) if n >= 0 for v in node_ids[n] if v != q]
            rows += [(q, v, -s) for s, v in sorted(hits)[:k]]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    place = ["dimensions", "shard", "part"]
    found = (offered.groupBy(*place).cogroup(asked.groupBy(*place))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
