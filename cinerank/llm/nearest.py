"""Approximate nearest neighbours by inner product, with forests of hash prefixes.

A tree gives every vector a long string of bits, each the side of a random plane, and
keeps the strings sorted. A query finds the longest prefix it shares with any string in
each tree; then all trees let go of one bit after another together, until the rows that
still match are enough and hold as many other rows as are asked for. Those candidates are scored exactly.

Rows are dealt into shards, each with a forest of its own, and queries into blocks; a task
holds one of each, so both sides may grow.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm.tables import written


@dataclass(frozen=True)
class ForestOptions:
    """``reach``: let go of bits until the trees' matches add up to this share of the rows.
    With 32 trees, 1.1 found over 0.95 of the true neighbours among 64-dimensional vectors
    without clear clusters, the hardest case; less is enough where neighbours are close."""

    trees: int = 32
    bits: int = 24
    reach: float = 1.1
    shard_rows: int = 16_384
    block_queries: int = 4_096


class HashForest:
    """Sorted bit strings of ``vectors`` in each tree."""

    def __init__(self, vectors: np.ndarray, options: ForestOptions):
        rng = np.random.default_rng(3)
        size, planes = vectors.shape[1], options.trees * options.bits
        turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-planes // size))]
        self.planes = np.concatenate(turns, axis=1)[:, :planes]
        self.options, self.vectors = options, vectors
        strings = self._strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.options.trees, self.options.bits)
        return (sides @ (1 << np.arange(self.options.bits - 1, -1, -1))).T

    def candidates(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the rows that share a long enough prefix in some tree, without
        those whose id is the query's ``own``: at least ``k``, or all there are."""
        strings, bits = self._strings(queries), self.options.bits
        low, high = np.zeros((2, *strings.shape), np.int64)
        open_ = np.arange(len(queries))
        found = [np.empty(0, np.int64)] * len(queries)
        for free in range(bits + 1):
            for t, row in enumerate(self.sorted):
                prefix = strings[t, open_] >> free << free
                low[t, open_], high[t, open_] = np.searchsorted(row, prefix), np.searchsorted(row, prefix + (1 << free))
            enough = (high - low)[:, open_].sum(0) >= self.options.reach * len(self.vectors)
            for q in open_[enough | (free == bits)].tolist():
                hit = np.zeros(len(self.vectors), bool)
                for order, a, b in zip(self.order, low[:, q].tolist(), high[:, q].tolist(), strict=True):
                    hit[order[a:b]] = True
                rows = np.flatnonzero(hit)
                found[q] = rows[ids[rows] != own[q]]
            open_ = open_[[len(found[q]) < k for q in open_.tolist()]]
        return found


def best_matches(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, options: ForestOptions) -> tuple[np.ndarray, ...]:
    """Query id, row id and inner product of the ``k`` best candidates of each query other
    than its own row; equal products go to the smaller id."""
    out = [], [], []
    candidates = HashForest(vectors, options).candidates(queries, query_ids, ids, k)
    for own, query, rows in zip(query_ids, queries, candidates, strict=True):
        if len(rows) > k:
            rough = vectors[rows] @ query
            rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.linalg.norm(query) * np.abs(vectors[rows]).max()]
        score = (vectors[rows] * query).sum(1)
        best = np.lexsort((ids[rows], -score))[:k]
        for column, values in zip(out, (np.full(len(best), own), ids[rows][best], score[best]), strict=True):
            column.append(values)
    return tuple(np.concatenate(c) if c else np.empty(0) for c in out)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct (id, vector) with an id and a vector that is not null, empty or zero and
    has only finite components. Of several lengths, the most frequent one is kept."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))).distinct()
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size["n"] if size else 0))


def nearest_rows(
    table: DataFrame, k: int = 20, every: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", options: ForestOptions = ForestOptions()
) -> DataFrame:
    """For each row whose id ``every`` divides, its ``k`` nearest other rows found:
    query_id, rank from 1, vec_id and score, the inner product in double precision.

    Unusable vectors take no part. Rows that share an id count as one item whose best
    vectors decide. With few rows a query gets all others; a table without usable rows
    gives an empty result.
    """
    rows = written(usable_vectors(table, id_column, vector_column), "vectors")
    queries = rows.where(F.col("id") % every == 0)
    shards = max(1, -(-rows.count() // options.shard_rows))
    blocks = max(1, -(-queries.count() // options.block_queries))
    deal = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("shard", deal(shards)).withColumn("block", spread(blocks))
    right = queries.withColumn("block", deal(blocks)).withColumn("shard", spread(shards))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        found: tuple = (np.empty(0),) * 3
        if a.num_rows and b.num_rows:
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            found = best_matches(a.column("id").to_numpy(), matrix(a), b.column("id").to_numpy(), matrix(b), k, options)
        return pa.table({"query_id": found[0].astype(np.int64), "vec_id": found[1].astype(np.int64), "score": found[2].astype(np.float64)})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(run, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest_rows(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
