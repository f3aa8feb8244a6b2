"""Exact top-k search by inner product with a ball tree per shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table, written

K = 20
QUERY_EVERY = 20
SCALE = 64
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 4_096, 64


class BallTree:
    """Points in nested balls; ``search`` finds the largest inner products by branch and bound."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.points, self.ids = points, ids
        self.root = self._grow(np.arange(len(points)))

    def _grow(self, rows: np.ndarray):
        x = self.points[rows]
        centre = x.mean(0)
        away = np.sqrt(((x - centre) ** 2).sum(1))
        node = [centre, float(away.max()) * (1 + 1e-9) + 1e-6, rows, None]
        if len(rows) > LEAF_ROWS:
            a = x[away.argmax()]
            b = x[((x - a) ** 2).sum(1).argmax()]
            side = np.argsort(x @ (b - a), kind="stable")  # halves by the line between two far points
            node[3] = [self._grow(rows[side[: len(rows) // 2]]), self._grow(rows[side[len(rows) // 2:]])]
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids), best first, of each query's k best points; unused places have score -inf.

        ``floor`` is a score that k points elsewhere are known to reach; points below it are not wanted.  The queries go
        down the tree together; each leaves a branch as soon as the ball's bound is below its current kth score.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms = np.sqrt((queries ** 2).sum(1))
        stack = [(self.root, np.arange(len(queries)))]
        while stack:
            (centre, radius, rows, children), live = stack.pop()
            bound = queries[live] @ centre + norms[live] * radius
            bound += 1e-9 * np.abs(bound) + 1e-6
            live = live[bound >= np.maximum(scores[live, -1], floor[live])]
            if not len(live):
                continue
            if children:
                # The child with the higher bound over the queries is searched first.
                ahead = [float((queries[live] @ c[0] + norms[live] * c[1]).mean()) for c in children]
                stack += [(children[i], live) for i in np.argsort(ahead)]
                continue
            found = np.rint(queries[live] @ self.points[rows].T)
            found[self.ids[rows][None, :] == own[live][:, None]] = -np.inf
            better = found.max(1) >= np.maximum(scores[live, -1], floor[live])
            live, found = live[better], found[better]
            s = np.concatenate([scores[live], found], 1)
            i = np.concatenate([ids[live], np.broadcast_to(self.ids[rows], found.shape)], 1)
            best = np.lexsort((i, -s), axis=1)[:, :k]
            scores[live], ids[live] = np.take_along_axis(s, best, 1), np.take_along_axis(i, best, 1)
        return scores, ids


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _search(k: int):
    def run(key, queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(points):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(queries.q.map(len).max(), points.x.map(len).max())
        tree = BallTree(_matrix(points.x, width), points.vec_id.to_numpy())
        floor = queries.floor.fillna(-np.inf).to_numpy(float)
        scores, ids = tree.search(_matrix(queries.q, width), queries.query_id.to_numpy(), k, floor)
        row, col = np.nonzero((scores > -np.inf) & (scores >= floor[:, None]))
        return pd.DataFrame({"query_id": queries.query_id.to_numpy()[row], "vec_id": ids[row, col],
                             "score": scores[row, col].astype(np.int64)})

    return run


def top_k(points: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k points with the highest inner product for every query: (query_id, rank, vec_id, score).

    ``points`` has ``vec_id`` and ``x``, ``queries`` has ``query_id`` and ``x``; x is an array of whole numbers as
    doubles, exact while products stay below 2**53; a shorter one counts as padded by zeros.  A point with the query's
    own id is left out.  Ties go to the smaller id.

    Points are dealt into shards and queries into blocks, each of bounded size.  Every block first searches one shard;
    the kth score found there prunes the trees of all other shards from the start.
    """
    def dealt(df: DataFrame, key: str, into: str, size: int) -> tuple[DataFrame, int]:
        parts = max(1, -(-df.count() // size))
        return df.withColumn(into, F.pmod(F.xxhash64(key, F.lit(7)), F.lit(parts)).cast("int")), parts

    points, shards = dealt(points.dropDuplicates(["vec_id"]), "vec_id", "shard", shard_rows)
    queries, blocks = dealt(queries.dropDuplicates(["query_id"]).withColumnRenamed("x", "q"), "query_id", "block", block_rows)
    queries = queries.withColumn("home", F.col("block") % shards)
    spread = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found_type = "query_id long, vec_id long, score long"

    def search(asked: DataFrame, among: DataFrame) -> DataFrame:
        return asked.groupBy("shard", "block").cogroup(among.groupBy("shard", "block")).applyInPandas(_search(k), found_type)

    at_home = queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("double"))
    first = written(search(at_home, spread.where(F.col("shard") == F.col("block") % shards)), "first-shard")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    away = (queries.join(floors, "query_id", "left")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home"))
    found = first.union(search(away, spread.where(F.col("shard") != F.col("block") % shards)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners, by whole-number inner product, of every twentieth embedding among all others."""
    rows = read_table(spark, tables_dir, "embeddings").where("vec_id is not null and embedding is not null")
    usable = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    points = written(rows.where(usable).select("vec_id", x.alias("x")), "vectors")
    queries = points.where(F.col("vec_id") % QUERY_EVERY == 0).withColumnRenamed("vec_id", "query_id")
    return top_k(points, queries, K)
