"""Exact search of the k nearest vectors by inner product, with KD-trees per shard.

The vectors are dealt into shards.  Each shard is split at medians into leaves
with tight bounding boxes; a query visits the leaves in the order of the
highest score their box allows, and stops when that falls below its k-th best
score.  Every query first searches one shard; the k-th score found there goes
along to all others, where most leaves then need no look.

Components are whole numbers, so scores are exact.  Vectors that are NULL or
hold NULL or non-finite components take no part, and only vectors of equal
length are compared.  Ties go to the smaller id.  A repeated row counts once, as
a query and as a candidate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage

FOUND = "query_id long, vec_id long, score long"
SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 10_000, 5_000, 64


class KdTree:
    """Leaves of median splits over the widest side, with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            part = vectors[rows]
            spread = part.max(axis=0) - part.min(axis=0)
            side = int(spread.argmax())
            if len(rows) <= LEAF_ROWS or spread[side] == 0:
                leaves.append(rows)
                continue
            half = np.argpartition(part[:, side], len(rows) // 2)
            todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
        self.ids = [ids[r] for r in leaves]
        self.vectors = [vectors[r] for r in leaves]
        self.low = np.stack([v.min(axis=0) for v in self.vectors])
        self.high = np.stack([v.max(axis=0) for v in self.vectors])

    def search(self, own: int, query: np.ndarray, k: int, floor: float
               ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to ``k`` best vectors that score ``floor`` or more."""
        best = np.where(query > 0, self.high, self.low) @ query
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(-best, kind="stable"):
            if best[leaf] < floor:
                break
            found = self.vectors[leaf] @ query
            good = (found >= floor) & (self.ids[leaf] != own)
            if not good.any():
                continue
            ids = np.concatenate([ids, self.ids[leaf][good]])
            scores = np.concatenate([scores, found[good]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                floor = max(floor, scores[-1])
        return ids, scores


def _matrix(column: pd.Series) -> np.ndarray:
    """Rows of whole numbers; as floats, whose matrix products are fast, while these are exact."""
    rows = np.stack(column.to_list()).astype(np.int64)
    top = int(np.abs(rows).max(initial=0))
    return rows.astype(np.float64) if top * top * rows.shape[1] < 1 << 53 else rows


def _search(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(queries):
            tree = KdTree(vectors["vec_id"].to_numpy(), _matrix(vectors["v"]))
            for own, query, floor in zip(queries["query_id"], _matrix(queries["v"]),
                                         queries["floor"]):
                ids, scores = tree.search(own, query, k, -np.inf if pd.isna(floor) else floor)
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids,
                                         "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    return run


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``v``: every component x as floor(scale * x); unusable vectors are left out."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable
                          ).select("vec_id", F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both sides have ``vec_id`` and ``v``, an array of whole numbers.  Queries
    meet a shard in blocks, so a task holds one shard and one block.
    """
    vectors = cut_lineage(vectors.distinct(), "search_vectors")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    asked = queries.distinct().select(F.col("vec_id").alias("query_id"), "v", F.size("v").alias("dim"),
                           shard.alias("home"))
    asked = cut_lineage(asked, "search_queries")
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(7)),
                                             F.lit(blocks)).cast("int"))
    held = vectors.select("vec_id", "v", F.size("v").alias("dim"), shard.alias("shard"))
    first = held.groupBy("dim", "shard").cogroup(
        asked.select("query_id", "v", "dim", F.col("home").alias("shard"),
                     F.lit(None).cast("double").alias("floor")).groupBy("dim", "shard")
    ).applyInPandas(_search(k), FOUND)
    first = cut_lineage(first, "search_first")
    floors = first.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    others = (asked.join(floors, "query_id", "left")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .filter("shard != home"))
    keys = ["dim", "shard", "block"]
    spread = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rest = spread.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
