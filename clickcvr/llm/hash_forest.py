"""Approximate search of the k nearest vectors by inner product, with forests of hash prefixes.

The vectors are dealt into shards.  In each shard every tree gives each vector
a long hash string and keeps the strings as a sorted array.  A query descends
to the rows with the longest common prefix in every tree; then all trees
ascend together, one symbol at a time, until enough candidates have come up,
and these are scored exactly.

One symbol is the random direction, of as many as the vector has components,
that lies closest to the vector or its opposite.  Before hashing, each vector
gets one more component that brings all to the same length, so the smallest
angle belongs to the largest inner product.

How many candidates are enough is measured in each shard: a bounded number of
its own rows are searched both ways, and the smallest number that finds the
wanted share of their true neighbours is taken.

Vectors that are NULL, zero, or hold NULL or non-finite components take no
part, nor do rows without an id.  Only vectors of equal length are compared.
Rows that share an id count once, with the smallest of their vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, SYMBOLS, SYMBOL_BITS = 48, 4, 8
SHARD_ROWS, QUERY_ROWS = 20_000, 10_000
PROBES = 60  # rows of a shard that are searched exactly to set the number of candidates
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """The trees of one shard.  Rows are known by their place in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float):
        self.ids, self.vectors = ids, vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = float(np.sqrt(lengths.max()))
        strings = self._strings(vectors, np.sqrt(lengths.max() - lengths))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)
        self.enough = self._enough(k, recall)

    @staticmethod
    def _strings(vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        """One row per tree with the hash string of every vector, ``last`` being its added component."""
        rows = np.column_stack([vectors, last]).astype(np.float32)
        draw = np.random.default_rng(11)
        directions = min(rows.shape[1], 1 << SYMBOL_BITS - 1)
        out = np.zeros((TREES, len(rows)), np.uint64)
        for tree in out:
            for _ in range(SYMBOLS):
                along = rows @ draw.standard_normal((rows.shape[1], directions), dtype=np.float32)
                best = np.abs(along).argmax(axis=1)
                forward = along[np.arange(len(rows)), best] > 0
                tree <<= np.uint64(SYMBOL_BITS)
                tree |= (2 * best + forward).astype(np.uint64)
        return out

    def _ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows lie that share a prefix with each query, by prefix length and tree."""
        asked = self._strings(queries, np.zeros(len(queries)))
        shape = (SYMBOLS + 1, TREES, len(queries))
        low, high = np.zeros(shape, np.int64), np.full(shape, len(self.ids))
        for length in range(1, SYMBOLS + 1):
            rest = np.uint64(SYMBOL_BITS * (SYMBOLS - length))
            for tree in range(TREES):
                prefix = asked[tree] >> rest
                low[length, tree] = np.searchsorted(self.strings[tree], prefix << rest)
                high[length, tree] = np.searchsorted(self.strings[tree],
                                                     (prefix + np.uint64(1)) << rest)
        return low, high

    def _candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows inside a range of any tree."""
        seen = np.zeros(len(self.ids), bool)
        for order, a, b in zip(self.order, low, high):
            seen[order[a:b]] = True
        return np.flatnonzero(seen)

    def _enough(self, k: int, recall: float) -> int:
        probes = np.unique(np.linspace(0, len(self.ids) - 1, PROBES).astype(np.int64))
        low, high = self._ranges(self.vectors[probes])
        found = np.ones((SYMBOLS + 1, len(probes)))
        for i, own in enumerate(probes):
            scores = self.vectors @ self.vectors[own]
            scores[own] = -np.inf
            best = np.argsort(-scores, kind="stable")[:min(k, len(scores) - 1)]
            for length in range(1, SYMBOLS + 1):
                hits = np.isin(best, self._candidates(low[length, :, i], high[length, :, i]))
                found[length, i] = hits.mean() if len(best) else 1
        sizes = (high - low).sum(axis=1)
        enough = k
        while found[_depth(sizes, enough), np.arange(len(probes))].mean() < recall:
            enough *= 2
        return enough

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> list[pd.DataFrame]:
        low, high = self._ranges(queries)
        depth = _depth((high - low).sum(axis=1), self.enough)
        out = []
        for i, (query_id, query) in enumerate(zip(own, queries)):
            rows = (self._candidates(low[depth[i], :, i], high[depth[i], :, i]) if depth[i]
                    else np.arange(len(self.ids)))
            rows = rows[self.ids[rows] != query_id]
            if len(rows) > k:
                # A matrix product may round equal vectors differently, so near ties stay in.
                rough = self.vectors[rows] @ query
                least = np.partition(rough, -k)[-k]
                slack = 1e-12 * self.longest * np.sqrt(query @ query)
                rows = rows[rough >= least - slack]
            scores = (self.vectors[rows] * query).sum(axis=1)
            best = np.argsort(-scores, kind="stable")[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": self.ids[rows[best]],
                                     "score": scores[best]}))
        return out


def _depth(sizes: np.ndarray, enough: int) -> np.ndarray:
    """For each query the longest prefix that ``enough`` rows share, counted over all trees."""
    reached = sizes >= enough
    reached[0] = True
    return SYMBOLS - reached[::-1].argmax(axis=0)


def _once(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order, with one vector each."""
    if rows["id"].duplicated().any():
        rows = rows.assign(v=rows["v"].map(tuple)).sort_values(["id", "v"]).drop_duplicates("id")
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(), np.stack(rows["v"].to_list()).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``v`` of the rows that can be searched."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & good
                          & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("v"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20,
            recall: float = 0.95) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found.

    Both sides have ``vec_id`` and ``embedding``; a query's own id is left out.
    ``recall`` is the share of the true neighbours to find.  Ties go to the
    smaller id.  Each shard meets the queries in blocks, so a task holds one
    shard and one block.
    """
    held, asked = usable(vectors), usable(queries)
    shards = -(-held.count() // SHARD_ROWS) or 1
    blocks = -(-asked.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return rows.select("id", "v", F.size("v").alias("dim"),
                           F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(block):
            out = Forest(*_once(shard), k, recall).search(*_once(block), k)
        return pd.concat(out) if out else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})

    keys = ["dim", "shard", "block"]
    found = (dealt(held, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInPandas(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
