"""The known items most like a new one, by the categories and properties both have."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage

# Known and new items that meet in one task.
KNOWN_ROWS, NEW_ROWS = 20_000, 5_000
NEAR = "item_id long, known_id long, similarity double"


def item_tags(clicks: DataFrame) -> DataFrame:
    """``item_id`` and ``tags``: all categories and properties an item was ever listed with.

    A category's text is never equal to a property's.  Missing and empty
    entries are no tags; items without an id are left out.
    """
    lists = {"c": "item_category_list", "p": "item_property_list"}
    # Equal listings are combined before the shuffle, so a hot item's rows stay where they are.
    listed = clicks.filter("item_id IS NOT NULL").select("item_id", *lists.values()).distinct()

    def entries(kind, column):
        named = F.filter(F.split(column, ";", -1), lambda t: t != "")
        return F.coalesce(F.transform(named, lambda t: F.concat(F.lit(kind), t)),
                          F.array().cast("array<string>"))

    tags = F.concat(*[entries(*item) for item in lists.items()])
    return listed.select("item_id", F.explode_outer(tags).alias("tag")).groupBy("item_id").agg(
        F.collect_set("tag").alias("tags"))


def _nearest(k: int):
    def run(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(known) and len(new):
            known = known.sort_values("item_id")
            ids, sizes = known["item_id"].to_numpy(), known["tags"].map(len).to_numpy()
            codes, names = pd.factorize(np.concatenate(known["tags"].to_list()))
            order = np.argsort(codes, kind="stable")
            holders = np.repeat(np.arange(len(ids)), sizes)[order]
            start = np.searchsorted(codes[order], np.arange(len(names) + 1))
            code_of = {name: i for i, name in enumerate(names)}
            for item, tags in zip(new["item_id"], new["tags"]):
                held = [code_of[t] for t in tags if t in code_of]
                if not held:
                    continue
                both = np.bincount(np.concatenate([holders[start[c]:start[c + 1]] for c in held]),
                                   minlength=len(ids))
                some = np.flatnonzero(both)
                similarity = both[some] / (sizes[some] + len(tags) - both[some])
                best = np.argsort(-similarity, kind="stable")[:k]
                out.append(pd.DataFrame({"item_id": item, "known_id": ids[some[best]],
                                         "similarity": similarity[best]}))
        return pd.concat(out) if out else pd.DataFrame(
            {"item_id": np.empty(0, np.int64), "known_id": np.empty(0, np.int64),
             "similarity": np.empty(0)})
    return run


def nearest_items(known: DataFrame, new: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``known_id``, ``similarity`` and ``rank`` of each new item's ``k`` nearest.

    Both sides have ``item_id`` and ``tags``.  Similarity is the number of
    shared tags over the number of tags either has; items that share none are
    no neighbours; ties go to the smaller id.  New items meet the known ones
    block by block, and each block hands on its ``k`` best.
    """
    known, new = (cut_lineage(side.filter(F.size("tags") > 0).select("item_id", "tags"), "item_tags")
                  for side in (known, new))

    def blocks(side, rows):
        return max(1, -(-side.count() // rows))

    def dealt(side, n, own, other, others):
        return (side.withColumn(own, F.pmod(F.xxhash64("item_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, others - 1)]))))

    n_known, n_new = blocks(known, KNOWN_ROWS), blocks(new, NEW_ROWS)
    keys = ["known_block", "new_block"]
    found = dealt(known, n_known, *keys, n_new).groupBy(*keys).cogroup(
        dealt(new, n_new, *keys[::-1], n_known).groupBy(*keys)).applyInPandas(_nearest(k), NEAR)
    order = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "known_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
