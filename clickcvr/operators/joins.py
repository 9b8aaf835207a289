"""Joins that keep hot keys off a single task.

A click log is heavily skewed: one item (and its shop) can hold a large share
of all rows, and heavy users click hundreds of times.  A plain shuffle join of
rows to a per-key table sends every row of a hot key to one reducer.  Here
the heaviest keys are handled by a broadcast hash join instead, and only the
remaining (cold) rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage

# How many of the heaviest keys take the broadcast path.  The broadcast side
# is at most this many rows, whatever the size of the log.
HOT_KEYS = 1000


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                        right_names: Sequence[str] | None = None) -> Column:
    """``left.k <=> right.k`` over all keys (NULL keys match each other)."""
    right_names = list(right_names or keys)
    cond = None
    for k, rk in zip(keys, right_names):
        c = left[k].eqNullSafe(right[rk])
        cond = c if cond is None else cond & c
    return cond


def left_join_per_key(rows: DataFrame, per_key: DataFrame, keys: Sequence[str],
                      weight: str, hot_keys: int = HOT_KEYS,
                      salt_by: Sequence[str] | None = None) -> DataFrame:
    """Left-join ``per_key`` (one row per key) onto ``rows`` without a hot reducer.

    ``weight`` is a column of ``per_key`` that measures how many ``rows``
    carry the key (a row count).  The ``hot_keys`` keys of largest weight are
    broadcast (at most that many rows, whatever the log's size) and their
    values attached map-side.  The remaining keys take one shuffle join, in
    which the hot rows carry a row-hash salt: they match nothing there and
    spread evenly over all reducers instead of landing on one.  NULL keys
    match each other.  Row count and columns of ``rows`` are kept; the value
    columns of ``per_key`` are added.

    The salt hashes the columns ``salt_by`` that tell rows apart (default: all,
    which makes the scan read every column).  ``per_key`` is read twice, so a
    costly one should be a written table.
    """
    keys = list(keys)
    values = [c for c in per_key.columns if c not in keys]
    hot_names = [f"__hk{i}" for i in range(len(keys))]
    hot = per_key.orderBy(F.desc(weight)).limit(hot_keys).select(
        *[F.col(k).alias(h) for k, h in zip(keys, hot_names)],
        *[F.col(v).alias(f"__hv_{v}") for v in values],
        F.lit(True).alias("__hot"),
    )
    hot = F.broadcast(hot)
    tagged = rows.join(hot, null_safe_condition(rows, hot, keys, hot_names), "left")
    salt = F.when(F.col("__hot"), F.xxhash64(*(salt_by or rows.columns))).otherwise(
        F.lit(0).cast("long"))
    tagged = tagged.drop(*hot_names).withColumn("__salt", salt)
    right = per_key.select(*[F.col(k).alias(f"__ck_{k}") for k in keys],
                           *[F.col(v).alias(f"__cv_{v}") for v in values],
                           F.lit(0).cast("long").alias("__csalt"))
    cond = null_safe_condition(tagged, right, keys, [f"__ck_{k}" for k in keys]) & (
        tagged["__salt"] == right["__csalt"])
    joined = tagged.join(right, cond, "left")
    return joined.select(
        *rows.columns,
        *[F.when(F.col("__hot"), F.col(f"__hv_{v}")).otherwise(F.col(f"__cv_{v}")).alias(v)
          for v in values])


def attach_group_count(rows: DataFrame, keys: Sequence[str], name: str,
                       hot_keys: int = HOT_KEYS,
                       salt_by: Sequence[str] | None = None) -> DataFrame:
    """Add ``name`` = number of rows sharing this row's ``keys``.

    The count is a partial + final aggregation (hot keys are combined map-side
    before the shuffle), joined back with hot-key splitting.  No window is
    used, since a window would put every row of a hot key into one task.
    """
    counts = cut_lineage(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), name)
    return left_join_per_key(rows, counts, keys, name, hot_keys, salt_by)
