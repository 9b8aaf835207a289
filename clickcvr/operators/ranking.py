"""Global positions, dense codes and exact quantiles without a single-task sort.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task.  Here the rows are range-partitioned and sorted within
partitions instead; each row gets its position inside its partition; the
per-partition totals (one row per partition) are summed into offsets, and a
broadcast join of those offsets turns local positions into global ones.  The
ranged rows are checkpointed first, so the partition contents that the
offsets describe are exactly the ones that are numbered, even after a retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickcvr.session import cut_lineage

_PART, _MID, _LOCAL, _OFF = "__part", "__mid", "__local", "__offset"


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _ranged(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    cols = _as_cols(order)
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    return ranged.sortWithinPartitions(*cols)


def _offsets(sizes: DataFrame, weight: str) -> DataFrame:
    # One row per partition: the single ordered window is bounded by the
    # partition count, not by the data.
    w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PART, F.coalesce(F.sum(weight).over(w), F.lit(0)).alias(_OFF))


def with_global_index(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of the row in the total order ``order``.

    ``order`` should be a total order (end it with a unique column), or tied
    rows get an arbitrary but consistent order.
    """
    tagged = _ranged(df, order, partitions).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MID))
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = F.broadcast(_offsets(sizes, "__n"))
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return tagged.join(offsets, _PART).select(
        *df.columns, (F.col(_OFF) + local).cast("long").alias(name))


def with_cumulative_weight(df: DataFrame, order: Sequence[Column | str], weight: str,
                           name: str = "cum_weight", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows up to and including this one in ``order``.

    The running sum inside a partition is a window over the partition id,
    whose groups are range partitions (bounded by the partition size).
    """
    cols = _as_cols(order)
    tagged = _ranged(df, order, partitions).select("*", F.spark_partition_id().alias(_PART))
    tagged = cut_lineage(tagged)
    within = Window.partitionBy(_PART).orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn(_LOCAL, F.sum(weight).over(within))
    sizes = tagged.groupBy(_PART).agg(F.sum(weight).alias("__w"))
    offsets = F.broadcast(_offsets(sizes, "__w"))
    return local.join(offsets, _PART).select(
        *df.columns, (F.col(_OFF) + F.col(_LOCAL)).alias(name))


def dense_codes(values: DataFrame, group: str, value: str, name: str = "code") -> DataFrame:
    """0-based rank of each distinct ``value`` within its ``group``, in the value's sort order.

    ``values`` may repeat; it is reduced to distinct pairs first.  Codes of a
    group run 0..n-1 without gaps.
    """
    distinct = values.select(group, value).distinct()
    indexed = with_global_index(distinct, [group, value], "__pos")
    starts = indexed.groupBy(group).agg(F.min("__pos").alias("__start"))
    return indexed.join(F.broadcast(starts), group).select(
        group, value, (F.col("__pos") - F.col("__start")).alias(name))


def exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Interpolated quantiles of ``value`` per ``group`` (NULL values skipped).

    For ``n`` values sorted ``x0..x(n-1)``, quantile ``q`` sits at position
    ``q (n-1)`` and is interpolated linearly between its two neighbours.
    Values are first reduced to distinct (group, value) frequencies, then
    ordered with cumulative counts; only the rows covering the wanted
    positions are kept.  Returns ``group, p, quantile``.
    """
    freq = long.filter(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("__cnt"))
    cum = with_cumulative_weight(freq, [group, value], "__cnt", "__cum")
    # The running sum spans all groups; rebase it on each group's first row.
    starts = cum.groupBy(group).agg(F.min(F.col("__cum") - F.col("__cnt")).alias("__start"))
    cum = cum.join(F.broadcast(starts), group).withColumn(
        "__cum", F.col("__cum") - F.col("__start")).drop("__start")
    totals = freq.groupBy(group).agg(F.sum("__cnt").alias("__n"))
    prob_rows = F.array(*[F.lit(float(p)) for p in probs])
    # Two wanted positions per probability: floor and ceiling of q (n-1).
    targets = totals.select(group, F.explode(prob_rows).alias("p"), "__n").select(
        group, "p", (F.col("p") * (F.col("__n") - 1)).alias("__at"))
    targets = targets.select(
        group, "p", "__at",
        F.explode(F.array(F.floor("__at").cast("long"), F.ceil("__at").cast("long"))).alias("__k"))
    # The targets are a few rows per group; broadcast them and keep each value
    # row whose cumulative range [cum - cnt, cum - 1] covers a wanted position.
    t = F.broadcast(targets.withColumnRenamed(group, "__g"))
    hit = cum.join(t, (cum[group] == t["__g"]) & (t["__k"] >= cum["__cum"] - cum["__cnt"])
                   & (t["__k"] < cum["__cum"]))
    picked = hit.select(F.col("__g").alias(group), "p", "__at", "__k", F.col(value).alias("__v"))
    lo = picked.groupBy(group, "p", "__at").agg(
        F.min_by("__v", "__k").alias("__lo"), F.max_by("__v", "__k").alias("__hi"))
    frac = F.col("__at") - F.floor("__at")
    return lo.select(group, "p", (F.col("__lo").cast("double")
                                   + (F.col("__hi").cast("double") - F.col("__lo").cast("double"))
                                   * frac).alias("quantile"))
