"""Summaries that are stored day by day and added up when they are read.

A store is a folder with one summary per delivered day.  A new day is written
beside the others, so no earlier day is read again.  A day that is delivered
again gets a new version, and only the latest version of a day counts;
nothing is deleted.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import PRESET, LogConfig
from clickcvr.operators.stats import stat_map_counts, stat_map_values

# 2^14 buckets: a standard error of 0.8%, and at most 16 KB a sketch.
SKETCH_BITS = 14


def put_day(summary: DataFrame, store: str, day: int) -> None:
    """Write the summary of one delivered day."""
    summary.write.parquet(f"{store}/delivered={day}/version={time.time_ns()}")


def stored_days(spark: SparkSession, store: str) -> DataFrame:
    """The latest summary of every day, with its day as ``delivered``."""
    rows = spark.read.parquet(store)
    latest = rows.groupBy("delivered").agg(F.max("version").alias("version"))
    return rows.join(latest, ["delivered", "version"], "left_semi").drop("version")


def put_map_counts(rows: DataFrame, store: str, day: int, cfg: LogConfig = PRESET) -> None:
    """Add a delivery of labelled clicks to the statistic maps."""
    put_day(stat_map_counts(rows, cfg), store, day)


def maps_as_of(spark: SparkSession, store: str, days: Sequence[int]) -> DataFrame:
    """The five statistic maps as they stood after each of ``days`` was delivered."""
    dates = spark.createDataFrame([(d,) for d in days], "as_of_day int")
    counts = stored_days(spark, store).join(dates, F.col("delivered") <= F.col("as_of_day"))
    return stat_map_values(counts.groupBy("as_of_day", "map", "day", "key").agg(
        *[F.sum(n).alias(n) for n in ("n1", "n0", "rows")])).select(
        "as_of_day", "map", "day", "key", "value")


def _sketchable(column: str, kind: str) -> Column:
    return F.col(column).cast("string") if kind in ("double", "float") else F.col(column)


def put_value_sketches(rows: DataFrame, store: str, day: int, columns: Sequence[str]) -> None:
    """Add one HyperLogLog sketch per column of a day's rows; one scan makes them all."""
    kinds = dict(rows.dtypes)
    sketches = rows.agg(*[F.hll_sketch_agg(_sketchable(c, kinds[c]), SKETCH_BITS).alias(c)
                          for c in columns])
    put_day(sketches.unpivot([], list(columns), "column_name", "sketch"), store, day)


def distinct_by_day_range(spark: SparkSession, store: str, columns: Sequence[str],
                          days: Sequence[int]) -> DataFrame:
    """Estimated distinct non-NULL values of every column over every range of ``days``.

    Only the stored sketches are read.  A range without rows has 0 values.
    """
    ranges = spark.createDataFrame(
        [(c, a, b) for c in columns for a in days for b in days if a <= b],
        "column_name string, first_day int, last_day int")
    sketches = stored_days(spark, store).withColumnRenamed("column_name", "name")
    inside = ((F.col("name") == F.col("column_name"))
              & F.col("delivered").between(F.col("first_day"), F.col("last_day")))
    merged = ranges.join(sketches, inside, "left").groupBy(*ranges.columns).agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*ranges.columns, F.coalesce(
        F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("distinct_count"))
