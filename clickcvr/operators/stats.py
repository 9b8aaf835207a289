"""Conversion statistics: rates, odds and the statistic maps of the feature job.

``label_rate`` is the one generic operator; the named maps are presets of it.
All are hash aggregations with a partial (map-side) step, so a hot key is
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import LABEL, PRESET, LogConfig
from clickcvr.functions.rates import n0, n1, ratio
from clickcvr.functions.time import day_index, in_days, local_hour


def label_counts(df: DataFrame, keys: Sequence[str], label: str = LABEL) -> DataFrame:
    """``n1`` and ``n0`` (converted / unconverted rows) per key."""
    return df.groupBy(*keys).agg(n1(label), n0(label))


def label_rate(df: DataFrame, keys: Sequence[str], name: str, measure: str = "rate",
               one_class: str = "null", label: str = LABEL) -> DataFrame:
    """Per key: ``n1``, ``n0`` and ``name`` = rate or odds under the one-class policy."""
    return label_counts(df, keys, label).withColumn(
        name, ratio("n1", "n0", measure, one_class)
    )


def with_day_hour(df: DataFrame, cfg: LogConfig = PRESET) -> DataFrame:
    return df.withColumn("day", day_index("context_timestamp", cfg)).withColumn(
        "hour", local_hour("context_timestamp", cfg.tz)
    )


def hourly_odds(df: DataFrame, cfg: LogConfig = PRESET) -> DataFrame:
    """Per labelled day and local hour: ``n1``, ``n0`` and ``hour_count`` = odds (NULL if one class)."""
    timed = with_day_hour(df.filter(in_days(cfg.map_days, cfg)), cfg)
    return label_rate(timed, ["day", "hour"], "hour_count", "odds", "null")


def gender_rate(df: DataFrame) -> DataFrame:
    return label_rate(df, ["user_gender_id"], "gender_trade_rate", "rate", "null")


def price_rate(df: DataFrame) -> DataFrame:
    return label_rate(df, ["item_price_level"], "item_price_rate", "rate", "zero")


def shop_star_rate(df: DataFrame) -> DataFrame:
    return label_rate(df, ["shop_star_level"], "shop_star_rate", "rate", "zero")


def brand_rate(df: DataFrame) -> DataFrame:
    return label_rate(df, ["item_brand_id"], "brand_rate", "rate", "zero")


def level_count_by_day(df: DataFrame, cfg: LogConfig = PRESET,
                       level: str = "item_collected_level") -> DataFrame:
    """Rows per (labelled day, level), plus a row per level with day NULL over all rows."""
    timed = df.withColumn("day", day_index("context_timestamp", cfg))
    agg = timed.rollup(level, "day").agg(
        F.count(F.lit(1)).alias("collected_level_count"),
        F.grouping_id().alias("__g"),
    )
    per_day = (F.col("__g") == 0) & F.col("day").isin(*cfg.map_days)
    overall = F.col("__g") == 1
    return agg.filter(per_day | overall).select(
        F.when(per_day, F.col("day")).cast("int").alias("day"),
        F.col(level),
        "collected_level_count",
    )


# Names of the five statistic maps and the one-class policy of each rate.
MAP_NAMES = ("hour_odds", "collected_count", "gender_rate", "price_rate", "shop_star_rate")


def stat_map_counts(df: DataFrame, cfg: LogConfig = PRESET, label: str = LABEL) -> DataFrame:
    """The counts behind all five statistic maps from one scan: ``map, day, key, n1, n0, rows``.

    One aggregation over grouping sets shares the scan and the shuffle.  The
    day-keyed maps keep labelled days only; rows of other days still count in
    the three global rates.  Counts of separate rows can be added up.
    """
    timed = with_day_hour(df, cfg)
    sets = [
        ["day", "hour"],
        ["day", "item_collected_level"],
        ["user_gender_id"],
        ["item_price_level"],
        ["shop_star_level"],
    ]
    cols = ["day", "hour", "item_collected_level", "user_gender_id",
            "item_price_level", "shop_star_level"]
    agg = timed.groupingSets(sets, *cols).agg(
        n1(label), n0(label), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("__g")
    )
    # grouping_id bit i is set when cols[i] is aggregated away (first column = highest bit).
    full = (1 << len(cols)) - 1

    def gid(*present: str) -> int:
        mask = 0
        for c in present:
            mask |= 1 << (len(cols) - 1 - cols.index(c))
        return full ^ mask

    labelled = F.col("day").isin(*cfg.map_days)
    g = F.col("__g")
    name = (
        F.when((g == gid("day", "hour")) & labelled, F.lit("hour_odds"))
        .when((g == gid("day", "item_collected_level")) & labelled, F.lit("collected_count"))
        .when(g == gid("user_gender_id"), F.lit("gender_rate"))
        .when(g == gid("item_price_level"), F.lit("price_rate"))
        .when(g == gid("shop_star_level"), F.lit("shop_star_rate"))
    )
    key = F.coalesce("hour", "item_collected_level", "user_gender_id",
                     "item_price_level", "shop_star_level").cast("int")
    return (
        agg.select(name.alias("map"),
                   F.when(name.isin("hour_odds", "collected_count"), F.col("day"))
                   .cast("int").alias("day"), key.alias("key"), "n1", "n0", "rows")
        .filter(F.col("map").isNotNull())
    )


def stat_map_values(counts: DataFrame) -> DataFrame:
    """Add ``value``, what a map says of a key, to its counts."""
    name = F.col("map")
    return counts.withColumn("value", (
        F.when(name == "hour_odds", ratio("n1", "n0", "odds", "null"))
        .when(name == "collected_count", F.col("rows").cast("double"))
        .when(name == "gender_rate", ratio("n1", "n0", "rate", "null"))
        .otherwise(ratio("n1", "n0", "rate", "zero"))
    ))


def stat_maps_long(df: DataFrame, cfg: LogConfig = PRESET, label: str = LABEL) -> DataFrame:
    """All five statistic maps in long form ``(map, day, key, value)``."""
    return stat_map_values(stat_map_counts(df, cfg, label)).select("map", "day", "key", "value")


@dataclass
class StatMaps:
    """The five fitted maps as small DataFrames (each read from a written table)."""

    hour_odds: DataFrame  # day, hour, hour_count
    collected_count: DataFrame  # day, item_collected_level, collected_level_count
    gender_rate: DataFrame  # user_gender_id, gender_trade_rate
    price_rate: DataFrame  # item_price_level, item_price_rate
    shop_star_rate: DataFrame  # shop_star_level, shop_star_rate

    @classmethod
    def from_long(cls, long: DataFrame) -> StatMaps:
        def pick(name):
            return long.filter(F.col("map") == name)

        return cls(
            hour_odds=pick("hour_odds").select(
                "day", F.col("key").alias("hour"), F.col("value").alias("hour_count")),
            collected_count=pick("collected_count").select(
                "day", F.col("key").alias("item_collected_level"),
                F.col("value").cast("long").alias("collected_level_count")),
            gender_rate=pick("gender_rate").select(
                F.col("key").alias("user_gender_id"), F.col("value").alias("gender_trade_rate")),
            price_rate=pick("price_rate").select(
                F.col("key").alias("item_price_level"), F.col("value").alias("item_price_rate")),
            shop_star_rate=pick("shop_star_rate").select(
                F.col("key").alias("shop_star_level"), F.col("value").alias("shop_star_rate")),
        )


def fit_stat_maps(spark: SparkSession, labelled: DataFrame, path: str,
                  cfg: LogConfig = PRESET) -> tuple[DataFrame, StatMaps]:
    """Fit the five maps, persist them under ``path`` (one folder per map), and read them back.

    The tables are tiny (days x hours, days x levels, and three code lists),
    and reading them back lets the planner broadcast them by their real size.
    """
    stat_maps_long(labelled, cfg).write.mode("errorifexists").partitionBy("map").parquet(path)
    long = spark.read.parquet(path).select("map", "day", "key", "value")
    return long, StatMaps.from_long(long)
