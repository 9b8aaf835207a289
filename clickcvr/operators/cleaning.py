"""Cleaning of the labelled click log.

Each function is a ``DataFrame -> DataFrame`` step; ``clean_labelled`` chains
the ones the scoring job uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.config import LABEL, PRESET, ROW_SEQ, SENTINEL_COLUMNS, LogConfig
from clickcvr.functions.time import day_index
from clickcvr.operators.joins import null_safe_condition
from clickcvr.session import cut_lineage


def dedup_keep_first(df: DataFrame, key: str = "instance_id", order: str = ROW_SEQ) -> DataFrame:
    """Keep, for each ``key``, the row with the smallest ``order`` value.

    A hash aggregation finds each key's first position (copies of one key are
    combined map-side).  Only the keys that have later rows are written, and
    their later rows dropped by an anti-join, so the whole rows stay where they
    are unless a large part of the keys repeats.  NULL keys form one group,
    like any other key; a row without a position is never first.
    """
    place = F.col(order)
    firsts = df.groupBy(key).agg(F.min(place).alias("__first"), F.max(place).alias("__last"),
                                 F.count_if(place.isNull()).alias("__unplaced"))
    repeated = cut_lineage(firsts.filter("__first < __last OR __unplaced > 0").select(
        F.col(key).alias("__key"), "__first"), "repeated_keys")
    later = ~F.coalesce(df[order] == repeated["__first"], F.lit(False))
    return df.join(repeated, df[key].eqNullSafe(repeated["__key"]) & later, "left_anti")


def drop_price_outliers(df: DataFrame, cfg: LogConfig = PRESET, label: str = LABEL) -> DataFrame:
    """Drop rows at the outlier price levels and converted rows at level 0.

    A NULL label never triggers the level-0 rule, so unlabelled rows survive it.
    """
    level = F.col("item_price_level")
    bad = level.isin(*cfg.price_outlier_levels) | ((level == 0) & (F.col(label) == 1))
    return df.filter(~F.coalesce(bad, F.lit(False)))


def drop_listed_rows(df: DataFrame, blocklist: DataFrame, key: str = ROW_SEQ) -> DataFrame:
    """Drop rows whose ``key`` is on the block list (repeats and unmatched entries are harmless)."""
    listed = blocklist.select(F.col(key).alias("__listed")).distinct()
    return df.join(listed, df[key] == listed["__listed"], "left_anti")


def drop_listed_entities(df: DataFrame, blocklist: DataFrame, key: str = "shop_id") -> DataFrame:
    """Drop every row of the entities (shops by default) on a block list.

    The block list is distinct-ed first, so the anti-join side holds one row
    per listed entity; the planner broadcasts it when its size allows.
    """
    listed = blocklist.select(F.col(key).alias("__listed")).distinct()
    return df.join(listed, df[key] == listed["__listed"], "left_anti")


def clean_labelled(df: DataFrame, row_blocklist: DataFrame, shop_blocklist: DataFrame,
                   cfg: LogConfig = PRESET) -> DataFrame:
    """First row per click id, then the price, row and shop drops.

    A first row that is dropped is not replaced by a later copy of its id.
    """
    first = dedup_keep_first(df)
    return (
        first.transform(lambda d: drop_price_outliers(d, cfg))
        .transform(lambda d: drop_listed_rows(d, row_blocklist))
        .transform(lambda d: drop_listed_entities(d, shop_blocklist, "shop_id"))
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] = (
        "item_property_list", "predict_category_property", "shop_review_positive_rate")) -> DataFrame:
    """Keep rows whose listed columns are all non-NULL (the -1 code is a value)."""
    return df.na.drop(how="any", subset=list(columns))


def sentinel_to_null(df: DataFrame, columns: Sequence[str] = SENTINEL_COLUMNS,
                     sentinel: int = -1) -> DataFrame:
    """Turn the numeric missing code into NULL; ids stay exact, text is untouched."""
    cols = set(columns)
    return df.select(
        *[F.nullif(F.col(c), F.lit(sentinel).cast(df.schema[c].dataType)).alias(c)
          if c in cols else F.col(c) for c in df.columns]
    )


def null_to_sentinel(df: DataFrame, exclude: Sequence[str] = (LABEL,), sentinel: int = -1) -> DataFrame:
    """Fill NULL numeric values with the missing code (text and ``exclude`` untouched)."""
    from pyspark.sql.types import NumericType

    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]
    return df.select(
        *[F.coalesce(F.col(c), F.lit(sentinel).cast(df.schema[c].dataType)).alias(c)
          if c in numeric else F.col(c) for c in df.columns]
    )


def cap_heavy_users(df: DataFrame, max_clicks: int = PRESET.heavy_user_clicks,
                    cfg: LogConfig = PRESET) -> DataFrame:
    """Drop rows of users with more than ``max_clicks`` clicks on that local day.

    Only these users and days are joined to the rows.
    """
    with_day = df.withColumn("__day", day_index("context_timestamp", cfg))
    heavy = cut_lineage(with_day.groupBy("__day", "user_id").agg(F.count("*").alias("__n"))
                        .filter(F.col("__n") > max_clicks), "heavy_users")
    return with_day.join(heavy, null_safe_condition(with_day, heavy, ["__day", "user_id"]),
                         "left_anti").select(*df.columns)


def sample_rows(df: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
