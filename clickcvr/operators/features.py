"""Per-row features of the click log.

Counts are attached with aggregate + join (never a window on a possibly hot
key); statistic maps are joined as small tables; list and code features are
column expressions.  ``build_features`` composes them into one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.config import CLICK_COLUMNS, LABEL, PRESET, ROW_SEQ, SPLIT, LogConfig
from clickcvr.functions.lists import list_feature_columns, number_of_token
from clickcvr.functions.recode import bucket_user_star
from clickcvr.functions.time import day_index, in_days, with_time_parts
from clickcvr.operators.joins import attach_group_count, left_join_per_key
from clickcvr.operators.stats import StatMaps
from clickcvr.session import cut_lineage


def _row_key(df: DataFrame) -> list[str] | None:
    """The columns that number the rows of a log, if ``df`` has them."""
    return [c for c in (SPLIT, ROW_SEQ) if c in df.columns] or None


def item_day_count(df: DataFrame) -> DataFrame:
    """``item_count`` = rows with this row's (day, item_id); needs a ``day`` column."""
    return attach_group_count(df, ["day", "item_id"], "item_count", salt_by=_row_key(df))


def user_day_count(df: DataFrame) -> DataFrame:
    """``user_count`` = rows with this row's (day, user_id); needs a ``day`` column."""
    return attach_group_count(df, ["day", "user_id"], "user_count", salt_by=_row_key(df))


def burst_threshold(cfg: LogConfig = PRESET):
    """``effe_th``: the per-day burst threshold as a column expression."""
    expr = None
    for day, th in sorted(cfg.burst_threshold.items()):
        cond = F.col("day") == day
        expr = F.when(cond, F.lit(th)) if expr is None else expr.when(cond, F.lit(th))
    base = F.lit(cfg.burst_default)
    return (expr.otherwise(base) if expr is not None else base).cast("int")


def user_shop_groups(df: DataFrame, user_counts: bool = True) -> DataFrame:
    """One row per (day, user, shop), as a written table.

    ``__c`` = rows of the group; ``__cc`` = ln(rows of that day whose own
    ``__c`` is the same); ``user_count`` = rows of the user that day, if
    ``user_counts`` are wanted.

    The (day, c) table is computed from the group table, not by a window on
    (day, c): most rows share a small ``c``, so such a window would be one
    hot partition.  Its join to the groups splits the hot sizes off.
    """
    keys = ["day", "user_id", "shop_id"]
    groups = cut_lineage(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__c")), "groups")
    per_size = cut_lineage(groups.groupBy("day", "__c").agg(
        F.sum("__c").alias("__rows_with_c")), "group_sizes")
    sized = left_join_per_key(groups, per_size, ["day", "__c"], "__rows_with_c").select(
        *keys, "__c", F.ln(F.col("__rows_with_c").cast("double")).alias("__cc"))
    if user_counts:
        per_user = cut_lineage(groups.groupBy("day", "user_id").agg(
            F.sum("__c").alias("user_count")), "user_days")
        sized = left_join_per_key(sized, per_user, ["day", "user_id"], "user_count")
    return cut_lineage(sized, "user_shop_groups")


def user_shop_burst(df: DataFrame, cfg: LogConfig = PRESET,
                    groups: DataFrame | None = None) -> DataFrame:
    """Flag bursts of one user's clicks on one shop in a day.

    Adds ``effe_th``, ``user_shop_count`` (the clicks of the row's (day, user,
    shop) group if above the threshold, else 0) and ``user_shop_count_count``
    (ln of that day's rows in groups of the same size, else 0).  If the
    ``user_shop_groups`` are given, their ``user_count`` is added as well.
    """
    if groups is None:
        groups = user_shop_groups(df, user_counts=False)
    rows = left_join_per_key(df, groups, ["day", "user_id", "shop_id"], "__c",
                             salt_by=_row_key(df))
    above = F.col("__c") > F.col("effe_th")
    return (
        rows.withColumn("effe_th", burst_threshold(cfg))
        .withColumn("user_shop_count", F.when(above, F.col("__c")).otherwise(F.lit(0)).cast("long"))
        .withColumn("user_shop_count_count",
                    F.when(above, F.col("__cc")).otherwise(F.lit(0.0)).cast("double"))
        .drop("__c", "__cc")
    )


def seconds_since_previous(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: seconds since the latest strictly earlier click with the same ``keys``.

    Clicks of one second count once, so the window over a key holds at most
    one row per second of the log, and copies of a row change nothing.  The
    result is joined back by key and second, which spreads even the heaviest
    user.  NULL if a key or the time is NULL, or if there is no earlier click.
    """
    at = [*keys, "context_timestamp"]
    seconds = df.select(*at).dropna().distinct()
    before = F.lag("context_timestamp").over(Window.partitionBy(*keys).orderBy("context_timestamp"))
    gaps = seconds.withColumn(name, F.col("context_timestamp") - before).dropna(subset=[name])
    return df.join(gaps, at, "left").select(*df.columns, name)


def map_day(cfg: LogConfig = PRESET, mode: str | None = None):
    """The fitted day a row's day-keyed lookup reads.

    ``rotate``: day (day mod 7) + 1, the preset's lookup into its seven
    fitted days (so training rows read the next day's labels).  ``previous``:
    the latest fitted day before the row's own, so never its own or a later
    one; the first fitted day and those before it have none.
    """
    mode = mode or cfg.day_map
    if mode == "rotate":
        return (F.pmod(F.col("day"), F.lit(7)) + 1).cast("int")
    if mode == "previous":
        earlier = [F.when(F.col("day") > d, d) for d in sorted(cfg.fitted_days, reverse=True)]
        return F.coalesce(*earlier, F.col("day") - 1).cast("int")
    raise ValueError(f"day_map must be 'rotate' or 'previous', not {mode!r}")


def attach_day_maps(df: DataFrame, maps: StatMaps, cfg: LogConfig = PRESET,
                    mode: str | None = None) -> DataFrame:
    """Add ``hour_count`` and ``collected_level_count`` read from another fitted day.

    Both maps are small tables read back from Parquet (at most days x 24 and
    days x levels rows); the planner broadcasts them by their size.  Left
    joins: a lookup with no entry gives NULL and never adds rows.
    """
    looked = df.withColumn("__map_day", map_day(cfg, mode))
    hours = maps.hour_odds.select(F.col("day").alias("__map_day"), "hour", "hour_count")
    levels = maps.collected_count.select(F.col("day").alias("__map_day"),
                                         "item_collected_level", "collected_level_count")
    out = lookup(lookup(looked, hours, ["__map_day", "hour"]), levels,
                 ["__map_day", "item_collected_level"])
    return out.drop("__map_day")


def lookup(df: DataFrame, table: DataFrame, keys) -> DataFrame:
    """Left-join a small keyed table; NULL keys match its NULL-key row, unseen keys give NULL."""
    right = table.select(*[F.col(k).alias(f"__lk_{k}") for k in keys],
                         *[c for c in table.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[f"__lk_{k}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*[f"__lk_{k}" for k in keys])


def attach_stat_maps(df: DataFrame, maps: StatMaps) -> DataFrame:
    """Add the price, shop-star and gender rates of each row's keys (NULL for unseen keys)."""
    out = lookup(df, maps.price_rate, ["item_price_level"])
    out = lookup(out, maps.shop_star_rate, ["shop_star_level"])
    return lookup(out, maps.gender_rate, ["user_gender_id"])


def role_of_day(cfg: LogConfig = PRESET):
    """``train`` / ``validation`` / ``test`` by day, NULL for other days."""
    d = F.col("day")
    return (F.when(d.isin(*cfg.train_days), F.lit("train"))
            .when(d.isin(*cfg.validation_days), F.lit("validation"))
            .when(d.isin(*cfg.test_days), F.lit("test")))


# Columns the feature table keeps from the raw log, besides the derived ones.
KEPT_RAW = ("instance_id", "item_id", "item_brand_id", "item_city_id", "item_sales_level",
            "item_pv_level", "user_id", "user_age_level", "user_occupation_id",
            "context_page_id", "shop_id", "shop_review_num_level",
            "shop_review_positive_rate", "shop_score_service", LABEL)

# Keys that the statistic maps are looked up by, besides day and hour.
MAP_KEYS = ("item_price_level", "shop_star_level", "user_gender_id", "item_collected_level")

LIST_FEATURES = ("len_item_category", "len_item_property", "len_predict_category_property",
                 "category_1", "category_2", "property_0", "property_1", "property_2",
                 "predict_category_0")

# Those that hold a token of a list, which is mostly a long id.
TOKENS = LIST_FEATURES[3:]

DERIVED = ("time_", "day", "hour", "minute", "dow",
           "item_count", "user_count", "user_shop_count", "user_shop_count_count", "effe_th",
           "hour_count", "collected_level_count", "item_price_rate", "shop_star_rate",
           "gender_trade_rate",
           *LIST_FEATURES, "user_star_level_")

FEATURE_COLUMNS = KEPT_RAW + DERIVED


def build_features(rows: DataFrame, maps: StatMaps, cfg: LogConfig = PRESET,
                   drop_null_rates: bool = True, cut: bool = True) -> DataFrame:
    """Rows of any splits -> the 40-column feature table, plus ``split``, ``row_seq``, ``role``.

    Time parts, then the role filter (days outside the roles vanish), then the
    per-day counts over all given rows together, the five map joins, list
    tokens and the star bucket.  Rows whose positive-review rate is NULL are
    dropped (the -1 code is a value and stays).
    """
    role_days = sorted({*cfg.train_days, *cfg.validation_days, *cfg.test_days})
    # Every count below aggregates these rows and joins back to them: write
    # them once, with the long lists already reduced to their features.  The
    # joins shuffle them, so ids stay numbers, and what the time gives is added later.
    timed = rows.filter(in_days(role_days, cfg)).select(
        SPLIT, ROW_SEQ, *KEPT_RAW, "context_timestamp",
        day_index("context_timestamp", cfg).alias("day"), *MAP_KEYS, "user_star_level",
        *list_feature_columns())
    numbers = {f"__{c}": number_of_token(c) for c in TOKENS}
    timed = timed.withColumns(numbers).withColumns(
        {c: F.when(F.col(f"__{c}").isNull(), F.col(c)) for c in TOKENS})
    if cut:
        timed = cut_lineage(timed, "timed_rows")
    # Grouping the plain rows keeps the item join out of the group counts.
    counted = user_shop_burst(item_day_count(timed), cfg, user_shop_groups(timed))
    counted = with_time_parts(counted.drop("day"), cfg).withColumn("role", role_of_day(cfg))
    counted = counted.withColumns(
        {c: F.coalesce(F.col(f"__{c}").cast("string"), F.col(c)) for c in TOKENS})
    joined = attach_stat_maps(attach_day_maps(counted, maps, cfg), maps)
    out = joined.select(
        SPLIT, ROW_SEQ, "role", *KEPT_RAW,
        "time_", "day", "hour", "minute", "dow",
        "item_count", "user_count", "user_shop_count", "user_shop_count_count", "effe_th",
        "hour_count", "collected_level_count", "item_price_rate", "shop_star_rate",
        "gender_trade_rate",
        *LIST_FEATURES,
        bucket_user_star("user_star_level", cfg.on_unknown).alias("user_star_level_"),
    )
    if drop_null_rates:
        out = out.filter(F.col("shop_review_positive_rate").isNotNull())
    return out


def raw_click_columns() -> tuple[str, ...]:
    return (SPLIT, ROW_SEQ, *CLICK_COLUMNS, LABEL)
