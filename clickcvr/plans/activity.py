"""Jobs on traffic patterns and repeat clicks: hours, users, items and shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickcvr.config import LABEL, PRESET, ROW_SEQ
from clickcvr.functions.time import day_index, in_days
from clickcvr.operators.joins import left_join_per_key
from clickcvr.operators.profiling import equal_width_histogram
from clickcvr.operators.stats import with_day_hour
from clickcvr.plans.sql import ALL_SPLITS, DAY, HOUR, N1
from clickcvr.sources.tables import read_all_splits, read_train


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per hour of days 1-8 (all splits) and the hour's share of its day."""
    timed = with_day_hour(read_all_splits(spark, data_dir).filter(in_days(range(1, 9))))
    per_hour = timed.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("clicks"))
    # The aggregate has at most 24 rows per day; the per-day window is that small.
    day_total = F.sum("clicks").over(Window.partitionBy("day"))
    return per_hour.select("day", "hour", "clicks", day_total.alias("day_clicks"),
                           (F.col("clicks") / day_total).alias("share"))


HOURLY_TRAFFIC_SQL = f"""
SELECT day, hour, clicks, sum(clicks) OVER (PARTITION BY day) AS day_clicks,
       clicks / sum(clicks) OVER (PARTITION BY day) AS share
FROM (SELECT {DAY} AS day, {HOUR} AS hour, count(*) AS clicks FROM {ALL_SPLITS} GROUP BY ALL)
WHERE day BETWEEN 1 AND 8
"""


def hourly_label_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles per (hour, outcome) of ln(clicks of the day-hour-outcome group), over click rows.

    Each click row carries its group's value, so a group weighs as many rows
    as it has: an exact percentile with the group size as frequency.  Groups
    per (hour, outcome) are at most the number of days.
    """
    timed = with_day_hour(read_train(spark, data_dir).filter(in_days(PRESET.labelled_days)))
    groups = timed.groupBy("day", "hour", LABEL).agg(F.count(F.lit(1)).alias("c"))
    groups = groups.withColumn("v", F.ln(F.col("c").cast("double")))
    q = F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("c"))
    out = groups.groupBy("hour", LABEL).agg(F.count(F.lit(1)).alias("groups"), q.alias("q"))
    return out.select("hour", F.col(LABEL).alias("is_trade"), "groups",
                      F.get("q", 0).alias("q25"), F.get("q", 1).alias("q50"),
                      F.get("q", 2).alias("q75"))


HOURLY_LABEL_VOLUME_SQL = f"""
WITH t AS (SELECT *, {DAY} AS day, {HOUR} AS hour FROM ad_train),
g AS (SELECT day, hour, is_trade, count(*) AS c FROM t WHERE day BETWEEN 1 AND 7 GROUP BY ALL),
r AS (SELECT t.hour, t.is_trade, ln(g.c) AS v FROM t JOIN g USING (day, hour, is_trade))
SELECT hour, is_trade,
       (SELECT count(*) FROM g WHERE g.hour = r.hour AND g.is_trade = r.is_trade) AS groups,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
FROM r GROUP BY hour, is_trade
"""


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per clicks-per-user value, per day present and over the whole log (day NULL)."""
    timed = read_train(spark, data_dir).withColumn("day", day_index("context_timestamp"))
    per_user = timed.groupingSets([["day", "user_id"], ["user_id"]], "day", "user_id").agg(
        F.count(F.lit(1)).alias("clicks_per_user"), F.grouping_id().alias("__g"))
    return per_user.groupBy(F.when(F.col("__g") == 0, F.col("day")).alias("day"),
                            "clicks_per_user").agg(F.count(F.lit(1)).alias("users"))


USER_ACTIVITY_DISTRIBUTION_SQL = f"""
SELECT day, clicks_per_user, count(*) AS users FROM (
  SELECT {DAY} AS day, user_id, count(*) AS clicks_per_user FROM ad_train GROUP BY ALL)
GROUP BY ALL
UNION ALL
SELECT NULL, clicks_per_user, count(*) FROM (
  SELECT user_id, count(*) AS clicks_per_user FROM ad_train GROUP BY user_id)
GROUP BY clicks_per_user
"""


def user_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and conversions per (user, item) pair."""
    return read_train(spark, data_dir).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col(LABEL) == 1).alias("conversions"))


USER_ITEM_COUNT_SQL = f"""
SELECT user_id, item_id, count(*) AS clicks, {N1} AS conversions FROM ad_train GROUP BY ALL
"""


def repeat_click_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs and click rows per repeat count of (user, item), over all and converted rows."""
    train = read_train(spark, data_dir)
    pairs = train.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("k_all"), F.count_if(F.col(LABEL) == 1).alias("k_conv"))
    long = pairs.select(F.explode(F.array(
        F.struct(F.lit("all").alias("scope"), F.col("k_all").alias("k")),
        F.struct(F.lit("converted").alias("scope"), F.col("k_conv").alias("k")))).alias("r"))
    long = long.select("r.*").filter(F.col("k") > 0)
    return long.groupBy("scope", F.col("k").alias("repeat_count")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("k").alias("rows"))


REPEAT_CLICK_HISTOGRAM_SQL = """
SELECT 'all' AS scope, k AS repeat_count, count(*) AS pairs, CAST(sum(k) AS BIGINT) AS rows
FROM (SELECT count(*) AS k FROM ad_train GROUP BY user_id, item_id) GROUP BY k
UNION ALL
SELECT 'converted', k, count(*), CAST(sum(k) AS BIGINT)
FROM (SELECT count(*) AS k FROM ad_train WHERE is_trade = 1 GROUP BY user_id, item_id) GROUP BY k
"""


def _label_group_sizes(train: DataFrame) -> DataFrame:
    """Per row: ``group_size`` of its (user, shop, label) group and ``groups_with_size``."""
    keys = ["user_id", "shop_id", LABEL]
    groups = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
    per_size = groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("groups_with_size"))
    sized = left_join_per_key(groups, per_size, ["group_size"], "groups_with_size")
    return left_join_per_key(train, sized, keys, "group_size")


def user_shop_label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each labelled row, its (user, shop, outcome) group size and how many groups share it."""
    rows = read_train(spark, data_dir).select(ROW_SEQ, "user_id", "shop_id", LABEL)
    return _label_group_sizes(rows).select(ROW_SEQ, "group_size", "groups_with_size")


USER_SHOP_LABEL_FREQUENCY_SQL = """
WITH g AS (SELECT user_id, shop_id, is_trade, count(*) AS group_size FROM ad_train GROUP BY ALL),
s AS (SELECT group_size, count(*) AS groups_with_size FROM g GROUP BY group_size)
SELECT t.row_seq, g.group_size, s.groups_with_size
FROM ad_train t JOIN g ON t.user_id = g.user_id AND t.shop_id = g.shop_id
                      AND t.is_trade IS NOT DISTINCT FROM g.is_trade
JOIN s USING (group_size)
"""


def daily_repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the (group size, outcome) pairs occurring, their whole-log frequency and rows."""
    rows = read_train(spark, data_dir).select(ROW_SEQ, "user_id", "shop_id", LABEL,
                                              "context_timestamp")
    sized = _label_group_sizes(rows).withColumn("day", day_index("context_timestamp"))
    return sized.groupBy("day", "group_size", F.col(LABEL).alias("is_trade")).agg(
        F.max("groups_with_size").alias("groups_with_size"), F.count(F.lit(1)).alias("rows"))


DAILY_REPEAT_PROFILE_SQL = f"""
WITH g AS (SELECT user_id, shop_id, is_trade, count(*) AS group_size FROM ad_train GROUP BY ALL),
s AS (SELECT group_size, count(*) AS groups_with_size FROM g GROUP BY group_size)
SELECT {DAY} AS day, g.group_size, t.is_trade, max(s.groups_with_size) AS groups_with_size,
       count(*) AS rows
FROM ad_train t JOIN g ON t.user_id = g.user_id AND t.shop_id = g.shop_id
                      AND t.is_trade IS NOT DISTINCT FROM g.is_trade
JOIN s USING (group_size) GROUP BY ALL
"""


def heavy_user_conversion(spark: SparkSession, data_dir: str, threshold: int = 14) -> DataFrame:
    """Day-1 rate of users with more than ``threshold`` clicks in the whole log, and the day's."""
    day1, conv = in_days([1]), F.col(LABEL) == 1
    users = read_train(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(day1).alias("day1"),
        F.count_if(day1 & conv).alias("bought"))
    heavy = F.col("clicks") > threshold
    agg = users.agg(
        F.count_if(heavy & (F.col("day1") > 0) & F.col("user_id").isNotNull()).alias("heavy_users"),
        F.coalesce(F.sum(F.when(heavy, F.col("day1"))), F.lit(0)).alias("heavy_rows"),
        F.coalesce(F.sum(F.when(heavy, F.col("bought"))), F.lit(0)).alias("heavy_conversions"),
        F.coalesce(F.sum("day1"), F.lit(0)).alias("day_rows"),
        F.coalesce(F.sum("bought"), F.lit(0)).alias("day_conversions"))
    return agg.select(
        "heavy_users", "heavy_rows", "heavy_conversions",
        F.try_divide(F.col("heavy_conversions").cast("double"),
                     F.col("heavy_rows").cast("double")).alias("heavy_rate"),
        "day_rows", "day_conversions",
        F.try_divide(F.col("day_conversions").cast("double"),
                     F.col("day_rows").cast("double")).alias("day_rate"))


HEAVY_USER_CONVERSION_SQL = f"""
WITH t AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n, {DAY} AS day FROM ad_train)
SELECT count(DISTINCT CASE WHEN n > 14 THEN user_id END) AS heavy_users,
       CAST(count_if(n > 14) AS BIGINT) AS heavy_rows,
       CAST(count_if(n > 14 AND is_trade = 1) AS BIGINT) AS heavy_conversions,
       CASE WHEN count_if(n > 14) > 0
            THEN count_if(n > 14 AND is_trade = 1) / count_if(n > 14) END AS heavy_rate,
       count(*) AS day_rows, CAST(count_if(is_trade = 1) AS BIGINT) AS day_conversions,
       CASE WHEN count(*) > 0 THEN count_if(is_trade = 1) / count(*) END AS day_rate
FROM t WHERE day = 1
"""


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ln(clicks per user), ``bins`` bins, empty bins included."""
    per_user = read_train(spark, data_dir).groupBy("user_id").agg(
        F.ln(F.count(F.lit(1)).cast("double")).alias("x"))
    hist = equal_width_histogram(per_user, "x", bins)
    return hist.select("bin", "bin_lo", "bin_hi", F.col("count").alias("users"))


def drill_down_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and conversions of labelled clicks under fixed predicates on levels, day and hour."""
    timed = with_day_hour(read_train(spark, data_dir))
    price = F.col("item_price_level")
    preds = {
        "price_0": price == 0,
        "price_16_17": price.isin(16, 17),
        "price_0_converted": (price == 0) & (F.col(LABEL) == 1),
        "star_5001_or_less": F.col("shop_star_level") <= 5001,
        "day1_hours_10_12": (F.col("day") == 1) & F.col("hour").between(10, 12),
        "gender_missing_or_household": F.col("user_gender_id").isin(-1, 2),
    }
    conv = F.col(LABEL) == 1
    aggs = []
    for name, cond in preds.items():
        aggs += [F.count_if(cond).alias(f"{name}__r"), F.count_if(cond & conv).alias(f"{name}__c")]
    wide = timed.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("predicate"), F.col(f"{n}__r").alias("rows"),
                 F.col(f"{n}__c").alias("conversions")) for n in preds])).alias("r")).select("r.*")


def _drill_sql() -> str:
    preds = {
        "price_0": "item_price_level = 0",
        "price_16_17": "item_price_level IN (16, 17)",
        "price_0_converted": "item_price_level = 0 AND is_trade = 1",
        "star_5001_or_less": "shop_star_level <= 5001",
        "day1_hours_10_12": f"{DAY} = 1 AND {HOUR} BETWEEN 10 AND 12",
        "gender_missing_or_household": "user_gender_id IN (-1, 2)",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS predicate, CAST(count_if({p}) AS BIGINT) AS rows, "
        f"CAST(count_if(({p}) AND is_trade = 1) AS BIGINT) AS conversions FROM ad_train"
        for n, p in preds.items())


DRILL_DOWN_COUNTS_SQL = _drill_sql()
