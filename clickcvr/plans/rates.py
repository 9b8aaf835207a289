"""Jobs that report conversion rates and odds by segment.

Each job takes ``(spark, data_dir)``, reads the click tables in ``data_dir``
and returns a DataFrame.  Rates count every raw labelled row, repeated ids
included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import PRESET
from clickcvr.functions.rates import clipped_log_loss, n0, n1, ratio
from clickcvr.functions.time import day_index, in_days
from clickcvr.operators import stats
from clickcvr.operators.profiling import rank_rows, top_k
from clickcvr.plans.sql import DAY, HOUR, N0, N1
from clickcvr.session import work_path
from clickcvr.sources.tables import read_train


def hourly_odds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion odds ``n1 / n0`` per labelled day and local hour (NULL if one class)."""
    return stats.hourly_odds(read_train(spark, data_dir)).select(
        "day", "hour", "n1", "n0", "hour_count")


HOURLY_ODDS_SQL = f"""
SELECT day, hour, n1, n0, CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / n0 END AS hour_count
FROM (SELECT {DAY} AS day, {HOUR} AS hour, {N1} AS n1, {N0} AS n0
      FROM ad_train GROUP BY ALL) WHERE day BETWEEN 1 AND 7
"""


def gender_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per gender code; NULL where a gender lacks either outcome."""
    return stats.gender_rate(read_train(spark, data_dir))


GENDER_RATE_SQL = f"""
SELECT user_gender_id, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / (n0 + n1) END AS gender_trade_rate
FROM ad_train GROUP BY user_gender_id
"""


def price_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per price level; 0 where a level lacks either outcome."""
    return stats.price_rate(read_train(spark, data_dir))


PRICE_RATE_SQL = f"""
SELECT item_price_level, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / (n0 + n1) ELSE 0.0 END AS item_price_rate
FROM ad_train GROUP BY item_price_level
"""


def shop_star_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per shop star level; 0 where a level lacks either outcome."""
    return stats.shop_star_rate(read_train(spark, data_dir))


SHOP_STAR_RATE_SQL = f"""
SELECT shop_star_level, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / (n0 + n1) ELSE 0.0 END AS shop_star_rate
FROM ad_train GROUP BY shop_star_level
"""


def brand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per brand; 0 where a brand lacks either outcome.  No broadcast: brands are many."""
    return stats.brand_rate(read_train(spark, data_dir))


BRAND_RATE_SQL = f"""
SELECT item_brand_id, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / (n0 + n1) ELSE 0.0 END AS brand_rate
FROM ad_train GROUP BY item_brand_id
"""


def odds_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds per price level (0 if one class), per gender and per collected level (NULL)."""
    train = read_train(spark, data_dir)
    policies = {"item_price_level": "zero", "user_gender_id": "null",
                "item_collected_level": "null"}
    parts = [
        stats.label_counts(train, [key]).select(
            F.lit(key).alias("key_name"), F.col(key).cast("int").alias("key_value"),
            "n1", "n0", ratio("n1", "n0", "odds", policy).alias("odds"))
        for key, policy in policies.items()
    ]
    return reduce(DataFrame.unionByName, parts)


ODDS_BY_KEY_SQL = f"""
SELECT 'item_price_level' AS key_name, item_price_level AS key_value, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / n0 ELSE 0.0 END AS odds
FROM ad_train GROUP BY item_price_level
UNION ALL
SELECT 'user_gender_id', user_gender_id, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / n0 END
FROM ad_train GROUP BY user_gender_id
UNION ALL
SELECT 'item_collected_level', item_collected_level, {N1} AS n1, {N0} AS n0,
       CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / n0 END
FROM ad_train GROUP BY item_collected_level
"""


def occupation_brand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per (occupation, brand), keeping pairs whose rate is above 0."""
    rated = stats.label_rate(read_train(spark, data_dir),
                             ["user_occupation_id", "item_brand_id"], "rate", "rate", "zero")
    return rated.filter(F.col("rate") > 0)


OCCUPATION_BRAND_RATE_SQL = f"""
SELECT * FROM (
  SELECT user_occupation_id, item_brand_id, {N1} AS n1, {N0} AS n0,
         CASE WHEN n1 > 0 AND n0 > 0 THEN n1 / (n0 + n1) ELSE 0.0 END AS rate
  FROM ad_train GROUP BY user_occupation_id, item_brand_id) WHERE rate > 0
"""


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled ``n0``/``n1`` per level of four keys, odds rounded half-even to 3 places."""
    train = read_train(spark, data_dir)
    keys = ["item_price_level", "shop_star_level", "user_occupation_id", "item_brand_id"]
    parts = [
        stats.label_counts(train, [k]).select(
            F.lit(k).alias("key_name"), F.col(k).cast("long").alias("key_value"), "n0", "n1",
            F.bround(F.try_divide(F.col("n1").cast("double"), F.col("n0").cast("double")), 3)
            .alias("cvr"))
        for k in keys
    ]
    return reduce(DataFrame.unionByName, parts)


LABEL_CROSSTAB_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_name, CAST({k} AS BIGINT) AS key_value, {N0} AS n0, {N1} AS n1, "
    f"CASE WHEN n0 > 0 THEN round_even(n1 / n0, 3) END AS cvr FROM ad_train GROUP BY {k}"
    for k in ["item_price_level", "shop_star_level", "user_occupation_id", "item_brand_id"]
)


def category_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n0``/``n1`` per full category path for paths that convert, ranked by conversions."""
    counts = stats.label_counts(read_train(spark, data_dir), ["item_category_list"])
    converting = counts.filter(F.col("n1") > 0).select("item_category_list", "n0", "n1")
    return rank_rows(converting, [F.desc("n1"), F.asc("item_category_list")])


CATEGORY_LABEL_COUNTS_SQL = f"""
SELECT item_category_list, n0, n1,
       CAST(row_number() OVER (ORDER BY n1 DESC, item_category_list) AS INTEGER) AS rank
FROM (SELECT item_category_list, {N0} AS n0, {N1} AS n1 FROM ad_train GROUP BY ALL)
WHERE n1 > 0
"""


def brand_shop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shops and clicks per brand."""
    return read_train(spark, data_dir).groupBy("item_brand_id").agg(
        F.count_distinct("shop_id").alias("shop_count"), F.count(F.lit(1)).alias("clicks"))


BRAND_SHOP_COUNT_SQL = """
SELECT item_brand_id, count(DISTINCT shop_id) AS shop_count, count(*) AS clicks
FROM ad_train GROUP BY item_brand_id
"""


def brand_rate_vs_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean brand rate (0 for one-class brands) among brands with the same shop count."""
    per_brand = read_train(spark, data_dir).groupBy("item_brand_id").agg(
        F.count_distinct("shop_id").alias("shop_count"), n1(), n0())
    rated = per_brand.withColumn("brand_rate", ratio("n1", "n0", "rate", "zero"))
    return rated.groupBy("shop_count").agg(
        F.count(F.lit(1)).alias("brands"), F.avg("brand_rate").alias("mean_brand_rate"))


BRAND_RATE_VS_SHOPS_SQL = f"""
SELECT shop_count, count(*) AS brands, avg(brand_rate) AS mean_brand_rate FROM (
  SELECT item_brand_id, count(DISTINCT shop_id) AS shop_count,
         CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END AS brand_rate
  FROM ad_train GROUP BY item_brand_id) GROUP BY shop_count
"""


def top_brands_by_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest rate (ties: more clicks, then smaller id)."""
    per_brand = read_train(spark, data_dir).groupBy("item_brand_id").agg(
        n1(), n0(), F.count(F.lit(1)).alias("clicks"))
    rated = per_brand.withColumn("brand_rate", ratio("n1", "n0", "rate", "zero"))
    order = [F.desc("brand_rate"), F.desc("clicks"), F.asc("item_brand_id")]
    return top_k(rated, order, k).select("rank", "item_brand_id", "brand_rate", "clicks")


TOP_BRANDS_BY_RATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY brand_rate DESC, clicks DESC, item_brand_id) AS INTEGER)
         AS rank, item_brand_id, brand_rate, clicks
FROM (SELECT item_brand_id, count(*) AS clicks,
             CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END AS brand_rate
      FROM ad_train GROUP BY item_brand_id)
ORDER BY rank LIMIT 10
"""


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, conversions and their ratio per day present, plus a total row (day NULL)."""
    timed = read_train(spark, data_dir).withColumn("day", day_index("context_timestamp"))
    return timed.rollup("day").agg(
        F.count(F.lit(1)).alias("clicks"), n1().alias("conversions")
    ).withColumn("rate", F.try_divide(F.col("conversions").cast("double"),
                                      F.col("clicks").cast("double")))


CONVERSION_RATE_SQL = f"""
SELECT {DAY} AS day, count(*) AS clicks, {N1} AS conversions, {N1} / count(*) AS rate
FROM ad_train GROUP BY ROLLUP ({DAY})
"""


def day_hour_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate per labelled day and hour, and per mille to one decimal (half-even)."""
    timed = stats.with_day_hour(read_train(spark, data_dir).filter(
        in_days(PRESET.labelled_days)))
    agg = timed.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("clicks"), F.avg(F.col("is_trade").cast("double")).alias("rate"))
    return agg.withColumn("per_mille", F.bround(F.col("rate") * 1000, 1))


DAY_HOUR_RATE_SQL = f"""
SELECT day, hour, clicks, rate, round_even(rate * 1000, 1) AS per_mille FROM (
  SELECT {DAY} AS day, {HOUR} AS hour, count(*) AS clicks, avg(is_trade) AS rate
  FROM ad_train GROUP BY ALL) WHERE day BETWEEN 1 AND 7
"""


def mean_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean and sample deviation over labelled days of each hour's rate."""
    daily = day_hour_rate(spark, data_dir)
    return daily.groupBy("hour").agg(
        F.count(F.lit(1)).alias("days"), F.avg("rate").alias("mean_rate"),
        F.stddev_samp("rate").alias("sd_rate"))


MEAN_RATE_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS days, avg(rate) AS mean_rate, stddev_samp(rate) AS sd_rate FROM (
  SELECT {DAY} AS day, {HOUR} AS hour, avg(is_trade) AS rate FROM ad_train GROUP BY ALL)
WHERE day BETWEEN 1 AND 7 GROUP BY hour
"""


def level_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per collected level per labelled day, plus all-day totals (day NULL)."""
    return stats.level_count_by_day(read_train(spark, data_dir))


LEVEL_COUNT_BY_DAY_SQL = f"""
SELECT {DAY} AS day, item_collected_level, count(*) AS collected_level_count
FROM ad_train WHERE {DAY} BETWEEN 1 AND 7 GROUP BY ALL
UNION ALL
SELECT NULL, item_collected_level, count(*) FROM ad_train GROUP BY item_collected_level
"""


def fit_stat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five statistic maps of the feature job, persisted as a table and read back."""
    long, _ = stats.fit_stat_maps(spark, read_train(spark, data_dir), work_path(spark, "stat_maps"))
    return long


FIT_STAT_MAPS_SQL = f"""
WITH t AS (SELECT *, {DAY} AS day, {HOUR} AS hour FROM ad_train)
SELECT 'hour_odds' AS map, day, hour AS key,
       CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / {N0} END AS value
FROM t WHERE day BETWEEN 1 AND 7 GROUP BY day, hour
UNION ALL
SELECT 'collected_count', day, item_collected_level, CAST(count(*) AS DOUBLE)
FROM t WHERE day BETWEEN 1 AND 7 GROUP BY day, item_collected_level
UNION ALL
SELECT 'gender_rate', NULL, user_gender_id,
       CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) END
FROM t GROUP BY user_gender_id
UNION ALL
SELECT 'price_rate', NULL, item_price_level,
       CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END
FROM t GROUP BY item_price_level
UNION ALL
SELECT 'shop_star_rate', NULL, shop_star_level,
       CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END
FROM t GROUP BY shop_star_level
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 log loss of a price-level rate predictor fitted on days 1-6, and of the prior.

    A level absent from days 1-6, or with one class there, falls back to the
    overall days 1-6 rate.  The per-level table is tiny; its broadcast is
    decided by the planner from the aggregate's size.
    """
    timed = read_train(spark, data_dir).withColumn("day", day_index("context_timestamp"))
    fit = timed.filter(in_days(PRESET.train_days))
    # The prior is one number; it enters the plan as a literal.
    prior = fit.agg(F.avg(F.col("is_trade").cast("double"))).first()[0]
    levels = stats.label_counts(fit, ["item_price_level"]).select(
        "item_price_level", ratio("n1", "n0", "rate", "null").alias("level_rate"))
    valid = timed.filter(in_days(PRESET.validation_days))
    scored = (valid.join(levels, "item_price_level", "left")
              .withColumn("prior", F.lit(prior).cast("double"))
              .withColumn("p", F.coalesce("level_rate", "prior")))
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(clipped_log_loss("is_trade", "p")).alias("log_loss"),
        F.avg(clipped_log_loss("is_trade", "prior")).alias("prior_log_loss"),
    )


LOG_LOSS_SQL = f"""
WITH t AS (SELECT *, {DAY} AS day FROM ad_train),
fit AS (SELECT * FROM t WHERE day BETWEEN 1 AND 6),
prior AS (SELECT avg(is_trade) AS prior FROM fit),
lv AS (SELECT item_price_level,
              CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) END AS r
       FROM fit GROUP BY item_price_level),
s AS (SELECT is_trade AS y, least(greatest(coalesce(lv.r, prior.prior), 1e-15), 1 - 1e-15) AS p,
             least(greatest(prior.prior, 1e-15), 1 - 1e-15) AS q
      FROM t LEFT JOIN lv USING (item_price_level), prior WHERE t.day = 7)
SELECT count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
       avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS prior_log_loss FROM s
"""


def category_prediction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of labelled clicks by how well the search's predicted categories name the item's.

    ``match`` is ``leaf`` when the item's last (most specific) category is
    among the predicted category keys, ``any`` when only a less specific one
    is, ``none`` otherwise; a missing prediction (NULL or ``-1``) is
    ``no_prediction``.  Array functions on each row, then one aggregation.
    """
    train = read_train(spark, data_dir)
    cats = F.split(F.col("item_category_list"), ";", -1)
    entries = F.split(F.col("predict_category_property"), ";", -1)
    keys = F.transform(entries, lambda e: F.substring_index(e, ":", 1))
    leaf = F.element_at(cats, -1)
    pred = F.col("predict_category_property")
    match = (F.when(pred.isNull() | (pred == "-1"), F.lit("no_prediction"))
             .when(F.array_contains(keys, leaf), F.lit("leaf"))
             .when(F.arrays_overlap(cats, keys), F.lit("any"))
             .otherwise(F.lit("none")))
    return stats.label_rate(train.withColumn("match", match), ["match"], "rate", "rate",
                            "true").select("match", "n1", "n0", "rate")


CATEGORY_PREDICTION_MATCH_SQL = f"""
WITH t AS (
  SELECT is_trade, string_split(item_category_list, ';') AS cats,
         list_transform(string_split(predict_category_property, ';'),
                        lambda e: split_part(e, ':', 1)) AS keys,
         predict_category_property AS pred FROM ad_train)
SELECT match, {N1} AS n1, {N0} AS n0, {N1} / ({N1} + {N0}) AS rate FROM (
  SELECT is_trade,
         CASE WHEN pred IS NULL OR pred = '-1' THEN 'no_prediction'
              WHEN list_contains(keys, cats[-1]) THEN 'leaf'
              WHEN len(list_intersect(cats, keys)) > 0 THEN 'any'
              ELSE 'none' END AS match FROM t)
GROUP BY match
"""
