"""Jobs that relate clicks to earlier days, to the test day and to the search behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import LABEL, PRESET, ROW_SEQ
from clickcvr.functions.lists import predicted_properties
from clickcvr.functions.time import day_index
from clickcvr.operators.history import (HISTORY_KEYS, attach_history, daily_counts,
                                        purchase_history)
from clickcvr.operators.profiling import value_distances
from clickcvr.operators.stats import with_day_hour
from clickcvr.plans.sql import ALL_SPLITS, DAY, HOUR
from clickcvr.sources.tables import TRAIN, read_all_splits, read_train


def conversion_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each click's item, shop, brand, user and levels were clicked and bought before.

    Only labelled clicks of earlier days count, so the features carry no label
    of the row's own day, and test clicks see every labelled day.
    """
    day = day_index("context_timestamp").alias("day")
    keys = list(HISTORY_KEYS.values())
    counts = daily_counts(read_train(spark, data_dir).select(day, LABEL, *keys))
    rows = read_all_splits(spark, data_dir).select("split", ROW_SEQ, day, *keys)
    return attach_history(rows, counts, salt_by=["split", ROW_SEQ]).drop("day", *keys)


CONVERSION_HISTORY_FEATURES_SQL = f"""
SELECT split, row_seq, {", ".join(
    f"CAST(coalesce(count_if(split = 'train') OVER {k}, 0) AS BIGINT) AS {k}_clicks, "
    f"CAST(coalesce(count_if(is_trade = 1) OVER {k}, 0) AS BIGINT) AS {k}_conversions"
    for k in HISTORY_KEYS)}
FROM (SELECT *, {DAY} AS day FROM {ALL_SPLITS})
WINDOW {", ".join(f"{k} AS (PARTITION BY {c} ORDER BY day "
                  f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
                  for k, c in HISTORY_KEYS.items())}
"""

# Columns whose values are compared between days.
COMPARED_COLUMNS = (
    "hour", "item_id", "item_brand_id", "item_city_id", "item_price_level", "item_sales_level",
    "item_collected_level", "item_pv_level", "user_id", "user_gender_id", "user_age_level",
    "user_occupation_id", "user_star_level", "context_page_id", "shop_id", "shop_review_num_level",
    "shop_star_level")


def training_day_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each labelled day's clicks and the test clicks, column by column.

    Shows which days are worth training on: 0 is the same distribution of
    values, 1 no common value.
    """
    rows = with_day_hour(read_all_splits(spark, data_dir))
    day = F.when(F.col("split") != TRAIN, F.lit(0)).when(
        F.col("day").isin(*PRESET.labelled_days), F.col("day"))
    rows = rows.withColumn("day", day).filter("day IS NOT NULL")
    return value_distances(rows, COMPARED_COLUMNS, "day", PRESET.labelled_days, base=0).select(
        F.col("day").cast("int").alias("day"), "column_name", "distance", "unseen_share")


TRAINING_DAY_SIMILARITY_SQL = f"""
WITH r AS (SELECT *, {HOUR} AS hour, CASE WHEN split = 'train' THEN {DAY} ELSE 0 END AS day
           FROM {ALL_SPLITS} WHERE split <> 'train' OR {DAY} BETWEEN 1 AND 7),
l AS ({" UNION ALL ".join(f"SELECT day, '{c}' AS column_name, CAST({c} AS BIGINT) AS v FROM r"
                          for c in COMPARED_COLUMNS)}),
s AS (SELECT day, column_name, v, count(*) / sum(count(*)) OVER (PARTITION BY day, column_name) AS s
      FROM l GROUP BY day, column_name, v),
d AS (SELECT DISTINCT day, column_name FROM s WHERE day > 0),
p AS (SELECT d.day, d.column_name, t.v, t.s AS test, 0.0 AS own
      FROM d JOIN s t ON t.day = 0 AND t.column_name = d.column_name
      UNION ALL SELECT day, column_name, v, 0.0, s FROM s WHERE day > 0),
v AS (SELECT day, column_name, v, sum(test) AS test, sum(own) AS own FROM p GROUP BY ALL)
SELECT day, column_name, sum(abs(test - own)) / 2 AS distance,
       sum(CASE WHEN own = 0 THEN test ELSE 0 END) AS unseen_share
FROM v GROUP BY day, column_name
"""


def search_property_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many properties the search predicts for each click, and how many the item has."""
    wanted = predicted_properties("predict_category_property")
    held = F.coalesce(F.split("item_property_list", ";", -1), F.array().cast("array<string>"))
    return read_all_splits(spark, data_dir).select(
        "split", ROW_SEQ, F.size(wanted).alias("predicted_properties"),
        F.size(F.array_intersect(wanted, held)).alias("matched_properties"))


SEARCH_PROPERTY_MATCH_SQL = f"""
SELECT split, row_seq, CAST(len(w) AS INTEGER) AS predicted_properties,
       CAST(len(list_filter(w, lambda p: list_contains(h, p))) AS INTEGER) AS matched_properties
FROM (SELECT split, row_seq, coalesce(string_split(item_property_list, ';'), []) AS h,
             coalesce(list_distinct(list_filter(flatten(list_transform(
                 list_filter(string_split(predict_category_property, ';'), lambda e: contains(e, ':')),
                 lambda e: string_split(e[instr(e, ':') + 1:], ','))),
                 lambda p: p NOT IN ('', '-1'))), []) AS w
      FROM {ALL_SPLITS})
"""


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each buyer clicked before a purchase: the item, the shop, and rivals in the category."""
    clicks = read_train(spark, data_dir).select(
        ROW_SEQ, "user_id", "item_id", "shop_id", "item_category_list", "context_timestamp", LABEL)
    return purchase_history(clicks).select(
        ROW_SEQ, "user_id", "earlier_clicks", "item_clicks", "shop_clicks", "category_clicks",
        "rival_shops", "seconds_in_category")


PURCHASE_PATHS_SQL = """
SELECT p.row_seq, p.user_id, count(c.row_seq) AS earlier_clicks,
       count(*) FILTER (WHERE c.item_id = p.item_id) AS item_clicks,
       count(*) FILTER (WHERE c.shop_id = p.shop_id) AS shop_clicks,
       count(*) FILTER (WHERE c.item_category_list = p.item_category_list) AS category_clicks,
       count(DISTINCT CASE WHEN c.item_category_list = p.item_category_list
                                AND c.shop_id <> p.shop_id THEN c.shop_id END) AS rival_shops,
       p.context_timestamp - min(CASE WHEN c.item_category_list = p.item_category_list
                                      THEN c.context_timestamp END) AS seconds_in_category
FROM ad_train p LEFT JOIN ad_train c
     ON c.user_id = p.user_id AND c.context_timestamp < p.context_timestamp
WHERE p.is_trade = 1
GROUP BY p.row_seq, p.user_id, p.context_timestamp
"""
