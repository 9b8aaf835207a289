"""Jobs that estimate conversion rates where there are few clicks or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import LABEL
from clickcvr.functions.rates import n1
from clickcvr.operators.similar_items import item_tags, nearest_items
from clickcvr.operators.smoothing import smoothed_rates
from clickcvr.plans.sql import ALL_SPLITS
from clickcvr.session import cut_lineage
from clickcvr.sources.tables import TRAIN, read_all_splits, read_test, read_train

SMOOTHED_KEYS = ("item_id", "item_brand_id", "shop_id", "user_id")


def smoothed_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every item, brand, shop and user that can be trusted with few clicks.

    Each value's own rate is drawn towards the usual one of its key, the more
    the fewer labelled clicks it has; values seen only in test get the usual rate.
    """
    clicks = read_all_splits(spark, data_dir).select(
        (F.col("split") == TRAIN).alias("labelled"), LABEL,
        *[F.col(c).cast("long").alias(c) for c in SMOOTHED_KEYS])
    counts = clicks.unpivot(["labelled", LABEL], list(SMOOTHED_KEYS), "key_name", "key_value").filter(
        "key_value IS NOT NULL").groupBy("key_name", "key_value").agg(
        F.count_if("labelled").alias("clicks"), n1().alias("conversions"))
    return smoothed_rates(counts).select(
        "key_name", "key_value", "clicks", "conversions", "alpha", "beta", "smoothed_rate")


def new_item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate to expect of each item that has no labelled clicks, from the 50 items most like it."""
    train = read_train(spark, data_dir)
    counts = cut_lineage(train.filter("item_id IS NOT NULL").groupBy("item_id").agg(
        F.count("*").alias("clicks"), n1().alias("conversions")), "item_counts")
    tags = cut_lineage(item_tags(read_all_splits(spark, data_dir)), "all_item_tags")
    new = read_test(spark, data_dir).filter("item_id IS NOT NULL").select("item_id").distinct().join(
        counts, "item_id", "left_anti")
    near = nearest_items(tags.join(counts, "item_id", "left_semi"), tags.join(new, "item_id", "left_semi"))
    sums = near.join(counts.withColumnRenamed("item_id", "known_id"), "known_id").groupBy("item_id").agg(
        F.count("*").cast("int").alias("neighbours"),
        F.min_by("known_id", "rank").alias("nearest_item_id"),
        F.min_by("similarity", "rank").alias("nearest_similarity"),
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions"))
    return new.join(sums, "item_id", "left").na.fill(
        0, ["neighbours", "clicks", "conversions"]).withColumn(
        "expected_rate", F.try_divide("conversions", "clicks"))


NEW_ITEM_RATES_SQL = f"""
WITH tags AS (
  SELECT DISTINCT item_id, tag FROM (
    SELECT item_id, 'c' || unnest(string_split(item_category_list, ';')) AS tag FROM {ALL_SPLITS}
    UNION ALL
    SELECT item_id, 'p' || unnest(string_split(item_property_list, ';')) FROM {ALL_SPLITS})
  WHERE length(tag) > 1),
sizes AS (SELECT item_id, count(*) AS n FROM tags GROUP BY item_id),
known AS (SELECT item_id, count(*) AS clicks, count_if(is_trade = 1) AS conversions
          FROM ad_train GROUP BY item_id),
new AS (SELECT DISTINCT item_id FROM {ALL_SPLITS}
        WHERE item_id NOT IN (SELECT item_id FROM known WHERE item_id IS NOT NULL)),
pairs AS (SELECT a.item_id, b.item_id AS known_id, count(*) AS shared
          FROM tags a JOIN tags b USING (tag)
          WHERE a.item_id IN (FROM new) AND b.item_id IN (SELECT item_id FROM known) GROUP BY ALL),
near AS (SELECT p.item_id, known_id, shared / (x.n + y.n - shared) AS similarity,
                row_number() OVER (PARTITION BY p.item_id
                                   ORDER BY shared / (x.n + y.n - shared) DESC, known_id) AS rank
         FROM pairs p JOIN sizes x ON x.item_id = p.item_id JOIN sizes y ON y.item_id = known_id
         QUALIFY rank <= 50)
SELECT new.item_id, CAST(count(known_id) AS INTEGER) AS neighbours,
       arg_min(known_id, rank) AS nearest_item_id, arg_min(similarity, rank) AS nearest_similarity,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions,
       sum(conversions) / sum(clicks) AS expected_rate
FROM new LEFT JOIN near ON near.item_id = new.item_id LEFT JOIN known ON known.item_id = known_id
GROUP BY new.item_id
"""
