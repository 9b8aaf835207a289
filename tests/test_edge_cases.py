"""Hand-derived cases on rows built here (made-up clicks, not real data)."""

import math

import pytest
from pyspark.sql import functions as F

from clickcvr.config import PRESET, LogConfig
from clickcvr.functions.rates import clipped_log_loss, ratio
from clickcvr.operators import features as feat
from clickcvr.operators.cleaning import clean_labelled, drop_null_rows, drop_price_outliers
from clickcvr.operators.stats import StatMaps, stat_maps_long

# 2026-06-09 00:30 local time (UTC+8) as epoch seconds: day 1.
DAY1 = 1780936200


def _ratios(spark, n1, n0):
    df = spark.createDataFrame([(n1, n0)], "n1 long, n0 long")
    return df.select(
        ratio("n1", "n0", "odds", "null").alias("hourly_odds"),
        ratio("n1", "n0", "rate", "null").alias("gender_rate"),
        ratio("n1", "n0", "rate", "zero").alias("price_rate"),
        ratio("n1", "n0", "rate", "true").alias("plain_rate")).first()


def test_one_class_policies(spark):
    both = _ratios(spark, 1, 3)
    assert math.isclose(both["hourly_odds"], 1 / 3)
    assert both["gender_rate"] == both["price_rate"] == both["plain_rate"] == 0.25
    none = _ratios(spark, 0, 4)
    assert none["hourly_odds"] is None and none["gender_rate"] is None
    assert none["price_rate"] == 0.0 and none["plain_rate"] == 0.0
    only = _ratios(spark, 2, 0)
    assert only["hourly_odds"] is None and only["gender_rate"] is None
    assert only["price_rate"] == 0.0 and only["plain_rate"] == 1.0


def test_day_rotation_reads_next_day(spark):
    df = spark.createDataFrame([(d,) for d in range(1, 9)], "day int")
    got = [r[0] for r in df.select(feat.map_day(PRESET, "rotate")).collect()]
    assert got == [2, 3, 4, 5, 6, 7, 1, 2]
    prev = [r[0] for r in df.select(feat.map_day(PRESET, "previous")).collect()]
    assert prev == [0, 1, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("day,expect_flag", [(2, True), (1, False)])
def test_burst_threshold(spark, day, expect_flag):
    # Pairs A and B click 3 times each, C twice, on one day.
    clicks = [("A", 3), ("B", 3), ("C", 2)]
    rows, seq = [], 0
    for user, n in clicks:
        for _ in range(n):
            rows.append((seq, day, hash(user) % 1000, 5))
            seq += 1
    df = spark.createDataFrame(rows, "row_seq long, day int, user_id long, shop_id long")
    got = {r["row_seq"]: r for r in feat.user_shop_burst(df).collect()}
    for s in range(6):
        r = got[s]
        if expect_flag:
            assert r["user_shop_count"] == 3 and math.isclose(r["user_shop_count_count"],
                                                               math.log(6))
        else:
            assert r["user_shop_count"] == 0 and r["user_shop_count_count"] == 0.0
    for s in (6, 7):
        assert got[s]["user_shop_count"] == 0 and got[s]["user_shop_count_count"] == 0.0
    assert got[0]["effe_th"] == (2 if day == 2 else 3)


def _click(seq, iid, label, level=3, shop=1, rate=0.9, ts=DAY1):
    return (seq, iid, 1, "1;2", "p", 1, 1, level, 1, 1, 1, 9, 0, 1001, 2002, 3001, seq, ts,
            4001, "5:1", shop, 1, rate, 5001, 0.9, 0.9, 0.9, label)


SCHEMA = ("row_seq long, instance_id long, item_id long, item_category_list string, "
          "item_property_list string, item_brand_id long, item_city_id long, "
          "item_price_level int, item_sales_level int, item_collected_level int, "
          "item_pv_level int, user_id long, user_gender_id int, user_age_level int, "
          "user_occupation_id int, user_star_level int, context_id long, "
          "context_timestamp long, context_page_id int, predict_category_property string, "
          "shop_id long, shop_review_num_level int, shop_review_positive_rate double, "
          "shop_star_level int, shop_score_service double, shop_score_delivery double, "
          "shop_score_description double, is_trade int")


def test_keep_first_and_maps_count_both(spark):
    df = spark.createDataFrame([_click(0, 7, 0), _click(1, 7, 1)], SCHEMA)
    empty_rows = spark.createDataFrame([], "row_seq long, note string")
    empty_shops = spark.createDataFrame([], "shop_id long, note string")
    kept = clean_labelled(df, empty_rows, empty_shops).collect()
    assert [(r["row_seq"], r["is_trade"]) for r in kept] == [(0, 0)]
    maps = StatMaps.from_long(stat_maps_long(df))
    g = maps.gender_rate.first()
    assert g["gender_trade_rate"] == 0.5


def test_price_rule_and_sentinel_survives(spark):
    df = spark.createDataFrame([_click(0, 1, 1, level=0), _click(1, 2, 0, level=0),
                                _click(2, 3, 0, level=16), _click(3, 4, 0, level=17),
                                _click(4, 5, 0, level=3, rate=-1.0)], SCHEMA)
    kept = sorted(r["row_seq"] for r in drop_price_outliers(df).collect())
    assert kept == [1, 4]
    assert 4 in [r["row_seq"] for r in drop_null_rows(df).collect()]


def test_log_loss_of_half(spark):
    df = spark.createDataFrame([(0, 0.5), (1, 0.5), (1, 0.5)], "y int, p double")
    got = df.agg(F.avg(clipped_log_loss("y", "p"))).first()[0]
    assert math.isclose(got, math.log(2))
    edge = spark.createDataFrame([(1, 0.0), (0, 1.0)], "y int, p double")
    # Clipping keeps the loss finite: about -ln(1e-15) per wrong certain guess.
    assert math.isclose(edge.agg(F.avg(clipped_log_loss("y", "p"))).first()[0],
                        -math.log(1e-15), rel_tol=1e-2)


def test_describe_empty_and_single_value(spark):
    from clickcvr.operators.profiling import describe

    empty = spark.createDataFrame([], "a int, b double")
    rows = {r["column_name"]: r for r in describe(empty, ["a", "b"]).collect()}
    assert set(rows) == {"a", "b"}
    assert all(r["count"] == 0 and r["mean"] is None and r["q50"] is None for r in rows.values())

    one = spark.createDataFrame([(1, None)], "a int, b double")
    rows = {r["column_name"]: r for r in describe(one, ["a", "b"]).collect()}
    a = rows["a"]
    assert (a["count"], a["mean"], a["std"], a["min"], a["max"]) == (1, 1.0, None, 1.0, 1.0)
    assert (a["q25"], a["q50"], a["q75"]) == (1.0, 1.0, 1.0)
    assert rows["b"]["count"] == 0 and rows["b"]["std"] is None


def test_seconds_since_previous_with_ties_copies_and_nulls(spark):
    # Made-up clicks: two in one second, an exact copy, a NULL user and a NULL time.
    rows = [(1, 7, 5, 100), (2, 7, 5, 130), (3, 7, 5, 130), (3, 7, 5, 130), (4, 7, 5, 131),
            (5, 7, 6, 131), (6, None, 5, 140), (7, None, 5, 150), (8, 7, 5, None)]
    df = spark.createDataFrame(rows, "row_seq long, user_id long, item_id long, "
                                     "context_timestamp long")
    got = feat.seconds_since_previous(df, ["user_id", "item_id"], "gap").collect()
    assert sorted((r["row_seq"], r["gap"]) for r in got if r["gap"] is not None) == [
        (2, 30), (3, 30), (3, 30), (4, 1)]
    assert len(got) == len(rows)


def test_previous_day_lookup_reads_latest_fitted_day(spark):
    cfg = LogConfig(fit_on="clean_train", day_map="previous")
    days = spark.createDataFrame([(d,) for d in range(1, 10)], "day int")
    got = {r["day"]: r["m"] for r in days.withColumn("m", feat.map_day(cfg)).collect()}
    assert [got[d] for d in range(2, 10)] == [1, 2, 3, 4, 5, 6, 6, 6]
    assert got[1] == 0
