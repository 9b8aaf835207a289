"""Operators on rows built here: hot keys, NULL keys, ranks, quantiles, recodes, plans."""

import math
from collections import Counter

import numpy as np
import pytest
from clickcvr.functions.time import local_time_string, weekday_code
from clickcvr.operators.cleaning import dedup_keep_first
from clickcvr.operators.joins import attach_group_count
from clickcvr.operators.ranking import dense_codes, exact_quantiles, with_global_index


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: key 7 holds a third of all rows, some keys are NULL.
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            k = 7
        elif i % 101 == 0:
            k = None
        else:
            k = i % 250
        rows.append((i, k, i % 5))
    return spark.createDataFrame(rows, "row_seq long, k long, d int")


def test_group_count_with_hot_and_null_keys(skewed):
    got = {r["row_seq"]: r["n"] for r in attach_group_count(skewed, ["k", "d"], "n",
                                                             hot_keys=3).collect()}
    rows = skewed.collect()
    counts = Counter((r["k"], r["d"]) for r in rows)
    assert len(got) == len(rows)
    for r in rows:
        assert got[r["row_seq"]] == counts[(r["k"], r["d"])]


def test_keep_first_with_large_copy_group(spark):
    # Made-up rows: id 1 repeated across a third of the table with varying labels.
    rows = [(i, 1 if i % 3 == 0 else i, i % 2) for i in range(999, -1, -1)]
    df = spark.createDataFrame(rows, "row_seq long, instance_id long, is_trade int")
    out = {r["instance_id"]: r for r in dedup_keep_first(df).collect()}
    assert len(out) == len({r[1] for r in rows})
    assert out[1]["row_seq"] == 0 and out[1]["is_trade"] == 0


def test_global_index_and_codes(spark, skewed):
    idx = with_global_index(skewed, ["d", "row_seq"], "pos", partitions=7).collect()
    order = sorted(skewed.collect(), key=lambda r: (r["d"], r["row_seq"]))
    pos = {r["row_seq"]: r["pos"] for r in idx}
    assert [pos[r["row_seq"]] for r in order] == list(range(len(order)))
    vals = spark.createDataFrame([("a", "10"), ("a", "9"), ("a", "-1"), ("a", "10"),
                                  ("b", "x"), ("b", "2")], "g string, v string")
    codes = {(r["g"], r["v"]): r["code"] for r in dense_codes(vals, "g", "v").collect()}
    assert codes == {("a", "-1"): 0, ("a", "10"): 1, ("a", "9"): 2, ("b", "2"): 0, ("b", "x"): 1}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    data = {"a": rng.integers(0, 5, 500).astype(float), "b": rng.normal(size=333)}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"]
           for r in exact_quantiles(df, "g", "v", [0.1, 0.25, 0.5, 0.75]).collect()}
    for g, vs in data.items():
        for p in (0.1, 0.25, 0.5, 0.75):
            assert math.isclose(got[(g, p)], float(np.quantile(vs, p)), abs_tol=1e-12)


def test_weekday_code_and_zone_independence(spark):
    # 2026-06-09 is a Tuesday, 2026-06-14 a Sunday, 2026-06-15 a Monday (local UTC+8 noon).
    ts = [1780977600, 1781409600, 1781496000]
    df = spark.createDataFrame([(t,) for t in ts], "t long")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = df.select(weekday_code("t").alias("w"), local_time_string("t").alias("s")).collect()
        assert [r["w"] for r in got] == [1, 6, 7]
        assert got[0]["s"] == "2026-06-09 12:00:00"
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


@pytest.mark.parametrize("job", ["build_click_features", "user_shop_burst", "cardinality_report",
                                 "describe_columns", "sorted_click_export"])
def test_plans_have_no_python_or_cartesian(spark, sf0001, job):
    from clickcvr.plans import features, quality
    fn = getattr(features, job, None) or getattr(quality, job)
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_results_independent_of_zone_and_partitions(spark, sf001):
    from clickcvr.plans import features, rates

    def snapshot():
        odds = sorted(tuple(r) for r in rates.hourly_odds_by_day(spark, sf001).collect())
        burst = sorted(tuple(r) for r in features.user_shop_burst(spark, sf001).collect())
        return odds, burst

    base = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_model_matrix_properties(spark, sf0001):
    from clickcvr.config import ENCODED_FEATURES, MODEL_FEATURES, SCALED_FEATURES
    from clickcvr.plans.features import build_model_matrix

    m = build_model_matrix(spark, sf0001)
    assert m.columns == ["split", "row_seq", "role", "instance_id", "is_trade",
                         *MODEL_FEATURES]
    assert len(MODEL_FEATURES) == 34
    rows = m.collect()
    assert {r["role"] for r in rows} == {"train", "validation", "test"}
    for c in SCALED_FEATURES:
        vals = [r[c] for r in rows]
        assert all(v == -1.0 or 0.0 <= v <= 1.0 for v in vals), c
    for c in ENCODED_FEATURES:
        codes = sorted({int(r[c]) for r in rows})
        assert codes == list(range(len(codes))), c
    keys = [(r["split"], r["row_seq"]) for r in rows]
    assert len(keys) == len(set(keys))


def test_day_bounds_and_pushed_range(spark, sf0001):
    from dataclasses import replace

    from clickcvr.config import PRESET
    from clickcvr.functions.time import day_bounds
    from clickcvr.plans import rates

    # Day 1 of the preset is 2026-06-09 local (UTC+8): it starts at 16:00 UTC the day before.
    assert day_bounds([1]) == (1780934400, 1780934400 + 86400)
    utc = replace(PRESET, tz="UTC")
    assert day_bounds([1, 7], utc) == (1780963200, 1780963200 + 7 * 86400)
    # Across a daylight-saving change a local day is not 86,400 seconds.
    ny = replace(PRESET, tz="America/New_York", origin_date="2026-03-07")
    lo, hi = day_bounds([1], ny)
    assert hi - lo == 23 * 3600
    plan = rates.hourly_odds_by_day(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(context_timestamp," in plan


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_user_count_from_groups_equals_direct(spark, scale, request):
    from clickcvr.functions.time import day_index
    from clickcvr.operators import features as feat
    from clickcvr.sources.tables import read_all_splits

    data_dir = request.getfixturevalue(scale)
    rows = read_all_splits(spark, data_dir).withColumn("day", day_index("context_timestamp"))
    direct = feat.user_shop_burst(feat.user_day_count(rows))
    nested = feat.user_shop_burst(rows, groups=feat.user_shop_groups(rows)).select(*direct.columns)
    assert direct.exceptAll(nested).count() == 0 and nested.exceptAll(direct).count() == 0
