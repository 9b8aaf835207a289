"""Cleaning and feature jobs against their reference SQL."""

import pytest

from clickcvr.plans import features


def test_leak_free_maps_ignore_validation_labels(spark, sf001, tmp_path):
    """With maps fitted on cleaned training days, flipping day-7 labels changes no feature of
    training rows."""
    from dataclasses import replace

    from pyspark.sql import functions as F

    from clickcvr.config import PRESET
    from clickcvr.functions.time import day_index

    cfg = replace(PRESET, fit_on="clean_train", day_map="previous")
    flipped = tmp_path / "flipped"
    flipped.mkdir()
    for name in ("ad_test_a", "ad_test_b", "row_blocklist", "shop_blocklist"):
        src = f"{sf001}/{name}.parquet"
        spark.read.parquet(src).write.parquet(str(flipped / f"{name}.parquet"))
    train = spark.read.parquet(f"{sf001}/ad_train.parquet")
    day7 = day_index("context_timestamp") == 7
    train.withColumn("is_trade", F.when(day7, 1 - F.col("is_trade")).otherwise(F.col("is_trade"))) \
        .write.parquet(str(flipped / "ad_train.parquet"))
    from clickcvr.operators.features import FEATURE_COLUMNS

    cols = [c for c in FEATURE_COLUMNS if c != "is_trade"]
    a = features.feature_table(spark, sf001, cfg).filter(F.col("role") == "train").select(
        "row_seq", *cols)
    b = features.feature_table(spark, str(flipped), cfg).filter(F.col("role") == "train").select(
        "row_seq", *cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_sentinel_as_null_features(spark, sf0001):
    """With the -1 code read as NULL, NULL keys still find their map row."""
    from dataclasses import replace

    from pyspark.sql import functions as F

    from clickcvr.config import PRESET
    from clickcvr.plans.rates import GENDER_RATE_SQL
    from tests.oracle import duck

    cfg = replace(PRESET, sentinel_as_null=True)
    feats = features.feature_table(spark, sf0001, cfg)
    assert feats.filter(F.col("user_age_level") == -1).count() == 0
    missing = feats.filter(F.col("user_age_level").isNull()).count()
    assert missing > 0
    # The gender map is fitted on the converted table, so the -1 group becomes the NULL group.
    want = {r[0]: r[3] for r in duck(sf0001).execute(GENDER_RATE_SQL).fetchall()}
    raw = spark.read.parquet(f"{sf0001}/ad_train.parquet").select("row_seq", "user_gender_id")
    joined = feats.filter(F.col("split") == "train").join(raw, "row_seq")
    for r in joined.select("user_gender_id", "gender_trade_rate").distinct().collect():
        assert r["gender_trade_rate"] == want[r["user_gender_id"]]


def test_single_scaler_bounds(spark, sf0001):
    from clickcvr.config import SCALED_FEATURES

    feats = features.feature_table(spark, sf0001)
    m = features.model_matrix(feats, scale_by=None).collect()
    for c in SCALED_FEATURES:
        vals = [r[c] for r in m if r[c] != -1.0]
        if vals:
            assert min(vals) >= 0.0 and max(vals) <= 1.0
            assert min(vals) == 0.0 or max(vals) == min(vals)
