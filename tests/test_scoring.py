"""The saved scorer: no leaks, the same scores from tables and streams, and none lost."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickcvr.config import PRESET, TreeSettings
from clickcvr.functions.time import day_index
from clickcvr.plans import scoring

QUICK = replace(PRESET, trees=TreeSettings(patience=5, max_trees=20, learning_rate=0.1))
KEY = ["split", "row_seq", "instance_id"]


@pytest.fixture(scope="module")
def saved(spark, sf0001, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("scorer") / "saved")
    scoring.train_scorer(spark, sf0001, path, QUICK)
    return path


def test_replayed_scores_ignore_the_days_labels(spark, sf0001, tmp_path):
    flipped = tmp_path / "flipped"
    flipped.mkdir()
    for name in ("row_blocklist", "shop_blocklist"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{flipped}/{name}.parquet")
    train = spark.read.parquet(f"{sf0001}/ad_train.parquet")
    last = day_index("context_timestamp") == 7
    train.withColumn("is_trade", F.when(last, 1 - F.col("is_trade")).otherwise(F.col("is_trade"))
                     ).write.parquet(f"{flipped}/ad_train.parquet")
    a, b = ({r.row_seq: r.p for r in scoring.replay_scores(spark, d, QUICK)[0].collect()}
            for d in (sf0001, str(flipped)))
    assert a == b and len(a) == train.filter(last).count()


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_replay_segments_add_up(spark, scale, request):
    rows = scoring.replay_last_labelled_day(spark, request.getfixturevalue(scale), QUICK).collect()
    whole = next(r for r in rows if r.segment == "all")
    for segment in {r.segment for r in rows}:
        part = [r for r in rows if r.segment == segment]
        assert sum(r["rows"] for r in part) == whole["rows"]
        assert sum(r.conversions for r in part) == whole.conversions
        loss = sum(r["rows"] * r.log_loss for r in part) / whole["rows"]
        assert math.isclose(loss, whole.log_loss, rel_tol=1e-9)
