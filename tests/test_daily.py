"""Statistics stored day by day against full recalculation."""

import pytest

from clickcvr.config import CLICK_COLUMNS
from clickcvr.operators import daily
from clickcvr.plans import daily as jobs
from clickcvr.plans.sql import ALL_SPLITS, DAY
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_daily_maps_equal_full_refits(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    assert_matches(jobs.update_stat_maps_daily(spark, data_dir), jobs.UPDATE_STAT_MAPS_DAILY_SQL,
                   data_dir)


def test_a_day_delivered_again_replaces_its_counts(spark, sf0001, tmp_path):
    train = spark.read.parquet(f"{sf0001}/ad_train.parquet")
    store = str(tmp_path / "maps")
    daily.put_map_counts(train.limit(50), store, 1)
    daily.put_map_counts(train.limit(0), store, 2)
    daily.put_map_counts(train, store, 1)
    got = daily.maps_as_of(spark, store, [2]).drop("as_of_day")
    want = daily.stat_map_values(daily.stat_map_counts(train)).select(*got.columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_counts_are_close(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    rows = jobs.distinct_counts_by_day_range(spark, data_dir).collect()
    assert len({(r.column_name, r.first_day, r.last_day) for r in rows}) == len(rows) == 936
    con = duck(data_dir)
    con.execute(f"CREATE TABLE t AS SELECT *, {DAY} AS day FROM {ALL_SPLITS}")
    exact = {(a, b): con.execute(
        f"SELECT {', '.join(f'count(DISTINCT {c})' for c in CLICK_COLUMNS)} FROM t "
        f"WHERE day BETWEEN {a} AND {b}").fetchone() for a in range(1, 9) for b in range(a, 9)}
    errors = []
    for r in rows:
        n = exact[r.first_day, r.last_day][CLICK_COLUMNS.index(r.column_name)]
        errors.append(abs(r.distinct_count - n) / max(n, 1))
    assert max(errors) <= 0.05
    assert sum(e <= 0.025 for e in errors) >= 0.95 * len(errors)
