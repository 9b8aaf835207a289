"""Jobs that keep statistics current as the log is delivered day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import CLICK_COLUMNS, PRESET
from clickcvr.functions.time import day_bounds
from clickcvr.operators import daily
from clickcvr.plans.rates import FIT_STAT_MAPS_SQL
from clickcvr.plans.sql import DAY
from clickcvr.session import work_path
from clickcvr.sources.tables import read_all_splits, read_train


def _between_days(rows: DataFrame, first: int | None, last: int) -> DataFrame:
    """Rows of the local days first to last, by a range of seconds that the scan can skip by."""
    until = day_bounds([last], PRESET)[1]
    rows = rows.filter(F.col("context_timestamp") < until)
    return rows if first is None else rows.filter(
        F.col("context_timestamp") >= day_bounds([first], PRESET)[0])


def update_stat_maps_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five statistic maps as they stand after each labelled day has been delivered.

    Each day's clicks are read once; rows from before the first day come with it.
    """
    store, train = work_path(spark, "daily_maps"), read_train(spark, data_dir)
    delivered, first = [], None
    for day in PRESET.labelled_days:
        if not _between_days(train, day, day).isEmpty():
            daily.put_map_counts(_between_days(train, first, day), store, day)
            delivered.append(day)
            first = day + 1
    if not delivered:
        empty = daily.stat_map_values(daily.stat_map_counts(train.limit(0)))
        return empty.select(F.lit(0).alias("as_of_day"), "map", "day", "key", "value")
    return daily.maps_as_of(spark, store, delivered)


UPDATE_STAT_MAPS_DAILY_SQL = "\nUNION ALL\n".join(
    f"SELECT {d} AS as_of_day, m.* FROM ("
    + FIT_STAT_MAPS_SQL.replace("FROM ad_train)", f"FROM ad_train WHERE {DAY} <= {d})")
    + f") m WHERE EXISTS (SELECT 1 FROM ad_train WHERE {DAY} = {d})"
    for d in PRESET.labelled_days)


def distinct_counts_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different users, items, shops and other values any range of days saw."""
    store, rows = work_path(spark, "daily_sketches"), read_all_splits(spark, data_dir)
    days = [*PRESET.labelled_days, *PRESET.test_days]
    for day in days:
        daily.put_value_sketches(_between_days(rows, day, day), store, day, CLICK_COLUMNS)
    return daily.distinct_by_day_range(spark, store, CLICK_COLUMNS, days)
