"""The exploratory profile of a click log, written as one table per finding.

Runs the profiling jobs in the order an analyst reads them (sizes and
cardinalities, rates by segment, duplicates, time patterns, correlation,
repeat clicks, missing values) and writes each result under one folder.
Returns an index of the sections with their row counts and paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickcvr.plans import activity, quality, rates
from clickcvr.session import work_path

SECTIONS = (
    ("split_sizes", quality.split_sizes),
    ("cardinality_report", quality.cardinality_report),
    ("time_range", quality.time_range),
    ("value_counts_across_splits", quality.value_counts_across_splits),
    ("price_rate", rates.price_rate),
    ("shop_star_rate", rates.shop_star_rate),
    ("level_ratio_across_splits", quality.level_ratio_across_splits),
    ("brand_rate", rates.brand_rate),
    ("brand_rate_vs_shops", rates.brand_rate_vs_shops),
    ("occupation_brand_rate", rates.occupation_brand_rate),
    ("duplicate_audit", quality.duplicate_audit),
    ("day_hour_rate", rates.day_hour_rate),
    ("mean_rate_by_hour", rates.mean_rate_by_hour),
    ("hourly_traffic", activity.hourly_traffic),
    ("hourly_label_volume", activity.hourly_label_volume),
    ("label_correlation", quality.label_correlation),
    ("user_activity_distribution", activity.user_activity_distribution),
    ("functional_dependency", quality.functional_dependency),
    ("repeat_click_histogram", activity.repeat_click_histogram),
    ("daily_repeat_profile", activity.daily_repeat_profile),
    ("missing_by_column", quality.missing_by_column),
    ("missing_row_histogram", quality.missing_row_histogram),
    ("missing_vs_label", quality.missing_vs_label),
    ("jointly_missing", quality.jointly_missing),
    ("heavy_user_conversion", activity.heavy_user_conversion),
    ("category_label_counts", rates.category_label_counts),
)


def exploratory_profile_run(spark: SparkSession, data_dir: str,
                            concurrent_sections: int = 4) -> DataFrame:
    """Write every profile section as a Parquet table; return (section, rows, path).

    Sections are independent jobs; up to ``concurrent_sections`` of them are
    submitted at once, so small sections fill the cores that large ones leave idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    root = work_path(spark, "profile")

    def run(section):
        name, job = section
        path = f"{root}/{name}"
        job(spark, data_dir).write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=concurrent_sections) as pool:
        index = list(pool.map(run, SECTIONS))
    schema = StructType([StructField("section", StringType()), StructField("rows", LongType()),
                         StructField("path", StringType())])
    return spark.createDataFrame(index, schema)
