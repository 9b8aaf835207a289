"""Readers of the typed click log and its block lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import CLICK_COLUMNS, LABEL, ROW_SEQ, SPLIT

TRAIN, TEST_A, TEST_B = "train", "test_a", "test_b"

# Table file of each split in a data folder.
SPLIT_TABLES = {TRAIN: "ad_train", TEST_A: "ad_test_a", TEST_B: "ad_test_b"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One split of the typed log, as stored (``row_seq``, clicks, label if any)."""
    return read_table(spark, data_dir, SPLIT_TABLES[split])


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_split(spark, data_dir, TRAIN)


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both test deliveries, with a ``split`` column."""
    return union_splits({s: read_split(spark, data_dir, s) for s in (TEST_A, TEST_B)})


def union_splits(frames: dict[str, DataFrame]) -> DataFrame:
    """Union split frames by column name into one log with a ``split`` column.

    Columns missing from a frame (the label of the test deliveries) become
    NULL; repeated rows are kept.
    """
    tagged = [df.select(F.lit(name).alias(SPLIT), "*") for name, df in frames.items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    cols = [SPLIT, ROW_SEQ, *CLICK_COLUMNS]
    if LABEL in out.columns:
        cols.append(LABEL)
    extra = [c for c in out.columns if c not in cols]
    return out.select(*cols, *extra)


def read_all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and test logs together, with ``split`` and a NULL label for test."""
    return union_splits({s: read_split(spark, data_dir, s) for s in SPLIT_TABLES})


def read_row_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "row_blocklist")


def read_shop_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_blocklist")
