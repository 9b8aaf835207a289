"""Batch ingest of the delivered text files into the typed click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcvr.session import work_path
from clickcvr.sources.tables import read_table
from pyspark.storagelevel import StorageLevel

from clickcvr.sources.text_log import check_lines, split_checked


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` and write ``typed`` and ``quarantine`` tables under ``out_dir``."""
    # Parsed once for both outputs; a lost cached block is re-parsed from its lines.
    checked = check_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    typed, quarantine = split_checked(checked)
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    checked.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(f"{out_dir}/typed"), spark.read.parquet(f"{out_dir}/quarantine")


def ingest_click_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click rows parsed from the ``log_lines`` table (quarantine written beside them)."""
    typed, _ = ingest_lines(read_table(spark, data_dir, "log_lines"), work_path(spark, "ingest"))
    return typed
