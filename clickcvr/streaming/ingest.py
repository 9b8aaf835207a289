"""Streaming ingest of delivered click files, restartable without loss or repeats.

The stream is a folder of Parquet files of ``(file_name, line_no, line)``
rows, arriving file by file.  Each micro-batch records the headers it sees
(line 1 of a file) in a header table, then parses its lines against every
header known so far, with the same rule as the batch ingest.  Accepted rows,
rejected lines and headers are written to ``batch_id=N`` folders that a
replayed batch overwrites, so after any stop and restart from the checkpoint
each line is in the output exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from clickcvr.sources.text_log import LINES_SCHEMA, check_lines, split_checked


def _headers_so_far(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    """Header lines recorded by earlier batches, or None before the first batch wrote any."""
    try:
        known = spark.read.parquet(f"{out_dir}/headers")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return known.filter(F.col("batch_id") < batch_id).drop("batch_id")


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1) -> StreamingQuery:
    """Start the ingest stream; returns the running query."""
    lines = (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        heads = batch.filter(F.col("line_no") == 1)
        heads.write.mode("overwrite").parquet(f"{out_dir}/headers/batch_id={batch_id}")
        earlier = _headers_so_far(session, out_dir, batch_id)
        # Header lines of files that began in an earlier batch join this
        # batch's lines, so a file split across batches is still bound by name.
        # Those of other files are left out, or every batch would carry them all.
        body = batch.filter(F.col("line_no") != 1)
        known = heads if earlier is None else heads.unionByName(
            earlier.join(heads.select("file_name"), "file_name", "left_anti")
            .join(body.select("file_name").distinct(), "file_name", "left_semi"))
        checked = check_lines(known.unionByName(body)).persist(StorageLevel.MEMORY_AND_DISK)
        typed, quarantine = split_checked(checked)
        typed.write.mode("overwrite").parquet(f"{out_dir}/typed/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        checked.unpersist()

    return (lines.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All accepted rows written by the stream so far."""
    return spark.read.parquet(f"{out_dir}/typed").drop("batch_id")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
