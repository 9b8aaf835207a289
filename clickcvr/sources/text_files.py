"""Read delivered text files as ``(file_name, line_no, line)`` rows.

Spark's text source splits large files into blocks read by different tasks.
Each line is tagged at the scan with its file, the start of its block and its
position inside the task; line numbers then come from the distributed
position operator (range partitioning + per-partition offsets), rebased on
each file's first line.  No file is read by a single task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.operators.ranking import with_global_index


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the files at ``paths`` with their file's base name and 1-based line number.

    Lines end at LF; a CR before it stays part of the line, as the parser
    expects.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    tagged = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__at"),
    )
    indexed = with_global_index(tagged, ["__path", "__block", "__at"], "__pos")
    starts = indexed.groupBy("__path").agg(F.min("__pos").alias("__first"))
    # One row per file.
    numbered = indexed.join(F.broadcast(starts), "__path")
    return numbered.select(
        F.regexp_extract(F.col("__path"), r"([^/]+)$", 1).alias("file_name"),
        (F.col("__pos") - F.col("__first") + 1).alias("line_no"),
        "line",
    )
