"""Hourly conversion odds kept current while labelled clicks arrive as a stream.

The stream is a folder of Parquet files of labelled clicks.  A stateful
aggregation keeps ``n1`` and ``n0`` per (day, hour) in the checkpointed state
store; there is no watermark, so a late row, however late, updates its own
day and hour.  The state is bounded by days x 24 keys.

Each micro-batch's updated keys are written to ``out_dir/batch_id=N``,
overwriting that folder, so a batch replayed after a failure replaces its own
output: the table holds every batch once.  The current odds are, per key, the
row of the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcvr.config import LABEL, PRESET, LogConfig
from clickcvr.functions.rates import n0, n1, ratio
from clickcvr.operators.stats import with_day_hour


def start_hourly_odds(spark: SparkSession, source_dir: str, schema, out_dir: str,
                      checkpoint_dir: str, cfg: LogConfig = PRESET,
                      files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; returns the running query (stop it, restart with the same folders)."""
    clicks = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    timed = with_day_hour(clicks, cfg).filter(F.col("day").isin(*cfg.map_days))
    counts = timed.groupBy("day", "hour").agg(n1(LABEL), n0(LABEL))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id; reading the table back
        # discovers it as a column.
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_dir).start())


def current_hourly_odds(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest counts per (day, hour) from the stream's output, with the odds."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("day", "hour").agg(
        F.max_by(F.struct("n1", "n0"), "batch_id").alias("c"))
    return latest.select("day", "hour", F.col("c.n1").alias("n1"), F.col("c.n0").alias("n0"),
                         ratio(F.col("c.n1"), F.col("c.n0"), "odds", "null").alias("hour_count"))
