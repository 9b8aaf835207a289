"""Streams over file drops made from the tables, with a stop and restart in between."""

from pyspark.sql import functions as F

from clickcvr.plans import ingest, rates
from clickcvr.streaming.hourly_odds import current_hourly_odds, start_hourly_odds
from clickcvr.streaming.ingest import ingested_rows, quarantined_lines, start_ingest
from tests.oracle import assert_matches


def _run(start, drops, stage):
    query = start()
    for i, drop in enumerate(drops):
        stage(i, drop)
        query.processAllAvailable()
        if i == 1:
            # A stop after the second drop: the restart resumes from the checkpoint.
            query.stop()
            query = start()
    query.processAllAvailable()
    query.stop()


def test_hourly_odds_stream_equals_batch(spark, sf0001, tmp_path):
    train = spark.read.parquet(f"{sf0001}/ad_train.parquet")
    seqs = sorted(r[0] for r in train.select("row_seq").collect())
    cuts = [seqs[len(seqs) * k // 4] for k in range(4)] + [seqs[-1] + 1]
    drops = list(zip(cuts, cuts[1:]))
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"

    def stage(i, bounds):
        lo, hi = bounds
        train.filter((F.col("row_seq") >= lo) & (F.col("row_seq") < hi)).coalesce(1) \
            .write.parquet(str(src / f"drop-{i:03d}"))

    stage(0, drops[0])

    def start():
        return start_hourly_odds(spark, f"{src}/*", train.schema, str(out), str(ckpt))

    _run(start, drops[1:], lambda i, d: stage(i + 1, d))
    assert_matches(current_hourly_odds(spark, str(out)), rates.HOURLY_ODDS_SQL, sf0001)


def test_ingest_stream_equals_batch_once_each(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    drops = [(f, half) for f in files for half in (0, 1)]

    def stage(i, drop):
        f, half = drop
        one = lines.filter(F.col("file_name") == f)
        last = one.agg(F.max("line_no")).first()[0]
        part = one.filter((F.col("line_no") > last / 2) == (half == 1))
        part.coalesce(1).write.parquet(str(src / f"drop-{i:03d}"))

    stage(0, drops[0])

    def start():
        return start_ingest(spark, f"{src}/*", str(out), str(ckpt))

    _run(start, drops[1:], lambda i, d: stage(i + 1, d))
    streamed = ingested_rows(spark, str(out))
    batch, batch_q = ingest.ingest_lines(lines, str(tmp_path / "batch"))
    cols = batch.columns
    assert streamed.select(*cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(*cols)).count() == 0
    q = quarantined_lines(spark, str(out))
    assert q.count() == batch_q.count() == q.select("file_name", "line_no").distinct().count()
