"""Jobs around the saved scorer: train and save it, and replay the last labelled day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import LABEL, PRESET, ROW_SEQ, LogConfig
from clickcvr.functions.rates import clipped_log_loss
from clickcvr.functions.time import in_days
from clickcvr.operators.cleaning import clean_labelled
from clickcvr.operators.ranking import with_global_index
from clickcvr.operators.scoring import ClickScorer, click_features, fit_scorer
from clickcvr.session import cut_lineage, work_path
from clickcvr.sources import sinks
from clickcvr.sources.tables import read_row_blocklist, read_shop_blocklist, read_train

_LOG = logging.getLogger(__name__)


def _cleaned(spark: SparkSession, data_dir: str, cfg: LogConfig) -> DataFrame:
    return cut_lineage(clean_labelled(read_train(spark, data_dir), read_row_blocklist(spark, data_dir),
                                      read_shop_blocklist(spark, data_dir), cfg), "cleaned")


def train_scorer(spark: SparkSession, data_dir: str, path: str, cfg: LogConfig = PRESET) -> float:
    """Tune on the last labelled day, train on all, save under ``path``; returns the tuned loss."""
    scorer, loss = fit_scorer(read_train(spark, data_dir), _cleaned(spark, data_dir, cfg),
                              cfg.train_days, cfg.validation_days, cfg)
    scorer.save(path)
    _LOG.info("scorer saved under %s, validation loss %.5f", path, loss)
    return loss


def replay_scores(spark: SparkSession, data_dir: str, cfg: LogConfig = PRESET
                  ) -> tuple[DataFrame, ClickScorer]:
    """Every click of the last labelled day, scored by a scorer that knows only earlier days."""
    train = read_train(spark, data_dir)
    scorer, _ = fit_scorer(train, _cleaned(spark, data_dir, cfg), cfg.train_days[:-1],
                           cfg.train_days[-1:], cfg)
    rows = click_features(train.filter(in_days(cfg.validation_days, cfg)), scorer.counts, cfg,
                          [ROW_SEQ, LABEL])
    return cut_lineage(rows.select(
        ROW_SEQ, LABEL, "hour", "item_price_level", (F.col("item_clicks") == 0).alias("new_item"),
        (F.col("user_clicks") == 0).alias("new_user"), scorer.model.probability().alias("p")),
        "replayed"), scorer


def replay_last_labelled_day(spark: SparkSession, data_dir: str,
                             cfg: LogConfig = PRESET) -> DataFrame:
    """Loss to expect on the test day, as a whole and by hour, price level and newness.

    The scoring job runs as if the last labelled day had no labels yet; its
    predictions are written beside the truth.  ``prior_log_loss`` is what the
    earlier days' conversion rate alone would give.
    """
    scored, _ = replay_scores(spark, data_dir, cfg)
    truth = with_global_index(scored.select("p", ROW_SEQ, LABEL), [ROW_SEQ], "index")
    sinks.write_validation_report(
        truth.select(F.col("p").alias("pred"), "index", F.col(LABEL).alias("truth")),
        work_path(spark, "replay_report"))
    prior = read_train(spark, data_dir).filter(in_days(cfg.train_days, cfg)).agg(
        F.avg(F.col(LABEL).cast("double"))).first()[0]
    segments = {"all": F.lit(0)} | {c: F.col(c).cast("int") for c in (
        "hour", "item_price_level", "new_item", "new_user")}
    entries = F.explode(F.array(*[F.struct(F.lit(n).alias("segment"), v.alias("segment_value"))
                                  for n, v in segments.items()]))
    return scored.select(entries.alias("s"), LABEL, "p").groupBy("s.segment", "s.segment_value").agg(
        F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("conversions"),
        F.avg("p").alias("mean_score"), F.avg(clipped_log_loss(LABEL, "p")).alias("log_loss"),
        F.avg(clipped_log_loss(LABEL, F.lit(prior))).alias("prior_log_loss"))
