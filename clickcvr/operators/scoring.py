"""A saved model that scores a click from the click alone.

Besides the trees the scorer keeps what earlier days tell about every item,
shop, user and level.  Nothing is counted over the clicks to be scored, so a
score does not depend on what else arrives, and the same scorer serves tables
and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import LABEL, PRESET, LogConfig
from clickcvr.functions.lists import predicted_properties, token_count
from clickcvr.functions.time import day_index, in_days, local_hour
from clickcvr.operators.boosting import BoostedModel, boost
from clickcvr.operators.history import HISTORY_KEYS, attach_history, daily_counts
from clickcvr.session import cut_lineage

OWN_COLUMNS = (
    "item_price_level", "item_sales_level", "item_collected_level", "item_pv_level",
    "user_gender_id", "user_age_level", "user_occupation_id", "user_star_level", "context_page_id",
    "shop_review_num_level", "shop_review_positive_rate", "shop_star_level", "shop_score_service",
    "shop_score_delivery", "shop_score_description")
PAST = tuple(f"{k}_{c}" for k in HISTORY_KEYS for c in ("rate", "share"))
FEATURES = (*OWN_COLUMNS, "hour", "item_properties", "search_entries", "wanted_properties",
            "matched_properties", *PAST)
# Every click has this key, so its history is that of the whole log.
_ALL = {"all": "__all"}
# A rate counts as if this many clicks at the log's own rate had come before.
PRIOR_CLICKS = 20.0


def _past_features() -> dict[str, Column]:
    """Smoothed conversion rate of each key, and its share of all clicks, on earlier days."""
    usual = F.try_divide(F.col("all_conversions"), F.col("all_clicks"))
    out = {}
    for k in HISTORY_KEYS:
        clicks, bought = F.col(f"{k}_clicks"), F.col(f"{k}_conversions")
        out[f"{k}_rate"] = (bought + PRIOR_CLICKS * usual) / (clicks + PRIOR_CLICKS)
        out[f"{k}_share"] = F.try_divide(clicks, F.col("all_clicks"))
    return out


def click_features(clicks: DataFrame, counts: DataFrame, cfg: LogConfig = PRESET,
                   keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` of every click, its ``FEATURES``, and ``item_clicks``, ``user_clicks``.

    ``counts`` are daily counts of labelled clicks; only those of days before
    the click's own are used.  What is unknown is NULL.
    """
    wanted = predicted_properties("predict_category_property")
    held = F.split("item_property_list", ";", -1)
    keys = HISTORY_KEYS | _ALL
    own = [c for c in dict.fromkeys([*keep, *OWN_COLUMNS, *HISTORY_KEYS.values()])]
    rows = clicks.select(
        *own, F.lit(0).alias(_ALL["all"]), day_index("context_timestamp", cfg).alias("day"),
        local_hour("context_timestamp", cfg.tz).alias("hour"),
        token_count("item_property_list").alias("item_properties"),
        token_count("predict_category_property").alias("search_entries"),
        F.size(wanted).alias("wanted_properties"),
        F.size(F.array_intersect(wanted, held)).alias("matched_properties"))
    past = attach_history(rows, counts, keys).withColumns(_past_features())
    return past.select(*keep, *[c for c in (*FEATURES, "item_clicks", "user_clicks")
                                if c not in keep])


@dataclass(frozen=True)
class ClickScorer:
    """The trees and the history that they look up."""

    model: BoostedModel
    counts: DataFrame
    cfg: LogConfig = PRESET

    def score(self, clicks: DataFrame, keep: Sequence[str], name: str = "predicted_score"
              ) -> DataFrame:
        """``keep`` and the purchase probability of every click; none is dropped."""
        rows = click_features(clicks, self.counts, self.cfg, keep)
        return rows.select(*keep, self.model.probability().alias(name))

    def save(self, path: str) -> None:
        self.model.save(self.counts.sparkSession, f"{path}/trees")
        self.counts.write.parquet(f"{path}/history")

    @classmethod
    def load(cls, spark: SparkSession, path: str, cfg: LogConfig = PRESET) -> ClickScorer:
        return cls(BoostedModel.load(spark, f"{path}/trees"),
                   spark.read.parquet(f"{path}/history"), cfg)


def fit_scorer(labelled: DataFrame, cleaned: DataFrame, train_days: Sequence[int],
               tune_days: Sequence[int], cfg: LogConfig = PRESET) -> tuple[ClickScorer, float]:
    """A scorer trained on all given days, and its loss on ``tune_days`` before these were added.

    The tree count is the best on ``tune_days`` for trees of ``train_days``.
    Trees are trained on ``cleaned`` rows; the history counts all ``labelled``
    ones.  Labels of other days are not used.
    """
    day = day_index("context_timestamp", cfg).alias("day")
    past = labelled.filter(in_days([*train_days, *tune_days], cfg)).select(
        day, LABEL, F.lit(0).alias(_ALL["all"]), *HISTORY_KEYS.values())
    counts = daily_counts(past, HISTORY_KEYS | _ALL)
    rows = cleaned.filter(in_days([*train_days, *tune_days], cfg))
    rows = cut_lineage(click_features(rows.withColumn("__day", day), counts, cfg,
                                      ["__day", LABEL]), "scorer_rows")
    tuned = boost(rows.filter(F.col("__day").isin(*train_days)), FEATURES, cfg.trees, LABEL,
                  rows.filter(F.col("__day").isin(*tune_days)), refit=rows)
    return ClickScorer(tuned.refitted, counts, cfg), tuned.curve[tuned.best_iter - 1]
