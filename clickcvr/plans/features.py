"""Jobs that derive per-row features and the model matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcvr.config import ENCODED_FEATURES, LABEL, MODEL_FEATURES, PRESET, ROW_SEQ, \
    SCALED_FEATURES, LogConfig
from clickcvr.functions.time import day_index, in_days, local_hour
from clickcvr.operators import cleaning
from clickcvr.operators import features as feat
from clickcvr.operators.matrix import apply_label_codes, fit_label_codes, minmax_scale
from clickcvr.operators.stats import StatMaps, fit_stat_maps
from clickcvr.plans.sql import ALL_SPLITS, DAY, HOUR, N0, N1
from clickcvr.session import work_path, write_and_reload
from clickcvr.sources.tables import (read_all_splits, read_row_blocklist, read_shop_blocklist,
                                     read_test, read_train)


def _timed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_all_splits(spark, data_dir)
    return rows.withColumn("day", day_index("context_timestamp")).withColumn(
        "hour", local_hour("context_timestamp"))


def user_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's user's clicks on the same day, over all splits together."""
    rows = _timed_all(spark, data_dir).select("split", ROW_SEQ, "user_id", "day")
    return feat.user_day_count(rows)


USER_DAY_COUNT_SQL = f"""
SELECT split, row_seq, user_id, day, count(*) OVER (PARTITION BY user_id, day) AS user_count
FROM (SELECT *, {DAY} AS day FROM {ALL_SPLITS})
"""


def item_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's item's clicks on the same day, over all splits together."""
    rows = _timed_all(spark, data_dir).select("split", ROW_SEQ, "item_id", "day")
    return feat.item_day_count(rows)


ITEM_DAY_COUNT_SQL = f"""
SELECT split, row_seq, item_id, day, count(*) OVER (PARTITION BY item_id, day) AS item_count
FROM (SELECT *, {DAY} AS day FROM {ALL_SPLITS})
"""


def user_item_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the user's previous click on the same item and on the same shop."""
    rows = read_all_splits(spark, data_dir).select(
        "split", ROW_SEQ, "user_id", "item_id", "shop_id", "context_timestamp")
    rows = feat.seconds_since_previous(rows, ["user_id", "item_id"], "seconds_since_item")
    rows = feat.seconds_since_previous(rows, ["user_id", "shop_id"], "seconds_since_shop")
    return rows.select("split", ROW_SEQ, "seconds_since_item", "seconds_since_shop")


def _gap_sql(key: str) -> str:
    return f"""CASE WHEN user_id IS NOT NULL AND {key} IS NOT NULL THEN context_timestamp
         - max(context_timestamp) OVER (PARTITION BY user_id, {key} ORDER BY context_timestamp
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END"""


USER_ITEM_SEQUENCE_FEATURES_SQL = f"""
SELECT split, row_seq, {_gap_sql('item_id')} AS seconds_since_item,
       {_gap_sql('shop_id')} AS seconds_since_shop
FROM {ALL_SPLITS}
"""


def user_shop_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burst flags of (day, user, shop) click groups above the per-day threshold."""
    rows = _timed_all(spark, data_dir).select("split", ROW_SEQ, "day", "user_id", "shop_id")
    return feat.user_shop_burst(rows).select(
        "split", ROW_SEQ, "day", "effe_th", "user_shop_count", "user_shop_count_count")


USER_SHOP_BURST_SQL = f"""
WITH t AS (SELECT *, {DAY} AS day FROM {ALL_SPLITS}),
c AS (SELECT *, count(*) OVER (PARTITION BY day, user_id, shop_id) AS c FROM t),
cc AS (SELECT *, ln(count(*) OVER (PARTITION BY day, c)) AS cc,
              CASE WHEN day IN (2, 3, 4, 6, 7) THEN 2 ELSE 3 END AS effe_th FROM c)
SELECT split, row_seq, day, effe_th,
       CASE WHEN c > effe_th THEN c ELSE 0 END AS user_shop_count,
       CASE WHEN c > effe_th THEN cc ELSE 0.0 END AS user_shop_count_count
FROM cc
"""


def _maps(spark: SparkSession, data_dir: str, cfg: LogConfig = PRESET) -> StatMaps:
    _, maps = fit_stat_maps(spark, read_train(spark, data_dir), work_path(spark, "stat_maps"),
                            cfg)
    return maps


def _day_maps(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    maps = _maps(spark, data_dir)
    rows = _timed_all(spark, data_dir).filter(in_days(range(1, 9)))
    return feat.attach_day_maps(rows, maps, PRESET, mode).select(
        "split", ROW_SEQ, "day", "hour_count", "collected_level_count")


def attach_day_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly odds and collected-level count of day (day mod 7) + 1, for days 1..8."""
    return _day_maps(spark, data_dir, "rotate")


def attach_previous_day_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly odds and collected-level count of the day before (leak-free lookup)."""
    return _day_maps(spark, data_dir, "previous")


def _day_maps_sql(lookup: str) -> str:
    return f"""
WITH t AS (SELECT *, {DAY} AS day, {HOUR} AS hour FROM ad_train),
h AS (SELECT day, hour, CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / {N0} END AS hour_count
      FROM t WHERE day BETWEEN 1 AND 7 GROUP BY day, hour),
l AS (SELECT day, item_collected_level, count(*) AS collected_level_count
      FROM t WHERE day BETWEEN 1 AND 7 GROUP BY day, item_collected_level),
r AS (SELECT *, {DAY} AS day, {HOUR} AS hour, {lookup} AS m FROM {ALL_SPLITS})
SELECT r.split, r.row_seq, r.day, h.hour_count, l.collected_level_count
FROM r LEFT JOIN h ON h.day = r.m AND h.hour = r.hour
       LEFT JOIN l ON l.day = r.m AND l.item_collected_level = r.item_collected_level
WHERE r.day BETWEEN 1 AND 8
"""


ATTACH_DAY_MAPS_SQL = _day_maps_sql(f"({DAY} % 7) + 1")
ATTACH_PREVIOUS_DAY_MAPS_SQL = _day_maps_sql(f"{DAY} - 1")


def attach_stat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, shop-star and gender rates of each row's keys, fitted on the raw labelled log."""
    maps = _maps(spark, data_dir)
    return feat.attach_stat_maps(read_all_splits(spark, data_dir), maps).select(
        "split", ROW_SEQ, "item_price_rate", "shop_star_rate", "gender_trade_rate")


ATTACH_STAT_MAPS_SQL = f"""
WITH p AS (SELECT item_price_level,
                  CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END AS r
           FROM ad_train GROUP BY ALL),
s AS (SELECT shop_star_level,
             CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) ELSE 0.0 END AS r
      FROM ad_train GROUP BY ALL),
g AS (SELECT user_gender_id, CASE WHEN {N1} > 0 AND {N0} > 0 THEN {N1} / ({N0} + {N1}) END AS r
      FROM ad_train GROUP BY ALL)
SELECT a.split, a.row_seq, p.r AS item_price_rate, s.r AS shop_star_rate,
       g.r AS gender_trade_rate
FROM {ALL_SPLITS} a LEFT JOIN p USING (item_price_level) LEFT JOIN s USING (shop_star_level)
     LEFT JOIN g USING (user_gender_id)
"""


def feature_table(spark: SparkSession, data_dir: str, cfg: LogConfig = PRESET,
                  out: str | None = None, write_cleaned: bool = False) -> DataFrame:
    """Maps on the raw labelled log; cleaned labelled rows and all test rows -> features.

    The feature table is written and read back: it feeds scaling, encoding
    and training, which scan it several times.  ``write_cleaned`` also keeps
    the cleaned labelled table as a table of its own.
    """
    train = read_train(spark, data_dir)
    test = read_test(spark, data_dir)
    if cfg.sentinel_as_null:
        train = cleaning.sentinel_to_null(train)
        test = cleaning.sentinel_to_null(test)
    cleaned = cleaning.clean_labelled(train, read_row_blocklist(spark, data_dir),
                                      read_shop_blocklist(spark, data_dir), cfg)
    if write_cleaned:
        cleaned = write_and_reload(cleaned.select(*train.columns),
                                   work_path(spark, "clean_labelled"))
    if cfg.fit_on == "raw_labelled":
        fit_rows = train
    elif cfg.fit_on == "clean_train":
        fit_rows = cleaned.filter(day_index("context_timestamp", cfg).isin(*cfg.train_days))
    else:
        raise ValueError(f"fit_on must be 'raw_labelled' or 'clean_train', not {cfg.fit_on!r}")
    _, maps = fit_stat_maps(spark, fit_rows, work_path(spark, "stat_maps"), cfg)
    labelled = cleaned.select(F.lit("train").alias("split"), *train.columns)
    rows = labelled.unionByName(test, allowMissingColumns=True)
    features = feat.build_features(rows, maps, cfg)
    return write_and_reload(features, out or work_path(spark, "features"))


def build_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40-column per-row feature table of labelled days 1..7 and the test day."""
    return feature_table(spark, data_dir)


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw columns min-max scaled per role (train, validation, test), -1 included."""
    cols = ["shop_review_num_level", "shop_review_positive_rate", "shop_score_service",
            "item_sales_level", "item_pv_level"]
    rows = read_all_splits(spark, data_dir).withColumn("day", day_index("context_timestamp"))
    test_tables = F.col("split").isin("test_a", "test_b")
    d = F.col("day")
    role = (F.when((F.col("split") == "train") & d.isin(*PRESET.train_days), F.lit("train"))
            .when((F.col("split") == "train") & d.isin(*PRESET.validation_days),
                  F.lit("validation"))
            .when(test_tables & d.isin(*PRESET.test_days), F.lit("test")))
    roled = rows.withColumn("role", role).filter(F.col("role").isNotNull())
    scaled = minmax_scale(roled.select(F.col("split").alias("source"), ROW_SEQ, "role", *cols),
                          cols, "role")
    return scaled


def _scale_sql() -> str:
    cols = ["shop_review_num_level", "shop_review_positive_rate", "shop_score_service",
            "item_sales_level", "item_pv_level"]
    exprs = ", ".join(
        f"CASE WHEN max({c}) OVER w = min({c}) OVER w THEN 0.0 ELSE "
        f"({c} - min({c}) OVER w) / (max({c}) OVER w - min({c}) OVER w) END AS {c}"
        for c in cols)
    return f"""
WITH t AS (SELECT *, {DAY} AS day FROM {ALL_SPLITS}),
r AS (SELECT *, CASE WHEN split = 'train' AND day BETWEEN 1 AND 6 THEN 'train'
                     WHEN split = 'train' AND day = 7 THEN 'validation'
                     WHEN split <> 'train' AND day = 8 THEN 'test' END AS role FROM t)
SELECT split AS source, row_seq, role, {exprs}
FROM r WHERE role IS NOT NULL WINDOW w AS (PARTITION BY role)
"""


MINMAX_SCALE_FEATURES_SQL = _scale_sql()

# Id columns coded by string rank over all splits.
CODED_ID_COLUMNS = ("item_id", "item_brand_id", "item_city_id", "user_id", "user_age_level",
                    "user_occupation_id", "context_page_id", "shop_id")


def label_encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(column_name, value, code)``: dense string-order codes of the id columns."""
    return fit_label_codes(read_all_splits(spark, data_dir), CODED_ID_COLUMNS)


LABEL_ENCODE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, "
    f"CAST(row_number() OVER (ORDER BY v COLLATE \"C\") - 1 AS BIGINT) AS code "
    f"FROM (SELECT DISTINCT CAST({c} AS VARCHAR) AS v FROM {ALL_SPLITS})"
    for c in CODED_ID_COLUMNS
)


def model_matrix(features: DataFrame, scale_by: str | None = "role") -> DataFrame:
    """The 34-feature matrix with ``split``, ``row_seq``, ``role``, ``instance_id`` and label.

    19 columns are min-max scaled per ``scale_by`` group (per role, as the
    preset does; ``None`` fits one scaler over all rows), 15 are coded
    by string rank over all roles together; NULL becomes -1 afterwards, since
    the tree learner rejects missing values.
    """
    scaled = minmax_scale(features, SCALED_FEATURES, scale_by)
    codes = fit_label_codes(scaled, ENCODED_FEATURES)
    coded = apply_label_codes(scaled, codes, ENCODED_FEATURES, ["split", ROW_SEQ])
    return coded.select(
        "split", ROW_SEQ, "role", "instance_id", LABEL,
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in MODEL_FEATURES])


def build_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features -> the 34-feature model matrix, written as a table."""
    features = feature_table(spark, data_dir)
    return write_and_reload(model_matrix(features, PRESET.scale_by),
                            work_path(spark, "model_matrix"))
