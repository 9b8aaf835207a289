"""Data-quality and profiling jobs over the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickcvr.config import CLICK_COLUMNS, LABEL, LEVEL_COLUMNS, ROW_SEQ
from clickcvr.functions.missing import is_missing
from clickcvr.functions.time import local_time_string
from clickcvr.operators import profiling
from clickcvr.operators.joins import attach_group_count
from clickcvr.plans.sql import ALL_SPLITS
from clickcvr.sources.tables import read_all_splits, read_train

# Numeric columns of the labelled table other than its position column.
NUMERIC_COLUMNS = tuple(c for c in (*CLICK_COLUMNS, LABEL)
                        if c not in ("item_category_list", "item_property_list",
                                     "predict_category_property"))
TEXT_COLUMNS = ("item_category_list", "item_property_list", "predict_category_property")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct ids and share of all rows per split, and a total row (split NULL)."""
    agg = read_all_splits(spark, data_dir).rollup("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("instance_id").alias("distinct_ids"))
    # The rollup result is one row per split plus the total row, so this
    # window over all of it holds a handful of rows.
    total = F.max(F.when(F.col("split").isNull(), F.col("rows"))).over(Window.partitionBy())
    return agg.select("split", "rows", "distinct_ids",
                      (F.col("rows").cast("double") / total).alias("share"))


SPLIT_SIZES_SQL = f"""
SELECT split, count(*) AS rows, count(DISTINCT instance_id) AS distinct_ids,
       count(*) / (SELECT count(*) FROM {ALL_SPLITS}) AS share
FROM {ALL_SPLITS} GROUP BY ROLLUP (split)
"""


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column and split scope; columns whose train, test_b and test counts
    agree are hidden."""
    counts = profiling.cardinality_by_split(read_all_splits(spark, data_dir), CLICK_COLUMNS)
    same = (F.col("train_count") == F.col("test_b_count")) & (
        F.col("test_b_count") == F.col("test_count"))
    return counts.filter(~same).select(
        "column_name", "all_count", "train_count", "test_count", "test_a_count", "test_b_count",
        (F.col("train_count") + F.col("test_count")).alias("train_plus_test"))


def _cardinality_sql() -> str:
    parts = []
    for c in CLICK_COLUMNS:
        v = f"CAST({c} AS VARCHAR)"
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"CAST(count(DISTINCT {v}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) a, "
            f"CAST(count(DISTINCT CASE WHEN split = 'train' THEN {v} END) + "
            f"max(CASE WHEN split = 'train' AND {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) tr, "
            f"CAST(count(DISTINCT CASE WHEN split <> 'train' THEN {v} END) + "
            f"max(CASE WHEN split <> 'train' AND {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) te, "
            f"CAST(count(DISTINCT CASE WHEN split = 'test_a' THEN {v} END) + "
            f"max(CASE WHEN split = 'test_a' AND {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) ta, "
            f"CAST(count(DISTINCT CASE WHEN split = 'test_b' THEN {v} END) + "
            f"max(CASE WHEN split = 'test_b' AND {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) tb "
            f"FROM {ALL_SPLITS}")
    union = "\nUNION ALL\n".join(parts)
    return (f"SELECT column_name, a AS all_count, tr AS train_count, te AS test_count, "
            f"ta AS test_a_count, tb AS test_b_count, tr + te AS train_plus_test "
            f"FROM ({union}) WHERE NOT (tr = tb AND tb = te)")


CARDINALITY_REPORT_SQL = _cardinality_sql()


def approx_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of every click column per split scope (about 1% error)."""
    return profiling.approx_cardinality_by_split(read_all_splits(spark, data_dir), CLICK_COLUMNS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated click ids: how many, their rows, the entities they touch and their rate."""
    train = read_train(spark, data_dir).select(ROW_SEQ, "instance_id", "shop_id", "user_id",
                                               "item_id", LABEL)
    counted = attach_group_count(train, ["instance_id"], "__n")
    rep = F.col("__n") > 1

    def among_repeated(c):
        return F.when(rep, F.col(c))

    summary = counted.agg(
        F.count_distinct(among_repeated("instance_id")).alias("repeated_ids"),
        F.count_if(rep).alias("rows"),
        F.count_distinct(among_repeated("shop_id")).alias("shops"),
        F.count_distinct(among_repeated("user_id")).alias("users"),
        F.count_distinct(among_repeated("item_id")).alias("items"),
        F.avg(among_repeated(LABEL).cast("double")).alias("repeated_rate"),
        F.avg(F.col(LABEL).cast("double")).alias("overall_rate"))
    return summary.select(
        "repeated_ids", "rows", (F.col("rows") - F.col("repeated_ids")).alias("surplus_rows"),
        "shops", "users", "items", "repeated_rate", "overall_rate")


DUPLICATE_AUDIT_SQL = """
WITH r AS (SELECT * FROM ad_train QUALIFY count(*) OVER (PARTITION BY instance_id) > 1)
SELECT count(DISTINCT instance_id) AS repeated_ids, count(*) AS rows,
       count(*) - count(DISTINCT instance_id) AS surplus_rows, count(DISTINCT shop_id) AS shops,
       count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       avg(is_trade) AS repeated_rate, (SELECT avg(is_trade) FROM ad_train) AS overall_rate
FROM r
"""


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last click per split, as epoch seconds and as local (UTC+8) time."""
    agg = read_all_splits(spark, data_dir).groupBy("split").agg(
        F.min("context_timestamp").alias("first_ts"), F.max("context_timestamp").alias("last_ts"))
    return agg.select("split", "first_ts", "last_ts",
                      local_time_string("first_ts").alias("first_local"),
                      local_time_string("last_ts").alias("last_local"))


TIME_RANGE_SQL = f"""
SELECT split, min(context_timestamp) AS first_ts, max(context_timestamp) AS last_ts,
       strftime(make_timestamp((min(context_timestamp) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S')
         AS first_local,
       strftime(make_timestamp((max(context_timestamp) + 28800) * 1000000), '%Y-%m-%d %H:%M:%S')
         AS last_local
FROM {ALL_SPLITS} GROUP BY split
"""


def _missing_sql(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f"({c} IS NULL OR {c} = '-1')"
    return f"({c} IS NULL OR {c} = -1)"


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL-or-code counts per split and column, with share and rank within the split."""
    counts = profiling.missing_counts(read_all_splits(spark, data_dir), CLICK_COLUMNS, ["split"])
    with_share = counts.withColumn("share", F.col("missing") / F.col("rows"))
    # At most (splits x columns) rows: the window per split holds one row per column.
    w = Window.partitionBy("split").orderBy(F.desc("missing"), F.asc("column_name"))
    return with_share.select("split", "column_name", "missing", "rows", "share",
                             F.row_number().over(w).cast("int").alias("rank"))


MISSING_BY_COLUMN_SQL = "SELECT split, column_name, missing, rows, missing / rows AS share, " \
    "CAST(row_number() OVER (PARTITION BY split ORDER BY missing DESC, column_name) AS INTEGER) " \
    "AS rank FROM (" + "\nUNION ALL\n".join(
        f"SELECT split, '{c}' AS column_name, CAST(count_if({_missing_sql(c)}) AS BIGINT) AS missing, "
        f"count(*) AS rows FROM {ALL_SPLITS} GROUP BY split" for c in CLICK_COLUMNS) + ")"


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fields per labelled row, ranked worst first (ties by position)."""
    train = read_train(spark, data_dir)
    per_row = train.select(ROW_SEQ, profiling.missing_per_row(train, CLICK_COLUMNS).alias("missing"))
    return profiling.rank_rows(per_row, [F.desc("missing"), F.asc(ROW_SEQ)], "rank", "long")


_MISSING_ROW_EXPR = " + ".join(f"CAST({_missing_sql(c)} AS INTEGER)" for c in CLICK_COLUMNS)

MISSING_BY_ROW_SQL = f"""
SELECT row_seq, CAST({_MISSING_ROW_EXPR} AS INTEGER) AS missing,
       row_number() OVER (ORDER BY {_MISSING_ROW_EXPR} DESC, row_seq) AS rank
FROM ad_train
"""


def missing_row_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per number of missing fields, for counts above 0."""
    train = read_train(spark, data_dir)
    per_row = train.select(profiling.missing_per_row(train, CLICK_COLUMNS).alias("missing"))
    return per_row.filter(F.col("missing") > 0).groupBy("missing").agg(
        F.count(F.lit(1)).alias("rows"))


MISSING_ROW_HISTOGRAM_SQL = f"""
SELECT missing, count(*) AS rows FROM (
  SELECT CAST({_MISSING_ROW_EXPR} AS INTEGER) AS missing FROM ad_train)
WHERE missing > 0 GROUP BY missing
"""


def missing_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows and conversions where missing and where present, with their rates."""
    train = read_train(spark, data_dir)
    conv = F.col(LABEL) == 1
    aggs = [F.count(F.lit(1)).alias("__rows"), F.count_if(conv).alias("__conv")]
    for c in CLICK_COLUMNS:
        m = is_missing(train, c)
        aggs += [F.count_if(m).alias(f"{c}__m"), F.count_if(m & conv).alias(f"{c}__mc")]
    wide = train.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("rows_missing"),
                     F.col(f"{c}__mc").alias("conv_missing")) for c in CLICK_COLUMNS]
    long = wide.select("__rows", "__conv", F.explode(F.array(*rows)).alias("r")).select(
        "__rows", "__conv", "r.*")
    present = F.col("__rows") - F.col("rows_missing")
    present_conv = F.col("__conv") - F.col("conv_missing")
    return long.select(
        "column_name", "rows_missing", "conv_missing",
        F.try_divide(F.col("conv_missing").cast("double"), F.col("rows_missing").cast("double"))
        .alias("rate_missing"),
        present.alias("rows_present"), present_conv.alias("conv_present"),
        F.try_divide(present_conv.cast("double"), present.cast("double")).alias("rate_present"))


MISSING_VS_LABEL_SQL = "SELECT column_name, rows_missing, conv_missing, " \
    "CASE WHEN rows_missing > 0 THEN conv_missing / rows_missing END AS rate_missing, " \
    "rows_present, conv_present, " \
    "CASE WHEN rows_present > 0 THEN conv_present / rows_present END AS rate_present FROM (" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({_missing_sql(c)}) AS BIGINT) AS rows_missing, "
        f"CAST(count_if({_missing_sql(c)} AND is_trade = 1) AS BIGINT) AS conv_missing, "
        f"CAST(count_if(NOT {_missing_sql(c)}) AS BIGINT) AS rows_present, "
        f"CAST(count_if(NOT {_missing_sql(c)} AND is_trade = 1) AS BIGINT) AS conv_present "
        f"FROM ad_train" for c in CLICK_COLUMNS) + ")"


SHOP_SCORES = ("shop_score_service", "shop_score_delivery", "shop_score_description")
USER_PROFILE = ("user_gender_id", "user_age_level", "user_occupation_id", "user_star_level")


def jointly_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing all three shop scores (converted rows) or all four user attributes."""
    train = read_train(spark, data_dir)
    conv = F.col(LABEL) == 1
    shop = conv
    for c in SHOP_SCORES:
        shop = shop & is_missing(train, c)
    user = F.lit(True)
    for c in USER_PROFILE:
        user = user & is_missing(train, c)
    wide = train.agg(F.count_if(shop).alias("s"), F.count_if(shop & conv).alias("sc"),
                     F.count_if(user).alias("u"), F.count_if(user & conv).alias("uc"))
    return wide.select(F.explode(F.array(
        F.struct(F.lit("shop_scores").alias("group_name"), F.col("s").alias("rows"),
                 F.col("sc").alias("conversions")),
        F.struct(F.lit("user_profile").alias("group_name"), F.col("u").alias("rows"),
                 F.col("uc").alias("conversions")))).alias("r")).select("r.*")


JOINTLY_MISSING_SQL = f"""
SELECT 'shop_scores' AS group_name,
       CAST(count_if(is_trade = 1 AND {' AND '.join(_missing_sql(c) for c in SHOP_SCORES)})
            AS BIGINT) AS rows,
       CAST(count_if(is_trade = 1 AND {' AND '.join(_missing_sql(c) for c in SHOP_SCORES)})
            AS BIGINT) AS conversions
FROM ad_train
UNION ALL
SELECT 'user_profile',
       CAST(count_if({' AND '.join(_missing_sql(c) for c in USER_PROFILE)}) AS BIGINT),
       CAST(count_if(is_trade = 1 AND {' AND '.join(_missing_sql(c) for c in USER_PROFILE)})
            AS BIGINT)
FROM ad_train
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column."""
    return profiling.describe(read_train(spark, data_dir), NUMERIC_COLUMNS)


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c}::DOUBLE) AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c}::DOUBLE) AS max FROM ad_train"
    for c in NUMERIC_COLUMNS)


def approx_describe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of every numeric labelled column (rank error <= 0.01%)."""
    return profiling.approx_quantiles(read_train(spark, data_dir), NUMERIC_COLUMNS,
                                      [0.1, 0.25, 0.5, 0.75, 0.9])


def label_correlation(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Pearson matrix of the label and the nine columns most (signed) correlated with it.

    Two scans: correlations with the label pick the columns (a list of at
    most 23 names reaches the driver), then the matrix of the chosen ten.
    """
    train = read_train(spark, data_dir)
    others = [c for c in NUMERIC_COLUMNS if c != LABEL]
    with_label = profiling.pairwise_correlation(train, [(c, LABEL) for c in others]).collect()
    ranked = sorted(with_label, key=lambda r: (r["corr"] is None,
                                               -(r["corr"] or 0.0), r["col_a"]))
    chosen = [LABEL] + [r["col_a"] for r in ranked[: top - 1]]
    return profiling.correlation_matrix(train, chosen)


def functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold by several shops and users seen with several genders, over all splits."""
    rows = read_all_splits(spark, data_dir)
    parts = []
    for key, dep in (("item_id", "shop_id"), ("user_id", "user_gender_id")):
        parts.append(profiling.dependency_violations(rows, key, dep).select(
            F.lit(f"{key}->{dep}").alias("dependency"), F.col(key).cast("long").alias("key_value"),
            "distinct_values", "rows"))
    return parts[0].unionByName(parts[1])


FUNCTIONAL_DEPENDENCY_SQL = f"""
SELECT 'item_id->shop_id' AS dependency, item_id AS key_value,
       count(DISTINCT shop_id) AS distinct_values, count(*) AS rows
FROM {ALL_SPLITS} GROUP BY item_id HAVING count(DISTINCT shop_id) > 1
UNION ALL
SELECT 'user_id->user_gender_id', user_id, count(DISTINCT user_gender_id), count(*)
FROM {ALL_SPLITS} GROUP BY user_id HAVING count(DISTINCT user_gender_id) > 1
"""


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in both test deliveries, with their row count in each (one aggregation)."""
    rows = read_all_splits(spark, data_dir).filter(F.col("split").isin("test_a", "test_b"))
    agg = rows.groupBy("user_id").agg(F.count_if(F.col("split") == "test_a").alias("rows_a"),
                                      F.count_if(F.col("split") == "test_b").alias("rows_b"))
    return agg.filter((F.col("rows_a") > 0) & (F.col("rows_b") > 0))


SPLIT_OVERLAP_SQL = """
SELECT a.user_id, a.n AS rows_a, b.n AS rows_b
FROM (SELECT user_id, count(*) AS n FROM ad_test_a GROUP BY user_id) a
JOIN (SELECT user_id, count(*) AS n FROM ad_test_b GROUP BY user_id) b USING (user_id)
"""


def unseen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, shops and price levels seen only in test, or only in train."""
    rows = read_all_splits(spark, data_dir).select(
        "split", *[F.col(c).cast("long").alias(c) for c in ("item_id", "shop_id",
                                                            "item_price_level")])
    long = rows.unpivot(["split"], ["item_id", "shop_id", "item_price_level"],
                        "key_name", "key_value")
    agg = long.groupBy("key_name", "key_value").agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") != "train").alias("te"))
    test_only = agg.filter((F.col("te") > 0) & (F.col("tr") == 0)).select(
        "key_name", F.lit("test_only").alias("direction"), "key_value", F.col("te").alias("rows"))
    train_only = agg.filter((F.col("tr") > 0) & (F.col("te") == 0)).select(
        "key_name", F.lit("train_only").alias("direction"), "key_value", F.col("tr").alias("rows"))
    return test_only.unionByName(train_only)


UNSEEN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS key_name, dir AS direction, CAST({k} AS BIGINT) AS key_value, "
    f"CASE WHEN dir = 'test_only' THEN te ELSE tr END AS rows FROM ("
    f"SELECT {k}, CAST(count_if(split = 'train') AS BIGINT) AS tr, "
    f"CAST(count_if(split <> 'train') AS BIGINT) AS te FROM {ALL_SPLITS} GROUP BY {k}), "
    f"(SELECT unnest(['test_only', 'train_only']) AS dir) "
    f"WHERE (dir = 'test_only' AND te > 0 AND tr = 0) OR (dir = 'train_only' AND tr > 0 AND te = 0)"
    for k in ("item_id", "shop_id", "item_price_level"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level column's values and their row counts, per split."""
    rows = read_all_splits(spark, data_dir).select(
        "split", *[F.col(c).cast("int").alias(c) for c in LEVEL_COLUMNS])
    long = rows.unpivot(["split"], list(LEVEL_COLUMNS), "column_name", "value")
    return long.filter(F.col("value").isNotNull()).groupBy("split", "column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"))


DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT split, '{c}' AS column_name, CAST({c} AS INTEGER) AS value, count(*) AS rows "
    f"FROM {ALL_SPLITS} WHERE {c} IS NOT NULL GROUP BY split, {c}" for c in LEVEL_COLUMNS)


def level_ratio_across_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-to-train row ratio per shop star level present on both sides."""
    agg = read_all_splits(spark, data_dir).groupBy("shop_star_level").agg(
        F.count_if(F.col("split") == "train").alias("train_count"),
        F.count_if(F.col("split") != "train").alias("test_count"))
    return agg.filter((F.col("train_count") > 0) & (F.col("test_count") > 0)).withColumn(
        "ratio", F.col("test_count") / F.col("train_count"))


LEVEL_RATIO_ACROSS_SPLITS_SQL = """
SELECT shop_star_level, tr.n AS train_count, te.n AS test_count, te.n / tr.n AS ratio
FROM (SELECT shop_star_level, count(*) AS n FROM ad_train GROUP BY ALL) tr
JOIN (SELECT shop_star_level, count(*) AS n FROM
        (SELECT shop_star_level FROM ad_test_a UNION ALL SELECT shop_star_level FROM ad_test_b)
      GROUP BY ALL) te USING (shop_star_level)
"""


def value_counts_across_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows per price level side by side (NULL where absent), ranked by train."""
    agg = read_all_splits(spark, data_dir).groupBy("item_price_level").agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") != "train").alias("te"))
    side = agg.select("item_price_level",
                      F.when(F.col("tr") > 0, F.col("tr")).alias("train_count"),
                      F.when(F.col("te") > 0, F.col("te")).alias("test_count"))
    return profiling.rank_rows(side, [F.desc_nulls_last("train_count"),
                                      F.asc("item_price_level")])


VALUE_COUNTS_ACROSS_SPLITS_SQL = """
SELECT item_price_level, tr.n AS train_count, te.n AS test_count,
       CAST(row_number() OVER (ORDER BY tr.n DESC NULLS LAST, item_price_level) AS INTEGER) AS rank
FROM (SELECT item_price_level, count(*) AS n FROM ad_train GROUP BY ALL) tr
FULL JOIN (SELECT item_price_level, count(*) AS n FROM
        (SELECT item_price_level FROM ad_test_a UNION ALL SELECT item_price_level FROM ad_test_b)
      GROUP BY ALL) te USING (item_price_level)
"""


def sorted_click_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with ``seq`` = position by shop, user, time and row (range-partitioned sort)."""
    train = read_train(spark, data_dir)
    return profiling.rank_rows(train, ["shop_id", "user_id", "context_timestamp", ROW_SEQ],
                               "seq", "long")


SORTED_CLICK_EXPORT_SQL = f"""
SELECT {', '.join((ROW_SEQ, *CLICK_COLUMNS, LABEL))},
       row_number() OVER (ORDER BY shop_id, user_id, context_timestamp, row_seq) AS seq
FROM ad_train
"""
