"""Profiling operators: each returns a long-format DataFrame from a fixed number
of scans, however many columns it is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcvr.functions.missing import is_missing
from clickcvr.operators.matrix import unpivot_as_strings
from clickcvr.operators.ranking import exact_quantiles, with_global_index
from clickcvr.session import cut_lineage


def rank_rows(df: DataFrame, order, name: str = "rank", dtype: str = "int") -> DataFrame:
    """Add a 1-based rank in the total order ``order`` without a single-task window."""
    return with_global_index(df, order, "__pos").withColumn(
        name, (F.col("__pos") + 1).cast(dtype)).drop("__pos")


def cardinality_by_split(df: DataFrame, columns: Sequence[str], split: str = "split",
                         test_splits: Sequence[str] = ("test_a", "test_b")) -> DataFrame:
    """Distinct values per column in all rows, train, test and each test split (NULL counts).

    Values are unpivoted as text and reduced to one row per (column, value)
    with a presence flag per split; the counts are sums of those flags.
    """
    long = unpivot_as_strings(df, [split], columns)
    flags = long.groupBy("column_name", "value").agg(
        F.max((F.col(split) == "train").cast("int")).alias("in_train"),
        F.max(F.col(split).isin(*test_splits).cast("int")).alias("in_test"),
        *[F.max((F.col(split) == s).cast("int")).alias(f"in_{s}") for s in test_splits])
    return flags.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.sum("in_train").cast("long").alias("train_count"),
        F.sum("in_test").cast("long").alias("test_count"),
        *[F.sum(f"in_{s}").cast("long").alias(f"{s}_count") for s in test_splits])


def approx_cardinality_by_split(df: DataFrame, columns: Sequence[str], split: str = "split",
                                rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (NULL excluded) per column and split scope.

    Each value is reduced to a 64-bit hash and the rows are expanded to one
    ``(column, hash)`` row per column, then grouped by column with five
    sketches (all, train, test, test_a, test_b).  The sketches merge
    map-side; the final step holds one small group per column.
    """
    hashed = df.select(split, *[F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias(c)
                                for c in columns])
    long = hashed.unpivot([split], list(columns), "column_name", "h")
    s = F.col(split)
    scopes = {
        "all_count": F.lit(True),
        "train_count": s == "train",
        "test_count": s.isin("test_a", "test_b"),
        "test_a_count": s == "test_a",
        "test_b_count": s == "test_b",
    }
    return long.groupBy("column_name").agg(
        *[F.approx_count_distinct(F.when(cond, F.col("h")), rsd).cast("long").alias(name)
          for name, cond in scopes.items()])


def missing_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Long ``(by..., column_name, missing, rows)``: NULL-or-code counts per column."""
    aggs = [F.count_if(is_missing(df, c)).alias(c) for c in columns]
    wide = (df.groupBy(*by) if by else df).agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    long = wide.unpivot([*by, "__rows"], list(columns), "column_name", "missing")
    return long.select(*by, "column_name", F.col("missing").cast("long").alias("missing"),
                       F.col("__rows").alias("rows"))


def missing_per_row(df: DataFrame, columns: Sequence[str]) -> "F.Column":
    """Number of missing fields of a row (a sum of indicators; no shuffle)."""
    total = F.lit(0)
    for c in columns:
        total = total + is_missing(df, c).cast("int")
    return total.cast("int")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column.

    The moments are grouped by column name over the long (column, value)
    rows that the quantiles use too: one small aggregate per column rather
    than one aggregate with five outputs per column, which passes Spark's
    field limit for generated code.  Every listed column gets a row, with
    count 0 on an empty table.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    v = F.col("value")
    stats = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    names = df.sparkSession.range(len(columns)).select(F.element_at(
        F.array(*[F.lit(c) for c in columns]), (F.col("id") + 1).cast("int")).alias("column_name"))
    moments = names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "max")
    q = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    wide_q = q.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide_q = wide_q.select("column_name", F.col("`0.25`").alias("q25"), F.col("`0.5`").alias("q50"),
                           F.col("`0.75`").alias("q75"))
    out = moments.join(wide_q, "column_name", "left")
    return out.select("column_name", F.col("count").cast("long"), "mean", "std", "min",
                      "q25", "q50", "q75", "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) and exact counts per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.percentile_approx(x, list(probs), accuracy).alias(f"{c}__q"),
                 F.count(x).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        for i, p in enumerate(probs):
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                                 F.get(F.col(f"{c}__q"), i).alias("value"),
                                 F.col(f"{c}__n").cast("long").alias("count")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pairwise_correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation per pair over pairwise-complete rows; NULL for a constant column.

    Each row is expanded into one ``(pair, x, y)`` row per pair and
    aggregated by the integer pair index, so the aggregate stays small
    whatever the number of pairs, its partial step runs map-side, and the
    expanded rows hash one int rather than two names.  The names are
    attached to the one result row per pair.
    """
    pairs = list(pairs)
    expanded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, (a, b) in enumerate(pairs)])).alias("p")).select("p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xs, ys = F.when(both, F.col("x")), F.when(both, F.col("y"))
    position = F.col("pair") + 1
    stats = expanded.groupBy("pair").agg(
        F.covar_samp(xs, ys).alias("c"), F.stddev_samp(xs).alias("sx"),
        F.stddev_samp(ys).alias("sy")).select(
        F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), position).alias("col_a"),
        F.element_at(F.array(*[F.lit(b) for _, b in pairs]), position).alias("col_b"),
        "c", "sx", "sy")
    denom = F.col("sx") * F.col("sy")
    corr = F.when((F.col("col_a") == F.col("col_b")) & (denom > 0), F.lit(1.0)).when(
        denom > 0, F.col("c") / denom)
    return stats.select("col_a", "col_b", corr.alias("corr"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All ordered pairs of ``columns``: one aggregate per unordered pair, mirrored."""
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = pairwise_correlation(df, pairs)
    mirrored = half.filter(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr")
    return half.unionByName(mirrored)


def top_k(df: DataFrame, order, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``name`` column.

    ``orderBy(...).limit(k)`` plans as a top-k: each task keeps its best ``k``
    rows and only those reach the final merge, so the ranked set is at most
    ``k`` rows.
    """
    from pyspark.sql.window import Window

    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    top = df.orderBy(*cols).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*cols)).cast("int").alias(name), "*")


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins over [min, max] of ``value``; the maximum goes in the last bin.

    Bin ``i`` holds ``lo + (i-1) w <= x < lo + i w``.  If all values are equal
    every value is in bin 1.  Empty bins are listed with 0.  Returns
    ``bin, bin_lo, bin_hi, count``.
    """
    spark = df.sparkSession
    # The two bounds are scalars; they enter the plan as literals.
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    if lo is None:
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    x = F.col(value).cast("double")
    raw = (F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1) if width > 0 else F.lit(1)
    edge_lo = F.lit(lo) + (raw - 1) * F.lit(width)
    edge_hi = F.lit(lo) + raw * F.lit(width)
    fixed = (F.when(F.lit(width == 0), F.lit(1))
             .when(x >= F.lit(hi), F.lit(bins))
             .when(x < edge_lo, raw - 1)
             .when(x >= edge_hi, raw + 1)
             .otherwise(raw))
    counts = df.filter(x.isNotNull()).select(
        F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def dependency_violations(df: DataFrame, key: str, dependent: str) -> DataFrame:
    """Keys with more than one distinct ``dependent`` value: ``key, distinct_values, rows``.

    ``count_distinct`` per key runs as a two-level aggregation (key, value)
    then key, each with a map-side step.
    """
    agg = df.groupBy(key).agg(F.count_distinct(dependent).alias("distinct_values"),
                              F.count(F.lit(1)).alias("rows"))
    return agg.filter(F.col("distinct_values") > 1)


def value_distances(df: DataFrame, columns: Sequence[str], by: str, groups: Sequence[int],
                    base: int) -> DataFrame:
    """How far the values of each group lie from those of the group ``base``, per column.

    ``distance`` is half the sum of the absolute differences between the
    shares that the values have of either group's rows: 0 for the same
    distribution, 1 for no common value.  ``unseen_share`` is the share of the
    base rows whose value the group lacks.  ``columns`` hold whole numbers;
    NULL is a value like any other.  Groups without rows are left out, and
    both measures are NULL if the base has none.

    One scan counts the values of all groups side by side, combined before the
    shuffle.  Returns ``by, column_name, distance, unseen_share``.
    """
    names = {base: "n_base"} | {g: f"n_{i}" for i, g in enumerate(groups)}
    long = df.select(by, *[F.col(c).cast("long").alias(c) for c in columns]).unpivot(
        [by], list(columns), "column_name", "value")
    counts = cut_lineage(long.groupBy("column_name", "value").agg(
        *[F.count_if(F.col(by) == g).alias(n) for g, n in names.items()]), "value_counts")
    totals = counts.groupBy("column_name").agg(
        *[F.sum(n).alias(f"all_{n}") for n in names.values()])

    def share(n: str) -> Column:
        return F.try_divide(F.col(n).cast("double"), F.col(f"all_{n}"))

    measures = [F.struct(
        F.lit(g).alias(by), F.max(f"all_{names[g]}").alias("rows"),
        (F.sum(F.abs(share(names[g]) - share("n_base"))) / 2).alias("distance"),
        F.sum(F.when(F.col(names[g]) == 0, share("n_base")).otherwise(
            share("n_base") * 0)).alias("unseen_share")) for g in groups]
    return (counts.join(totals, "column_name").groupBy("column_name")
            .agg(F.array(*measures).alias("m")).select("column_name", F.explode("m").alias("m"))
            .filter("m.rows > 0").select(f"m.{by}", "column_name", "m.distance", "m.unseen_share"))
