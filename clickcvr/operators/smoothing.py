"""Conversion rates drawn towards what is usual for their kind.

The conversions of a value with n clicks are taken as beta-binomial: its own
rate comes from a beta distribution with the parameters ``alpha`` and ``beta``,
which all values of one key share and which are fitted by maximum likelihood.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcvr.session import cut_lineage

# Points per side of the searched square, and its first half width in logits and logarithms.
SIDE, FIRST_WIDTH = 13, 12.0
# The search ends when all points of a square are this close in log-likelihood.
CLOSE = 1e-4
# Steps that carry a small argument to where the series for ln Gamma is exact enough.
SHIFT = 8


def log_rising(x: Column, k: Column) -> Column:
    """ln Gamma(x + k) - ln Gamma(x) for x > 0 and k >= 0, also exact where x is large.

    Stirling's series, with the large terms of both ends cancelled by hand.
    """
    def rest(y):
        square = y * y
        return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square) / y

    y = x + SHIFT
    steps = reduce(Column.__mul__, [1 + k / (x + i) for i in range(SHIFT)])
    return (k * F.ln(y + k) + (y - 0.5) * F.log1p(k / y) - k + rest(y + k) - rest(y)
            - F.ln(steps))


def _square(centre: tuple[float, float], width: float) -> list[tuple[float, float]]:
    """(alpha, beta) of points around ``centre``: the mean's logit and the logarithm of alpha + beta."""
    steps = [width * (2 * i / (SIDE - 1) - 1) for i in range(SIDE)]
    out = []
    for logit in (centre[0] + s for s in steps):
        for total in (math.exp(centre[1] + s) for s in steps):
            out.append((total / (1 + math.exp(-logit)), total / (1 + math.exp(logit))))
    return out


def fit_beta(counts: DataFrame) -> dict[str, tuple[float, float]]:
    """``alpha`` and ``beta`` of every ``key_name``, from the clicks and conversions of its values.

    Values with equal counts are one row.  Each round rates a square of
    parameter pairs per key in one aggregate, moves to the best, and shrinks the
    square, less so if the best lies on its edge.  Of pairs that are about as
    good, the one with the smallest sum counts, so where the likelihood only
    rises towards infinite parameters, they stay moderate.  A key without clicks
    expects as many conversions as not.
    """
    spark = counts.sparkSession
    kinds = cut_lineage(counts.groupBy("key_name", "clicks", "conversions").agg(
        F.count("*").alias("n")), "count_kinds")
    usual = kinds.groupBy("key_name").agg(
        F.sum(F.col("n") * F.col("clicks")).alias("clicks"),
        F.sum(F.col("n") * F.col("conversions")).alias("conversions")).collect()
    at = {r.key_name: (math.log((r.conversions + 0.5) / (r.clicks - r.conversions + 0.5)),
                       math.log(100.0)) for r in usual}
    width, found = dict.fromkeys(at, FIRST_WIDTH), {}
    while at:
        squares = {key: _square(at[key], width[key]) for key in at}
        points = spark.createDataFrame(
            [(key, i, *pair) for key, pairs in squares.items() for i, pair in enumerate(pairs)],
            "key_name string, point int, alpha double, beta double")
        a, b = F.col("alpha"), F.col("beta")
        won, n = F.col("conversions").cast("double"), F.col("clicks").cast("double")
        fit = log_rising(a, won) + log_rising(b, n - won) - log_rising(a + b, n)
        rated = kinds.join(F.broadcast(points), "key_name").groupBy("key_name", "point").agg(
            F.sum(F.col("n") * fit).alias("fit"))
        fits = {key: {} for key in at}
        for r in rated.collect():
            fits[r.key_name][r.point] = r.fit
        for key, by_point in fits.items():
            top = max(by_point.values())
            column, _, point = min((p % SIDE, -fit, p) for p, fit in by_point.items()
                                   if fit > top - CLOSE)
            if top - min(by_point.values()) < CLOSE:
                found[key] = squares[key][point]
                del at[key]
                continue
            row, step = point // SIDE, 2 * width[key] / (SIDE - 1)
            at[key] = (at[key][0] + (row - SIDE // 2) * step, at[key][1] + (column - SIDE // 2) * step)
            width[key] *= 0.8 if {row, column} & {0, SIDE - 1} else 0.25
    return found


def smoothed_rates(counts: DataFrame) -> DataFrame:
    """Add ``alpha``, ``beta`` and ``smoothed_rate`` to key_name, key_value, clicks and conversions."""
    counts = cut_lineage(counts, "value_counts")
    pairs = counts.sparkSession.createDataFrame(
        [(key, *pair) for key, pair in fit_beta(counts).items()],
        "key_name string, alpha double, beta double")
    return counts.join(F.broadcast(pairs), "key_name").withColumn(
        "smoothed_rate", (F.col("conversions") + F.col("alpha"))
        / (F.col("clicks") + F.col("alpha") + F.col("beta")))
