"""Conversion counts, rates and odds as aggregate and column expressions.

A group's converted rows are ``n1`` and its unconverted rows ``n0``.  The
rate is ``n1 / (n0 + n1)`` and the odds ``n1 / n0``.  ``one_class`` says what a
group lacking one of the two classes gets: ``"null"``, ``"zero"`` or ``"true"``
(the plain ratio, NULL only for a zero denominator).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickcvr.config import LABEL


def n1(label: str = LABEL) -> Column:
    return F.count_if(F.col(label) == 1).alias("n1")


def n0(label: str = LABEL) -> Column:
    return F.count_if(F.col(label) == 0).alias("n0")


def ratio(n1c: Column | str, n0c: Column | str, measure: str = "rate",
          one_class: str = "null") -> Column:
    """Rate or odds from count columns, with the one-class policy applied."""
    a = F.col(n1c) if isinstance(n1c, str) else n1c
    b = F.col(n0c) if isinstance(n0c, str) else n0c
    if measure == "rate":
        value = F.try_divide(a.cast("double"), (a + b).cast("double"))
    elif measure == "odds":
        value = F.try_divide(a.cast("double"), b.cast("double"))
    else:
        raise ValueError(f"measure must be 'rate' or 'odds', not {measure!r}")
    if one_class == "true":
        return value
    both = (a > 0) & (b > 0)
    if one_class == "null":
        return F.when(both, value)
    if one_class == "zero":
        return F.when(both, value).otherwise(F.lit(0.0))
    raise ValueError(f"one_class must be 'null', 'zero' or 'true', not {one_class!r}")


def clipped_log_loss(label: Column | str, prob: Column | str, eps: float = 1e-15) -> Column:
    """Per-row log loss ``-(y ln p + (1-y) ln(1-p))`` with ``p`` clipped to [eps, 1-eps]."""
    y = (F.col(label) if isinstance(label, str) else label).cast("double")
    p = F.col(prob) if isinstance(prob, str) else prob
    p = F.least(F.greatest(p.cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.ln(p) + (F.lit(1.0) - y) * F.ln(F.lit(1.0) - p))
