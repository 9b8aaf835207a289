"""What counts as a missing value in the click log: NULL or the -1 code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def is_missing(df: DataFrame, name: str, sentinel: int = -1) -> Column:
    """True where ``name`` is NULL, equals the numeric code, or is the text ``'-1'``."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, NumericType):
        return c.isNull() | (c == F.lit(sentinel))
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(str(sentinel)))
    return c.isNull()


def missing_flag(df: DataFrame, name: str, sentinel: int = -1) -> Column:
    """1 where missing, else 0."""
    return F.when(is_missing(df, name, sentinel), F.lit(1)).otherwise(F.lit(0))
