"""Parse delivered space-separated click files into the typed click log.

Input is a lines table ``(file_name, line_no, line)``.  Line 1 of each file is
its header; fields are bound to columns by the header's names, so files may
list columns in any order.  Blank lines and repeated header lines are
skipped.  A data line is accepted only if it has exactly as many fields as
its header and every numeric field is well formed; everything else goes to a
quarantine with a reason.  All checks are column expressions, so parsing runs
in whole-stage code; the per-file header table is joined with hot files
broadcast (a single file may hold a large share of the lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from clickcvr.config import CLICK_COLUMNS, LABEL
from clickcvr.operators.joins import left_join_per_key

# Spark type of every typed click column (the label last).
CLICK_TYPES: dict[str, DataType] = {
    "instance_id": LongType(), "item_id": LongType(), "item_category_list": StringType(),
    "item_property_list": StringType(), "item_brand_id": LongType(), "item_city_id": LongType(),
    "item_price_level": IntegerType(), "item_sales_level": IntegerType(),
    "item_collected_level": IntegerType(), "item_pv_level": IntegerType(),
    "user_id": LongType(), "user_gender_id": IntegerType(), "user_age_level": IntegerType(),
    "user_occupation_id": IntegerType(), "user_star_level": IntegerType(),
    "context_id": LongType(), "context_timestamp": LongType(), "context_page_id": IntegerType(),
    "predict_category_property": StringType(), "shop_id": LongType(),
    "shop_review_num_level": IntegerType(), "shop_review_positive_rate": DoubleType(),
    "shop_star_level": IntegerType(), "shop_score_service": DoubleType(),
    "shop_score_delivery": DoubleType(), "shop_score_description": DoubleType(),
    LABEL: IntegerType(),
}
TYPED_COLUMNS = (*CLICK_COLUMNS, LABEL)

LINES_SCHEMA = StructType([StructField("file_name", StringType(), False),
                           StructField("line_no", LongType(), False),
                           StructField("line", StringType())])

# An optional minus sign and ASCII digits.  "\z" is the very end; "$" would let a carriage
# return after the digits pass.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def split_of_file(file_name: Column) -> Column:
    """``train``, ``test_a`` or ``test_b`` from a delivered file's name."""
    return F.regexp_extract(file_name, r"_(train|test_a|test_b)_[0-9]+\.txt$", 1)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def headers_of(lines: DataFrame) -> DataFrame:
    """One row per file: its header text, its field count and the columns' positions (0: absent)."""
    head = lines.filter(F.col("line_no") == 1).select(
        "file_name", strip_cr(F.col("line")).alias("__header"))
    names = F.split(F.col("__header"), " ", -1)
    return head.select(
        "file_name", "__header", F.size(names).alias("__n_header"),
        F.transform(F.array(*map(F.lit, TYPED_COLUMNS)),
                    lambda c: F.array_position(names, c).cast("int")).alias("__positions"))


def _typed_value(raw: Column, dtype: DataType) -> Column:
    """One raw field as a value of its type; NULL if it is absent or malformed."""
    if isinstance(dtype, StringType):
        return F.nullif(raw, F.lit(""))
    if isinstance(dtype, DoubleType):
        value = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
        return F.when(F.abs(value) < F.lit(float("inf")), value)
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast(dtype))


def check_lines(lines: DataFrame, hot_keys: int = 1000) -> DataFrame:
    """Every non-skipped line with its typed values and ``__reason`` (NULL if accepted)."""
    headers = headers_of(lines)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("__lines"))
    headers = headers.join(per_file, "file_name")
    joined = left_join_per_key(lines, headers, ["file_name"], "__lines", hot_keys)

    text = strip_cr(F.col("line"))
    joined = joined.withColumn("__text", text)
    skip = (F.trim(F.col("__text")) == "") | (F.col("__text") == F.col("__header"))
    body = joined.filter(~F.coalesce(skip, F.lit(False)))
    # Fields in the order of the typed columns.  Every step below reads columns of the one
    # before, which keeps the generated code small enough to compile.
    fields = body.withColumn("__fields", F.split("__text", " ", -1)).withColumn(
        "__raw", F.transform("__positions", lambda p: F.when(p > 0, F.get("__fields", p - 1))))
    typed = fields.select(
        "file_name", "line_no", "line", "__header", "__n_header", "__raw",
        F.size("__fields").alias("__n"),
        *[_typed_value(F.get("__raw", F.lit(i)), CLICK_TYPES[c]).alias(c)
          for i, c in enumerate(TYPED_COLUMNS)])
    checked = [(i, c) for i, c in enumerate(TYPED_COLUMNS)
               if not isinstance(CLICK_TYPES[c], StringType)]
    bad_fields = F.array_join(F.array(*[
        F.when(F.col(c).isNull() & F.get("__raw", F.lit(i)).isNotNull(), F.lit(c))
        for i, c in checked]), ",")
    reason = (F.when(F.col("__header").isNull(), F.lit("no header"))
              .when(F.col("line").isNull(), F.lit("empty line"))
              .when(F.col("__n") != F.col("__n_header"),
                    F.concat(F.lit("field count "), F.col("__n").cast("string"),
                             F.lit(" != "), F.col("__n_header").cast("string")))
              .otherwise(F.concat(F.lit("malformed: "), F.nullif(bad_fields, F.lit("")))))
    return typed.select("file_name", "line_no", "line", reason.alias("__reason"),
                        split_of_file(F.col("file_name")).alias("split"), *TYPED_COLUMNS)


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked lines -> (typed rows, quarantined lines with a reason).

    Typed rows carry ``split``, ``file_name``, ``line_no`` and the typed click
    columns (``is_trade`` NULL for test files).  Quarantined rows carry
    ``file_name``, ``line_no``, ``line`` and ``reason``.
    """
    typed = checked.filter(F.col("__reason").isNull()).select(
        "split", "file_name", "line_no", *TYPED_COLUMNS)
    quarantine = checked.filter(F.col("__reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("__reason").alias("reason"))
    return typed, quarantine


def parse_lines(lines: DataFrame, hot_keys: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Lines -> (typed rows, quarantined lines); see ``split_checked``."""
    return split_checked(check_lines(lines, hot_keys))


def typed_schema() -> StructType:
    return StructType([StructField("split", StringType()), StructField("file_name", StringType()),
                       StructField("line_no", LongType()),
                       *[StructField(c, CLICK_TYPES[c]) for c in TYPED_COLUMNS]])
