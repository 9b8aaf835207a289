"""Running totals over groups of any size.

A window over a whole group would put a group with a third of all rows into
one task.  Here every group is dealt into cells of bounded size; the totals of
the cells, a small table, give each cell its offset, and only the rows inside
one cell are ordered by a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 50_000


def hashed_cell(n_rows: int, *key: str, cell_rows: int = CELL_ROWS) -> Column:
    """A cell number from the hash of ``key``, with about ``cell_rows`` rows to a cell."""
    return F.pmod(F.xxhash64(*key), F.lit(max(1, -(-n_rows // cell_rows))))


def running_start(rows: DataFrame, group: str, cell: Column, order: list[str],
                  out: str, amount: str | None = None) -> DataFrame:
    """Add ``out``: the sum of ``amount`` (default: 1 a row) over the rows before this one.

    Rows of a ``group`` (never NULL) are taken by ``cell``, then by ``order``,
    which must be unique within a cell.  ``rows`` is read twice, so it should
    be a written table.
    """
    step = F.lit(1).cast("long") if amount is None else F.col(amount).cast("long")
    rows = rows.withColumn("__cell", cell.cast("long"))
    totals = rows.groupBy(group, "__cell").agg(F.sum(step).alias("__total"))
    before = Window.partitionBy(group).orderBy("__cell").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(group, "__cell",
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(group, "__cell").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("__inside", F.coalesce(F.sum(step).over(inside), F.lit(0)))
            .join(offsets, [group, "__cell"])
            .withColumn(out, F.col("__inside") + F.col("__offset"))
            .drop("__cell", "__inside", "__offset"))
