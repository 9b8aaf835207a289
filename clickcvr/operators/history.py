"""What was known about a key before a row's own day, and what a buyer did before a purchase."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.config import LABEL
from clickcvr.functions.rates import n1
from clickcvr.operators.joins import left_join_per_key
from clickcvr.session import cut_lineage

# Keys whose past clicks and purchases describe a click, by the name of their counts.
HISTORY_KEYS = {"item": "item_id", "shop": "shop_id", "brand": "item_brand_id", "user": "user_id",
                "price_level": "item_price_level", "shop_star": "shop_star_level",
                "gender": "user_gender_id"}


def daily_counts(labelled: DataFrame, keys: Mapping[str, str] = HISTORY_KEYS,
                 label: str = LABEL) -> DataFrame:
    """Per key and value its ``clicks`` and its ``days``: (day, clicks, conversions) of each.

    ``labelled`` needs a ``day`` column.  One scan counts all keys, combined
    before the shuffle; the result has one row per value, with as many entries
    as the log has days.  It is a written table.
    """
    long = labelled.select("day", label, *[F.col(c).cast("long").alias(k) for k, c in keys.items()]
                           ).unpivot(["day", label], list(keys), "key_name", "value")
    per_day = long.groupBy("key_name", "value", "day").agg(
        F.count("*").alias("clicks"), n1(label).alias("conversions"))
    return cut_lineage(per_day.groupBy("key_name", "value").agg(
        F.collect_list(F.struct("day", "clicks", "conversions")).alias("days"),
        F.sum("clicks").alias("clicks")), "daily_counts")


def _total_before(days: Column, name: str) -> Column:
    """Sum of a count over the days before the row's own; 0 if there are none."""
    earlier = F.filter(days, lambda d: d["day"] < F.col("day"))
    return F.coalesce(F.aggregate(earlier, F.lit(0).cast("long"), lambda s, d: s + d[name]),
                      F.lit(0).cast("long"))


def attach_history(rows: DataFrame, counts: DataFrame, keys: Mapping[str, str] = HISTORY_KEYS,
                   salt_by: list[str] | None = None) -> DataFrame:
    """Add ``X_clicks`` and ``X_conversions`` of every key X on days before the row's ``day``.

    ``counts`` comes from ``daily_counts``.  Its totals up to every day travel
    with a key value in one row, so rows are joined once per key, and the rows
    of a hot value are not shuffled.  A value without a past gets 0; NULL is a
    value like any other.
    """
    columns = list(rows.columns)
    for name, column in keys.items():
        values = counts.filter(F.col("key_name") == name).select(
            F.col("value").cast(rows.schema[column].dataType).alias(column),
            F.col("days").alias("__days"), F.col("clicks").alias("__weight"))
        rows = left_join_per_key(rows, values, [column], "__weight", salt_by=salt_by)
        columns += [f"{name}_clicks", f"{name}_conversions"]
        rows = rows.withColumns({f"{name}_{c}": _total_before(F.col("__days"), c)
                                 for c in ("clicks", "conversions")}).select(*columns)
    return rows


def before_each_second(clicks: DataFrame, keys: list[str], ts: str = "context_timestamp",
                       **amounts: Column) -> DataFrame:
    """Per ``keys`` and second of a click, the sums of ``amounts`` over the seconds before.

    Clicks of one second are added up first, so the window over a key holds at
    most one row per second of the log, however heavy the key.
    """
    seconds = clicks.groupBy(*keys, ts).agg(*[F.sum(a).alias(n) for n, a in amounts.items()])
    before = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    return seconds.select(*keys, ts, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n)
                                       for n in amounts])


def purchase_history(clicks: DataFrame, label: str = LABEL) -> DataFrame:
    """What each buyer clicked in the seconds before a purchase, one row per purchase.

    Adds ``earlier_clicks``, ``item_clicks``, ``shop_clicks``, ``category_clicks``,
    ``rival_shops`` and ``seconds_in_category`` to the purchases.  The counts
    are running totals looked up at the purchase's second, so a buyer's clicks
    and purchases are never paired with each other.
    """
    ts, category, one = "context_timestamp", ["user_id", "item_category_list"], F.lit(1)
    rows = clicks.filter(F.col(label) == 1)
    for name, keys in {"earlier_clicks": ["user_id"], "item_clicks": ["user_id", "item_id"],
                       "shop_clicks": ["user_id", "shop_id"]}.items():
        rows = rows.join(before_each_second(clicks, keys, **{name: one}), [*keys, ts], "left")
    # A shop is new to a buyer in a category at its first click there.
    first = clicks.groupBy(*category, "shop_id").agg(F.min(ts).alias("__first"))
    seen = clicks.select(*category, ts, one.alias("__click"), F.lit(0).alias("__new")).unionByName(
        first.select(*category, F.col("__first").alias(ts), F.lit(0).alias("__click"),
                     one.alias("__new")))
    begun = first.groupBy(*category).agg(F.min("__first").alias("__begun"))
    rows = (rows.join(before_each_second(seen, category, category_clicks=F.col("__click"),
                                         __shops=F.col("__new")), [*category, ts], "left")
            .join(first, [*category, "shop_id"], "left").join(begun, category, "left"))
    known = F.coalesce((F.col("__first") < F.col(ts)).cast("int"), F.lit(0))
    counts = ("earlier_clicks", "item_clicks", "shop_clicks", "category_clicks")
    return rows.select(
        *clicks.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        (F.coalesce("__shops", F.lit(0)) - known).cast("long").alias("rival_shops"),
        F.when(F.col("__begun") < F.col(ts), F.col(ts) - F.col("__begun")).alias(
            "seconds_in_category"))
