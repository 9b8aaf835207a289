"""Jobs that look at earlier days, the test day and the search, against their reference SQL."""

import pytest
from clickcvr.operators.history import attach_history, daily_counts
from clickcvr.operators.profiling import value_distances
from clickcvr.plans import history

CASES = [
    (history.conversion_history_features, history.CONVERSION_HISTORY_FEATURES_SQL),
    (history.training_day_similarity, history.TRAINING_DAY_SIMILARITY_SQL),
    (history.search_property_match, history.SEARCH_PROPERTY_MATCH_SQL),
    (history.purchase_paths, history.PURCHASE_PATHS_SQL),
]


def test_history_ignores_the_day_itself_and_later(spark):
    # Made-up clicks: item 1 is hot, and one item has no id.
    clicks = [(d, i, int(d % 2)) for d in range(-1, 6) for i in [1] * 30 + [2, None]]
    labelled = spark.createDataFrame(clicks, "day int, item_id long, is_trade int")
    keys = {"item": "item_id"}
    counts = daily_counts(labelled, keys)
    asked = spark.createDataFrame(
        [(d, i, "mine") for d in (-1, 0, 3, 9) for i in (1, 2, None, 7)] * 2,
        "day int, item_id long, value string")
    got = attach_history(asked, counts, keys).collect()
    assert len(got) == 32
    for r in got:
        past = [y for d, i, y in clicks if i == r.item_id and d < r.day]
        assert (r.item_clicks, r.item_conversions, r.value) == (len(past), sum(past), "mine")


def test_value_distances(spark):
    rows = [(0, 1), (0, 1), (0, 2), (0, None), (1, 1), (1, 3), (2, 9)]
    df = spark.createDataFrame(rows, "day int, item_id long")
    got = {r.day: (r.distance, r.unseen_share)
           for r in value_distances(df, ["item_id"], "day", [1, 2, 3], 0).collect()}
    assert got == {1: (0.5, 0.5), 2: (1.0, 1.0)}
    alone = value_distances(df.filter("day = 1"), ["item_id"], "day", [1], 0).first()
    assert alone.distance is None and alone.unseen_share is None
    assert value_distances(df.limit(0), ["item_id"], "day", [1], 0).count() == 0
