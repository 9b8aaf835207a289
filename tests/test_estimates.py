"""Smoothed rates against the likelihood itself, and rates of new items against SQL."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickcvr.operators import similar_items
from clickcvr.operators.smoothing import fit_beta, log_rising
from clickcvr.plans import estimates
from tests.oracle import assert_matches, duck

COUNTS = "key_name string, clicks long, conversions long"


def likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return sum(log_beta(c + alpha, n - c + beta) - log_beta(alpha, beta) for n, c in counts)


def climbed(counts, alpha, beta):
    """The highest likelihood found by small steps from a fitted pair."""
    best, step = likelihood(counts, alpha, beta), 0.5
    while step > 1e-3:
        tries = [(alpha * math.exp(i * step), beta * math.exp(j * step))
                 for i in (-1, 0, 1) for j in (-1, 0, 1)]
        top, pair = max((likelihood(counts, *t), t) for t in tries)
        if top > best + 1e-9:
            best, (alpha, beta) = top, pair
        else:
            step /= 2
    return best


def test_log_rising(spark):
    cases = [(x, k) for x in (1e-6, 0.3, 2.0, 50.0, 4e3) for k in (0.0, 1.0, 7.0, 900.0)]
    df = spark.createDataFrame(cases, "x double, k double")
    for r in df.select("x", "k", log_rising(F.col("x"), F.col("k")).alias("y")).collect():
        assert math.isclose(r.y, math.lgamma(r.x + r.k) - math.lgamma(r.x), rel_tol=1e-9, abs_tol=1e-8)


def test_fit_reaches_the_top_of_the_likelihood(spark):
    draw = random.Random(5)
    rated = [(n, sum(draw.random() < p for _ in range(n))) for n, p in
             ((draw.randint(1, 60), draw.betavariate(2, 30)) for _ in range(400))]
    keys = {"usual": rated, "none bought": [(5, 0), (90, 0)], "all bought": [(3, 3)],
            "one rate": [(100, 10)] * 20, "all or nothing": [(9, 9), (9, 0)] * 10}
    table = spark.createDataFrame([(k, *c) for k, cs in keys.items() for c in cs] + [("new", 0, 0)],
                                  COUNTS)
    pairs = fit_beta(table)
    assert set(pairs) == {*keys, "new"}
    for key, counts in keys.items():
        alpha, beta = pairs[key]
        assert 0 < alpha < math.inf and 0 < beta < math.inf
        # Neither steps from the pair nor very even or uneven rates do better.
        share = sum(c for _, c in counts) / sum(n for n, _ in counts)
        share = min(max(share, 1e-9), 1 - 1e-9)
        ends = [likelihood(counts, share * s, (1 - share) * s) for s in (1e-5, 1e5)]
        assert likelihood(counts, alpha, beta) > max(climbed(counts, alpha, beta), *ends) - 0.01
    assert fit_beta(table.limit(0)) == {}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_smoothed_rates_lie_between_own_and_usual(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    rows = estimates.smoothed_conversion_rates(spark, data_dir).collect()
    splits, counts = ("ad_train", "ad_test_a", "ad_test_b"), defaultdict(list)
    for key in estimates.SMOOTHED_KEYS:
        values = " UNION ".join(f"SELECT {key} AS v FROM {t} WHERE {key} IS NOT NULL" for t in splits)
        want = duck(data_dir).execute(
            f"SELECT v, count(row_seq), coalesce(count_if(is_trade = 1), 0) FROM ({values}) "
            f"LEFT JOIN ad_train ON {key} = v GROUP BY v").fetchall()
        assert sorted(want) == sorted((r.key_value, r.clicks, r.conversions) for r in rows
                                      if r.key_name == key)
    for r in rows:
        usual = r.alpha / (r.alpha + r.beta)
        own = r.conversions / r.clicks if r.clicks else usual
        assert min(own, usual) - 1e-12 <= r.smoothed_rate <= max(own, usual) + 1e-12
        if r.clicks:
            counts[r.key_name, r.alpha, r.beta].append((r.clicks, r.conversions))
    assert len(counts) == 4
    for (_, alpha, beta), own in counts.items():
        assert likelihood(own, alpha, beta) > climbed(own, alpha, beta) - 0.01


@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_new_item_rates(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    assert_matches(estimates.new_item_rates(spark, data_dir), estimates.NEW_ITEM_RATES_SQL, data_dir)


def test_nearest_items_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_items, "KNOWN_ROWS", 20)
    monkeypatch.setattr(similar_items, "NEW_ROWS", 4)
    draw = random.Random(2)
    tags = {i: draw.sample("abcdefghij", draw.randint(0, 5)) for i in range(120)}
    table = spark.createDataFrame(list(tags.items()), "item_id long, tags array<string>")
    got = similar_items.nearest_items(table.filter("item_id >= 15"), table.filter("item_id < 15"), 6)
    want = []
    for new in range(15):
        near = [(-len({*tags[new]} & {*tags[i]}) / len({*tags[new], *tags[i]}), i)
                for i in range(15, 120) if {*tags[new]} & {*tags[i]}]
        want += [(new, i, -s, r + 1) for r, (s, i) in enumerate(sorted(near)[:6])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert similar_items.nearest_items(table.limit(0), table).count() == 0


def test_tags_of_odd_listings(spark):
    rows = [(1, "5;6", "5;;7"), (1, "5;6", None), (1, "8", "7"), (2, None, ""), (None, "1", "1")]
    df = spark.createDataFrame(rows, "item_id long, item_category_list string, item_property_list string")
    got = {r.item_id: sorted(r.tags) for r in similar_items.item_tags(df).collect()}
    assert got == {1: ["c5", "c6", "c8", "p5", "p7"], 2: []}
