"""Small sources meet their targets, and the written mix follows the schedule."""

from __future__ import annotations

import pytest

from clickcvr.llm import mixing

SCHEMA = "doc_id long, text string, source string, slot string"


def test_small_sources_meet_their_targets(spark):
    rows = [(10 * s + i, "w " * 20, "abc"[s], None) for s in range(3) for i in range(5)]
    report = mixing.mix_report(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {}
    for r in report:
        source = r.doc_id // 10
        got.setdefault(source, [r.target, 0])[1] += r.taken
        assert r.taken <= 3 * r.size
    assert sum(target for target, _ in got.values()) == pytest.approx(300)
    assert all(abs(target - taken) <= 1 for target, taken in got.values())


def test_sources_alternate(spark):
    rows = [(i, "w " * 300, "ab"[i % 2], "mine") for i in range(800)]
    mix = mixing.mixed(spark.createDataFrame(rows, SCHEMA))
    assert mix.columns == ["doc_id", "text", "source", "slot"]
    sources = [r.source for r in mix.collect()]
    # Source a weighs 5 and b 2, at every point of the file.
    for at in range(0, len(sources) - 100, 100):
        assert 60 <= sources[at:at + 100].count("a") <= 82
