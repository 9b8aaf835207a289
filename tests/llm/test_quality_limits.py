"""Limits of the quality rules follow each group's own documents."""

from __future__ import annotations

import pytest

from clickcvr.llm import quality


def test_room_comes_from_the_group(spark):
    # Made-up texts: prose without symbols, tables full of them, and one text with some in each.
    def text(i, symbols):
        return " ".join(f"word{i}x{k}" + "|" * (k < symbols) for k in range(80))

    rows = [(i, text(i, 0), "en", "prose") for i in range(220)]
    rows += [(1000 + i, text(i, 20 + i % 40), "en", "tables") for i in range(220)]
    rows += [(5000, text(5000, 60), "en", "prose"), (5001, text(5001, 60), "en", "tables"),
             (5002, text(5002, 3), "en", "prose")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = [r.doc_id for r in quality.quality_report(table).filter("NOT kept").collect()]
    assert dropped == [5000]


@pytest.mark.parametrize("n", [1, 20, 199, 200])
def test_small_groups_are_judged_by_their_own_documents(spark, n):
    # Made-up tables full of symbols beside much prose of the same language.
    def text(i, symbols):
        return " ".join(f"word{i:04}x{k}" + "|" * (k < symbols) for k in range(80))

    rows = [(i, text(i, 0), "en", "prose") for i in range(600)]
    rows += [(1000 + i, text(i, 20 + i % 40), "en", "tables") for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.quality_report(table).filter("NOT kept").count() == 0
