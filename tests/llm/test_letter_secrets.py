"""Random strings without digits are secrets like any others."""

from __future__ import annotations

import random
import string

from clickcvr.llm import secrets


def test_letters_alone_are_tested(spark):
    # All keys here are made up for the test.
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters, k=40)) for _ in range(20)]
    usual = ["Donaudampfschifffahrtsgesellschaft", "state-of-the-art-text-and-tools",
             "getConnectionFactoryForSession", "docs/install/on/other/systems", "-" * 40]
    rows = [(i, f"key {k} end") for i, k in enumerate(keys + usual)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.masked(table).collect()}
    assert sum(clean[i] == "key [secret] end" for i in range(20)) >= 18
    assert all(clean[i] == rows[i][1] for i in range(20, len(rows)))
