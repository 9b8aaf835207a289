"""The tests of one long string take time in proportion to its length."""

from __future__ import annotations

import random
import string
import time

from clickcvr.llm import secrets


def test_long_random_string(spark):
    # Made up for the test.
    text = "".join(random.Random(4).choices(string.ascii_letters + string.digits, k=60_000))
    table = spark.createDataFrame([(1, f"data {text} end")], "doc_id long, text string")
    began = time.time()
    row = secrets.secret_report(table).first()
    assert time.time() - began < 30
    assert row.spans == f"random:5:{5 + len(text)}"
