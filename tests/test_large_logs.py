"""Work on a long log: whole rows stay in place, and no tree is evaluated twice."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from clickcvr.operators.cleaning import cap_heavy_users, dedup_keep_first


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_rows_are_kept_in_place(spark):
    rows = [(1, 0), (1, 1), (2, 2), (None, 3), (None, 4), (3, None), (4, 6), (4, 6)]
    df = spark.createDataFrame(rows, "instance_id long, row_seq long")
    kept = dedup_keep_first(df)
    assert "SortMergeJoin" not in plan(kept)
    assert sorted(r.row_seq for r in kept.collect()) == [0, 2, 3, 6, 6]


def test_heavy_users_are_dropped_in_place(spark):
    at = 1781000000
    rows = [(u, at) for u, n in ((1, 3), (2, 2), (None, 4)) for _ in range(n)] + [(1, at + 86400)]
    df = spark.createDataFrame(rows, "user_id long, context_timestamp long")
    kept = cap_heavy_users(df, 2)
    assert "SortMergeJoin" not in plan(kept)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, at + 86400), (2, at), (2, at)]
