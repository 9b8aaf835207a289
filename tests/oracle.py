"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("ad_train", "ad_test_a", "ad_test_b", "log_lines", "row_blocklist", "shop_blocklist")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(rows) -> list[tuple]:
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda t: tuple(
        (x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_matches(spark_df, sql: str, data_dir: str, rel: float = 1e-9):
    got_cols = spark_df.columns
    got = spark_df.collect()
    res = duck(data_dir).execute(sql)
    want_cols = [d[0] for d in res.description]
    want = res.fetchall()
    assert list(got_cols) == want_cols, (list(got_cols), want_cols)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
