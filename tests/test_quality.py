"""Profiling jobs against their reference SQL, and approximate jobs against exact ones."""

import math

import pytest

from clickcvr.plans import quality
from tests.oracle import assert_matches, duck

CASES = [
    (quality.split_sizes, quality.SPLIT_SIZES_SQL),
    (quality.cardinality_report, quality.CARDINALITY_REPORT_SQL),
    (quality.duplicate_audit, quality.DUPLICATE_AUDIT_SQL),
    (quality.time_range, quality.TIME_RANGE_SQL),
    (quality.missing_by_column, quality.MISSING_BY_COLUMN_SQL),
    (quality.missing_by_row, quality.MISSING_BY_ROW_SQL),
    (quality.missing_row_histogram, quality.MISSING_ROW_HISTOGRAM_SQL),
    (quality.missing_vs_label, quality.MISSING_VS_LABEL_SQL),
    (quality.jointly_missing, quality.JOINTLY_MISSING_SQL),
    (quality.describe_columns, quality.DESCRIBE_COLUMNS_SQL),
    (quality.functional_dependency, quality.FUNCTIONAL_DEPENDENCY_SQL),
    (quality.split_overlap, quality.SPLIT_OVERLAP_SQL),
    (quality.unseen_keys, quality.UNSEEN_KEYS_SQL),
    (quality.distinct_values, quality.DISTINCT_VALUES_SQL),
    (quality.level_ratio_across_splits, quality.LEVEL_RATIO_ACROSS_SPLITS_SQL),
    (quality.value_counts_across_splits, quality.VALUE_COUNTS_ACROSS_SPLITS_SQL),
    (quality.sorted_click_export, quality.SORTED_CLICK_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    data_dir = request.getfixturevalue(scale)
    rel = 1e-6 if job is quality.describe_columns else 1e-9
    assert_matches(job(spark, data_dir), sql, data_dir, rel=rel)


def test_approx_cardinality_within_error(spark, sf001):
    got = {r["column_name"]: r for r in quality.approx_cardinality_report(spark, sf001).collect()}
    exact = {r[0]: r for r in duck(sf001).execute(quality.CARDINALITY_REPORT_SQL.replace(
        "WHERE NOT (tr = tb AND tb = te)", "")).fetchall()}
    assert len(got) == 26
    for name, r in got.items():
        e = exact[name]
        # The exact report counts NULL as a value; the estimate does not.
        assert abs(r["train_count"] - e[2]) <= max(0.05 * e[2], 1)


def test_approx_quantiles_rank_error(spark, sf001):
    rows = quality.approx_describe_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in rows:
        c = r["column_name"]
        n, below, at_most = con.execute(
            f"SELECT count({c}), count_if({c} < ?), count_if({c} <= ?) FROM ad_train",
            [r["value"], r["value"]]).fetchone()
        assert r["count"] == n
        target = r["p"] * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n, (c, r["p"])


def test_label_correlation_brute_force(spark, sf001):
    import numpy as np
    rows = quality.label_correlation(spark, sf001).collect()
    chosen = sorted({r["col_a"] for r in rows})
    assert len(chosen) == 10 and "is_trade" in chosen and len(rows) == 100
    pdf = duck(sf001).execute("SELECT * FROM ad_train").df()
    for r in rows:
        a, b = pdf[r["col_a"]].astype(float), pdf[r["col_b"]].astype(float)
        if a.std() == 0 or b.std() == 0:
            assert r["corr"] is None
        else:
            assert math.isclose(r["corr"], float(np.corrcoef(a, b)[0, 1]), abs_tol=1e-9)
