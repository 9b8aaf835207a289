"""SQL fragments shared by the reference SQL of the jobs.

The reference SQL states, in plain DuckDB SQL over the Parquet tables
registered under their names, what several jobs return; the tests compare the
Spark jobs with it.  These fragments spell the log's calendar in that dialect.
"""

# Local wall-clock time of the click: epoch seconds read at UTC+8.
LOCAL_TS = "make_timestamp((context_timestamp + 28800) * 1000000)"
# Day index: local date minus 2026-06-08, so day 1 is 2026-06-09.
DAY = f"CAST(date_diff('day', DATE '2026-06-08', CAST({LOCAL_TS} AS DATE)) AS INTEGER)"
# Local hour of the click.
HOUR = f"CAST(hour({LOCAL_TS}) AS INTEGER)"
# Converted and unconverted rows of a group.
N1 = "CAST(count_if(is_trade = 1) AS BIGINT)"
N0 = "CAST(count_if(is_trade = 0) AS BIGINT)"
# All three splits with a split column.
ALL_SPLITS = (
    "(SELECT 'train' AS split, * FROM ad_train "
    "UNION ALL BY NAME SELECT 'test_a' AS split, * FROM ad_test_a "
    "UNION ALL BY NAME SELECT 'test_b' AS split, * FROM ad_test_b)"
)
