"""Traffic and repeat-click jobs against reference SQL or a brute-force count."""

import math

import numpy as np
import pytest

from clickcvr.plans import activity
from tests.oracle import assert_matches, duck

CASES = [
    (activity.hourly_traffic, activity.HOURLY_TRAFFIC_SQL),
    (activity.hourly_label_volume, activity.HOURLY_LABEL_VOLUME_SQL),
    (activity.user_activity_distribution, activity.USER_ACTIVITY_DISTRIBUTION_SQL),
    (activity.user_item_count, activity.USER_ITEM_COUNT_SQL),
    (activity.repeat_click_histogram, activity.REPEAT_CLICK_HISTOGRAM_SQL),
    (activity.user_shop_label_frequency, activity.USER_SHOP_LABEL_FREQUENCY_SQL),
    (activity.daily_repeat_profile, activity.DAILY_REPEAT_PROFILE_SQL),
    (activity.heavy_user_conversion, activity.HEAVY_USER_CONVERSION_SQL),
    (activity.drill_down_counts, activity.DRILL_DOWN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    data_dir = request.getfixturevalue(scale)
    assert_matches(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_value_histogram_brute_force(spark, scale, request):
    data_dir = request.getfixturevalue(scale)
    got = sorted(activity.value_histogram(spark, data_dir).collect(), key=lambda r: r["bin"])
    x = np.log(duck(data_dir).execute(
        "SELECT count(*) FROM ad_train GROUP BY user_id").df().iloc[:, 0].to_numpy(float))
    lo, hi = x.min(), x.max()
    w = (hi - lo) / 20
    want = [0] * 20
    for v in x:
        b = 20 if v >= hi else next(i for i in range(1, 21) if v < lo + i * w)
        want[b - 1] += 1
    assert [r["users"] for r in got] == want
    assert [r["bin"] for r in got] == list(range(1, 21))
    assert math.isclose(got[0]["bin_lo"], lo) and math.isclose(got[-1]["bin_hi"], hi)
