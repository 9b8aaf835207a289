"""Rate and odds jobs against their reference SQL."""

import pytest

from clickcvr.plans import rates
from tests.oracle import assert_matches

CASES = [
    (rates.hourly_odds_by_day, rates.HOURLY_ODDS_SQL),
    (rates.gender_rate, rates.GENDER_RATE_SQL),
    (rates.price_rate, rates.PRICE_RATE_SQL),
    (rates.shop_star_rate, rates.SHOP_STAR_RATE_SQL),
    (rates.brand_rate, rates.BRAND_RATE_SQL),
    (rates.odds_by_key, rates.ODDS_BY_KEY_SQL),
    (rates.occupation_brand_rate, rates.OCCUPATION_BRAND_RATE_SQL),
    (rates.label_crosstab, rates.LABEL_CROSSTAB_SQL),
    (rates.category_label_counts, rates.CATEGORY_LABEL_COUNTS_SQL),
    (rates.brand_shop_count, rates.BRAND_SHOP_COUNT_SQL),
    (rates.brand_rate_vs_shops, rates.BRAND_RATE_VS_SHOPS_SQL),
    (rates.top_brands_by_rate, rates.TOP_BRANDS_BY_RATE_SQL),
    (rates.conversion_rate, rates.CONVERSION_RATE_SQL),
    (rates.day_hour_rate, rates.DAY_HOUR_RATE_SQL),
    (rates.mean_rate_by_hour, rates.MEAN_RATE_BY_HOUR_SQL),
    (rates.level_count_by_day, rates.LEVEL_COUNT_BY_DAY_SQL),
    (rates.fit_stat_maps, rates.FIT_STAT_MAPS_SQL),
    (rates.log_loss, rates.LOG_LOSS_SQL),
    (rates.category_prediction_match, rates.CATEGORY_PREDICTION_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "sf0001", "odd"])
def test_matches_reference_sql(spark, job, sql, scale, request):
    data_dir = request.getfixturevalue(scale)
    assert_matches(job(spark, data_dir), sql, data_dir)
