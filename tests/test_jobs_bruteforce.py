"""Warehouse jobs compared with plain-Python versions of their rules."""

import pytest

from marketlake.plans import summaries
from tests import bruteforce
from tests.helpers import normalize, rows_of

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_keywords(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.extract_keywords(spark, d)) == _sorted(bruteforce.extract_keywords(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitor_stats_job(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.visitor_stats_job(spark, d)) == _sorted(bruteforce.visitor_stats(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_stats_job(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.product_stats_job(spark, d)) == _sorted(bruteforce.product_stats(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_cumulative_maker_amounts(spark, data_root, folder):
    from marketlake.plans import analysis
    d = f"{data_root}/{folder}"
    assert rows_of(analysis.cumulative_maker_amounts(spark, d)) == _sorted(bruteforce.cumulative(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_province(spark, data_root, folder):
    from marketlake.plans import dims
    d = f"{data_root}/{folder}"
    assert rows_of(dims.dim_province(spark, d)) == _sorted(bruteforce.dim_province(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_coupon(spark, data_root, folder):
    from marketlake.plans import dims
    d = f"{data_root}/{folder}"
    assert rows_of(dims.dim_coupon(spark, d)) == _sorted(bruteforce.dim_coupon(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_user_history(spark, data_root, folder):
    from marketlake.plans import dims
    d = f"{data_root}/{folder}"
    assert rows_of(dims.dim_user_history(spark, d)) == _sorted(bruteforce.dim_user_history(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_conversion_funnel_daily(spark, data_root, folder):
    from marketlake.plans import analysis
    d = f"{data_root}/{folder}"
    assert rows_of(analysis.conversion_funnel_daily(spark, d)) == _sorted(bruteforce.daily_funnel(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_keywords_and_daily_gmv(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    for date in (20240226, 20240301):
        assert rows_of(summaries.top_keywords(spark, d, date=date)) == _sorted(bruteforce.top_keywords(d, date))
        assert rows_of(summaries.daily_gmv(spark, d, date=date)) == _sorted(bruteforce.daily_gmv(d, date))


@pytest.mark.parametrize("folder", FOLDERS)
def test_province_stats(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.province_stats_job(spark, d)) == _sorted(bruteforce.province_stats(d))
    assert rows_of(summaries.province_stats_daily(spark, d)) == _sorted(bruteforce.province_stats(d, daily=True))


@pytest.mark.parametrize("folder", FOLDERS)
def test_visitor_stats_daily(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.visitor_stats_daily(spark, d)) == _sorted(bruteforce.visitor_stats_daily(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_sku_snapshot(spark, data_root, folder):
    from marketlake.plans import dims
    d = f"{data_root}/{folder}"
    assert rows_of(dims.dim_sku_snapshot(spark, d)) == _sorted(bruteforce.dim_sku(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_keyword_stats_job(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows, _ = bruteforce.log_rows(d)
    ts_of = {r["log_offset"]: r["ts"] for r in rows}
    counts = {}
    for off, _pos, kw in bruteforce.extract_keywords(d):
        w = ts_of[off] // 10000 * 10000
        counts[(w, kw)] = counts.get((w, kw), 0) + 1
    expected = [(bruteforce._fmt(w), bruteforce._fmt(w + 10000), kw, "SEARCH", c, 0) for (w, kw), c in counts.items()]
    assert rows_of(summaries.keyword_stats_job(spark, d)) == _sorted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_stats_daily(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert rows_of(summaries.product_stats_daily(spark, d)) == _sorted(bruteforce.product_stats(d, daily=True))


@pytest.mark.parametrize("folder", FOLDERS)
def test_dim_activity(spark, data_root, folder):
    from marketlake.plans import dims
    d = f"{data_root}/{folder}"
    assert rows_of(dims.dim_activity(spark, d)) == _sorted(bruteforce.dim_activity(d))
