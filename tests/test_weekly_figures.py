"""Tests for feed coverage, the aligned reporting window and the KPIs computed over it."""

import random

import pytest

from storelens.feeds import FEED_NAMES
from storelens.plans.reporting import coverage, kpis
from tests.comparing import to_sorted_rows
from tests.landing import covered_days, july, store, make_daily_metrics_row

NON_SEARCH_FEEDS = [name for name in FEED_NAMES if name != "gsc"]


@pytest.fixture(scope="module")
def patchy(new_landing):
    """Write metrics where GSC lags for store 1, has one gap for 2, two for 3, only a failed row for 4 and no rows for 5."""
    landing = new_landing()
    all_days = set(range(1, 29))
    landing.add("stores", *map(store, range(1, 6)))
    for store_id, search_days in enumerate(
        [all_days - {27, 28}, all_days - {20}, all_days - {10, 20}, [], []], start=1
    ):
        landing.add(
            "stored_metrics", *covered_days(store_id, all_days, NON_SEARCH_FEEDS)
        )
        landing.add("stored_metrics", *covered_days(store_id, search_days, ["gsc"]))
    landing.add(
        "stored_metrics",
        make_daily_metrics_row(4, "gsc", 1, "failed"),
        make_daily_metrics_row(2, "newsletter", 20),
    )
    return landing.folder


def test_window_aligns_to_lagging_feed_and_skips_gaps(spark, patchy):
    assert to_sorted_rows(coverage.aligned_window(spark, patchy)) == [
        (1, july(20), july(26), july(13), july(19)),
        (2, july(13), july(19), july(6), july(12)),
    ]


def test_report_freshness_identifies_feed_causing_stale_window(spark, patchy):
    assert to_sorted_rows(coverage.report_freshness(spark, patchy)) == [
        (1, july(26), july(28), 2, ["gsc"], 2),
        (2, july(19), july(28), 9, ["gsc"], 1),
    ]


def test_backfill_groups_missing_dates_into_ranges(spark, patchy):
    assert to_sorted_rows(coverage.backfill_requests(spark, patchy)) == [
        (1, "gsc", july(27), july(28), 2, True),
        (2, "gsc", july(20), july(20), 1, True),
        (3, "gsc", july(10), july(10), 1, False),
        (3, "gsc", july(20), july(20), 1, True),
        (4, "gsc", july(1), july(28), 28, True),
        (5, "gsc", july(1), july(28), 28, True),
    ]


def test_backfill_extends_before_first_feed_date_to_cover_14_days(spark, landing):
    landing.add("stored_metrics", *covered_days(1, range(1, 15), NON_SEARCH_FEEDS))
    landing.add(
        "stored_metrics",
        *covered_days(1, [12, 13, 14], ["gsc"]),
        *covered_days(2, range(3, 15)),
    )
    assert to_sorted_rows(coverage.backfill_requests(spark, landing.folder)) == [
        (1, "gsc", july(1), july(11), 11, True),
        *[(2, feed, july(1), july(2), 2, True) for feed in sorted(FEED_NAMES)],
    ]


def test_source_coverage_reports_covered_dates_per_feed(spark, patchy):
    coverage_df = coverage.source_coverage(spark, patchy).filter("feed = 'gsc'")
    assert to_sorted_rows(
        coverage_df, "store_id", "covered_days", "first_date", "last_date"
    ) == [
        (1, 26, july(1), july(26)),
        (2, 27, july(1), july(28)),
        (3, 26, july(1), july(28)),
        (4, 0, None, None),
        (5, 0, None, None),
    ]


def test_coverage_gaps_report_reason_for_missing_window(spark, patchy):
    gaps_df = coverage.coverage_gaps(spark, patchy).filter("feed = 'gsc'")
    all_dates = list(map(july, range(1, 29)))
    assert to_sorted_rows(gaps_df, "store_id", "reason", "missing_dates") == [
        (3, "no_14_day_run", [july(10), july(20)]),
        (4, "feed_without_dates", all_dates),
        (5, "feed_missing", all_dates),
    ]


def test_windows_match_brute_force_search(spark, landing):
    rng = random.Random(3)
    store_ids = range(40)
    days = range(45)
    covered_keys = {
        (store_id, feed, day)
        for store_id in store_ids
        for feed in FEED_NAMES
        for day in days
        if rng.random() > 0.03
    }
    landing.add(
        "stored_metrics",
        *[
            make_daily_metrics_row(*key)
            for key in sorted(covered_keys)
            for _ in range(rng.randint(1, 2))
        ],
    )
    window_ends = [
        (store_id, july(end_day))
        for store_id in store_ids
        for end_day in days
        if all(
            (store_id, feed, end_day - offset) in covered_keys
            for feed in FEED_NAMES
            for offset in range(14)
        )
    ]
    assert 0 < len(dict(window_ends)) < len(store_ids)
    assert (
        to_sorted_rows(
            kpis.weekly_kpi_backfill(spark, landing.folder), "store_id", "current_end"
        )
        == window_ends
    )
    assert dict(
        to_sorted_rows(
            coverage.aligned_window(spark, landing.folder), "store_id", "current_end"
        )
    ) == dict(window_ends)


@pytest.fixture(scope="module")
def fortnight(new_landing):
    """Write two weeks of metrics: flat sales for store 1, no values for 2, doubled sessions and order value for 3."""
    landing = new_landing()
    base_metrics = {"orders": 1, "revenue": 100, "sessions": 20, "ad_spend": 5}
    landing.add(
        "stored_metrics",
        *covered_days(1, range(1, 8), **base_metrics, add_to_cart=4, begin_checkout=2),
        *covered_days(1, range(8, 15), **base_metrics, add_to_cart=6, begin_checkout=3),
        *covered_days(2, range(1, 15), revenue=None),
        *covered_days(3, range(1, 8), **base_metrics),
        *covered_days(3, range(8, 15), orders=2, revenue=400, sessions=40),
    )
    return landing.folder


def test_weekly_kpis_read_each_metric_from_its_feed_and_compute_ratios_from_totals(
    spark, fortnight
):
    weekly_df = kpis.weekly_kpis(spark, fortnight).filter("store_id < 3")
    assert to_sorted_rows(
        weekly_df,
        "store_id",
        "period",
        "revenue",
        "add_to_cart_rate",
        "conversion_rate",
        "roas",
        "cpa",
    ) == [
        (1, "current", 700, 0.3, 0.05, 0, None),
        (1, "previous", 700, 0.2, 0.05, 0, None),
        (2, "current", 0, None, None, None, None),
        (2, "previous", 0, None, None, None, None),
    ]


def test_funnel_compares_current_and_previous_week(spark, fortnight):
    assert to_sorted_rows(
        kpis.funnel_comparison(spark, fortnight).filter("store_id = 1").drop("store_id")
    ) == [
        (1, "sessions", 140, 140, None, None),
        (2, "add_to_cart", 42, 28, 0.3, 0.2),
        (3, "begin_checkout", 21, 14, 0.5, 0.5),
        (4, "orders", 7, 7, 0.05, 0.05),
    ]


def test_kpi_labels_handle_null_values(spark, fortnight):
    labels_df = kpis.format_kpi_labels(spark, fortnight).filter("store_id < 3")
    assert to_sorted_rows(
        labels_df, "report_period", "revenue", "conversion_rate", "cpa"
    ) == [
        ("2026-07-08 to 2026-07-14", "0.00", "0.00%", "n/a"),
        ("2026-07-08 to 2026-07-14", "700.00", "5.00%", "n/a"),
    ]


def test_revenue_change_is_attributed_equally_to_factors_with_equal_growth(
    spark, fortnight
):
    changes_df = kpis.revenue_change_breakdown(spark, fortnight).drop(
        "current_end", "revenue", "previous_revenue"
    )
    assert to_sorted_rows(changes_df) == [
        (1, 0, 0, 0, 0),
        (2, 0, None, None, None),
        pytest.approx((3, 2100, 1050, 0, 1050)),
    ]


def test_daily_metrics_scan_filters_by_feed_and_date_range(spark, fortnight):
    metrics_df = coverage.daily_metrics_scan(
        spark, fortnight, "shopify", july(7), july(8)
    ).filter("store_id > 1")
    assert to_sorted_rows(metrics_df, "store_id", "revenue") == [
        (2, 0),
        (2, 0),
        (3, 100),
        (3, 400),
    ]
    with pytest.raises(ValueError, match="Unknown feed"):
        coverage.daily_metrics_scan(spark, fortnight, "newsletter")
