"""Tests that corrupt values and ambiguous input folders are not silently dropped and do not block other stores."""

from pathlib import Path

import pytest

from storelens.plans.ingestion import feeds
from storelens.plans.monitoring import ledger
from storelens.plans.reporting import friction, kpis
from storelens.sources.tables import AmbiguousInputError
from tests.comparing import to_sorted_rows
from tests.landing import (
    covered_days,
    make_fact,
    make_fetch,
    make_order,
    make_order_page,
    run,
    store,
    make_daily_metrics_row,
)


@pytest.fixture(scope="module")
def corrupt(new_landing):
    """Stores 1 and 2 have synthetic extreme values. Store 3 has normal data."""
    landing = new_landing()
    landing.add(
        "stored_metrics",
        *covered_days(1, range(1, 15), orders=1),
        make_daily_metrics_row(1, "shopify", 14, revenue=1e23)
    )
    landing.add(
        "stored_metrics",
        *covered_days(2, range(1, 15), revenue=9e22, ad_spend=1e19, ad_conversions=1)
    )
    landing.add("stored_metrics", *covered_days(3, range(1, 15), revenue=0.1))
    clicks_by_url = {"/one": 1.0, "/huge": 1e18, "/larger": 1e300}
    landing.add(
        "stored_facts",
        *[
            make_fact(1, 14, url, sessions=1e17, error_clicks=n)
            for url, n in clicks_by_url.items()
        ]
    )
    landing.add(
        "stored_facts",
        *[
            make_fact(1, 7, url, sessions=1e17, error_clicks=1e17)
            for url in clicks_by_url
        ]
    )
    return landing.folder


def test_kpi_sums_handle_decimal_overflow(spark, corrupt):
    expected = [(1, pytest.approx(1e23)), (2, pytest.approx(6.3e23)), (3, 0.7)]
    assert (
        to_sorted_rows(
            kpis.weekly_kpis(spark, corrupt).filter("period = 'current'"),
            "store_id",
            "revenue",
        )
        == expected
    )
    assert (
        to_sorted_rows(kpis.weekly_kpi_backfill(spark, corrupt), "store_id", "revenue")
        == expected
    )


def test_kpi_labels_format_extreme_values(spark, corrupt):
    ((revenue, cpa),) = to_sorted_rows(
        kpis.format_kpi_labels(spark, corrupt).filter("store_id = 2"), "revenue", "cpa"
    )
    assert (float(revenue), cpa) == (pytest.approx(6.3e23), "10000000000000000000.00")


def test_page_ranks_and_trends_handle_extreme_counts(spark, corrupt):
    ranked_pages = to_sorted_rows(
        friction.top_friction_pages(spark, corrupt),
        "page_rank",
        "canonical_url",
        "score",
    )
    assert ranked_pages == [(1, "/larger", 2e300), (2, "/huge", 2e18), (3, "/one", 2)]
    trends = dict(
        to_sorted_rows(
            friction.page_friction_changes(spark, corrupt), "canonical_url", "trend"
        )
    )
    assert trends == {"/one": "better", "/huge": "worse", "/larger": "worse"}


def test_daily_revenue_includes_extreme_order_amounts(spark, landing):
    amounts_by_store = {1: ["1e23", "5"], 2: ["9e22", "9e22"]}
    for store_id, amounts in amounts_by_store.items():
        landing.add("stores", store(store_id))
        landing.add("feed_runs", make_fetch(store_id, "shopify", run(13)))
        landing.add(
            "order_pages",
            make_order_page(
                store_id,
                run(13),
                *[make_order("a", run(12), amount) for amount in amounts]
            ),
        )
    daily_df = feeds.lookback_restatement(spark, landing.folder).filter("age_days = 1")
    assert to_sorted_rows(daily_df, "store_id", "lead_value") == [
        (1, pytest.approx(1e23)),
        (2, pytest.approx(1.8e23)),
    ]


@pytest.mark.parametrize("second_form", ["ledger_lines.jsonl", "ledgers"])
def test_table_in_two_formats_raises_ambiguous_input_error(spark, landing, second_form):
    Path(landing.folder, second_form).mkdir()
    with pytest.raises(AmbiguousInputError):
        ledger.ledger_scan(spark, landing.folder)
