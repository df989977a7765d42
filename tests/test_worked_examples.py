"""Job tests on small datasets with hand-calculated expected results."""

import pytest

from storelens.packs import OVERALL_PACK, PAGE_PACK
from storelens.plans.ingestion import feeds, warehouse
from storelens.plans.insights import marketing, orders
from storelens.plans.monitoring import ledger, privacy
from storelens.plans.reporting import kpis
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_ad_row,
    make_channel_row,
    covered_days,
    make_event_row,
    make_fact,
    make_fetch,
    make_timestamp,
    july,
    make_ledger_entry,
    make_ledger_line,
    make_order,
    make_order_page,
    make_plan,
    make_response,
    run,
    make_search_row,
    make_snapshot_id,
    store,
    make_visits_body,
)

RUN = run(15)


@pytest.fixture(scope="module")
def shop(new_landing):
    """One store with 14 days of stored metrics. Two order runs restate the last days; the second has a duplicate order."""
    landing = new_landing()
    paid_order = make_order(
        "a", run(13), "30", displayFinancialStatus="PAID", landingPageUrl="/a/?x=1"
    )
    landing.add("stores", store(1))
    landing.add(
        "stored_metrics", *covered_days(1, range(1, 15), revenue=10, sessions=5)
    )
    landing.add(
        "stored_facts",
        make_fact(1, 14, "/a", sessions=4, dead_clicks=2),
        make_fact(1, 15, "/b"),
        make_fact(1, 15, "/c"),
    )
    landing.add(
        "feed_runs",
        make_fetch(1, "shopify", run(14)),
        *[make_fetch(1, feed, RUN) for feed in ("shopify", "ga4", "gsc")],
    )
    landing.add(
        "order_pages", make_order_page(1, run(14), make_order("a", run(13), "20"))
    )
    landing.add(
        "order_pages",
        make_order_page(
            1, RUN, paid_order, paid_order, make_order("b", run(14), "0.1", "EUR")
        ),
    )
    landing.add(
        "traffic_rows",
        make_channel_row(1, RUN, "20260714", "40", "", "1.5"),
        make_channel_row(1, RUN, "(other)", "9"),
    )
    landing.add(
        "traffic_rows",
        *[
            make_event_row(1, RUN, "20260714", name, "3", "/a?x=1")
            for name in ("add_to_cart", "x")
        ],
    )
    landing.add(
        "search_rows",
        make_search_row(
            1, RUN, "2026-07-14", "/a#top", "lamp", clicks=2, impressions=50
        ),
    )
    landing.add("behavior_responses", make_response(1, 1, RUN, make_visits_body(100)))
    return landing.folder


def test_staged_export_lists_exports_and_is_idempotent(spark, shop, output_dir):
    warehouse.staged_export(spark, shop, output_dir)
    assert to_sorted_rows(warehouse.staged_export(spark, shop, output_dir)) == [
        (
            1,
            "behavior/snapshot_id=2026-07-15T00-00-00Z/query_pack=url_device_channel",
            2,
        ),
        (1, "ga4/run_id=2026-07-15T08-30-00Z", 1),
        (1, "shopify/run_id=2026-07-14T08-30-00Z", 7),
        (1, "shopify/run_id=2026-07-15T08-30-00Z", 7),
    ]
    assert [
        spark.read.parquet(f"{output_dir}/staged/{name}_rows").count()
        for name in ("daily", "metric")
    ] == [15, 2]


def test_traffic_archive_maps_values_to_columns_by_grain(spark, shop):
    value_columns = [
        "sessions",
        "engaged_sessions",
        "conversions",
        "landing_page",
        "event_count",
    ]
    assert to_sorted_rows(
        feeds.traffic_raw_archive(spark, shop),
        "record_type",
        "metric_date",
        *value_columns,
    ) == [
        ("channel", None, 9, 0, 0, None, None),
        ("channel", july(14), 40, 0, 1.5, None, None),
        ("funnel_event", july(14), None, None, None, "/a", 3),
    ]


def test_landed_metrics_override_stored_metrics_in_weekly_kpis(spark, shop):
    weekly_rows = to_sorted_rows(
        kpis.refreshed_weekly_kpis(spark, shop),
        "period",
        "revenue",
        "orders",
        "sessions",
    )
    assert weekly_rows == [
        ("current", 60.1, 3, 6 * 5 + 40),
        ("previous", 6 * 10, 0, 7 * 5),
    ]


def test_lookback_restatement_lists_each_version_of_restated_day(spark, shop):
    versions_df = feeds.lookback_restatement(spark, shop).filter(
        "metric_date = '2026-07-13'"
    )
    assert to_sorted_rows(versions_df.drop("store_id", "feed", "metric_date")) == [
        (run(14), 1, 1, 20, None, False, False),
        (RUN, 2, 2, 60, 20, True, True),
    ]


def test_table_row_counts_predict_post_load_counts(spark, shop):
    counts = {
        (before, after)
        for _, _, before, after in to_sorted_rows(
            warehouse.table_row_counts(spark, shop)
        )
    }
    assert counts == {(56, 56), (3, 2), (0, 1), (0, 2)}


def test_revenue_mix_reports_duplicate_orders_and_foreign_currency(spark, shop):
    assert to_sorted_rows(orders.order_revenue_mix(spark, shop)) == [
        (1, "", "EUR", False, 1, 0.1, 0, 0),
        (1, "PAID", "USD", True, 2, 60, 1, 30),
    ]


def test_page_evidence_is_combined_by_canonical_url(spark, shop):
    assert to_sorted_rows(
        orders.page_evidence(spark, shop).filter("canonical_url = '/a'")
    ) == [(1, "/a", 100, 0, 2, 50, 1, 30)]


def test_reservation_is_stuck_when_attempt_has_no_response(spark, landing):
    landing.add("stores", store(4, anchor_hour=24))
    for store_id, attempt in {1: 1, 2: 2, 3: 1, 4: 1}.items():
        entry = make_ledger_entry(
            make_snapshot_id(15), PAGE_PACK, "reserved", attempt=attempt
        )
        landing.add("ledger_lines", make_ledger_line(store_id, 1, entry))
    responses = [
        make_response(store_id, store_id, RUN, "busy", status=503)
        for store_id in (1, 2, 2, 4)
    ]
    landing.add(
        "behavior_responses", *responses, make_response(3, 3, RUN, [], OVERALL_PACK)
    )
    assert to_sorted_rows(
        ledger.stuck_reservations(spark, landing.folder),
        "store_id",
        "responses",
        "reason",
    ) == [
        (2, 1, "retry_unanswered"),
        (3, 0, "unanswered"),
        (4, 0, "invalid_anchor"),
    ]


def test_tracking_gap_opens_after_last_plan_without_gap(spark, landing):
    flags = dict.fromkeys(
        ["plus_plan", "app_installed", "js_enabled", "pixel_verified"], True
    )
    configs = [
        {},
        flags,
        flags | {"plus_plan": None},
        flags | {"plus_plan": False, "js_enabled": False},
    ]
    plans = [
        make_plan(9 - day, **config) | {"submitted_at": make_timestamp(run(day))}
        for day, config in enumerate(configs, 1)
    ]
    landing.add("tracking_plans", *plans)
    gaps = to_sorted_rows(privacy.open_tracking_gaps(spark, landing.folder))
    assert [gap[:-1] for gap in gaps] == [
        (
            1,
            "consent_mode_configured",
            5,
            4,
            make_timestamp(run(1)),
            ["consent_mode_configured"],
        ),
        (1, "js_enabled", 5, 1, make_timestamp(run(4)), ["js_enabled"]),
        (
            1,
            "storefront_only",
            5,
            2,
            make_timestamp(run(3)),
            ["plus_plan", "js_enabled"],
        ),
    ]
    assert gaps[1][-1] == "The behavior app's script is not confirmed as enabled."


def test_ad_group_matches_queries_containing_all_name_tokens(spark, landing):
    landing.add(
        "feed_runs", make_fetch(1, "google_ads", RUN), make_fetch(1, "gsc", RUN)
    )
    ad_groups = [
        (13, (1, "Old name")),
        (14, (1, "Desk  LAMP")),
        (12, (1, "No search that day")),
        (14, (2, " ")),
    ]
    rows = [
        make_ad_row(
            1, RUN, str(july(day)), ad_group=group, clicks=3, cost_micros=1_500_000
        )
        for day, group in ad_groups
    ]
    landing.add("ad_rows", *rows)
    queries = [
        (13, "lamp for a desk", 2),
        (14, "Desk lamp", 4),
        (14, "Desk lamp", 6),
        (14, "desk lamps", 1),
    ]
    rows = [
        make_search_row(1, RUN, str(july(day)), "/", query, clicks=6, position=position)
        for day, query, position in queries
    ]
    landing.add("search_rows", *rows)
    assert to_sorted_rows(marketing.paid_organic_overlap(spark, landing.folder)) == [
        (1, 1, "Desk  LAMP", 3, 6, 2, 18, 3, 4, 0.25),
        (1, 2, " ", 1.5, 3, 0, 0, 0, None, 1),
    ]
