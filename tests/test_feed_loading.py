"""Tests for loading the four business feeds into daily metrics."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from storelens.feeds import ADS, SEARCH, TRAFFIC
from storelens.operators.daily import InvalidBatchError
from storelens.plans.ingestion import feeds, loading, warehouse
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources.tables import read_table
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_ad_row,
    make_channel_row,
    make_event_row,
    make_fetch,
    july,
    make_order,
    make_order_page,
    run,
    make_search_row,
    store,
    make_daily_metrics_row,
)
from tests.stopping import stopped_before

RUN = run(13)


@pytest.fixture(scope="module")
def orders_folder(new_landing):
    landing = new_landing()
    stores = [
        store(1, report_timezone="America/Los_Angeles"),
        store(2),
        store(3),
        store(4, report_timezone="PST"),
    ]
    landing.add("stores", *stores, store(5), store(6))
    landing.add(
        "feed_runs", *[make_fetch(store_id, "shopify", RUN) for store_id in range(1, 6)]
    )
    evening_order = make_order(
        "a", "2026-07-12T01:15:00Z", "125.50", landingPageUrl=None
    )
    first_page = make_order_page(
        1, RUN, evening_order, make_order("b", "2026-07-10T12:00:00-07:00", 0.125)
    )
    landing.add(
        "order_pages",
        first_page,
        first_page,
        make_order_page(
            1,
            RUN,
            evening_order,
            make_order("c", "2026-07-09T20:00:00Z", "n/a"),
            make_order("old", run(1)),
            page_no=3,
        ),
        make_order_page(2, RUN),
        make_order_page(3, RUN, evening_order),
        make_order_page(3, RUN, page_no=2, body={"errors": [{"message": "Throttled"}]}),
        make_order_page(4, RUN, evening_order),
        make_order_page(6, RUN, evening_order),
    )
    return landing.folder


def test_orders_aggregate_to_seven_local_days_and_manifests_record_failures(
    spark, orders_folder, output_dir
):
    daily_rows = to_sorted_rows(
        feeds.orders_feed_ingest(spark, orders_folder, output_dir).drop("run_id")
    )
    sales_by_day = {9: (1, 0.0), 10: (1, 0.12), 11: (2, 251.0)}
    assert daily_rows == [
        *[
            (1, july(day), "complete", *sales_by_day.get(day, (0, 0.0)))
            for day in range(6, 13)
        ],
        *[(2, july(day), "valid_zero", 0, 0.0) for day in range(6, 13)],
    ]
    manifests_df = Output(spark, output_dir)[layout.FETCH_MANIFESTS].read()
    assert to_sorted_rows(
        manifests_df, "store_id", "status", "raw_row_count", "error_text"
    ) == [
        (1, "complete", 5, None),
        (2, "valid_zero", 0, None),
        (3, "failed", None, "unsound_page"),
        (4, "failed", None, "invalid_timezone"),
        (5, "failed", None, "no_pages"),
    ]


def test_order_records_distinguish_missing_from_null_and_quarantine_entire_fetches(
    spark, orders_folder, output_dir
):
    records_df = feeds.order_records(spark, orders_folder, output_dir).filter(
        "page_no = 1"
    )
    assert to_sorted_rows(records_df, "order_id", "order_date", "landing_site") == [
        ("a", july(11), None),
        ("b", july(10), ""),
    ]
    quarantined_df = Output(spark, output_dir)[layout.QUARANTINED_ORDER_PAGES].read()
    assert to_sorted_rows(quarantined_df, "store_id", "page_no", "reason") == [
        (3, 1, "unsound_page"),
        (3, 2, "unsound_page"),
        (4, 1, "invalid_timezone"),
        (6, 1, "unlisted_fetch"),
    ]


def test_traffic_ingest_takes_dates_from_channel_rows_and_strips_query_strings(
    spark, landing, output_dir
):
    landing.add("feed_runs", make_fetch(1, "ga4", RUN))
    landing.add(
        "traffic_rows",
        make_channel_row(1, RUN, "2026-07-11", "10", "6", "1", "1", "40"),
        make_channel_row(1, RUN, "20260711", "8", "5", "", "n/a"),
        make_channel_row(1, RUN, "20260712", "12"),
        make_channel_row(1, RUN, "20260713", "99"),
        make_channel_row(1, RUN, "(other)", "99"),
        # Fake token for testing.
        make_event_row(1, RUN, "20260711", "add_to_cart", "3", page="/p?token=abc123"),
        make_event_row(1, RUN, "20260711", "begin_checkout", "1"),
        make_event_row(1, RUN, "20260711", "Add_To_Cart", "99"),
        make_event_row(1, RUN, "20260710", "add_to_cart", "99"),
    )
    daily_df = feeds.traffic_feed_ingest(spark, landing.folder, output_dir)
    assert to_sorted_rows(daily_df, "metric_date", *TRAFFIC.measures) == [
        (july(11), 18, 11, 1, 1, 40, 3, 1),
        (july(12), 12, 0, 0, 0, 0, 0, 0),
    ]
    output_text = "".join(file.read_text() for file in Path(output_dir).rglob("*.json"))
    assert '"landing_page":"/p"' in output_text and "token" not in output_text


def test_search_ingest_aggregates_totals_and_only_archives_detail_rows(
    spark, landing, output_dir
):
    total_row = make_search_row(1, RUN, "2026-07-11", clicks=3, impressions=100)
    detail_rows = [
        make_search_row(1, RUN, day, "/a", "lamp", clicks=50)
        for day in ("2026-07-11", "2026-07-12")
    ]
    landing.add("feed_runs", make_fetch(1, "gsc", RUN))
    landing.add(
        "search_rows",
        total_row,
        total_row,
        make_search_row(1, RUN, "2026-07-10", clicks=None),
        *detail_rows,
    )
    daily_df = feeds.search_feed_ingest(spark, landing.folder, output_dir)
    assert to_sorted_rows(daily_df, "metric_date", *SEARCH.measures) == [
        (july(10), 0, 1),
        (july(11), 6, 200),
    ]
    assert (
        Output(spark, output_dir)[layout.FEED_ARCHIVES[SEARCH]]
        .lookup(store_id=1, run_id=RUN)
        .count()
        == 5
    )


def test_archive_is_idempotent_and_retains_rows_after_source_purge(
    spark, new_landing, output_dir
):
    populated, purged = new_landing(), new_landing()
    populated.add(
        "search_rows",
        *[make_search_row(1, RUN, "2026-07-11")] * 2,
        make_search_row(1, RUN),
    )
    for landing in (populated, purged):
        landing.add("feed_runs", make_fetch(1, "gsc", RUN))
    for landing in (populated, populated, purged):
        feeds.search_raw_archive(spark, landing.folder, output_dir)
    archived_df = Output(spark, output_dir)[layout.FEED_ARCHIVES[SEARCH]].read()
    assert to_sorted_rows(archived_df, "metric_date") == [
        (None,),
        (july(11),),
        (july(11),),
    ]


def test_late_arriving_run_does_not_overwrite_restatement(
    spark, new_landing, output_dir
):
    newer, older = new_landing(), new_landing()
    newer.add(
        "feed_runs",
        make_fetch(1, "google_ads", run(13)),
        make_fetch(1, "google_ads", run(14), error="timeout"),
    )
    newer.add(
        "ad_rows",
        make_ad_row(1, run(13), "2026-07-11", cost_micros=8_500_001),
        make_ad_row(1, run(14), "2026-07-11"),
    )
    older.add("feed_runs", make_fetch(1, "google_ads", run(12)))
    older.add(
        "ad_rows",
        make_ad_row(1, run(12), "2026-07-11", cost_micros=1),
        make_ad_row(1, run(12), "2026-07-10"),
    )
    feeds.ads_feed_ingest(spark, newer.folder, output_dir)
    daily_df = feeds.ads_feed_ingest(spark, older.folder, output_dir)
    assert to_sorted_rows(daily_df, "metric_date", "run_id", "ad_spend") == [
        (july(10), run(12), 0),
        (july(11), run(13), 8.500001),
    ]


def test_late_arriving_invalid_page_retracts_loaded_fetch(
    spark, new_landing, output_dir
):
    first = new_landing()
    second = new_landing()
    order = make_order("a", run(11))
    for landing in (first, second):
        landing.add("stores", store(1))
        landing.add(
            "feed_runs",
            make_fetch(1, "shopify", run(12)),
            make_fetch(1, "shopify", run(13)),
        )
    first.add(
        "order_pages",
        make_order_page(1, run(12), order),
        make_order_page(1, run(13), order, order),
    )
    second.add("order_pages", make_order_page(1, run(13), page_no=2, status=500))
    feeds.orders_feed_ingest(spark, first.folder, output_dir)
    daily_df = feeds.orders_feed_ingest(spark, second.folder, output_dir)
    assert to_sorted_rows(daily_df, "metric_date", "run_id", "orders") == [
        (july(day), run(12), int(day == 11)) for day in range(5, 12)
    ]


def test_raw_rows_are_archived_before_daily_metrics_are_written(
    spark, landing, output_dir
):
    landing.add("feed_runs", make_fetch(1, "google_ads", RUN))
    landing.add("ad_rows", make_ad_row(1, RUN, "2026-07-11", clicks=12))
    with stopped_before(layout.FEED_ARCHIVES[ADS]):
        feeds.ads_feed_ingest(spark, landing.folder, output_dir)
    assert not Output(spark, output_dir)[layout.DAILY_METRICS].exists()


def test_upsert_replaces_entire_days_after_interrupted_run(spark, landing, output_dir):
    unchanged_row = make_daily_metrics_row(1, "gsc", 10, status="failed", seo_clicks=1)
    newer_stored_row = make_daily_metrics_row(1, "gsc", 11, seo_clicks=2, revenue=5) | {
        "run_id": run(30)
    }
    other_feed_row = make_daily_metrics_row(1, "newsletter", 11, opens=7)
    landing.add(
        "stored_metrics",
        unchanged_row,
        unchanged_row,
        newer_stored_row,
        newer_stored_row,
        other_feed_row,
    )
    landing.add("feed_runs", make_fetch(1, "gsc", RUN))
    landing.add("search_rows", make_search_row(1, RUN, "2026-07-11", clicks=9))
    with stopped_before(layout.DAILY_METRICS, version=2):
        warehouse.daily_metrics_upsert(spark, landing.folder, output_dir)
    assert read_table(spark, output_dir, "stored_metrics").count() == 5
    merged_df = warehouse.daily_metrics_upsert(spark, landing.folder, output_dir)
    assert to_sorted_rows(
        merged_df, "feed", "metric_date", "seo_clicks", "revenue"
    ) == [
        ("gsc", july(10), 1, None),
        ("gsc", july(10), 1, None),
        ("gsc", july(11), 9, None),
        ("newsletter", july(11), None, None),
    ]
    assert (other_feed_row["metrics_json"],) in to_sorted_rows(
        read_table(spark, output_dir, "stored_metrics"), "metrics_json"
    )


def test_stored_history_is_imported_even_if_feed_was_loaded_first(
    spark, new_landing, output_dir
):
    feed, history = new_landing(), new_landing()
    feed.add("feed_runs", make_fetch(1, "gsc", RUN))
    feed.add("search_rows", make_search_row(1, RUN, "2026-07-11", clicks=9))
    history.add(
        "stored_metrics",
        make_daily_metrics_row(1, "gsc", 10, seo_clicks=1),
        make_daily_metrics_row(1, "gsc", 11, seo_clicks=2),
    )
    feeds.search_feed_ingest(spark, feed.folder, output_dir)
    table = loading.take_over(
        Output(spark, output_dir), history.folder, "stored_metrics"
    )
    assert to_sorted_rows(table.read(), "metric_date", "origin") == [
        (july(10), "stored"),
        (july(11), "landed"),
    ]


@pytest.mark.parametrize(
    ("column", "value"), [("status", "'failed'"), ("metric_date", "CAST(NULL AS DATE)")]
)
def test_upsert_rejects_entire_batch_with_invalid_row(
    spark, landing, output_dir, column, value
):
    landing.add("stored_metrics", make_daily_metrics_row(1, "gsc", 10))
    valid_df = read_table(spark, landing.folder, "stored_metrics")
    output = Output(spark, output_dir)
    with pytest.raises(InvalidBatchError):
        loading.upsert_daily_rows(
            output, valid_df.union(valid_df.withColumn(column, expr(value)))
        )
    assert not output[layout.DAILY_METRICS].exists()


def test_fingerprint_depends_on_row_content_not_order(spark, landing):
    clicks_by_store = {1: [1, 2], 2: [2, 1], 3: [1, 3], 4: [1, 2, 2, 2], 5: []}
    landing.add(
        "feed_runs", *[make_fetch(store_id, "gsc", RUN) for store_id in clicks_by_store]
    )
    for store_id, counts in clicks_by_store.items():
        landing.add(
            "search_rows",
            *[
                make_search_row(store_id, RUN, "2026-07-11", clicks=count)
                for count in counts
            ],
        )
    manifests = to_sorted_rows(
        feeds.source_run_manifest(spark, landing.folder),
        "store_id",
        "response_hash",
        "status",
    )
    hashes = [fingerprint for _, fingerprint, _ in manifests]
    assert all(re.fullmatch("[0-9a-f]{64}", fingerprint) for fingerprint in hashes)
    assert hashes[0] == hashes[1] and len(set(hashes)) == 4
    assert {status for *_, status in manifests} == {"complete"}
