"""End-to-end tests for the daily run."""

import json
from functools import partial
from pathlib import Path

import pytest

from storelens.feeds import ORDERS
from storelens.packs import PAGE_PACK
from storelens.plans.ingestion.warehouse import daily_metrics_upsert, staged_export
from storelens.plans.monitoring.ledger import ledger_latest
from storelens.plans.reporting.kpis import weekly_kpis
from storelens.session import run_concurrently
from storelens.sinks import layout
from storelens.sinks.layout import Output
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_ad_row,
    make_channel_row,
    covered_days,
    make_fact,
    make_fetch,
    july,
    make_ledger_entry,
    make_ledger_line,
    make_order,
    make_order_page,
    make_response,
    run,
    make_search_row,
    make_snapshot_id,
    store,
    make_visits_body,
)

RUN, TODAY = run(15), july(15)


@pytest.fixture(scope="module")
def landed(new_landing):
    """Store 1 receives the last day of its 14-day window, store 2 has failed fetches, and store 3 has no currency."""
    landing = new_landing()
    landing.add("stores", store(1, retention_days=30), store(2), store(3, currency=""))
    landing.add(
        "stored_metrics", *covered_days(1, range(1, 14)), *covered_days(3, range(1, 15))
    )
    landing.add(
        "feed_runs",
        *[make_fetch(1, feed, RUN) for feed in ("shopify", "ga4", "gsc", "google_ads")],
        make_fetch(2, "ga4", RUN, error="quota exceeded"),
        make_fetch(2, "shopify", RUN),
        make_fetch(3, "ga4", RUN),
    )
    landing.add(
        "order_pages",
        make_order_page(1, RUN, make_order("a", run(14), "80")),
        make_order_page(2, RUN),
    )
    landing.add(
        "traffic_rows",
        *[make_channel_row(store_id, RUN, "20260714", "40") for store_id in (1, 2, 3)],
    )
    landing.add("search_rows", make_search_row(1, RUN, "2026-07-14"))
    landing.add("ad_rows", make_ad_row(1, RUN, "2026-07-14"))
    landing.add(
        "behavior_responses",
        make_response(1, 1, RUN, make_visits_body(100, error_clicks=20)),
        make_response(2, 2, RUN, "down", status=500),
        make_response(3, 3, RUN, make_visits_body(100)),
    )
    for store_id in (1, 2):
        landing.add(
            "ledger_lines",
            make_ledger_line(
                store_id,
                1,
                make_ledger_entry(make_snapshot_id(15), PAGE_PACK, "reserved"),
            ),
        )
    landing.add(
        "raw_folders",
        {"store_id": 1, "feed": "ga4", "folder_name": "run_id=2026-01-01T08-30-00Z"},
    )
    return landing.folder


def list_data_files(folder: str, *paths: str) -> set[Path]:
    return {file for path in paths for file in Path(folder, path).rglob("part-*")}


def land_on_time(landing) -> None:
    landing.add("order_pages", make_order_page(1, RUN, make_order("a", run(14), "80")))
    landing.add(
        "behavior_responses", make_response(1, 1, RUN, make_visits_body(100), minute=5)
    )


def land_late(landing) -> None:
    """Add late-arriving data: a failed order page, an earlier response with schema drift, and a three-day-old run."""
    landing.add("order_pages", make_order_page(1, RUN, page_no=2, status=500))
    landing.add("behavior_responses", make_response(2, 1, RUN, []))
    landing.add("feed_runs", make_fetch(1, "gsc", run(12), minutes_late=3 * 24 * 60))
    landing.add("search_rows", make_search_row(1, run(12), "2026-07-11", clicks=7))


@pytest.mark.parametrize("job", [daily_metrics_upsert, staged_export])
def test_incremental_loads_in_any_order_match_full_load(spark, new_landing, job):
    tables = [
        layout.DAILY_METRICS,
        layout.BEHAVIOR_FACTS,
        layout.STAGED_DAILY_ROWS,
        layout.STAGED_METRIC_ROWS,
    ]
    tables += [
        layout.FEED_ARCHIVES[ORDERS],
        layout.FETCH_MANIFESTS,
        layout.SNAPSHOTS,
        layout.WEEKLY_REPORTS,
    ]

    def load_batches(landing, *batches) -> dict[str, list]:
        output = Output(spark)
        landing.add("stores", store(1))
        landing.add("stored_metrics", *covered_days(1, range(1, 15), revenue=10))
        landing.add("stored_facts", make_fact(1, 15, "/stored", sessions=9))
        landing.add("feed_runs", make_fetch(1, "shopify", RUN))
        for batch in batches:
            for add_data in batch:
                add_data(landing)
            result_df = job(spark, landing.folder, output.folder)
        rows_by_table = {
            spec.path: to_sorted_rows(output[spec].read())
            for spec in tables
            if output[spec].exists()
        }
        return rows_by_table | {"result": to_sorted_rows(result_df)}

    scenarios = [
        [[land_on_time, land_late]],
        [[land_on_time], [land_late]],
        [[land_late], [land_on_time]],
    ]
    full_load, *incremental_loads = run_concurrently(
        spark,
        *[partial(load_batches, new_landing(), *batches) for batches in scenarios],
    )
    assert (
        incremental_loads == [full_load, full_load]
        and len(full_load[layout.STAGED_DAILY_ROWS.path]) == 1
    )


@pytest.fixture(scope="module")
def aging(new_landing):
    """Store 1 retains raw data for three days, and store 2 has an invalid retention period."""
    landing = new_landing()
    landing.add("stores", store(1, retention_days=3), store(2, retention_days=0))
    for store_id, day in ((1, 11), (1, 12), (2, 11)):
        landing.add("feed_runs", make_fetch(store_id, "gsc", run(day)))
        landing.add(
            "search_rows",
            *[make_search_row(store_id, run(day), str(july(day - 1)))] * 2,
        )
        landing.add(
            "behavior_responses",
            make_response(
                100 * store_id + day, store_id, run(day), make_visits_body(day)
            ),
        )
    return landing.folder
