"""Tests that streams converge to the same state regardless of input order, batching or duplicates."""

import json

from storelens.packs import OVERALL_PACK
from storelens.plans.monitoring.responses import response_triage
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.streaming import behavior, feeds
from tests.comparing import assert_matches_statement, to_sorted_rows
from tests.landing import (
    make_block,
    make_channel_row,
    make_event_row,
    make_fact,
    make_fetch,
    make_timestamp,
    july,
    make_ledger_entry,
    make_ledger_line,
    make_order,
    make_order_page,
    make_response,
    run,
    make_snapshot_id,
    store,
    make_visits_body,
)
from tests.stopping import stopped_before

RUN = run(12)
DRIFTED_BODY = [make_block("Traffic", {"Page": "/a"})]


def land_out_of_order(landing) -> None:
    """Write two files; the second has a duplicate and a later response for store 1, and earlier ones for 2 and 3."""
    first_batch = [
        make_response(store_id, store_id, RUN, make_visits_body(100, 20), minute=5)
        for store_id in (1, 2, 3, 4)
    ]
    landing.add("behavior_responses", *first_batch)
    landing.add(
        "behavior_responses",
        first_batch[0],
        make_response(11, 1, RUN, make_visits_body(60), minute=9),
        make_response(12, 2, RUN, make_visits_body(50, 5)),
        make_response(13, 3, RUN, DRIFTED_BODY),
        make_response(14, 4, RUN, "down", status=500),
    )


def test_stores_earliest_usable_response_regardless_of_arrival_order(
    spark, landing, output_dir
):
    land_out_of_order(landing)
    landing.add("stored_facts", make_fact(4, 12))
    with stopped_before(layout.BEHAVIOR_FACTS, version=2):
        behavior.behavior_ingest_stream(
            spark, landing.folder, output_dir, files_per_batch=1
        )
    state_df = behavior.behavior_ingest_stream(
        spark, landing.folder, output_dir, files_per_batch=1
    )
    assert to_sorted_rows(state_df.drop("snapshot_id", "query_pack")) == [
        (1, 1, "stored", 1, 100, 20),
        (2, 12, "stored", 1, 50, 5),
        (3, 13, "schema_mismatch", 0, 0, 0),
        (4, 4, "skipped", 0, 0, 0),
    ]
    assert to_sorted_rows(
        Output(spark, output_dir)[layout.SNAPSHOTS].read(), "response_id"
    ) == [(1,), (12,)]


def test_out_of_order_responses_update_or_retract_alerts(spark, landing, output_dir):
    land_out_of_order(landing)
    with stopped_before(layout.LIVE_ALERTS, version=2):
        behavior.friction_alert_stream(
            spark, landing.folder, output_dir, files_per_batch=1
        )
    assert Output(spark, output_dir)[layout.LIVE_ALERTS].read().count() == 4
    alerts_df = behavior.friction_alert_stream(
        spark, landing.folder, output_dir, files_per_batch=1
    )
    assert to_sorted_rows(alerts_df, "store_id", "rate") == [
        (1, 0.2),
        (2, 0.1),
        (4, 0.2),
    ]


def test_late_and_duplicate_responses_are_counted_once_in_hourly_window(
    spark, landing, output_dir
):
    failed_response = make_response(1, 1, RUN, "down", status=503)
    landing.add(
        "behavior_responses",
        failed_response,
        make_response(2, 1, run(20), [], minute=30),
    )
    behavior.response_failure_stream(spark, landing.folder, output_dir)
    landing.add(
        "behavior_responses",
        failed_response,
        make_response(3, 2, RUN, "{}", minute=29),
        make_response(4, 2, RUN, "", status=429),
    )
    assert to_sorted_rows(
        behavior.response_failure_stream(spark, landing.folder, output_dir)
    ) == [
        (make_timestamp(run(12, "08:00")), 3, 2, 1, 1, 1, 1.0),
        (make_timestamp(run(20, "09:00")), 1, 1, 0, 0, 0, 0.0),
    ]


def test_reads_source_table_from_jsonl(spark, tmp_path):
    rows = [
        make_response(1, 1, RUN, make_visits_body(5)),
        make_response(2, 2, RUN, "down", status=503),
    ]
    (tmp_path / "behavior_responses.jsonl").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    assert to_sorted_rows(response_triage(spark, str(tmp_path)), "verdict") == [
        ("http_failure",),
        ("usable",),
    ]
    hourly_df = behavior.response_failure_stream(spark, str(tmp_path))
    assert to_sorted_rows(hourly_df, "window_start", "failure_rate") == [
        (make_timestamp(run(12, "08:00")), 0.5)
    ]


def test_late_ledger_line_does_not_overwrite_newer_state(spark, landing, output_dir):
    def make_line(store_id: int, seq: int, status: str) -> dict:
        return make_ledger_line(
            store_id, seq, make_ledger_entry(make_snapshot_id(12), OVERALL_PACK, status)
        )

    landing.add("ledger_lines", make_line(1, 2, "success"), make_line(2, 1, "reserved"))
    # The truncated line is synthetic test data.
    landing.add(
        "ledger_lines",
        make_line(1, 1, "reserved"),
        make_line(2, 2, "failed"),
        make_ledger_line(2, 3, '{"run_id": "20'),
    )
    with stopped_before(layout.REQUEST_STATES, version=2):
        behavior.ledger_state_stream(
            spark, landing.folder, output_dir, files_per_batch=1
        )
    states_df = behavior.ledger_state_stream(
        spark, landing.folder, output_dir, files_per_batch=1
    )
    assert to_sorted_rows(states_df, "store_id", "seq", "status") == [
        (1, 2, "success"),
        (2, 2, "failed"),
    ]


def test_fetch_can_span_batches_and_be_invalidated_by_late_failed_page(
    spark, landing, output_dir
):
    landing.add("stores", store(1))
    landing.add(
        "feed_runs",
        *[
            make_fetch(1, feed, run(day))
            for feed in ("shopify", "ga4")
            for day in (12, 13)
        ]
    )
    older_page = make_order_page(1, run(12), make_order("a", run(11), "10"))
    landing.add(
        "order_pages",
        older_page,
        make_order_page(1, run(13), make_order("a", run(11), "99")),
    )
    landing.add(
        "order_pages", older_page, make_order_page(1, run(13), page_no=2, status=502)
    )
    sessions_row = make_channel_row(1, run(13), "20260711", "5")
    landing.add(
        "traffic_rows",
        sessions_row,
        make_event_row(1, run(13), "20260710", "add_to_cart", "2"),
    )
    landing.add(
        "traffic_rows",
        sessions_row,
        make_channel_row(1, run(13), "20260710"),
        make_channel_row(1, run(12), "20260711", "7"),
    )
    with stopped_before(layout.LIVE_DAILY_METRICS, version=2):
        feeds.daily_metrics_stream(spark, landing.folder, output_dir, files_per_batch=1)
    metrics_df = feeds.daily_metrics_stream(
        spark, landing.folder, output_dir, files_per_batch=1
    )
    assert to_sorted_rows(
        metrics_df.filter("measure_value <> 0"),
        "metric_date",
        "measure",
        "run_id",
        "measure_value",
    ) == [
        (july(10), "add_to_cart", run(13), 2),
        (july(11), "orders", run(12), 1),
        (july(11), "revenue", run(12), 10),
        (july(11), "sessions", run(13), 10),
    ]
    assert_matches_statement(
        "daily_metrics_stream", metrics_df.toArrow(), landing.folder
    )


def test_order_state_keeps_latest_record_and_first_run_id(spark, landing, output_dir):
    landing.add(
        "order_pages",
        make_order_page(
            1,
            run(13),
            make_order("a", run(11), "13"),
            make_order("b", run(1)),
            make_order("", RUN),
        ),
    )
    feeds.order_state_stream(spark, landing.folder, output_dir)
    landing.add(
        "order_pages",
        make_order_page(1, run(12), make_order("a", run(11), "12")),
        make_order_page(
            1, run(14), make_order("b", run(10), "1"), make_order("b", run(10), "14")
        ),
        make_order_page(
            1, run(15), make_order("a", run(11), "15"), make_order("c", "yesterday")
        ),
    )
    states_df = feeds.order_state_stream(spark, landing.folder, output_dir)
    assert to_sorted_rows(
        states_df, "order_id", "run_id", "first_run_id", "total_price"
    ) == [
        ("a", run(13), run(12), 13),
        ("b", run(14), run(13), 14),
    ]
