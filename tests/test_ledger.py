"""Tests for the request ledger and the daily quota."""

import json
import random

import pyarrow as pa
from storelens.packs import CAMPAIGN_PACK, COUNTRY_PACK, OVERALL_PACK, PAGE_PACK
from storelens.plans.monitoring import ledger
from storelens.sinks import layout
from storelens.sinks.layout import Output
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_block,
    make_ledger_entry,
    make_ledger_line,
    make_response,
    run,
    make_snapshot_id,
)

MIDNIGHT = make_snapshot_id(12)
NOON = run(12, "12:00")


def make_ledger_lines(store_id: int, *contents) -> list[dict]:
    return [
        make_ledger_line(store_id, seq, content)
        for seq, content in enumerate(contents, start=1)
    ]


def test_ignores_corrupt_and_duplicate_lines(spark, landing):
    # Synthetic, deliberately corrupted lines.
    corrupt_lines = [
        None,
        "",
        "[]",
        "7",
        '{"run_id": "2026',
        '{"status": "a"}{"status": "b"}',
        "{'status': 'a'}",
    ]
    entries = [
        make_ledger_entry(MIDNIGHT, PAGE_PACK, "reserved", attempt=2),
        make_ledger_entry(MIDNIGHT, PAGE_PACK, "success"),
    ]
    landing.add("ledger_lines", *make_ledger_lines(1, *entries, {}, *corrupt_lines) * 2)
    assert to_sorted_rows(ledger.ledger_scan(spark, landing.folder), "seq") == [
        (1,),
        (2,),
        (3,),
    ]
    latest_df = ledger.ledger_latest(spark, landing.folder)
    assert to_sorted_rows(latest_df, "seq", "status", "attempt", "entries") == [
        (2, "success", None, 2)
    ]


def test_reads_ledger_from_jsonl_file(spark, tmp_path):
    lines = [
        json.dumps(make_ledger_entry(MIDNIGHT, PAGE_PACK, status)).encode()
        for status in ("reserved", "failed")
    ]
    ledger_path = tmp_path / "ledgers" / "store_id=7" / "requests.jsonl"
    ledger_path.parent.mkdir(parents=True)
    # The synthetic last line is truncated in the middle of a multi-byte character.
    ledger_path.write_bytes(b"\r\n".join(lines) + b'\n\n{"error": "\xc3')
    assert to_sorted_rows(
        ledger.ledger_latest(spark, str(tmp_path)), "store_id", "seq", "status"
    ) == [(7, 2, "failed")]


def test_sequence_numbers_preserve_line_order_across_file_splits(spark, tmp_path):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    ledger_dir = tmp_path / "ledgers" / "store_id=7"
    ledger_dir.mkdir(parents=True)
    for filename, seqs in {
        "2026-07.jsonl": range(301, 501),
        "2026-06.jsonl": range(1, 301),
    }.items():
        (ledger_dir / filename).write_text(
            "".join(f'{{"row_count": {seq}}}\n' for seq in seqs)
        )
    entries_df = ledger.ledger_scan(isolated_spark, str(tmp_path))
    assert to_sorted_rows(entries_df, "seq", "row_count") == [
        (seq, seq) for seq in range(1, 501)
    ]


def test_output_ledger_merges_new_and_late_lines_with_appended_results(
    spark, landing, output_dir
):
    landing.add(
        "ledger_lines",
        make_ledger_line(
            1, 2, make_ledger_entry(MIDNIGHT, OVERALL_PACK, "reserved", attempt=2)
        ),
    )
    landing.add("behavior_responses", make_response(1, 1, run(12), [], OVERALL_PACK))
    ledger.ledger_outcomes(spark, landing.folder, output_dir)
    late_line = make_ledger_line(
        1, 1, make_ledger_entry(MIDNIGHT, OVERALL_PACK, "failed", attempt=1)
    )
    landing.add(
        "ledger_lines",
        late_line,
        make_ledger_line(
            1, 3, make_ledger_entry(make_snapshot_id(13), OVERALL_PACK, "reserved")
        ),
    )
    landing.add("behavior_responses", make_response(2, 1, run(13), [], OVERALL_PACK))
    ledger.ledger_outcomes(spark, landing.folder, output_dir)
    assert to_sorted_rows(
        ledger.ledger_scan(spark, output_dir), "seq", "run_id", "status"
    ) == [
        (1, MIDNIGHT, "failed"),
        (2, MIDNIGHT, "reserved"),
        (3, MIDNIGHT, "success"),
        (4, make_snapshot_id(13), "reserved"),
        (5, make_snapshot_id(13), "success"),
    ]


def test_requests_are_reserved_in_order_until_quota_is_exhausted(
    spark, landing, output_dir
):
    lines = make_ledger_lines(
        1,
        make_ledger_entry(MIDNIGHT, OVERALL_PACK, "partial", attempt=2),
        make_ledger_entry(MIDNIGHT, PAGE_PACK, "failed", attempt=2),
        make_ledger_entry(MIDNIGHT, CAMPAIGN_PACK, "failed", attempt=1),
        make_ledger_entry(MIDNIGHT, COUNTRY_PACK, "success", attempt=2),
        make_ledger_entry(NOON, OVERALL_PACK, "reserved"),
        make_ledger_entry(NOON, COUNTRY_PACK, "cancelled", attempt=2),
    )
    landing.add("ledger_lines", *lines)
    decisions_df = ledger.quota_eligibility(spark, landing.folder, output_dir)
    assert to_sorted_rows(
        decisions_df.filter("decision <> 'skipped'").drop("store_id")
    ) == [
        (MIDNIGHT, CAMPAIGN_PACK, "reserved", 2, 9),
        (NOON, CAMPAIGN_PACK, "over_quota", None, None),
        (NOON, PAGE_PACK, "reserved", 1, 10),
    ]
    assert (
        ledger.quota_eligibility(spark, landing.folder, output_dir)
        .filter("decision = 'reserved'")
        .isEmpty()
    )
    assert to_sorted_rows(ledger.quota_usage(spark, output_dir)) == [
        (1, "2026-07-12", 6, 10, 0, True)
    ]


def test_appending_results_is_idempotent_and_preserves_existing_lines(
    spark, landing, output_dir
):
    packs = [OVERALL_PACK, PAGE_PACK, CAMPAIGN_PACK, COUNTRY_PACK]
    lines = make_ledger_lines(
        1, *[make_ledger_entry(MIDNIGHT, pack, "reserved", attempt=1) for pack in packs]
    )
    landing.add("ledger_lines", *lines)
    landing.add(
        "behavior_responses",
        make_response(
            1, 1, run(12), [make_block("Traffic", *[{}] * 1000)], OVERALL_PACK
        ),
        make_response(2, 1, run(12), [], PAGE_PACK),
        make_response(3, 1, run(12), "down", CAMPAIGN_PACK, status=500),
        make_response(4, 1, run(12), "{}", CAMPAIGN_PACK, minute=1),
        make_response(5, 2, run(12), [], OVERALL_PACK),
    )
    for _ in range(2):
        outcomes_df = ledger.ledger_outcomes(spark, landing.folder, output_dir)
        assert to_sorted_rows(
            outcomes_df, "response_id", "status", "row_count", "failure"
        ) == [
            (1, "partial", 1000, None),
            (2, "success", 0, None),
            (4, "failed", None, "invalid_payload"),
            (5, "unreserved", None, None),
        ]
    output = Output(spark, output_dir)
    written_rows = to_sorted_rows(output[layout.LEDGER].read(), "seq", "line_text")
    assert written_rows[:4] == [(line["seq"], line["line_text"]) for line in lines]
    appended_df = ledger.ledger_scan(spark, output_dir).filter("seq > 4")
    assert to_sorted_rows(appended_df, "seq", "status") == [
        (5, "partial"),
        (6, "success"),
        (7, "failed"),
    ]
    assert to_sorted_rows(output[layout.UNRESERVED_RESULTS].read(), "response_id") == [
        (5,)
    ]
    assert to_sorted_rows(
        ledger.stuck_reservations(spark, landing.folder), "query_pack"
    ) == [(COUNTRY_PACK,)]
