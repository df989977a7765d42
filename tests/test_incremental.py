"""Tests that incremental runs process only new data. Files that must not be read again are made unreadable."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from storelens.plans.ingestion.backlog import Backlog
from storelens.plans.ingestion.feeds import (
    orders_feed_ingest,
    search_raw_archive,
    traffic_raw_archive,
)
from storelens.plans.ingestion.warehouse import daily_metrics_upsert, staged_export
from storelens.plans.monitoring.ledger import (
    ledger_latest,
    ledger_outcomes,
    quota_eligibility,
)
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources.tables import read_table
from tests.comparing import to_sorted_rows
from tests.landing import (
    LandingZone,
    make_channel_row,
    make_fetch,
    july,
    make_order,
    make_order_page,
    make_response,
    run,
    make_search_row,
    make_snapshot_id,
    store,
    make_visits_body,
)

TODAY = july(15)


def get_file_mtimes(folder: str, pattern: str = "*") -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob(pattern)
        if file.is_file()
    }


@contextmanager
def unreadable(folder: str, pattern: str) -> Iterator[None]:
    """Temporarily overwrite matching files with null bytes, preserving their sizes and modification times."""
    mtimes = get_file_mtimes(folder, pattern)
    contents = {file: file.read_bytes() for file in mtimes}

    def overwrite_file(file: Path, content: bytes) -> None:
        file.write_bytes(content)
        os.utime(file, ns=(mtimes[file], mtimes[file]))

    assert contents
    for file, content in contents.items():
        overwrite_file(file, bytes(len(content)))
    yield
    for file, content in contents.items():
        overwrite_file(file, content)


def land_run(landing: LandingZone, store_id: int, day: int) -> None:
    landing.add(
        "feed_runs",
        make_fetch(store_id, "gsc", run(day)),
        make_fetch(store_id, "ga4", run(day)),
    )
    landing.add(
        "search_rows",
        make_search_row(store_id, run(day), str(july(day - 1)), clicks=day),
    )
    landing.add(
        "traffic_rows", make_channel_row(store_id, run(day), str(july(day - 1)), "40")
    )
    landing.add(
        "behavior_responses",
        make_response(100 * store_id + day, store_id, run(day), make_visits_body(day)),
    )


def test_backlog_reads_complete_runs_and_skips_unrelated_files(
    spark, tmp_path_factory, output_dir
):
    landing = LandingZone(tmp_path_factory.mktemp("a b%20c+"))
    open_backlog = partial(
        Backlog,
        Output(spark, output_dir),
        landing.folder,
        "test",
        ["feed_runs", "search_rows"],
    )
    land_run(landing, 1, 15)
    open_backlog(day=1).finish()
    landing.scramble()
    assert not open_backlog(day=1).log.has_news() and open_backlog(
        day=2
    ).log.has_changed("day")
    landing.add(
        "search_rows",
        *[make_search_row(store_id, run(3), "first") for store_id in (1, 2)],
    )
    open_backlog(day=1).finish()
    landing.add("search_rows", make_search_row(1, run(3), "late"))
    backlog = open_backlog(day=1)
    assert to_sorted_rows(backlog.rows("search_rows"), "store_id", "row_keys") == [
        (1, ["first"]),
        (1, ["late"]),
    ]
    assert backlog.rows("feed_runs").count() == 0


def test_old_runs_are_reprocessed_after_store_settings_are_fixed(
    spark, landing, output_dir
):
    landing.add("feed_runs", make_fetch(1, "shopify", run(15)))
    landing.add(
        "order_pages", make_order_page(1, run(15), make_order("a", run(13, "20:00")))
    )
    assert orders_feed_ingest(spark, landing.folder, output_dir).count() == 0
    landing.add("stores", store(1, report_timezone="Asia/Tokyo"))
    daily_df = orders_feed_ingest(spark, landing.folder, output_dir)
    assert to_sorted_rows(daily_df.filter("orders > 0"), "metric_date") == [(july(14),)]


def test_jsonl_ledger_file_is_reingested_after_append(spark, tmp_path, output_dir):
    def write_ledger(store_id: int, *days: int) -> None:
        Path(tmp_path, f"ledgers/store_id={store_id}").mkdir(
            parents=True, exist_ok=True
        )
        lines = [
            f'{{"run_id": "{make_snapshot_id(day)}", "query_pack": "overall", "status": "success"}}\n'
            for day in days
        ]
        Path(tmp_path, f"ledgers/store_id={store_id}/requests.jsonl").write_text(
            "".join(lines)
        )

    write_ledger(1, 14)
    write_ledger(2, 14)
    quota_eligibility(spark, str(tmp_path), output_dir, quota=0)
    write_ledger(1, 14, 15)
    assert quota_eligibility(spark, str(tmp_path), output_dir, quota=0).count() == 3 * 4
    assert to_sorted_rows(
        Output(spark, output_dir)[layout.LEDGER].read(), "store_id", "seq"
    ) == [(1, 1), (1, 2), (2, 1)]
