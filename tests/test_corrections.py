"""Test corrections to a published weekly report."""

from pathlib import Path

from storelens.plans.reporting.documents import report_corrections
from storelens.sinks import layout
from storelens.sinks.layout import Output
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_ad_row,
    make_channel_row,
    covered_days,
    make_fetch,
    july,
    run,
    store,
)


def test_restated_metrics_create_notice_that_later_run_can_withdraw(
    spark, landing, output_dir
):
    landing.add("stores", store(1), store(2))
    for store_id in (1, 2):
        landing.add(
            "stored_metrics", *covered_days(store_id, range(1, 15), sessions=10)
        )
    landing.add(
        "feed_runs",
        make_fetch(1, "ga4", run(14)),
        make_fetch(1, "ga4", run(16)),
        make_fetch(1, "google_ads", run(15)),
    )
    landing.add(
        "feed_runs",
        make_fetch(2, "ga4", run(16)),
        make_fetch(2, "ga4", run(17), error="down"),
    )
    landing.add(
        "traffic_rows",
        make_channel_row(1, run(14), "20260713", "10"),
        make_channel_row(1, run(16), "20260715", "99"),
    )
    landing.add(
        "traffic_rows",
        make_channel_row(1, run(16), "20260714", "15"),
        make_channel_row(2, run(17), "20260714", "99"),
    )
    landing.add("traffic_rows", make_channel_row(2, run(16), "20260714", "10.00000001"))
    landing.add("ad_rows", make_ad_row(1, run(15), "2026-07-14", conversions=2))
    week = (july(8), july(14))
    assert to_sorted_rows(report_corrections(spark, landing.folder, output_dir)) == [
        (1, "current", "ad_conversions", *week, 0, 2, [run(15)], "flat", "up"),
        (1, "current", "cpa", *week, None, 0, [run(15)], "unknown", "unknown"),
        (1, "current", "sessions", *week, 70, 75, [run(14), run(16)], "flat", "up"),
    ]
    corrections_table = Output(spark, output_dir)[layout.CORRECTIONS]
    assert to_sorted_rows(corrections_table.read(), "store_id", "changed_trends") == [
        (1, ["ad_conversions", "sessions"])
    ]
    notice_path = Path(
        output_dir, "documents/store_id=1/correction_2026-07-08_to_2026-07-14.md"
    )
    assert (
        "Sessions, 2026-07-08 to 2026-07-14: 75.00 instead of 70.00"
        in notice_path.read_text()
    )
    assert "is now up, and no longer flat" in notice_path.read_text()
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "documents",
        "reports",
    ]

    landing.add(
        "feed_runs", make_fetch(1, "ga4", run(17)), make_fetch(1, "google_ads", run(17))
    )
    landing.add("traffic_rows", make_channel_row(1, run(17), "20260714", "10"))
    landing.add("ad_rows", make_ad_row(1, run(17), "2026-07-14"))
    assert (
        report_corrections(spark, landing.folder, output_dir, language="zh").count()
        == 0
    )
    assert corrections_table.read().count() == 0 and "撤回" in notice_path.read_text(
        "utf-8"
    )
