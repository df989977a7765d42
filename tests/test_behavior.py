"""Test triage, decoding, the quality gate and pivoting of behavior responses."""

import hashlib
import json
from functools import cache

import pytest
from pyspark.sql.functions import lit

from storelens.operators import snapshots
from storelens.operators.daily import InvalidBatchError
from storelens.packs import COUNTRY_PACK, OVERALL_PACK, PAGE_PACK
from storelens.plans.ingestion import behavior, loading, warehouse
from storelens.plans.ingestion.pending import select_new_responses
from storelens.plans.monitoring import responses
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources.behavior import build_metric_rows
from storelens.sources.tables import read_table, read_tables
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_block,
    make_element,
    make_fact,
    make_fetch,
    make_timestamp,
    make_response,
    run,
    make_snapshot_id,
    store,
    make_visits_body,
)
from tests.stopping import stopped_before

RUN = run(12)


def test_triage_handles_malformed_bodies(spark, landing, output_dir):
    # Synthetic response bodies, deliberately corrupted for this test.
    cases = [
        (200, "[]", "usable", False, None),
        (200, '{"metricName": "Traffic"}', "invalid_payload", False, None),
        (200, "null", "invalid_payload", False, None),
        (200, '[{"metricName": "Tra', "invalid_json", False, None),
        (200, "[][]", "invalid_json", False, None),
        (200, '[],"storelens: end of text"] junk', "invalid_json", False, None),
        (200, '[],"0":null}} junk', "invalid_json", False, None),
        (200, "[NaN]", "invalid_json", False, None),
        (200, "[" * 5000, "invalid_json", False, None),
        (200, None, "http_failure", False, "http_status=200; body="),
        (
            500,
            "x" + "🛒" * 50,
            "http_failure",
            True,
            "http_status=500; body=x" + "🛒" * 49 + "�",
        ),
        (429, "[]", "http_failure", False, "http_status=429; body=[]"),
        (
            599,
            "x" + "é" * 200,
            "http_failure",
            True,
            "http_status=599; body=x" + "é" * 99 + "�",
        ),
    ]
    response_rows = [
        make_response(response_id, 1, RUN, body, status=status)
        for response_id, (status, body, *_) in enumerate(cases)
    ]
    landing.add("behavior_responses", *response_rows, *response_rows)
    verdicts_df = responses.response_triage(spark, landing.folder, output_dir).drop(
        "store_id", "http_status"
    )
    assert to_sorted_rows(verdicts_df) == [
        (response_id, *case[2:]) for response_id, case in enumerate(cases)
    ]
    assert (
        Output(spark, output_dir)[layout.QUARANTINED_RESPONSES].read().count()
        == len(cases) - 1
    )


def test_runs_in_same_anchor_window_share_snapshot(spark, landing):
    landing.add(
        "stores", store(1, anchor_hour=8, anchor_minute=30), store(2, anchor_hour=24)
    )
    runs = [
        (1, run(12, "08:29")),
        (1, run(12, "08:30")),
        (1, run(13, "01:00")),
        (2, RUN),
        (3, RUN),
    ]
    landing.add(
        "behavior_responses",
        *[make_response(response_id, *key, []) for response_id, key in enumerate(runs)],
    )
    windows_df = behavior.snapshot_windows(spark, landing.folder)
    assert to_sorted_rows(
        windows_df, "store_id", "snapshot_id", "window_start", "is_rerun"
    ) == [
        (1, run(11), make_timestamp(run(10)), False),
        (1, run(12), make_timestamp(run(11)), False),
        (1, run(12), make_timestamp(run(11)), True),
        (3, make_snapshot_id(12), make_timestamp(make_snapshot_id(11)), False),
    ]


def test_metric_rows_preserve_positions_and_raw_json(spark, landing):
    first = {
        "Url": None,
        "URL": "/ignored",
        "Country": "NO",
        "subTotal": " 2 ",
        "activeTime": 1.5,
        "totalTime": "n/a",
    }
    second = {
        "URL": "/B/?x",
        "CountryRegion": "",
        "Country": "ignored",
        "Device": "pc",
        "new": {"é": [1, None]},
    }
    blocks = [
        {"metricName": "Traffic", "information": "none"},
        {"information": [first, 7, '{"Url": "/x"}', second]},
    ]
    landing.add(
        "behavior_responses",
        make_response(1, 1, RUN, blocks),
        make_response(2, 2, RUN, [7, blocks[1], None]),
    )
    rows = behavior.behavior_metric_rows(spark, landing.folder).toArrow()
    columns = [
        "block_index",
        "row_index",
        "metric_name",
        "raw_url",
        "canonical_url",
        "device",
        "country_region",
    ]
    assert to_sorted_rows(rows, *columns, "numeric_names", "numeric_values") == [
        *[
            (
                1,
                0,
                "unknown",
                None,
                "",
                "other",
                "NO",
                ["activeTime", "subTotal"],
                [1.5, 2.0],
            )
        ]
        * 2,
        *[(1, 3, "unknown", "/B/?x", "/B", "desktop", "", [], [])] * 2,
    ]
    assert [
        json.loads(raw_json)
        for _, raw_json in to_sorted_rows(rows, "row_index", "raw_json")
    ] == [first, first, second, second]


def test_raw_json_matches_source_element_for_all_sample_rows(spark, sample_tables):
    responses_df = read_table(spark, sample_tables, "behavior_responses")
    bodies = dict(to_sorted_rows(responses_df, "response_id", "body"))
    parse = cache(json.loads)
    metrics_df = behavior.behavior_metric_rows(spark, sample_tables)
    for response_id, block_index, row_index, raw_json in to_sorted_rows(
        metrics_df, *metrics_df.columns[:3], "raw_json"
    ):
        assert (
            json.loads(raw_json)
            == parse(bodies[response_id])[block_index]["information"][row_index]
        )


@pytest.fixture(scope="module")
def colliding_cells(new_landing):
    landing = new_landing()
    url_variants = [
        make_element(f"/a?x={n}", totalSessionCount=count)
        for n, count in enumerate(["20", 5, "n/a"])
    ]
    body = [
        make_block(
            "Traffic", *url_variants, make_element("/b", totalSessionCount="10")
        ),
        make_block(
            "RageClickCount",
            make_element("/b", subTotal="2"),
            make_element("/a/", "desktop", subTotal="1"),
        ),
        make_block(
            "ScrollDepth",
            make_element("/a", averageScrollDepth=40),
            make_element("/a#top", averageScrollDepth=60),
        ),
        make_block(
            "Unheard", make_element("/c", channel=None), make_element("/c", channel="")
        ),
    ]
    landing.add(
        "behavior_responses",
        make_response(1, 1, RUN, body),
        make_response(1, 1, RUN, body),
    )
    return landing.folder


@pytest.mark.parametrize(("on_collision", "sessions"), [("last", 5), ("sum", 25)])
def test_facts_group_metrics_by_dimensions(
    spark, colliding_cells, on_collision, sessions
):
    facts_df = behavior.behavior_facts(spark, colliding_cells, on_collision)
    assert to_sorted_rows(
        facts_df,
        "raw_url",
        "channel",
        "total_sessions",
        "rage_click_count",
        "average_scroll_depth",
    ) == [
        ("/a?x=0", "Direct", sessions, 1, 60),
        ("/b", "Direct", 10, 2, None),
        ("/c", None, None, None, None),
        ("/c", "", None, None, None),
    ]


def test_collisions_report_retained_count_and_sum(spark, colliding_cells):
    collisions_df = responses.fact_collision_sums(spark, colliding_cells)
    assert to_sorted_rows(collisions_df) == [
        (
            1,
            make_snapshot_id(12),
            "/a",
            "desktop",
            "Direct",
            "total_sessions",
            2,
            5,
            25,
            2,
        )
    ]


def test_manifest_counts_elements_in_last_list_per_metric(spark, landing):
    body = [
        make_block("B", make_element(), make_element(), make_element()),
        make_block("B", make_element("/é"), 7),
        {"metricName": "B", "information": "none"},
        {"metricName": "A", "information": None},
        {},
    ]
    body_json = json.dumps(body, ensure_ascii=False)
    landing.add("behavior_responses", make_response(1, 1, RUN, body_json))
    manifests_df = behavior.snapshot_manifest(spark, landing.folder)
    assert to_sorted_rows(
        manifests_df, "metric_names", "metric_sizes", "response_hash", "response_bytes"
    ) == [
        (
            ["A", "B", "unknown"],
            [0, 2, 0],
            hashlib.sha256(body_json.encode()).hexdigest(),
            len(body_json.encode()),
        )
    ]


def test_schema_drift_flags_requested_keys_missing_from_all_elements(spark, landing):
    landing.add(
        "behavior_responses",
        make_response(1, 1, RUN, [], OVERALL_PACK),
        make_response(2, 1, RUN, [], COUNTRY_PACK),
        make_response(
            3,
            1,
            RUN,
            [
                make_block("A", {"URL": None}),
                make_block("B", 7, {"Device": None, "Channel": "", "z": 1}),
            ],
        ),
        make_response(
            4,
            1,
            RUN,
            [
                make_block(
                    "A", {"url": "/", "Device": "PC", "Channel": "", "Page": None}
                )
            ],
        ),
    )
    assert to_sorted_rows(
        responses.schema_drift(spark, landing.folder).drop("store_id", "query_pack")
    ) == [
        (1, False, [], []),
        (2, True, ["URL", "Country/Region", "Device"], []),
        (3, False, [], ["z"]),
        (4, True, ["URL"], ["Page", "url"]),
    ]


@pytest.fixture(scope="module")
def gated_responses(new_landing):
    landing = new_landing()
    elements = [make_element(f"/{i}", totalSessionCount=1) for i in range(1000)]
    landing.add("stores", store(6, anchor_minute=60))
    landing.add(
        "behavior_responses",
        make_response(
            1,
            1,
            RUN,
            [
                make_block("Traffic", *elements[1:]),
                make_block("ScrollDepth", *elements[1:]),
            ],
        ),
        make_response(2, 2, RUN, [make_block("Traffic", *elements)]),
        make_response(3, 3, RUN, [make_block("Traffic", {"Url": "/a"})]),
        make_response(4, 4, RUN, "busy", status=503),
        make_response(5, 5, RUN, "busy", status=503),
        make_response(7, 5, RUN, make_visits_body(20), minute=1),
        make_response(6, 5, run(12, "14:00"), make_visits_body(99)),
        make_response(8, 5, RUN, make_visits_body(99), pack="by_browser"),
        make_response(9, 6, RUN, make_visits_body(99)),
    )
    return landing.folder


def test_ingest_loads_only_clean_responses_but_archives_all_selected(
    spark, gated_responses, output_dir
):
    outcomes_df = behavior.behavior_snapshot_ingest(spark, gated_responses, output_dir)
    assert to_sorted_rows(outcomes_df.drop("snapshot_id", "query_pack")) == [
        (1, 1, 1, "stored", 1998, 999, 999),
        (2, 1, 2, "partial", 0, 0, 0),
        (3, 1, 3, "schema_mismatch", 0, 0, 0),
        (4, 1, None, "failed", 0, 0, 0),
        (5, 3, 7, "stored", 2, 1, 20),
    ]
    output = Output(spark, output_dir)
    assert to_sorted_rows(output[layout.RESPONSE_BODIES].read(), "response_id") == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]
    assert to_sorted_rows(
        output[layout.RESPONSE_BODIES].lookup(store_id=5), "body"
    ) == [(json.dumps(make_visits_body(20)),)]
    assert to_sorted_rows(output[layout.SNAPSHOTS].read(), "response_id") == [
        (1,),
        (7,),
    ]
    assert to_sorted_rows(
        output[layout.QUARANTINED_RESPONSES].read(), "response_id", "reason"
    ) == [
        (4, "http_failure"),
        (5, "http_failure"),
        (8, "unknown_pack"),
        (9, "invalid_anchor"),
    ]


def test_pack_counts_as_successful_only_for_run_that_fetched_it(spark, gated_responses):
    assert to_sorted_rows(
        responses.behavior_run_outcomes(spark, gated_responses).drop("snapshot_id")
    ) == [
        (1, RUN, 1, 0, 1, 1, 0, 3),
        (2, RUN, 1, 0, 1, 0, 0, 3),
        (3, RUN, 1, 0, 1, 0, 0, 3),
        (4, RUN, 1, 0, 0, 0, 1, 3),
        (5, RUN, 2, 1, 1, 1, 0, 3),
        (5, run(12, "14:00"), 1, 0, 0, 0, 0, 4),
    ]


def test_rerun_without_requests_skips_all_four_packs(spark, landing):
    landing.add("behavior_responses", make_response(1, 1, RUN, make_visits_body(20)))
    landing.add("feed_runs", make_fetch(1, "gsc", run(12, "14:00")))
    assert to_sorted_rows(responses.behavior_run_outcomes(spark, landing.folder)) == [
        (1, RUN, make_snapshot_id(12), 1, 0, 1, 1, 0, 3),
        (1, run(12, "14:00"), make_snapshot_id(12), 0, 0, 0, 0, 0, 4),
    ]


def test_retry_audit_expects_exactly_one_retry_after_server_error(spark, landing):
    statuses_by_store = {
        1: [200],
        2: [503, 200],
        3: [599, 500],
        4: [429, 200],
        5: [500, 500, 200],
        6: [502],
        7: [401],
    }
    rows = [
        make_response(
            10 * store_id - minute, store_id, RUN, [], status=status, minute=minute
        )
        for store_id, statuses in statuses_by_store.items()
        for minute, status in enumerate(statuses)
    ]
    landing.add("behavior_responses", *rows * 2)
    assert to_sorted_rows(
        responses.retry_audit(spark, landing.folder), "store_id", "attempts", "finding"
    ) == [
        (2, 2, "recovered"),
        (3, 2, "retry_failed"),
        (4, 2, "needless_retry"),
        (5, 3, "too_many_attempts"),
        (6, 1, "retry_missed"),
    ]


def test_snapshot_is_replaced_per_pack_on_rerun_after_crash(spark, landing, output_dir):
    landing.add(
        "stored_facts",
        *[
            make_fact(1, 12, "/old", pack)
            for pack in (OVERALL_PACK, PAGE_PACK, COUNTRY_PACK)
        ],
    )
    landing.add(
        "behavior_responses",
        make_response(1, 1, RUN, [], OVERALL_PACK),
        make_response(2, 1, RUN, make_visits_body(20)),
        make_response(3, 1, RUN, make_visits_body(20), COUNTRY_PACK),
    )
    with stopped_before(layout.BEHAVIOR_FACTS, version=2):
        warehouse.snapshot_replace(spark, landing.folder, output_dir)
    output = Output(spark, output_dir)
    assert output[layout.BEHAVIOR_FACTS].read().count() == 3
    assert (
        output[layout.SNAPSHOT_MANIFESTS].exists()
        and not output[layout.SNAPSHOTS].exists()
    )
    merged_df = warehouse.snapshot_replace(spark, landing.folder, output_dir)
    assert to_sorted_rows(merged_df, "query_pack", "canonical_url", "origin") == [
        (COUNTRY_PACK, "/old", "stored"),
        (PAGE_PACK, "/a", "landed"),
    ]
    assert output[layout.METRIC_ROWS].read().count() == 2


def test_metric_rows_reuse_json_parsed_by_quality_gate(
    spark, colliding_cells, output_dir
):
    tables = read_tables(spark, colliding_cells, "behavior_responses", "stores")
    metrics_df = build_metric_rows(
        select_new_responses(Output(spark, output_dir), [], *tables).clean
    )
    assert (
        metrics_df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")
        == 1
    )
    assert (
        to_sorted_rows(metrics_df)
        == to_sorted_rows(build_metric_rows(snapshots.select_first_candidates(*tables)))
        != []
    )


def test_rejects_rows_that_do_not_match_manifest(spark, colliding_cells, output_dir):
    tables = read_tables(spark, colliding_cells, "behavior_responses", "stores")
    manifests_df = snapshots.manifests(
        snapshots.select_first_usable_responses(*tables), "body"
    )
    output = Output(spark, output_dir)
    with pytest.raises(InvalidBatchError):
        loading.store_snapshots(
            output,
            manifests_df.drop("body"),
            manifests_df.withColumn("query_pack", lit(OVERALL_PACK)),
        )
    assert not output[layout.METRIC_ROWS].exists()
