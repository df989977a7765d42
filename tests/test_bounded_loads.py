"""Test that task sizes and shuffled or materialized data stay bounded when loading many responses."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from storelens.feeds import SEARCH
from storelens.operators import snapshots
from storelens.plans.ingestion import behavior, pending, warehouse
from storelens.sinks import layout, table
from storelens.streaming.behavior import behavior_ingest_stream
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_fact,
    make_fetch,
    make_response,
    run,
    make_search_row,
    store,
    make_visits_body,
)

STORES = range(1, 49)


@pytest.fixture
def landed(landing, monkeypatch):
    """Populate the landing area with responses that each exceed the target bytes per task."""
    monkeypatch.setattr(snapshots, "BODY_BYTES_PER_TASK", 100)
    landing.add("stores", *map(store, STORES))
    landing.add(
        "behavior_responses",
        *[
            make_response(store_id, store_id, run(12), make_visits_body(store_id))
            for store_id in STORES
        ]
    )
    return landing


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the columns and query plan of each DataFrame materialized during response selection and validation."""
    plans = []
    original_cut_lineage = pending.cut_lineage

    def spy_cut_lineage(df):
        df.explain("formatted")
        plans.append((df.columns, capsys.readouterr().out))
        return original_cut_lineage(df)

    monkeypatch.setattr(pending, "cut_lineage", spy_cut_lineage)
    return plans


def max_stores_per_file(output_dir, spec) -> int:
    files = Path(output_dir, spec.path).rglob("*.parquet")
    return max(
        len(pq.ParquetFile(file).read(["store_id"])["store_id"].unique())
        for file in files
    )


def test_ingest_sorts_metric_rows_with_bounded_task_size(spark, landed, output_dir):
    outcomes_df = behavior.behavior_snapshot_ingest(spark, landed.folder, output_dir)
    assert to_sorted_rows(outcomes_df, "store_id", "outcome", "sessions") == [
        (store_id, "stored", store_id) for store_id in STORES
    ]
    assert max_stores_per_file(output_dir, layout.METRIC_ROWS) == 1


def test_merge_sorts_metric_rows_with_bounded_task_size(spark, landed, output_dir):
    landed.add(
        "stored_facts", make_fact(1, 12, sessions=500), make_fact(99, 12, sessions=7)
    )
    merged_rows = to_sorted_rows(
        warehouse.snapshot_replace(spark, landed.folder, output_dir),
        "total_sessions",
        "origin",
    )
    assert merged_rows == sorted(
        [(7, "stored"), *((store_id, "landed") for store_id in STORES)]
    )
    assert max_stores_per_file(output_dir, layout.METRIC_ROWS) == 1


def test_export_sorts_metric_rows_with_bounded_task_size(spark, landed, output_dir):
    exported_df = warehouse.staged_export(spark, landed.folder, output_dir)
    assert to_sorted_rows(exported_df, "store_id", "row_count") == [
        (store_id, 2) for store_id in STORES
    ]
    assert max_stores_per_file(output_dir, layout.STAGED_METRIC_ROWS) == 1


def test_export_sorts_one_week_of_daily_rows_with_bounded_task_size(
    spark, landing, output_dir, monkeypatch
):
    monkeypatch.setattr(table, "SPARSE_ROWS_PER_TASK", 12, raising=False)
    landing.add("stores", *map(store, STORES))
    landing.add(
        "feed_runs",
        *[make_fetch(store_id, SEARCH.name, run(12)) for store_id in STORES]
    )
    landing.add(
        "search_rows",
        *[
            make_search_row(store_id, run(12), "2026-07-09", clicks=1.0)
            for store_id in STORES
        ]
    )
    exported_df = warehouse.staged_export(spark, landing.folder, output_dir)
    assert to_sorted_rows(exported_df, "store_id", "row_count") == [
        (store_id, 1) for store_id in STORES
    ]
    assert max_stores_per_file(output_dir, layout.STAGED_DAILY_ROWS) == 12


def test_merge_deduplicates_responses_with_bounded_task_size(
    spark, landed, output_dir, monkeypatch
):
    reruns = [
        make_response(
            100 + store_id, store_id, run(12), make_visits_body(500), minute=1
        )
        for store_id in STORES
    ]
    landed.add("behavior_responses", *reruns)
    max_partition_sizes = []
    original_first_per_group = snapshots.first_per_group

    def spy_first_per_group(df, *args):
        max_partition_sizes.append(
            df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        return original_first_per_group(df, *args)

    monkeypatch.setattr(snapshots, "first_per_group", spy_first_per_group)
    merged_rows = to_sorted_rows(
        warehouse.snapshot_replace(spark, landed.folder, output_dir),
        "total_sessions",
        "origin",
    )
    assert merged_rows == [(store_id, "landed") for store_id in STORES]
    assert max_partition_sizes == [1]


def test_stream_has_no_joins_after_parsing_bodies(
    spark, landed, output_dir, stored_plans
):
    landed.add("stored_facts", make_fact(1, 12))
    outcomes = to_sorted_rows(
        behavior_ingest_stream(spark, landed.folder, output_dir),
        "store_id",
        "outcome",
        "sessions",
    )
    assert outcomes == [
        (1, "skipped", 0),
        *((store_id, "stored", store_id) for store_id in STORES[1:]),
    ]
    (plan,) = [plan for columns, plan in stored_plans if "blocks" in columns]
    assert (
        re.findall(r"^\(\d+\) \w*(Join|Generate)", plan, re.MULTILINE)[-1] == "Generate"
    )
