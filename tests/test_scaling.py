"""Tests for query plan properties that only matter on a large cluster."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from storelens import joins, session
from storelens.jobs import JOBS
from storelens.operators import coverage
from storelens.ranking import add_group_row_numbers
from storelens.sources.tables import read_table
from tests.comparing import assert_matches_statement, to_sorted_rows


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain_job(job: str) -> str:
        JOBS[job](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def like_a_large_cluster(spark):
    """Disable automatic broadcast joins and partition coalescing, and lower the skew join thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_filters_are_pushed_down_to_scan(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of("daily_metrics_scan")
    )
    assert (
        "EqualTo(feed,ga4)" in pushed_filters
        and "GreaterThanOrEqual(metric_date" in pushed_filters
    )


@pytest.mark.parametrize(
    ("job", "bulky_column"),
    [("aligned_window", "metrics_json"), ("snapshot_windows", "body")],
)
def test_unused_large_columns_are_pruned(plan_of, job, bulky_column):
    assert bulky_column not in plan_of(job)


def test_report_windows_and_coverage_use_single_shuffle(spark, sample_tables, capsys):
    metrics_df = read_table(spark, sample_tables, "stored_metrics")
    calendars_df = coverage.build_store_calendars(metrics_df)
    calendars_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and "metrics_json" not in plan
    )
    assert to_sorted_rows(coverage.build_window_bounds(calendars_df)) == to_sorted_rows(
        coverage.find_aligned_windows(metrics_df)
    )


def test_response_bodies_are_parsed_once_in_jvm(plan_of):
    plan = plan_of("behavior_facts")
    assert plan.count("parseJson") == 1 and "Python" not in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("job", ["behavior_facts", "behavior_metric_rows"])
def test_response_bodies_without_duplicate_keys_are_not_hash_partitioned(
    plan_of, like_a_large_cluster, job
):
    exchanges = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning", plan_of(job)
    )
    assert not any(re.search("body|blocks", columns) for columns in exchanges)


@pytest.mark.parametrize("job", ["order_state_stream", "ledger_state_stream"])
def test_streams_do_not_use_state_store(spark, sample_tables, output_dir, job):
    JOBS[job](spark, sample_tables, output_dir)
    checkpoint_entries = {
        path.name for path in Path(output_dir, "checkpoints").rglob("*")
    }
    assert "commits" in checkpoint_entries and "state" not in checkpoint_entries


@pytest.mark.parametrize("job", ["top_friction_pages", "top_search_queries"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_computed_keys_are_broadcast_only_within_limit(
    spark, sample_tables, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    assert join in plan_of("top_search_queries")
    result = JOBS["top_search_queries"](spark, sample_tables).toArrow()
    assert_matches_statement("top_search_queries", result, sample_tables)


@pytest.mark.parametrize(
    "job", ["lookback_restatement", "behavior_facts", "table_row_counts"]
)
def test_plans_avoid_inner_joins_that_could_broadcast_a_feed(plan_of, job):
    assert "Join type: Inner" not in plan_of(job)


def test_row_numbers_are_exact_for_group_spanning_partitions(
    spark, like_a_large_cluster
):
    rng = random.Random(5)
    group_sizes = {0: 3000} | {group: rng.randint(1, 40) for group in range(1, 60)}
    rows = [
        (group, value)
        for group, size in group_sizes.items()
        for value in rng.sample(range(size), size)
    ]
    ranked_df = add_group_row_numbers(
        spark.createDataFrame(rows, "group int, value int"), ["group"], [desc("value")]
    )
    assert to_sorted_rows(
        ranked_df, "group", "value", "position", "group_size"
    ) == sorted(
        (group, value, group_sizes[group] - value, group_sizes[group])
        for group, value in rows
    )


def test_ranking_is_correct_after_shuffle_output_loss(spark, like_a_large_cluster):
    df = spark.range(5000, numPartitions=4).withColumn("group", col("id") % 2)
    ranked_df = add_group_row_numbers(df, ["group"], ["id"])
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_sorted_rows(ranked_df, "id", "position") == [
        (i, i // 2 + 1) for i in range(5000)
    ]


def test_join_group_totals_splits_skewed_partition(spark, like_a_large_cluster):
    df = session.apply_tuning_defaults(spark).range(300_000, numPartitions=16)
    df = df.withColumn("group", when(col("id") % 3 > 0, -1).otherwise(col("id")))
    joined_df = joins.join_group_totals(df, df.groupBy("group").count(), ["group"])
    result_pdf = (
        joined_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert result_pdf.groupby("count").size().to_dict() == {
        1: 100_000,
        200_000: 200_000,
    }
    assert result_pdf.groupby("task").size().max() < 50_000


def test_tuning_defaults_do_not_override_user_config(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert (
        session.apply_tuning_defaults(isolated_spark).conf.get(
            "spark.sql.files.openCostInBytes"
        )
        == "8m"
    )
    assert (
        isolated_spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert session.new_scratch_path(spark).startswith(
        spark.conf.get(session.CHECKPOINT_DIR)
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
