"""Test the DataFrame helpers that control disk usage and broadcast size."""

import pytest
from pyspark.sql.functions import explode, lit

from storelens.llm import frames
from tests.comparing import to_sorted_rows
from tests.llm.corpus import get_physical_plan


def test_checkpoint_and_release_survives_shuffle_loss_and_preserves_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    checkpointed_df = frames.checkpoint_and_release(spark.range(100).repartition(3))
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        to_sorted_rows(checkpointed_df) == [(i,) for i in range(100)]
        and spark.conf.get(config_key) == original_value
    )


@pytest.mark.parametrize("cells", [1, 1_000_000])
def test_join_findings_plan_and_result_are_independent_of_bitset_saturation(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", cells)
    findings_df = spark.range(0, 200, 2).select(
        "id", explode(lit([7, 5, 7])).alias("found")
    )
    joined_df = frames.join_findings(spark.range(200), findings_df, "id", "found")
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "LeftAnti" in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == [
        (i, [] if i % 2 else [5, 7]) for i in range(200)
    ]
