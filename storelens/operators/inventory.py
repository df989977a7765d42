"""Warehouse row counts before and after a prospective load, computed from keys and counts only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct

from storelens.feeds import DAY_KEY
from storelens.functions.columns import union_all
from storelens.functions.numbers import zero_if_null
from storelens.operators.facts import element_and_fact_counts
from storelens.packs import SNAPSHOT_KEY
from storelens.sources.behavior import extract_measurements


def _count_metric_rows(stored_metrics: DataFrame, daily_rows: DataFrame) -> DataFrame:
    """Count metric rows per store before and after the load. A landed day replaces its stored rows with one row."""
    tagged_keys = union_all(
        [
            stored_metrics.select(*DAY_KEY, lit(1).alias("stored")),
            daily_rows.select(*DAY_KEY, lit(1).alias("landed")),
        ]
    )
    daily_counts = tagged_keys.groupBy(DAY_KEY).agg(
        F.count("stored").alias("stored"), F.max("landed").alias("landed")
    )
    return daily_counts.groupBy("store_id").agg(
        F.sum("stored").alias("metrics_before"),
        F.sum(coalesce("landed", "stored")).alias("daily_metrics"),
    )


def _count_behavior_rows(
    stored_facts: DataFrame, clean_responses: DataFrame
) -> DataFrame:
    """Count behavior rows per store. A clean response, even if empty, replaces its snapshot and pack's stored facts."""
    landed_counts = element_and_fact_counts(
        extract_measurements(clean_responses, keep_empty=True)
    ).withColumnRenamed("facts", "landed")
    snapshot_counts = landed_counts.join(
        stored_facts.groupBy(SNAPSHOT_KEY).agg(F.count("*").alias("stored")),
        SNAPSHOT_KEY,
        "full",
    )
    return snapshot_counts.groupBy("store_id").agg(
        F.count("landed").alias("snapshots"),
        F.sum("elements").alias("metric_rows"),
        F.sum("stored").alias("facts_before"),
        F.sum(coalesce("landed", "stored")).alias("behavior_facts"),
    )


def count_warehouse_rows(
    stores: DataFrame,
    metrics: DataFrame,
    facts: DataFrame,
    daily_rows: DataFrame,
    clean_responses: DataFrame,
) -> DataFrame:
    """Count each store's rows in the four warehouse tables before (`rows_before`) and after (`row_count`) the load."""
    counts_before = {
        "snapshots": lit(0),
        "metric_rows": lit(0),
        "behavior_facts": zero_if_null("facts_before"),
        "daily_metrics": zero_if_null("metrics_before"),
    }
    table_structs = [
        struct(
            lit(name).alias("table_name"),
            count.alias("rows_before"),
            zero_if_null(name).alias("row_count"),
        )
        for name, count in counts_before.items()
    ]
    return (
        stores.join(_count_metric_rows(metrics, daily_rows), "store_id", "left")
        .join(_count_behavior_rows(facts, clean_responses), "store_id", "left")
        .select("store_id", inline(array(*table_structs)))
    )
