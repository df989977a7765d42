"""Behavior snapshots: deduplicate responses per snapshot and pack, and apply the quality gate."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from storelens.feeds import RUN_KEY
from storelens.functions.columns import first_matching_label, lookup
from storelens.functions.dates import (
    id_to_path_key,
    subtract_hours,
    id_date,
    id_to_timestamp,
)
from storelens.joins import broadcast_if_small
from storelens.operators.daily import InvalidBatchError
from storelens.packs import PACKS, SNAPSHOT_KEY
from storelens.ranking import first_per_group
from storelens.session import cut_lineage, delete_checkpoints
from storelens.sources.behavior import (
    USABLE,
    inspect_responses,
    inspect_response_keys,
    is_known_pack,
    is_usable,
    triage,
)
from storelens.sources.stores import with_snapshot_id

WINDOW_HOURS = 24
STORED = "stored"
ARRIVAL_ORDER = ["fetched_at", "response_id"]
# Sorting the long-format rows of a response body takes about four times the body's size.
BODY_BYTES_PER_TASK = 64 << 20


def _window_bounds() -> list[Column]:
    end = id_to_timestamp("snapshot_id")
    return [
        subtract_hours(end, WINDOW_HOURS).alias("window_start"),
        end.alias("window_end"),
    ]


def is_requested() -> Column:
    """Return whether a response has a snapshot id and a known pack."""
    return is_known_pack() & col("snapshot_id").isNotNull()


def snapshot_windows(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Return each run's snapshot and 24-hour window, flagging reruns of an earlier run's snapshot."""
    runs = with_snapshot_id(responses.select(RUN_KEY).distinct(), stores).filter(
        col("snapshot_id").isNotNull()
    )
    first_run_id = F.min("run_id").over(Window.partitionBy("store_id", "snapshot_id"))
    return runs.select(
        *RUN_KEY,
        "snapshot_id",
        id_to_path_key("snapshot_id").alias("folder_key"),
        *_window_bounds(),
        (col("run_id") > first_run_id).alias("is_rerun"),
    )


def describe_responses(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every landed response, including duplicates, with its verdict, inspection results and snapshot id."""
    return with_snapshot_id(inspect_responses(responses), stores)


def select_first_candidates(
    responses: DataFrame, stores: DataFrame, known_stores_only: bool = False
) -> DataFrame:
    """Select the earliest candidate response per snapshot and pack, to be kept if it proves usable.

    Most requests have a single response, which the keys alone show, so their bodies are not parsed or shuffled here.
    Only duplicates, retries and reruns are triaged and shuffled. `known_stores_only` drops stores not in `stores`.
    """
    candidates = with_snapshot_id(
        responses.filter(col("http_status") == 200),
        broadcast_if_small(stores),
        known_stores_only,
    )
    candidates = candidates.filter(is_requested())
    duplicate_keys = (
        candidates.groupBy(SNAPSHOT_KEY).count().filter(col("count") > 1).drop("count")
    )
    duplicate_keys = broadcast_if_small(cut_lineage(duplicate_keys))
    duplicates = cut_lineage(candidates.join(duplicate_keys, SNAPSHOT_KEY, "left_semi"))
    # Repartition first: deduplication sorts the bodies, and a file that landed twice consists entirely of duplicates.
    usable = (
        triage(repartition_by_body_size(duplicates, ["response_id"]))
        .filter(is_usable())
        .select(candidates.columns)
    )
    deduplicated = cut_lineage(first_per_group(usable, SNAPSHOT_KEY, ARRIVAL_ORDER))
    delete_checkpoints(duplicates)
    return candidates.join(duplicate_keys, SNAPSHOT_KEY, "left_anti").unionByName(
        deduplicated
    )


def repartition_by_body_size(
    responses: DataFrame, key: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Repartition responses if the total body size of any partition exceeds `BODY_BYTES_PER_TASK`.

    Spark splits files by compressed size, so one split can hold gigabytes of JSON. Range partitioning by snapshot date
    limits the output partitions each task writes to, and hashing `key` balances body sizes within a date.
    """
    by_task = responses.select(
        spark_partition_id().alias("task"), octet_length("body").alias("size")
    ).groupBy("task")
    max_bytes, total_bytes = (
        by_task.agg(F.sum("size").alias("size"))
        .agg(F.max("size"), F.sum("size"))
        .first()
    )
    if (max_bytes or 0) <= BODY_BYTES_PER_TASK:
        return responses
    parallelism = responses.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(total_bytes / BODY_BYTES_PER_TASK / parallelism)
    return responses.repartitionByRange(
        num_waves * parallelism, id_date("snapshot_id"), xxhash64(*key)
    )


def select_first_usable_responses(
    responses: DataFrame, stores: DataFrame, known_stores_only: bool = False
) -> DataFrame:
    """Select the first usable response per snapshot and pack, clean or not, with its inspection results."""
    return inspect_responses(
        select_first_candidates(responses, stores, known_stores_only)
    ).filter(is_usable())


def select_clean_responses(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Select the kept responses with no truncation or schema drift. Only these may be loaded as facts."""
    return select_first_usable_responses(responses, stores).filter("is_clean")


def manifests(kept: DataFrame, *extra_cols: str) -> DataFrame:
    """Build an audit record for each kept response, clean or not, including any `extra_cols`."""
    return kept.select(
        *SNAPSHOT_KEY,
        "response_id",
        *_window_bounds(),
        "response_hash",
        "response_bytes",
        "metric_names",
        "metric_sizes",
        "row_count",
        "largest_metric_rows",
        "truncation_risk",
        when(col("truncation_risk"), "partial")
        .otherwise("complete")
        .alias("coverage_status"),
        "schema_mismatch",
        lookup(PACKS, "query_pack").alias("dimensions"),
        "run_id",
        "http_status",
        "fetched_at",
        *extra_cols,
    )


def summarize_pack_outcomes(runs: DataFrame, inspected: DataFrame) -> DataFrame:
    """Count each run's requests and how many of the four packs succeeded, failed or were skipped.

    A pack is successful for the run that fetched its kept response, even if the quality gate later
    rejects it, and failed for a run that requested it but got no usable response. The rest are skipped,
    so a run in `runs` with no requests skips all four.
    """
    usable_response = when(is_usable(), struct(*ARRIVAL_ORDER, "is_clean")).alias(
        "answer"
    )
    attempts = (
        inspected.filter(is_requested())
        .select(*SNAPSHOT_KEY, "run_id", "response_id", usable_response)
        .distinct()
    )
    packs = attempts.groupBy(*SNAPSHOT_KEY, "run_id").agg(
        count("*").alias("tries"), F.min("answer").alias("answer")
    )
    packs = packs.withColumn(
        "is_kept",
        col("answer") == F.min("answer").over(Window.partitionBy(*SNAPSHOT_KEY)),
    )
    success_count = count_if("is_kept")
    failure_count = count_if(isnull("answer"))
    run_stats = packs.groupBy(RUN_KEY).agg(
        F.sum("tries").alias("requests"),
        F.sum(col("tries") - 1).alias("retries"),
        success_count.alias("successful_packs"),
        count_if(col("is_kept") & col("answer.is_clean")).alias("clean_packs"),
        failure_count.alias("failed_packs"),
        (len(PACKS) - success_count - failure_count).alias("skipped_packs"),
    )
    outcomes = runs.filter(col("snapshot_id").isNotNull()).join(
        run_stats, RUN_KEY, "left"
    )
    return outcomes.fillna({"skipped_packs": len(PACKS)}).fillna(0)


def is_stored() -> Column:
    """Return whether a manifest's response passed the quality gate."""
    return col("outcome") == STORED


def mark_skipped(responses: DataFrame, skip: DataFrame | None) -> DataFrame:
    """Add `is_skipped`, true for responses whose key is in `skip`, which must be materialized and deduplicated."""
    if skip is None:
        return responses.withColumn("is_skipped", lit(False))
    return responses.join(
        broadcast_if_small(skip.withColumn("is_skipped", lit(True))),
        SNAPSHOT_KEY,
        "left",
    )


def with_outcome(kept: DataFrame) -> DataFrame:
    """Add the quality gate's `outcome` to manifests. Rows flagged by `mark_skipped` get the outcome `skipped`."""
    skip_rule = {"skipped": col("is_skipped")} if "is_skipped" in kept.columns else {}
    quality_rules = {
        "partial": col("truncation_risk"),
        "schema_mismatch": col("schema_mismatch"),
    }
    return kept.withColumn(
        "outcome", first_matching_label(skip_rule | quality_rules, otherwise=STORED)
    ).drop("is_skipped")


def get_rejected_responses(
    responses: DataFrame,
    kept: DataFrame,
    stores: DataFrame,
    known_stores_only: bool = False,
) -> DataFrame:
    """Return permanently rejected responses, deduplicated by id, with the `reason` and any `error_text`.

    Responses in `kept` are excluded by id first, so only the few remaining bodies are parsed and shuffled.
    """
    remaining_ids = cut_lineage(
        responses.select("response_id").join(kept, "response_id", "left_anti")
    )
    triaged = triage(
        responses.join(broadcast_if_small(remaining_ids), "response_id", "left_semi")
    )
    key_error = first_matching_label(
        {
            "unknown_pack": ~is_known_pack(),
            "invalid_anchor": col("snapshot_id").isNull(),
        }
    )
    classified = with_snapshot_id(triaged, stores, known_stores_only).withColumn(
        "reason", coalesce(key_error, "verdict")
    )
    rejected = classified.filter(col("reason") != USABLE)
    return rejected.select(*responses.columns, "reason", "error_text").dropDuplicates(
        ["response_id"]
    )


def drop_later_duplicates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming responses whose snapshot and pack already has an earlier response in `existing`.

    A replay of the same response is retained, so that an interrupted load can be resumed.
    """
    earliest = broadcast_if_small(
        existing.groupBy(SNAPSHOT_KEY).agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("known_arrival")
        )
    )
    is_earliest = col("known_arrival").isNull() | (
        struct(*ARRIVAL_ORDER) <= col("known_arrival")
    )
    return (
        incoming.join(earliest, SNAPSHOT_KEY, "left")
        .filter(is_earliest)
        .drop("known_arrival")
    )


def describe_responses_from_metadata(
    kept: DataFrame, rejected: DataFrame, stores: DataFrame
) -> DataFrame:
    """Rebuild the kept and rejected rows of `describe_responses` from manifests and `get_rejected_responses`."""
    failures = with_snapshot_id(
        rejected.drop("body").withColumnRenamed("reason", "verdict"), stores
    )
    return kept.withColumn("verdict", lit(USABLE)).unionByName(
        failures, allowMissingColumns=True
    )


def validate_against_manifests(df: DataFrame, headers: DataFrame) -> None:
    """Raise `InvalidBatchError` if any row's snapshot or pack does not match its response's manifest."""
    join_key = ["response_id", *SNAPSHOT_KEY]
    mismatch = (
        df.select(join_key).distinct().join(headers, join_key, "left_anti").first()
    )
    if mismatch is not None:
        raise InvalidBatchError(
            f"Rows must match the manifest of their response; got {mismatch}."
        )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report the missing requested dimensions and the unknown keys of each usable response."""
    columns = [
        "response_id",
        "store_id",
        "query_pack",
        "schema_mismatch",
        "missing_dimensions",
        "unknown_keys",
    ]
    return (
        inspect_response_keys(responses.filter(is_known_pack()))
        .filter(is_usable())
        .select(columns)
        .distinct()
    )
