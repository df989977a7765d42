"""Data quality checks on raw behavior responses and the effect of normalisation on their metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from storelens.operators import facts, health, ledger, snapshots
from storelens.packs import PAGE_PACK
from storelens.session import cut_lineage
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources import behavior
from storelens.sources.stores import with_snapshot_id
from storelens.sources.tables import read_table, read_tables


def _read_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "behavior_responses")


def response_triage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify responses as usable or failed, flag the retryable ones, and quarantine the failures.

    A response is usable if it has status 200 and its entire body is a JSON array. Only server and network errors
    are retryable, since any other failure would recur and waste quota.
    """
    responses = _read_responses(spark, input_dir)
    has_failed = ~behavior.is_usable()
    triaged = behavior.triage(responses).withColumn(
        "body", when(has_failed, col("body"))
    )
    triaged = cut_lineage(triaged.dropDuplicates(["response_id"]))
    failed_responses = triaged.filter(has_failed).select(
        *responses.columns, col("verdict").alias("reason")
    )
    Output(spark, output_dir)[layout.QUARANTINED_RESPONSES].replace(failed_responses)
    return triaged.select(
        "response_id", "store_id", "http_status", "verdict", "retryable", "error_text"
    )


def behavior_run_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each run's behavior requests and retries, and its successful, failed and skipped packs.

    Returns one row per store and run present in any feed, excluding stores with an invalid anchor. A pack is successful
    only for the run that fetched its selected response, so a rerun within the same snapshot mostly skips packs.
    """
    responses, feed_runs, stores = read_tables(
        spark, input_dir, "behavior_responses", "feed_runs", "stores"
    )
    runs = with_snapshot_id(health.get_landed_runs(feed_runs, responses), stores)
    return snapshots.summarize_pack_outcomes(
        runs, snapshots.describe_responses(responses, stores)
    )


def retry_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that the collector follows the retry policy: retry once, and only after a server or network error.

    Returns one row per store, run and pack that was or should have been retried. `recovered` and `retry_failed`
    comply with the policy; `needless_retry` and `too_many_attempts` waste quota, and `retry_missed` loses data.
    """
    return ledger.retry_findings(_read_responses(spark, input_dir))


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect schema drift: requested dimensions missing from a response, and unknown keys returned instead.

    Returns one row per usable response of a known pack. If the source renamed a key, all cells would collapse
    into one; the unknown keys usually reveal the new name.
    """
    return snapshots.detect_schema_drift(_read_responses(spark, input_dir))


def canonical_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map every raw page URL in the behavior feed to its canonical, path-level URL.

    Strips the query, fragment, path parameters and trailing slashes, and lowercases the scheme and host. Returns
    one row per store and raw URL, with the number of elements that use it.
    """
    return facts.url_spellings(_read_responses(spark, input_dir))


def device_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map the behavior feed's device labels to four classes and show which labels default to 'other'.

    Returns one row per label across all stores. Frequent labels classified as 'other' should be mapped explicitly.
    """
    return facts.device_labels(_read_responses(spark, input_dir))


def fact_collision_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find raw variants that normalise to the same fact key and overwrite each other, and sum their values.

    Returns one row per page cell and count measure with multiple values. The difference between `summed_value`
    and `kept_value` is the undercount in the stored facts.
    """
    responses, stores = read_tables(spark, input_dir, "behavior_responses", "stores")
    clean_responses = snapshots.select_clean_responses(
        responses.filter(col("query_pack") == PAGE_PACK), stores
    )
    return facts.collisions(behavior.extract_measurements(clean_responses))
