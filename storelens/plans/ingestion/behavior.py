"""Jobs that load and decode the page-behavior feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from storelens.functions.numbers import total
from storelens.operators import facts, snapshots
from storelens.operators.facts import OnCollision
from storelens.packs import SNAPSHOT_KEY
from storelens.plans.ingestion.loading import load_behavior_feed
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources import behavior
from storelens.sources.stores import with_snapshot_id
from storelens.sources.tables import read_tables


def _read_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "behavior_responses", "stores")


def behavior_snapshot_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load behavior responses, and return the outcome for each snapshot and query pack.

    The first usable response is selected and archived. It is `stored` as long-format rows and facts unless it is
    `partial` (truncated by the source) or a `schema_mismatch`. If no response is usable, the outcome is `failed`
    and the reason is recorded in the quarantine table.
    """
    output = Output(spark, output_dir)
    load_behavior_feed(output, input_dir)
    requests = (
        with_snapshot_id(*_read_inputs(spark, input_dir))
        .filter(snapshots.is_requested())
        .groupBy(SNAPSHOT_KEY)
    )
    outcomes = (
        output[layout.SNAPSHOT_MANIFESTS]
        .read()
        .select(*SNAPSHOT_KEY, "response_id", "outcome")
    )
    metric_counts = (
        output[layout.METRIC_ROWS]
        .read()
        .groupBy(SNAPSHOT_KEY)
        .agg(count("*").alias("metric_rows"))
    )
    fact_totals = output[layout.BEHAVIOR_FACTS].read().groupBy(SNAPSHOT_KEY)
    fact_totals = fact_totals.agg(
        count("*").alias("fact_rows"), total("total_sessions").alias("sessions")
    )
    return (
        requests.agg(count_distinct("response_id").alias("responses"))
        .join(outcomes, SNAPSHOT_KEY, "left")
        .join(metric_counts.join(fact_totals, SNAPSHOT_KEY), SNAPSHOT_KEY, "left")
        .fillna(
            {"outcome": "failed", "metric_rows": 0, "fact_rows": 0, "sessions": 0.0}
        )
    )


def snapshot_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each run to its store's 24-hour UTC snapshot window, so that reruns share a snapshot.

    Returns one row per store and run. The window ends at the store's last anchor time before the run, and is
    not a local calendar day. Stores with an invalid anchor have no snapshots.
    """
    return snapshots.snapshot_windows(*_read_inputs(spark, input_dir))


def snapshot_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON manifest per selected response: fingerprint, size, row counts, truncation and schema drift.

    Responses that fail the quality checks also get a manifest, so that gaps in the data can be explained.
    """
    manifests = snapshots.with_outcome(
        snapshots.manifests(
            snapshots.select_first_usable_responses(*_read_inputs(spark, input_dir))
        )
    )
    written = Output(spark, output_dir)[layout.SNAPSHOT_MANIFESTS].replace(manifests)
    return written.drop(
        "outcome", "dimensions", "run_id", "http_status", "fetched_at", "snapshot_week"
    )


def behavior_metric_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the selected responses into long-format rows with resolved dimensions, numeric values and raw JSON.

    Returns one row per metric element, with its position in the body. Unused keys are preserved in `raw_json`,
    so no data is lost if the source schema changes.
    """
    return behavior.build_metric_rows(
        snapshots.select_first_candidates(*_read_inputs(spark, input_dir))
    )


def behavior_facts(
    spark: SparkSession, input_dir: str, on_collision: OnCollision = "last"
) -> DataFrame:
    """Pivot the clean responses into nine measures per combination of page, device and traffic dimensions.

    When several spellings of a page or device normalize to the same key, the last parseable value is used.
    `on_collision="sum"` sums their counts instead.
    """
    return facts.pivot_facts(
        behavior.extract_measurements(
            snapshots.select_clean_responses(*_read_inputs(spark, input_dir))
        ),
        on_collision,
    )
