"""Streaming jobs for the page-behavior feed and its request ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from storelens.joins import broadcast_if_small
from storelens.operators import alerts, facts, friction, health, ledger, snapshots
from storelens.packs import PAGE_PACK, SNAPSHOT_KEY
from storelens.plans.ingestion.archiving import RawArchive
from storelens.plans.ingestion.loading import load_responses
from storelens.ranking import last_per_group
from storelens.session import cut_lineage, repartition_small_scan
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sinks.merging import upsert
from storelens.sources import behavior
from storelens.sources.tables import read_landed, read_table, stream_table
from storelens.streaming.runner import FILES_PER_BATCH, process_available_batches

_RESPONSES_TABLE = "behavior_responses"


def behavior_ingest_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest behavior responses as they land, skipping snapshots and packs that are already in `stored_facts`.

    Returns the outcome and fact totals of each snapshot and pack that has a usable response.
    The earliest usable response is kept: if it arrives late, it replaces the stored one. Replays are idempotent.
    """
    output = Output(spark, output_dir)
    stores = read_table(spark, input_dir, "stores")
    existing_keys = cut_lineage(
        read_landed(spark, input_dir, "stored_facts").select(SNAPSHOT_KEY).distinct()
    )

    def apply_batch(responses: DataFrame, _: int) -> None:
        load_responses(
            RawArchive(output),
            repartition_small_scan(responses),
            stores,
            skip=existing_keys,
        )

    process_available_batches(
        stream_table(spark, input_dir, _RESPONSES_TABLE, files_per_batch),
        apply_batch,
        output,
        layout.SNAPSHOTS,
    )
    outcomes = (
        output[layout.SNAPSHOT_MANIFESTS]
        .read()
        .select(*SNAPSHOT_KEY, "response_id", "outcome")
    )
    fact_totals = (
        output[layout.BEHAVIOR_FACTS].lookup(origin="landed").groupBy(SNAPSHOT_KEY)
    )
    fact_totals = fact_totals.agg(
        count("*").alias("fact_rows"), *friction.count_sums(["error_clicks"])
    )
    return outcomes.join(fact_totals, SNAPSHOT_KEY, "left").fillna(
        0, ["fact_rows", "sessions", "error_clicks"]
    )


def _aggregate_snapshot_friction(responses: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum the page facts of each snapshot's first usable response, keeping a row even if it is empty or not clean."""
    page_responses = responses.filter(col("query_pack") == PAGE_PACK)
    first_responses = snapshots.select_first_usable_responses(page_responses, stores)
    response_columns = [*snapshots.ARRIVAL_ORDER, "is_clean"]
    page_facts = facts.pivot_facts(
        behavior.extract_measurements(first_responses, keep_empty=True),
        carry=response_columns,
    )
    return page_facts.groupBy(*SNAPSHOT_KEY, *response_columns).agg(
        *friction.count_sums(alerts.ALERT_MEASURES)
    )


def friction_alert_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    severe_rate: float = alerts.SEVERE_RATE,
) -> DataFrame:
    """Maintain the active severe-friction alerts as behavior responses land.

    Alerts are based on each snapshot's earliest usable response. If it arrives late, existing alerts may be retracted.
    """
    output = Output(spark, output_dir)
    stores = read_table(spark, input_dir, "stores")
    columns = [
        "store_id",
        "snapshot_date",
        "measure",
        "sessions",
        "event_count",
        "rate",
    ]

    def apply_batch(responses: DataFrame, _: int) -> None:
        table = output[layout.SNAPSHOT_FRICTION]
        updates = _aggregate_snapshot_friction(
            repartition_small_scan(responses), stores
        )
        if table.exists():
            updates = cut_lineage(updates)
            updates = snapshots.drop_later_duplicates(
                updates, table.read_partitions_of(updates)
            )
        changed = table.replace(updates)
        active_alerts = (
            changed.filter("is_clean")
            .select("*", inline(alerts.severe_measures(severe_rate)))
            .select(columns)
        )
        output[layout.LIVE_ALERTS].replace(active_alerts, keys=changed)

    stream = stream_table(spark, input_dir, _RESPONSES_TABLE, files_per_batch)
    return process_available_batches(
        stream, apply_batch, output, layout.LIVE_ALERTS
    ).select(columns)


def response_failure_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count behavior source failures per UTC hour across all stores, to distinguish outages from per-store errors.

    One small classification row is stored per response, which makes replays idempotent and store counts exact.
    """
    output = Output(spark, output_dir)

    def apply_batch(responses: DataFrame, _: int) -> None:
        verdicts_table = output[layout.RESPONSE_VERDICTS]
        updates = verdicts_table.replace(
            health.classify_responses(repartition_small_scan(responses))
        )
        affected_hours = cut_lineage(updates.select("window_start").distinct())
        affected_verdicts = verdicts_table.read_partitions_of(affected_hours).join(
            broadcast_if_small(affected_hours), "window_start", "left_semi"
        )
        output[layout.HOURLY_FAILURES].replace(
            health.count_hourly_failures(affected_verdicts)
        )

    stream = stream_table(spark, input_dir, _RESPONSES_TABLE, files_per_batch)
    return process_available_batches(
        stream, apply_batch, output, layout.HOURLY_FAILURES
    ).drop("fetch_date")


def ledger_state_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the current state of every behavior request as ledger lines arrive.

    Each micro-batch is deduplicated to the latest entry per request and upserted into the state table.
    """
    output = Output(spark, output_dir)
    columns = [
        *ledger.REQUEST_KEY,
        "seq",
        "appended_at",
        "attempt",
        "status",
        "truncation_risk",
        "row_count",
    ]

    def apply_batch(lines: DataFrame, _: int) -> None:
        updates = ledger.latest_entries(repartition_small_scan(lines)).select(columns)
        select_latest = partial(last_per_group, group=ledger.REQUEST_KEY, order=["seq"])
        upsert(output[layout.REQUEST_STATES], updates, select_latest)

    stream = stream_table(spark, input_dir, "ledger_lines", files_per_batch)
    return process_available_batches(
        stream, apply_batch, output, layout.REQUEST_STATES
    ).select(columns)
