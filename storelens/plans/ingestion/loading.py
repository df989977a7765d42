"""Write steps shared by all loads, ordered so that every load is idempotent.

Raw data is archived before anything is derived from it, every write replaces by key, and receipts are written last.
Rerunning an interrupted load therefore completes it without losing or duplicating rows. Regardless of how the input is
ordered or batched, the tables end up in the same state as after a single full load.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from storelens.feeds import DAY_KEY, FEEDS, FETCH_KEY, ORDERS, Feed
from storelens.joins import broadcast_if_small
from storelens.operators import daily, facts, landed, snapshots
from storelens.operators.fetches import (
    is_incomplete_fetch,
    validate_fetches,
    fetch_range_dates,
)
from storelens.operators.landed import LandedFeed
from storelens.packs import SNAPSHOT_KEY
from storelens.plans.ingestion.archiving import RESPONSE_RECORDS, RawArchive
from storelens.plans.ingestion.backlog import Backlog
from storelens.plans.ingestion.pending import (
    find_pending_fetches,
    find_pending_responses,
    select_new_responses,
)
from storelens.plans.ingestion.recording import note_results
from storelens.session import cut_lineage, releasing_checkpoints, run_concurrently
from storelens.sinks import layout
from storelens.sinks.files import Folder
from storelens.sinks.layout import Output
from storelens.sinks.merging import read_by_keys
from storelens.sinks.table import Table, TableSpec
from storelens.sources import behavior
from storelens.sources.orders import decode_pages
from storelens.sources.tables import WAREHOUSE_TABLES, read_table, read_tables

# Values of a warehouse row's `origin`: migrated from a stored table, or loaded from a feed.
STORED, LANDED = "stored", "landed"

_BACKUP_SPECS = {
    layout.DAILY_METRICS.path: layout.DISPLACED_METRICS,
    layout.BEHAVIOR_FACTS.path: layout.DISPLACED_FACTS,
}


def take_over(output: Output, input_dir: str, name: str) -> Table:
    """Migrate the named input table into the warehouse once. Previously loaded rows take precedence."""
    table = output[WAREHOUSE_TABLES[name]]
    migration_markers = Folder(
        output.spark, f"{output.folder}/{layout.MIGRATION_MARKER}"
    )
    if name not in migration_markers.names():
        stored = read_table(output.spark, input_dir, name).withColumn(
            "origin", lit(STORED)
        )
        if table.exists():
            loaded = table.lookup(origin=LANDED)
            output[_BACKUP_SPECS[table.spec.path]].replace(
                stored.join(loaded, table.spec.key, "left_semi")
            )
            stored = stored.join(table.read(), table.spec.key, "left_anti")
        table.append(stored)
        migration_markers.publish_text(name, f"Taken over from {input_dir}.")
    return table


def _back_up_migrated_rows(output: Output, spec: TableSpec, keys: DataFrame) -> None:
    """Back up the migrated rows matching `keys` before they are replaced."""
    if output[spec].exists():
        output[_BACKUP_SPECS[spec.path]].replace(
            read_by_keys(output[spec], keys).filter(col("origin") == STORED)
        )


def _union_backup_rows(
    output: Output, spec: TableSpec, rows: DataFrame, keys: DataFrame
) -> DataFrame:
    """Union `rows` with the backed-up migrated rows matching `keys`."""
    backup_table = output[_BACKUP_SPECS[spec.path]]
    return (
        rows.unionByName(read_by_keys(backup_table, keys).select(rows.columns))
        if backup_table.exists()
        else rows
    )


def read_landed_feed(spark: SparkSession, input_dir: str, feed: Feed) -> LandedFeed:
    """Read and validate one landed feed."""
    stores = read_table(spark, input_dir, "stores") if feed is ORDERS else None
    return landed.prepare_feed(
        feed, *read_tables(spark, input_dir, feed.table, "feed_runs"), stores
    )


def build_daily_rows(
    tables: Mapping[Feed, DataFrame], feed_runs: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the daily rows of every successful fetch in the given landed tables, as one lazy plan."""
    return daily.aggregate_daily_rows(
        [
            landed.build_daily_partials(feed, table, stores)
            for feed, table in tables.items()
        ],
        feed_runs,
    )


def read_landed_daily_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily rows of every successful fetch across all four feeds."""
    tables = {feed: read_table(spark, input_dir, feed.table) for feed in FEEDS}
    return build_daily_rows(
        tables, *read_tables(spark, input_dir, "feed_runs", "stores")
    )


def read_validated_fetches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every listed fetch across all four feeds with its `failure` column, as one lazy plan."""
    feed_runs, pages, stores = read_tables(
        spark, input_dir, "feed_runs", "order_pages", "stores"
    )
    return validate_fetches(feed_runs, decode_pages(pages, fields=[]), stores)


def incoming_days(daily_rows: DataFrame) -> DataFrame:
    """Return the latest version of each daily row, with measures packed for storage."""
    return cut_lineage(daily.pack_measures(daily.get_latest_daily_rows(daily_rows)))


def upsert_daily_rows(output: Output, incoming: DataFrame) -> None:
    """Upsert daily rows into the warehouse by store, feed and date. An invalid batch is rejected entirely.

    Migrated rows are always overwritten. Rows loaded from a feed are overwritten only by the same
    or a newer run, so a late-arriving run cannot undo a restatement.
    """
    daily.validate_batch(incoming)
    table = output[layout.DAILY_METRICS]
    if table.exists():
        _back_up_migrated_rows(output, layout.DAILY_METRICS, incoming.select(DAY_KEY))
        loaded = table.read_partitions_of(incoming).filter(col("origin") == LANDED)
        incoming = daily.drop_superseded_days(
            incoming, loaded.select(*DAY_KEY, "run_id")
        )
    table.replace(incoming.withColumn("origin", lit(LANDED)))


def _roll_back_daily_rows(output: Output, incomplete_fetches: DataFrame) -> None:
    """Roll back the daily rows of fetches that passed validation when loaded but later proved incomplete.

    Each affected day falls back to the latest run still staged for it, or else to the migrated rows.
    """
    table = output[layout.DAILY_METRICS]
    longest_lookback_feed = max(FEEDS, key=lambda feed: feed.lookback_days)
    requested_dates = incomplete_fetches.select(
        explode(fetch_range_dates(longest_lookback_feed)).alias("metric_date")
    )
    loaded = table.read_partitions_of(requested_dates).filter(col("origin") == LANDED)
    rollback_keys = cut_lineage(
        loaded.join(
            broadcast_if_small(incomplete_fetches), FETCH_KEY, "left_semi"
        ).select(DAY_KEY)
    )
    if not rollback_keys.isEmpty():
        fallback = incoming_days(
            output[layout.STAGED_DAILY_ROWS]
            .read()
            .join(rollback_keys, DAY_KEY, "left_semi")
        )
        rows = fallback.withColumn("origin", lit(LANDED))
        unmatched_keys = rollback_keys.join(fallback, DAY_KEY, "left_anti")
        table.replace(
            _union_backup_rows(output, layout.DAILY_METRICS, rows, unmatched_keys),
            keys=rollback_keys,
        )


def stage_days(output: Output, daily_rows: DataFrame, judged: DataFrame) -> None:
    """Stage each fetch's daily rows, and delete the staged rows of the incomplete fetches in `judged`."""
    output[layout.STAGED_DAILY_ROWS].replace(
        daily.with_all_measures(daily_rows), keys=judged.filter(is_incomplete_fetch())
    )


def merge_days(output: Output, daily_rows: DataFrame, judged: DataFrame) -> None:
    """Stage materialized daily rows, upsert the latest per day, and roll back the incomplete fetches in `judged`."""
    has_previous_load = output[layout.STAGED_DAILY_ROWS].exists()
    if has_previous_load:
        judged = cut_lineage(
            judged.filter(is_incomplete_fetch()).select(*FETCH_KEY, "failure")
        )
    stage = partial(stage_days, output, daily_rows, judged)
    upsert_daily_rows(
        output,
        run_concurrently(output.spark, stage, partial(incoming_days, daily_rows))[1],
    )
    if has_previous_load:
        _roll_back_daily_rows(output, judged)


def load_new_fetches(
    archive: RawArchive,
    tables: Mapping[Feed, DataFrame],
    feed_runs: DataFrame,
    stores: DataFrame | None,
    unconfigured: DataFrame | None = None,
    read_errors: Mapping[str, str] | None = None,
) -> None:
    """Archive and merge the fetches returned by `find_pending_fetches`. Write nothing if there are none."""
    output = archive.output
    if pending := find_pending_fetches(
        output,
        [layout.FETCH_RECEIPTS],
        tables,
        feed_runs,
        stores,
        unconfigured,
        read_errors,
    ):
        daily_rows, manifests = archive.add_fetches(pending, stores)
        merge_days(output, daily_rows, manifests)
        pending.settle(manifests)


def store_snapshots(
    output: Output,
    headers: DataFrame,
    bodies: DataFrame,
    retracted: DataFrame | None = None,
) -> None:
    """Replace the metric rows, facts and header of each snapshot and query pack in `headers` from its response body.

    A body with no elements therefore clears the existing facts. The packs in `retracted` are also cleared, and their
    migrated facts restored. Headers are written last, so a header guarantees that its rows are complete.
    """
    snapshots.validate_against_manifests(bodies, headers)
    keys = headers.select(SNAPSHOT_KEY)
    if retracted is not None:
        keys = keys.union(retracted.select(SNAPSHOT_KEY))
    metric_rows, _ = run_concurrently(
        output.spark,
        lambda: output[layout.METRIC_ROWS].replace(
            behavior.build_metric_rows(bodies), keys
        ),
        partial(_back_up_migrated_rows, output, layout.BEHAVIOR_FACTS, keys),
    )
    fact_rows = facts.pivot_facts(behavior.extract_stored_measurements(metric_rows))
    fact_rows = fact_rows.select(*facts.FACT_COLUMNS, lit(LANDED).alias("origin"))
    if retracted is not None:
        fact_rows = _union_backup_rows(
            output, layout.BEHAVIOR_FACTS, fact_rows, retracted
        )
    output[layout.BEHAVIOR_FACTS].replace(fact_rows, keys)
    output[layout.SNAPSHOTS].replace(headers, keys)


def load_responses(
    archive: RawArchive,
    responses: DataFrame,
    stores: DataFrame,
    skip: DataFrame | None = None,
    known_stores_only: bool = False,
    on_results: Callable[[DataFrame], object] = lambda _: None,
) -> DataFrame:
    """Archive each selected body with its manifest, quarantine unusable responses, and store the clean ones.

    Snapshots and query packs in `skip` are archived but not stored. The earliest response takes precedence across
    loads: if it arrives late, it replaces the one already loaded, and retracts that one's facts if it is not clean.
    `known_stores_only` ignores responses from stores missing from `stores`. `on_results` is called with the
    request results while the facts are being written. Returns the new manifests.
    """
    output = archive.output
    selected = select_new_responses(
        output, RESPONSE_RECORDS, responses, stores, skip, known_stores_only
    )
    manifests = selected.manifests
    is_stored = snapshots.is_stored()
    rejected, _ = run_concurrently(
        output.spark,
        lambda: archive.add_refusals(
            snapshots.get_rejected_responses(
                responses, manifests, stores, known_stores_only
            )
        ),
        partial(archive.add_responses, selected),
    )

    def write_snapshots() -> None:
        retracted = (
            manifests.filter(~is_stored)
            if output[layout.METRIC_ROWS].exists()
            else None
        )
        store_snapshots(output, manifests.filter(is_stored), selected.clean, retracted)

    def report_results() -> None:
        on_results(
            note_results(
                output,
                snapshots.describe_responses_from_metadata(manifests, rejected, stores),
            )
        )

    run_concurrently(output.spark, write_snapshots, report_results)
    return manifests


def load_new_responses(
    archive: RawArchive,
    responses: DataFrame,
    stores: DataFrame,
    known_stores_only: bool = False,
    on_results: Callable[[DataFrame | None], object] = lambda _: None,
) -> None:
    """Load the pending responses. Write nothing if there are none.

    `on_results` is called with their request results, or `None`, and must succeed before they are marked as loaded.
    """
    if pending := find_pending_responses(
        archive.output, [layout.RESPONSE_RECEIPTS], responses, stores, known_stores_only
    ):
        pending.settle(
            load_responses(
                archive, pending.rows, stores, None, known_stores_only, on_results
            )
        )
    else:
        on_results(None)


@releasing_checkpoints()
def load_behavior_feed(output: Output, input_dir: str) -> None:
    """Incrementally load only the behavior feed, for all stores."""
    backlog = Backlog(output, input_dir, "behavior_load", ["behavior_responses"])
    if backlog.log.has_news():
        stores = read_table(output.spark, input_dir, "stores")
        load_new_responses(
            RawArchive(output), backlog.rows("behavior_responses"), stores
        )
        backlog.finish()
