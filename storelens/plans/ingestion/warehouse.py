"""Jobs that merge landed data into the warehouse and export it per run."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from storelens.feeds import FEED_BY_MEASURE, FEEDS, FETCH_KEY, ORDERS
from storelens.functions.dates import id_to_path_key
from storelens.operators import inventory, snapshots
from storelens.operators.daily import unpack_measures
from storelens.operators.facts import FACT_COLUMNS
from storelens.operators.fetches import validate_fetches
from storelens.packs import SNAPSHOT_KEY
from storelens.plans.ingestion import loading
from storelens.plans.ingestion.backlog import Backlog
from storelens.plans.ingestion.pending import (
    find_pending_fetches,
    find_pending_responses,
    select_new_responses,
)
from storelens.session import cut_lineage, releasing_checkpoints, run_concurrently
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sinks.table import TableSpec
from storelens.sources import behavior
from storelens.sources.orders import decode_pages
from storelens.sources.tables import FETCH_TABLES, RUN_TABLES, read_table, read_tables

# A load includes a merge, and a merge includes the export of the daily rows.
_MERGE_RECEIPTS = [layout.MERGED_FETCHES, layout.FETCH_RECEIPTS]
_EXPORT_RECEIPTS = [layout.EXPORTED_FETCHES, *_MERGE_RECEIPTS]


def _write_new_daily_rows(
    output: Output,
    backlog: Backlog,
    receipts: Sequence[TableSpec],
    write: Callable[[Output, DataFrame, DataFrame], None],
) -> None:
    """Decode a backlog's pending fetches, and pass their daily rows and validation results to `write`."""
    stores = read_table(output.spark, backlog.input_dir, "stores")
    tables = {feed: backlog.rows(feed.table) for feed in FEEDS}
    if pending := find_pending_fetches(
        output, receipts, tables, backlog.rows("feed_runs"), stores
    ):
        validated_fetches = validate_fetches(
            pending.listed, decode_pages(pending.tables[ORDERS], fields=[]), stores
        )
        write(
            output,
            cut_lineage(
                loading.build_daily_rows(pending.tables, pending.listed, stores)
            ),
            validated_fetches,
        )
        pending.settle()


@releasing_checkpoints()
def daily_metrics_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the four feeds' restated daily rows into a copy of the stored daily metrics, and return that table.

    An incoming row replaces all stored rows with the same store, feed and date. All other rows and their measures
    are unchanged. The copy is made on the first run against an output directory. If a merged fetch later fails
    validation, its days are rolled back as if it had never been loaded. Subsequent runs decode only the fetches that
    are new or have gained rows.
    """
    output = Output(spark, output_dir)
    table, backlog = run_concurrently(
        spark,
        partial(loading.take_over, output, input_dir, "stored_metrics"),
        partial(Backlog, output, input_dir, "daily_metrics_upsert", FETCH_TABLES),
    )
    backlog.work_off(
        partial(
            _write_new_daily_rows, output, backlog, _MERGE_RECEIPTS, loading.merge_days
        )
    )
    return unpack_measures(
        table.read().drop("origin", "metric_week"), list(FEED_BY_MEASURE)
    )


def snapshot_replace(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the clean snapshots into a copy of the stored facts, replacing whole query packs, and return that table.

    A clean response with no elements clears its pack, while one with truncation or schema drift changes nothing.
    `origin` distinguishes the `landed` rows from the remaining `stored` rows.
    """
    output = Output(spark, output_dir)
    table = loading.take_over(output, input_dir, "stored_facts")
    loading.load_behavior_feed(output, input_dir)
    return table.read().select(*FACT_COLUMNS, "origin")


@releasing_checkpoints()
def staged_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each fetch's daily rows and each clean snapshot's metric rows as Parquet, and list the exports.

    Unlike the warehouse, the exports retain superseded runs, so any run's data can be looked up. An export is rewritten
    only if its fetch gains rows or an earlier response arrives, and is cleared if it then fails validation.
    """
    output = Output(spark, output_dir)
    daily_table = output[layout.STAGED_DAILY_ROWS]
    metric_table = output[layout.STAGED_METRIC_ROWS]

    def export_responses(responses: DataFrame) -> None:
        stores = read_table(spark, input_dir, "stores")
        if pending := find_pending_responses(
            output, [layout.EXPORTED_RESPONSES], responses, stores
        ):
            selected = select_new_responses(
                output, [layout.EXPORTED_RESPONSES], pending.rows, stores
            )
            metric_table.replace(
                behavior.build_metric_rows(selected.clean), keys=selected.manifests
            )
            pending.settle(selected.manifests)

    backlog = Backlog(output, input_dir, "staged_export", RUN_TABLES)
    if backlog.log.has_news():
        run_concurrently(
            spark,
            partial(export_responses, backlog.rows("behavior_responses")),
            partial(
                _write_new_daily_rows,
                output,
                backlog,
                _EXPORT_RECEIPTS,
                loading.stage_days,
            ),
        )
        backlog.finish()
    fetch_key = format_string("%s/run_id=%s", "feed", id_to_path_key("run_id"))
    snapshot_key = format_string(
        "behavior/snapshot_id=%s/query_pack=%s",
        id_to_path_key("snapshot_id"),
        "query_pack",
    )
    fetch_counts = (
        daily_table.read()
        .groupBy(FETCH_KEY)
        .count()
        .select("store_id", fetch_key, "count")
    )
    snapshot_counts = (
        metric_table.read()
        .groupBy(SNAPSHOT_KEY)
        .count()
        .select("store_id", snapshot_key, "count")
    )
    return fetch_counts.union(snapshot_counts).toDF(
        "store_id", "export_key", "row_count"
    )


def table_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each store's rows in the four warehouse tables before and after a load, as a dry run.

    Returns four rows per store. A drop or spike in a count reveals a bad delivery before it is stored.
    """
    stores, metrics, facts = read_tables(
        spark, input_dir, "stores", "stored_metrics", "stored_facts"
    )
    daily_rows = loading.read_landed_daily_rows(spark, input_dir)
    clean_responses = snapshots.select_clean_responses(
        read_table(spark, input_dir, "behavior_responses"), stores
    )
    return inventory.count_warehouse_rows(
        stores, metrics, facts, daily_rows, clean_responses
    )
