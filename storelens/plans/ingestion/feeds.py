"""Jobs that load and decode the four business feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.feeds import ADS, FEEDS, ORDERS, SEARCH, TRAFFIC, Feed
from storelens.operators import daily, landed, orders
from storelens.plans.ingestion.archiving import RawArchive, archive_new_fetches
from storelens.plans.ingestion.backlog import Backlog
from storelens.plans.ingestion.loading import (
    read_landed_feed,
    read_landed_daily_rows,
    load_new_fetches,
)
from storelens.session import releasing_checkpoints
from storelens.sinks import layout
from storelens.sinks.layout import Output
from storelens.sources.tables import read_table, read_tables


@releasing_checkpoints()
def _ingest_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    """Incrementally load one feed and return its current daily metrics from the warehouse."""
    output = Output(spark, output_dir)
    backlog = Backlog(output, input_dir, f"{feed.name}_load", ["feed_runs", feed.table])
    if backlog.log.has_news():
        stores = read_table(spark, input_dir, "stores") if feed is ORDERS else None
        load_new_fetches(
            RawArchive(output),
            {feed: backlog.rows(feed.table)},
            backlog.rows("feed_runs"),
            stores,
        )
        backlog.finish()
    daily_metrics = daily.unpack_measures(
        output[layout.DAILY_METRICS].lookup(feed=feed.name), feed.measures
    )
    return daily_metrics.select(
        "store_id", "metric_date", "run_id", "status", *feed.measures
    )


@releasing_checkpoints()
def _archive(
    spark: SparkSession, input_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    """Incrementally archive one feed and return all of its archived rows."""
    output = Output(spark, output_dir)
    backlog = Backlog(
        output, input_dir, f"{feed.name}_archive", ["feed_runs", feed.table]
    )
    if backlog.log.has_news():
        archive_new_fetches(RawArchive(output), backlog, [feed])
        backlog.finish()
    return output[layout.FEED_ARCHIVES[feed]].read().drop("run_date")


def orders_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load order pages as daily orders and revenue in each store's time zone, including days with no orders.

    Returns one row per store and date, from the latest successful run that requested it. Every order counts at its
    current total, regardless of status or currency. The decoded orders and a manifest per fetch are archived
    first. A fetch with any invalid page produces only a failure manifest.
    """
    return _ingest_feed(spark, input_dir, output_dir, ORDERS).withColumn(
        "orders", col("orders").cast("bigint")
    )


def traffic_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load traffic reports as daily sessions and funnel counts, keeping the two grains separate.

    Returns one row per store and date, from the latest successful run with channel rows for that date. Cart and
    checkout events are added to those dates but never create a row, which would falsely imply coverage. Rows and
    manifests are archived first, with query strings removed.
    """
    return _ingest_feed(spark, input_dir, output_dir, TRAFFIC)


def ads_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ad-group results as daily clicks, spend, conversions and conversion value.

    Returns one row per store and date, from the latest successful run that includes it, because the platform keeps
    attributing conversions to past days. Rows and manifests are archived first. Days without results are left
    missing rather than zero-filled.
    """
    return _ingest_feed(spark, input_dir, output_dir, ADS)


def search_feed_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load search totals as daily clicks and impressions; the detail rows are only archived.

    Returns one row per store and date, from the latest successful run with a total for that date. The source omits
    rare queries from the detail rows, so summing them would undercount.
    """
    return _ingest_feed(spark, input_dir, output_dir, SEARCH)


def order_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the pages of successful fetches into order records, and quarantine all other pages.

    Returns one row per order and page, dated in the store's time zone. Orders are not deduplicated across fetches.
    Missing text defaults to an empty string, and a missing or unparseable amount to 0.
    """
    feed = read_landed_feed(spark, input_dir, ORDERS)
    rejected_pages = orders.get_rejected_pages(
        read_table(spark, input_dir, ORDERS.table), feed.fetches
    )
    Output(spark, output_dir)[layout.QUARANTINED_ORDER_PAGES].replace(
        rejected_pages, keys=feed.fetches
    )
    return feed.rows


def traffic_raw_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive both traffic grains as JSON with named fields, stripping query strings from landing pages.

    Returns the archived rows of successful fetches. `record_type` distinguishes channel rows from cart and checkout
    events, and the other grain's columns are null. Each fetch gets a manifest, and is rewritten only if it gains rows.
    """
    return _archive(spark, input_dir, output_dir, TRAFFIC)


def search_raw_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive search details and daily totals as one dataset with named keys.

    Returns the archived rows of successful fetches, including undated and duplicate rows, so that later analysis
    can use the data as it was received. Each fetch gets a manifest, and is rewritten only if it gains rows.
    """
    return _archive(spark, input_dir, output_dir, SEARCH)


def ad_group_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the ad results of successful fetches into rows with cost in currency units.

    Returns one row per result within its fetch's date range, including results from superseded runs.
    """
    return landed.decode_report_rows(
        ADS, *read_tables(spark, input_dir, ADS.table, "feed_runs")
    )


def source_run_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON manifest per fetch: status, row counts, date range and fingerprint, or its error.

    Two fetches share a fingerprint if they delivered the same rows, regardless of order. The status `valid_zero`
    marks a fetch that succeeded but returned only zeros.
    """
    feed_runs = read_table(spark, input_dir, "feed_runs")
    feeds = [read_landed_feed(spark, input_dir, feed) for feed in FEEDS]
    daily_rows = daily.aggregate_daily_rows([feed.parts for feed in feeds], feed_runs)
    manifests = landed.build_fetch_manifests(
        feeds, daily_rows, landed.compute_feed_fingerprints(feeds)
    )
    written = Output(spark, output_dir)[layout.FETCH_MANIFESTS].replace(manifests)
    return written.drop("failure", "error_text", "run_week")


def lookback_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how each feed's daily metrics were restated across runs, to show how long they take to stabilize.

    Returns one numbered version per store, feed, date and run, with the feed's primary measure and its value in
    the previous version. Changes at the maximum age suggest that the lookback window is too short.
    """
    return daily.build_restatement_history(read_landed_daily_rows(spark, input_dir))
