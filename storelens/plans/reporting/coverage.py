"""Date coverage, gaps and freshness of the feeds in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.feeds import TRAFFIC, get_feed
from storelens.operators import coverage, kpis
from storelens.sources.tables import read_table, read_tables


def daily_metrics_scan(
    spark: SparkSession,
    input_dir: str,
    feed: str = TRAFFIC.name,
    first_date: date = date(2026, 9, 15),
    last_date: date = date(2026, 10, 14),
) -> DataFrame:
    """Read one feed's valid daily rows for an inclusive date range, with one column per measure.

    Missing measures default to 0. Rows whose status does not mark their date as covered are excluded.
    """
    return kpis.scan_feed(
        read_table(spark, input_dir, "stored_metrics"),
        get_feed(feed),
        first_date,
        last_date,
    )


def source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the dates that each business feed covers for each store.

    Returns four rows per store. A date is covered only if it has a valid row; a row whose measures are all zero
    still counts.
    """
    return coverage.compute_feed_coverage(
        *read_tables(spark, input_dir, "stored_metrics", "stores")
    )


def common_covered_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each store's contiguous date ranges covered by all four business feeds.

    Returns one row per range. Ranges of at least 14 days are `reportable`, and the gaps between ranges need
    to be backfilled.
    """
    return coverage.find_common_spans(read_table(spark, input_dir, "stored_metrics"))


def aligned_window(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each store's report window: the latest 14 consecutive days covered by all four business feeds.

    The two weeks are not aligned to calendar weeks. The lookback is unbounded, and stores without such a
    window are omitted.
    """
    return coverage.find_aligned_windows(read_table(spark, input_dir, "stored_metrics"))


def coverage_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report why a store has no weekly report and which required dates each feed is missing.

    Returns four rows per store without an aligned window. The reason is `feed_missing`, `feed_without_dates` or
    `no_14_day_run`.
    """
    metrics, stores = read_tables(spark, input_dir, "stored_metrics", "stores")
    return coverage.find_coverage_gaps(coverage.build_store_calendars(metrics), stores)


def report_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each store's report lag and identify the feeds causing it.

    Monitor this, because a single missing day can silently move the report window back by weeks.
    """
    metrics = read_table(spark, input_dir, "stored_metrics")
    return coverage.compute_window_lags(metrics, coverage.find_aligned_windows(metrics))


def backfill_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the date ranges that the collector must refetch to backfill each feed's gaps.

    Daily runs look back at most a week, so they never fill older gaps. Returns one row per store, feed and
    contiguous range. Ranges flagged `delays_report` overlap the store's latest 14 days and should be fetched first.
    """
    return coverage.find_missing_spans(read_table(spark, input_dir, "stored_metrics"))
