"""Compute date coverage of the business feeds and the latest 14-day window covered by all four.

Comparing a full week of orders with five days of sessions would be misleading, so a store's report
requires 14 consecutive dates covered by every feed. Window partitions and arrays in this module hold
at most one entry per store and date, so they are bounded by the date range, not the store's row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_min,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from storelens.feeds import COVERING_STATUSES, FEED_NAMES, FEEDS, Feed
from storelens.functions.columns import (
    evaluate_once,
    first_matching_label,
    array_or_empty,
)
from storelens.session import cut_lineage

WEEK_DAYS = 7
WINDOW_DAYS = 2 * WEEK_DAYS


def store_date_window() -> WindowSpec:
    """Return a window partitioned by store and ordered by ascending date."""
    return Window.partitionBy("store_id").orderBy("metric_date")


def filter_covered_rows(metrics: DataFrame) -> DataFrame:
    """Keep the business feed rows whose status marks their date as covered."""
    return metrics.filter(
        col("status").isin(COVERING_STATUSES) & col("feed").isin(FEED_NAMES)
    )


def has_feed(feed: Feed) -> Column:
    """Aggregate: whether the group contains a row from the given feed."""
    return bool_or(col("feed") == feed.name)


def has_all_feeds() -> Column:
    """Aggregate: whether the group contains rows from all four feeds."""
    return least(*[has_feed(feed) for feed in FEEDS])


def is_full_window_end() -> Column:
    """Return whether a date is the last of 14 consecutive dates among a store's common dates."""
    return (
        datediff(
            "metric_date", lag("metric_date", WINDOW_DAYS - 1).over(store_date_window())
        )
        == WINDOW_DAYS - 1
    )


def find_common_dates(metrics: DataFrame) -> DataFrame:
    """Return the dates covered by all four feeds for each store."""
    days = (
        filter_covered_rows(metrics)
        .groupBy("store_id", "metric_date")
        .agg(has_all_feeds().alias("is_common"))
    )
    return days.filter("is_common").drop("is_common")


def build_window_bounds(end_dates: DataFrame) -> DataFrame:
    """Derive the current and previous week's bounds for each store with a non-null `current_end`."""
    return end_dates.filter(isnotnull("current_end")).select(
        "store_id",
        date_sub("current_end", WEEK_DAYS - 1).alias("current_start"),
        "current_end",
        date_sub("current_end", WINDOW_DAYS - 1).alias("previous_start"),
        date_sub("current_end", WEEK_DAYS).alias("previous_end"),
    )


def find_aligned_windows(metrics: DataFrame) -> DataFrame:
    """Return each store's latest fully covered 14-day window, regardless of age. Stores without one are omitted."""
    end_dates = (
        find_common_dates(metrics)
        .withColumn("is_end", is_full_window_end())
        .filter("is_end")
    )
    return build_window_bounds(
        end_dates.groupBy("store_id").agg(F.max("metric_date").alias("current_end"))
    )


def build_store_calendars(metrics: DataFrame) -> DataFrame:
    """Compute all the date coverage a report needs for each store in a single aggregation.

    `source_coverage` holds each feed's covered dates, or null for a feed with no rows. `current_end` is the last date
    of the aligned window, or null if there is none.
    """

    def collect_covered_dates(feed: Feed) -> Column:
        covered = when(
            (col("feed") == feed.name) & col("status").isin(COVERING_STATUSES),
            col("metric_date"),
        )
        return when(has_feed(feed), sort_array(collect_set(covered))).alias(feed.name)

    def is_window_end(day: Column, index: Column) -> Column:
        return (
            datediff(day, get("common", index - (WINDOW_DAYS - 1))) == WINDOW_DAYS - 1
        )

    calendars = metrics.groupBy("store_id").agg(
        struct(*map(collect_covered_dates, FEEDS)).alias("source_coverage")
    )
    common_dates = sort_array(
        reduce(array_intersect, [col("source_coverage")[name] for name in FEED_NAMES])
    )
    calendars = evaluate_once(calendars, "common", common_dates)
    return calendars.withColumn(
        "current_end", array_max(F.filter("common", is_window_end))
    ).drop("common")


def materialize_report_windows(metrics: DataFrame) -> DataFrame:
    """Materialize the aligned windows once for reuse across a report's joins."""
    return cut_lineage(find_aligned_windows(metrics))


def find_common_spans(metrics: DataFrame) -> DataFrame:
    """Return each store's contiguous spans of common dates, flagging those long enough for a report."""
    span_key = date_sub("metric_date", row_number().over(store_date_window()))
    spans = (
        find_common_dates(metrics)
        .withColumn("stretch", span_key)
        .groupBy("store_id", "stretch")
    )
    return spans.agg(
        F.min("metric_date").alias("span_start"),
        F.max("metric_date").alias("span_end"),
        count("*").cast("int").alias("span_days"),
        (count("*") >= WINDOW_DAYS).alias("reportable"),
    ).drop("stretch")


def _collect_dates_by_feed(metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per store and business feed. `covered_dates` is null if the feed has no rows."""
    covered = when(col("status").isin(COVERING_STATUSES), col("metric_date"))
    dates = metrics.groupBy("store_id", "feed").agg(
        sort_array(collect_set(covered)).alias("covered_dates")
    )
    expected_feeds = stores.withColumn("feed", explode(lit(FEED_NAMES)))
    return expected_feeds.join(dates, ["store_id", "feed"], "left")


def compute_feed_coverage(metrics: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize the covered dates for each store and business feed over the full history."""
    dates = array_or_empty("covered_dates")
    return _collect_dates_by_feed(metrics, stores).select(
        "store_id",
        "feed",
        dates.alias("covered_dates"),
        size(dates).alias("covered_days"),
        array_min(dates).alias("first_date"),
        array_max(dates).alias("last_date"),
    )


def _latest_date() -> Column:
    """Return the latest covered date across a store's four feed rows."""
    return F.max(array_max("covered_dates")).over(Window.partitionBy("store_id"))


def _missing_dates() -> Column:
    """Return a feed's missing dates in the store's covered date range, extended back to at least 14 days."""
    first = F.min(array_min("covered_dates")).over(Window.partitionBy("store_id"))
    last = _latest_date()
    required_dates = sequence(least(first, date_sub(last, WINDOW_DAYS - 1)), last)
    return array_or_empty(array_except(required_dates, array_or_empty("covered_dates")))


def find_coverage_gaps(calendars: DataFrame, stores: DataFrame) -> DataFrame:
    """For each store without an aligned window, return the reason and each feed's missing dates."""
    feeds = [
        struct(lit(name), col("source_coverage")[name].alias("dates"))
        for name in FEED_NAMES
    ]
    unreported = (
        stores.select("store_id")
        .join(calendars, "store_id", "left")
        .filter(isnull("current_end"))
    )
    unreported = unreported.select(
        "store_id", inline(array(*feeds)).alias("feed", "covered_dates")
    )
    store_window = Window.partitionBy("store_id")
    dates = array_or_empty("covered_dates")
    reason = first_matching_label(
        {
            "feed_missing": bool_or(col("covered_dates").isNull()).over(store_window),
            "feed_without_dates": bool_or(size(dates) == 0).over(store_window),
        },
        otherwise="no_14_day_run",
    )
    return unreported.select(
        "store_id",
        "feed",
        reason.alias("reason"),
        size(dates).alias("covered_days"),
        _missing_dates().alias("missing_dates"),
    )


def find_missing_spans(metrics: DataFrame) -> DataFrame:
    """Return each feed's contiguous spans of missing dates, including leading and trailing gaps."""
    feeds = _collect_dates_by_feed(metrics, metrics.select("store_id").distinct())
    feeds = feeds.withColumns(
        {"latest_date": _latest_date(), "missing_dates": _missing_dates()}
    )
    dates = feeds.select(
        "store_id",
        "feed",
        "latest_date",
        posexplode("missing_dates").alias("place", "metric_date"),
    )
    spans = dates.groupBy(
        "store_id", "feed", date_sub("metric_date", "place").alias("stretch")
    )
    return spans.agg(
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
        count("*").cast("int").alias("missing_days"),
        bool_or(datediff("latest_date", "metric_date") < WINDOW_DAYS).alias(
            "delays_report"
        ),
    ).drop("stretch")


def compute_window_lags(metrics: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute how far each report window lags the store's latest covered date, and which feeds cause the lag."""
    feeds = _collect_dates_by_feed(metrics, windows).withColumn(
        "latest_date", _latest_date()
    )
    required_dates = sequence(date_sub("latest_date", WINDOW_DAYS - 1), "latest_date")
    missing_days = size(array_except(required_dates, "covered_dates"))
    return feeds.groupBy("store_id", "current_end", "latest_date").agg(
        datediff("latest_date", "current_end").alias("days_behind"),
        sort_array(collect_list(when(missing_days > 0, col("feed")))).alias(
            "lagging_feeds"
        ),
        F.sum(missing_days).alias("missing_days"),
    )
