"""Validate fetches and, where they overlap, select the latest valid fetch for each date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, date_sub, datediff, sequence, when

from storelens.feeds import ORDERS, RUN_KEY, Feed
from storelens.functions.columns import (
    ColumnOrName,
    evaluate_once,
    first_matching_label,
)
from storelens.functions.dates import id_date, report_date
from storelens.joins import broadcast_if_small
from storelens.session import cut_lineage
from storelens.sources.stores import with_timezone

BROKEN_FETCH = "broken_fetch"
UNLISTED_FETCH = "unlisted_fetch"
UNSOUND_PAGE = "unsound_page"
INVALID_TIMEZONE = "invalid_timezone"


def age_days(date_col: ColumnOrName = "metric_date") -> Column:
    """Return the number of days from the given date to the date of `run_id`."""
    return datediff(id_date("run_id"), date_col)


def in_fetch_range(feed: Feed, date_col: ColumnOrName = "metric_date") -> Column:
    """Return whether a date is in the range requested by the fetch of `run_id`, or null if the date is null."""
    return age_days(date_col).between(1, feed.lookback_days)


def fetch_range_dates(feed: Feed) -> Column:
    """Return the array of dates requested by the fetch of `run_id`."""
    run_date = id_date("run_id")
    return sequence(date_sub(run_date, feed.lookback_days), date_sub(run_date, 1))


def is_valid_fetch() -> Column:
    """Return whether a fetch passed validation."""
    return col("failure").isNull()


def is_incomplete_fetch() -> Column:
    """Return whether a validated fetch is known to be incomplete, as opposed to having no pages or settings."""
    return col("failure").isin(BROKEN_FETCH, UNSOUND_PAGE)


def validate_report_fetches(feed_runs: DataFrame, feed: Feed) -> DataFrame:
    """Return the listed fetches of a traffic, search or ad feed with a `failure` reason, null if valid."""
    fetches = feed_runs.filter(col("feed") == feed.name)
    return fetches.withColumn(
        "failure", when(col("error_text").isNotNull(), BROKEN_FETCH)
    )


def validate_fetches(
    feed_runs: DataFrame, decoded_pages: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the listed fetches of all feeds with the store's `timezone` and a `failure` reason, null if valid.

    One malformed page fails the entire order fetch, since the remaining pages would look like a complete week.
    """
    page_validity = decoded_pages.groupBy(RUN_KEY).agg(
        bool_and(col("orders").isNotNull()).alias("all_sound")
    )
    is_orders = col("feed") == ORDERS.name
    failure = first_matching_label(
        {
            BROKEN_FETCH: col("error_text").isNotNull(),
            INVALID_TIMEZONE: is_orders & col("timezone").isNull(),
            "no_pages": is_orders & col("all_sound").isNull(),
            UNSOUND_PAGE: is_orders & ~col("all_sound"),
        }
    )
    fetches = with_timezone(feed_runs, stores).join(page_validity, RUN_KEY, "left")
    return fetches.withColumn("failure", failure).drop("all_sound")


def filter_to_valid_fetches(
    df: DataFrame, feed_runs: DataFrame, feed: Feed
) -> DataFrame:
    """Keep the traffic, search or ad rows whose fetch is listed in `feed_runs` and completed successfully."""
    return df.join(
        validate_report_fetches(feed_runs, feed).filter(is_valid_fetch()),
        RUN_KEY,
        "left_semi",
    )


def get_current_rows(
    df: DataFrame, feed_runs: DataFrame, feed: Feed, raw_date: Column
) -> DataFrame:
    """Filter landed rows of a single grain to the latest valid fetch with data for each store and date.

    The latest fetches are selected on the distinct (store, run, date) keys and joined back. This parses
    dates once per key instead of once per row, and avoids running a window over a large store's rows.
    """
    df = df.withColumn("date_text", raw_date)
    join_keys = [*RUN_KEY, "date_text"]
    candidates = evaluate_once(
        df.select(join_keys).distinct(), "metric_date", report_date("date_text")
    )
    candidates = filter_to_valid_fetches(
        candidates.filter(in_fetch_range(feed)), feed_runs, feed
    )
    latest_run = F.max("run_id").over(Window.partitionBy("store_id", "metric_date"))
    latest_keys = (
        candidates.withColumn("newest", latest_run)
        .filter(col("run_id") == col("newest"))
        .select(join_keys)
    )
    return df.join(broadcast_if_small(cut_lineage(latest_keys)), join_keys, "left_semi")
