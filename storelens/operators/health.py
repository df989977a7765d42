"""Data collection health metrics per run, day and feed.

Window functions here operate on a single store's runs, which number only a few per day regardless of store size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from storelens.feeds import ADS, FEED_NAMES, FETCH_KEY, ORDERS, RUN_KEY, SEARCH, TRAFFIC
from storelens.functions.columns import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from storelens.functions.dates import (
    HOUR_SECONDS,
    id_date,
    id_to_timestamp,
    truncate_to_utc_hour,
)
from storelens.functions.numbers import zero_if_null, safe_divide
from storelens.operators.fetches import is_valid_fetch
from storelens.sources.behavior import is_known_pack, is_usable, triage

BEHAVIOR_FEED = "behavior"
NOT_CONFIGURED = "not_configured"

# Notify an operator only if feeds are still missing after a retry at least this long after the first run.
NOTIFY_AFTER_HOURS = 4
# The operational action required for each verdict.
ACTIONS = {"no_run": "retry", "retry_due": "retry", "notify": "call_operator"}

_ALL_FEEDS = sorted([BEHAVIOR_FEED, *FEED_NAMES])
_ERROR_TYPES = ["server_errors", "other_errors", "bad_bodies"]


def _explode_feeds(df: DataFrame) -> DataFrame:
    return df.withColumn("feed", explode(lit(FEED_NAMES)))


def compute_feed_health(fetches: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute failures, longest failure streak, last success, last error and max delay per store and business feed."""
    key_cols = ["store_id", "feed"]
    # Consecutive failures share the same running count of valid fetches, which identifies the streak.
    streak_id = count_if(is_valid_fetch()).over(
        Window.partitionBy(*key_cols).orderBy("run_id")
    )
    streaks = fetches.withColumn("streak", streak_id).groupBy(*key_cols, "streak")
    streaks = streaks.agg(
        count("*").alias("fetches"),
        count("failure").alias("failed"),
        F.max("run_id").alias("last_run"),
        F.max(when(is_valid_fetch(), col("run_id"))).alias("good_run"),
        F.max(
            when(col("error_text").isNotNull(), struct("run_id", "error_text"))
        ).alias("error"),
        F.max(
            unix_seconds("landed_at") - unix_seconds(id_to_timestamp("run_id"))
        ).alias("delay"),
    )
    feed_stats = streaks.groupBy(key_cols).agg(
        when(F.max("last_run") == F.max("good_run"), "ok")
        .otherwise("failing")
        .alias("state"),
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed_fetches"),
        F.max("failed").alias("longest_failure_streak"),
        F.max("good_run").alias("last_good_run_id"),
        F.max("error")["error_text"].alias("last_error"),
        F.max("delay").alias("max_delay_seconds"),
    )
    defaults = {
        "state": NOT_CONFIGURED,
        "fetches": 0,
        "failed_fetches": 0,
        "longest_failure_streak": 0,
    }
    return (
        _explode_feeds(stores.select("store_id"))
        .join(feed_stats, key_cols, "left")
        .fillna(defaults)
    )


def compute_collection_health(
    fetches: DataFrame, responses: DataFrame, stores: DataFrame, feed_runs: DataFrame
) -> DataFrame:
    """Return which of the five feeds are missing, and a `verdict`, per store and day in the `feed_runs` date range."""
    behavior_deliveries = triage(responses).select(
        *RUN_KEY, when(is_known_pack() & is_usable(), BEHAVIOR_FEED).alias("delivered")
    )
    deliveries = fetches.select(
        *RUN_KEY, when(is_valid_fetch(), col("feed")).alias("delivered")
    ).union(behavior_deliveries)
    runs = deliveries.groupBy(RUN_KEY).agg(
        *[bool_or(col("delivered").eqNullSafe(feed)).alias(feed) for feed in _ALL_FEEDS]
    )
    start_seconds = unix_seconds(id_to_timestamp("run_id"))
    daily_stats = runs.groupBy("store_id", id_date("run_id").alias("check_date")).agg(
        count("*").alias("runs"),
        min_by(least(*_ALL_FEEDS), start_seconds).alias("first_run_sufficed"),
        (F.max(start_seconds) - F.min(start_seconds)).alias("seconds_tried"),
        *[bool_or(feed).alias(feed) for feed in _ALL_FEEDS],
    )
    date_spine = feed_runs.agg(
        sequence(F.min(id_date("run_id")), F.max(id_date("run_id")))
    ).scalar()
    expected_days = stores.select("store_id", date_spine.alias("calendar"))
    expected_days = expected_days.select(
        "store_id", explode("calendar").alias("check_date")
    )
    verdict_rules = {
        "no_run": col("runs").isNull(),
        "healthy": col("first_run_sufficed"),
        "recovered": least(*_ALL_FEEDS),
        "notify": col("seconds_tried") >= NOTIFY_AFTER_HOURS * HOUR_SECONDS,
    }
    return expected_days.join(daily_stats, ["store_id", "check_date"], "left").select(
        "store_id",
        "check_date",
        zero_if_null("runs").alias("runs"),
        all_matching_labels({feed: ~is_true(feed) for feed in _ALL_FEEDS}).alias(
            "missing"
        ),
        first_matching_label(verdict_rules, otherwise="retry_due").alias("verdict"),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return deduplicated behavior responses with their UTC hour and error type (`fault`, null on success)."""
    status = col("http_status")
    error_type = first_matching_label(
        dict(zip(_ERROR_TYPES, [status >= 500, status != 200, ~is_usable()]))
    )
    hour = truncate_to_utc_hour("fetched_at").alias("window_start")
    return (
        triage(responses)
        .select(hour, "response_id", "store_id", error_type.alias("fault"))
        .distinct()
    )


def count_hourly_failures(classified_responses: DataFrame) -> DataFrame:
    """Count responses, stores and errors by type for each hour, across all stores."""
    return classified_responses.groupBy("window_start").agg(
        count("*").alias("responses"),
        count_distinct("store_id").alias("stores"),
        *[
            count_if(col("fault") == error_type).alias(error_type)
            for error_type in _ERROR_TYPES
        ],
        safe_divide(count("fault"), count("*")).alias("failure_rate"),
    )


def get_landed_runs(feed_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the distinct store and run keys that appear in any of the five feeds."""
    return feed_runs.select(RUN_KEY).union(responses.select(RUN_KEY)).distinct()


def build_unconfigured_manifests(runs: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Build a failure manifest for each business feed that a run did not attempt to fetch."""
    missing_fetches = _explode_feeds(runs).join(feed_runs, FETCH_KEY, "left_anti")
    return missing_fetches.withColumns(
        {
            "status": lit(NOT_CONFIGURED),
            "failure": lit(NOT_CONFIGURED),
            "error_text": lit("The run did not fetch this feed."),
        }
    )


def build_behavior_failure_manifests(
    runs: DataFrame,
    responses: DataFrame,
    usable_responses: DataFrame,
    read_error: str | None = None,
) -> DataFrame:
    """Build a failure manifest for each run whose snapshot has no usable response.

    A rerun that made no requests because an earlier run already fetched the snapshot is not a failure. `read_error`,
    if set, is the reason the responses could not be read.
    """
    statuses = responses.groupBy(RUN_KEY).agg(
        sort_array(collect_set("http_status")).alias("http_statuses")
    )
    failed_runs = runs.join(
        usable_responses, ["store_id", "snapshot_id"], "left_anti"
    ).join(statuses, RUN_KEY, "left")
    status = when(
        isnull("http_statuses") & lit(read_error is None), NOT_CONFIGURED
    ).otherwise("failed")
    return failed_runs.withColumns(
        {"status": status, "error_text": lit(read_error).cast("string")}
    )


def summarize_run_outcomes(
    fetches: DataFrame, usable_responses: DataFrame, windows: DataFrame
) -> DataFrame:
    """Summarize each run: number of packs added, status of each business feed and the store's report end date."""
    status_aggs = [
        F.max(when(col("feed") == feed.name, col("status"))).alias(
            f"{feed.name}_status"
        )
        for feed in (TRAFFIC, SEARCH, ADS, ORDERS)
    ]
    runs = fetches.groupBy(RUN_KEY).agg(*status_aggs)
    pack_counts = usable_responses.groupBy(RUN_KEY).count()
    return (
        runs.join(pack_counts, RUN_KEY, "left")
        .join(windows, "store_id", "left")
        .select(
            *RUN_KEY,
            zero_if_null("count").alias("successful_packs"),
            *runs.drop(*RUN_KEY).columns,
            col("current_end").alias("report_end"),
        )
    )
