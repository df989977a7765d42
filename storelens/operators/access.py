"""Checks that each store has the credentials its feeds require, and that its runs attempted those feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    max_by,
    size,
)

from storelens.feeds import ADS, ORDERS, RUN_KEY, SEARCH, TRAFFIC
from storelens.functions.columns import first_matching_label, array_or_empty, lookup
from storelens.functions.numbers import zero_if_null
from storelens.operators.health import BEHAVIOR_FEED
from storelens.sources.stores import validate_settings

# Settings required to fetch each feed.
REQUIRED_SETTINGS = {
    BEHAVIOR_FEED: ["behavior_project_id", "behavior_export_token"],
    TRAFFIC.name: ["service_account_file", "ga4_property_id"],
    SEARCH.name: ["service_account_file", "gsc_site_url"],
    ADS.name: [
        "ads_customer_id",
        "ads_developer_token",
        "ads_client_id",
        "ads_client_secret",
        "ads_refresh_token",
    ],
    ORDERS.name: ["shop_domain", "shop_access_token"],
}


def _get_effective_settings(setting_lines: DataFrame) -> DataFrame:
    """Return, per store, the required settings whose last occurrence has a non-empty value.

    The number of required settings is fixed, which bounds the size of the collected list.
    """
    required = setting_lines.filter(
        col("setting_name").isin(
            [name for names in REQUIRED_SETTINGS.values() for name in names]
        )
    )
    latest = required.groupBy("store_id", "setting_name").agg(
        max_by("value_length", "line_no").alias("length")
    )
    return (
        latest.filter(col("length") > 0)
        .groupBy("store_id")
        .agg(collect_list("setting_name").alias("in_force"))
    )


def _count_attempts(feed_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Count each store's `runs` and, in the `tried` map, the runs that attempted each feed."""
    attempts = feed_runs.select(*RUN_KEY, "feed").union(
        responses.select(*RUN_KEY, lit(BEHAVIOR_FEED))
    )
    runs = attempts.groupBy(RUN_KEY).agg(
        *[bool_or(col("feed") == feed).alias(feed) for feed in REQUIRED_SETTINGS]
    )
    attempts_by_feed = map_from_arrays(
        lit(list(REQUIRED_SETTINGS)), array(*map(count_if, REQUIRED_SETTINGS))
    )
    return runs.groupBy("store_id").agg(
        count("*").alias("runs"), attempts_by_feed.alias("tried")
    )


def check_feed_access(
    stores: DataFrame,
    setting_lines: DataFrame,
    feed_runs: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Return one row per store and feed with missing settings, attempt counts, a `verdict` and store readiness."""
    store_feeds = (
        validate_settings(stores)
        .join(_get_effective_settings(setting_lines), "store_id", "left")
        .join(_count_attempts(feed_runs, responses), "store_id", "left")
        .withColumn("feed", explode(lit(list(REQUIRED_SETTINGS))))
    )
    missing = array_except(
        lookup(REQUIRED_SETTINGS, "feed"), array_or_empty("in_force")
    )
    run_count = zero_if_null("runs")
    attempt_count = zero_if_null(col("tried")[col("feed")])
    is_configured = size(missing) == 0
    verdict_rules = {
        "never_set_up": ~is_configured & (attempt_count == 0),
        "credentials_missing": ~is_configured,
        "not_run": run_count == 0,
        "left_out": attempt_count < run_count,
    }
    return store_feeds.select(
        "store_id",
        "feed",
        missing.alias("missing_settings"),
        run_count.alias("runs"),
        attempt_count.alias("attempted_runs"),
        first_matching_label(verdict_rules, otherwise="ok").alias("verdict"),
        (
            col("is_valid")
            & bool_and(is_configured).over(Window.partitionBy("store_id"))
        ).alias("store_ready"),
    )
