"""Store settings: defaults, validation, time zones and snapshot anchor times.

The column functions here expect the columns of `stores`. After a left join to that table they also
handle unmatched stores, whose settings are all null.
"""

import zoneinfo
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    find_in_set,
    format_string,
    lit,
    size,
    substring,
    try_make_timestamp,
    when,
)

from storelens.functions.columns import all_matching_labels, lookup, text_or_empty
from storelens.functions.dates import id_date

DEFAULT_RETENTION_DAYS = 400

# Non-IANA files that some systems list as time zones, and the two IANA zones that Java names differently.
_EXCLUDED_TIMEZONES = {"localtime", "posixrules"}
_JAVA_ZONE_NAMES = {"ROC": "Asia/Taipei", "Factory": "UTC"}


@cache
def _iana_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones() - _EXCLUDED_TIMEZONES))


def valid_timezone() -> Column:
    """Return the store's time zone, or null unless it exactly matches an IANA name that Spark supports.

    Java's validation alone would also accept offsets and abbreviations such as 'PST'.
    """
    zone = coalesce(lookup(_JAVA_ZONE_NAMES, "report_timezone"), "report_timezone")
    is_iana = find_in_set("report_timezone", lit(_iana_names())) > 0
    is_supported = try_make_timestamp(
        *[lit(part) for part in (2000, 1, 1, 0, 0, 0)], zone
    ).isNotNull()
    return when(is_iana & is_supported, zone)


def retention_days() -> Column:
    """Return the store's raw data retention period in days."""
    return coalesce("retention_days", lit(DEFAULT_RETENTION_DAYS))


def _anchor_time() -> Column:
    """Return the store's UTC snapshot anchor time as 'HH:mm', or null if it is out of range."""
    hour = coalesce("anchor_hour", lit(0))
    minute = coalesce("anchor_minute", lit(0))
    return when(
        hour.between(0, 23) & minute.between(0, 59),
        format_string("%02d:%02d", hour, minute),
    )


def _validation_errors() -> Column:
    has_timezone = text_or_empty("report_timezone") != ""
    return all_matching_labels(
        {
            "missing_timezone": ~has_timezone,
            "missing_currency": text_or_empty("currency") == "",
            "invalid_timezone": has_timezone & valid_timezone().isNull(),
            "invalid_retention": retention_days() < 1,
            "invalid_anchor": _anchor_time().isNull(),
        }
    )


def validate_settings(stores: DataFrame) -> DataFrame:
    """Return each store's validation errors and its settings with defaults applied. The time zone has no default."""
    return stores.withColumn("problems", _validation_errors()).select(
        "store_id",
        (size("problems") == 0).alias("is_valid"),
        "problems",
        retention_days().alias("retention_days"),
        coalesce("anchor_hour", lit(0)).alias("anchor_hour"),
        coalesce("anchor_minute", lit(0)).alias("anchor_minute"),
    )


def filter_valid_stores(stores: DataFrame) -> DataFrame:
    """Return the stores whose settings pass validation."""
    return stores.filter(size(_validation_errors()) == 0)


def find_stores_without_anchor(stores: DataFrame) -> DataFrame:
    """Return the IDs of stores that have an invalid anchor time and therefore no snapshots."""
    return stores.filter(_anchor_time().isNull()).select("store_id")


def with_timezone(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store's `timezone`, or null if it is missing or invalid."""
    return df.join(
        stores.select("store_id", valid_timezone().alias("timezone")),
        "store_id",
        "left",
    )


def with_snapshot_id(
    runs: DataFrame, stores: DataFrame, known_stores_only: bool = False
) -> DataFrame:
    """Add `snapshot_id`: the latest timestamp at or before `run_id` that matches the store's anchor time.

    Reruns in the same 24-hour window share one snapshot. The ID is null if the anchor is invalid. Stores
    missing from `stores` use the default anchor, or are dropped if `known_stores_only` is set.
    """
    anchors = stores.select(
        "store_id", _anchor_time().alias("anchor"), lit(True).alias("is_listed")
    )
    anchor = when(col("is_listed"), col("anchor")).otherwise("00:00")
    is_before_anchor = substring("run_id", 12, 5) < anchor
    snapshot_date = date_sub(id_date("run_id"), is_before_anchor.cast("int"))
    joined = runs.join(anchors, "store_id", "left")
    if known_stores_only:
        joined = joined.join(stores, "store_id", "left_semi")
    snapshot_id = concat(snapshot_date.cast("string"), lit("T"), anchor, lit(":00Z"))
    return joined.withColumn("snapshot_id", snapshot_id).drop("anchor", "is_listed")
