"""Date, timestamp and run ID helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    overlay,
    substring,
    timestamp_seconds,
    translate,
    trunc,
    unix_seconds,
    when,
)

from storelens.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DASHED_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_COMPACT_DATE = r"^(?!0000)\d{8}"
_TIME_WITH_OFFSET = r"T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"


def id_date(run_or_snapshot_id: ColumnOrName) -> Column:
    """Extract the UTC date from an ID in `yyyy-MM-ddTHH:mm:ssZ` format."""
    return substring(run_or_snapshot_id, 1, 10).try_cast("date")


def id_to_timestamp(run_or_snapshot_id: ColumnOrName) -> Column:
    """Parse a run or snapshot ID as a timestamp."""
    return as_column(run_or_snapshot_id).try_cast("timestamp")


def id_to_path_key(run_or_snapshot_id: ColumnOrName) -> Column:
    """Make an ID path-safe by replacing ':' with '-'."""
    return translate(run_or_snapshot_id, ":", "-")


def report_date(text: ColumnOrName) -> Column:
    """Parse `yyyyMMdd` or `yyyy-MM-dd`, returning null for other formats and invalid dates."""
    text = as_column(text)
    with_dashes = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_date = when(text.rlike(_DASHED_DATE + r"\z"), text).when(
        text.rlike(_COMPACT_DATE + r"\z"), with_dashes
    )
    return iso_date.try_cast("date")


def iso_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp. Values without 'Z' or an offset are ambiguous and return null."""
    text = as_column(text)
    with_seconds = when(text.substr(17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(
        text.rlike(_DASHED_DATE + _TIME_WITH_OFFSET + r"\z"),
        with_seconds.try_cast("timestamp"),
    )


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY_SECONDS).cast("int"))


def truncate_to_utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / HOUR_SECONDS) * HOUR_SECONDS)


def local_date(instant: ColumnOrName, timezone: ColumnOrName) -> Column:
    """Return the date of a timestamp in the given time zone, accounting for daylight saving time."""
    return utc_date(from_utc_timestamp(instant, as_column(timezone)))


def subtract_hours(instant: ColumnOrName, hours: int) -> Column:
    """Subtract elapsed hours. Interval arithmetic would follow DST changes in the session time zone instead."""
    return timestamp_seconds(unix_seconds(instant) - hours * HOUR_SECONDS)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def id_week(run_or_snapshot_id: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date of an ID."""
    return week_start(id_date(run_or_snapshot_id))
