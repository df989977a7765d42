"""Parse traffic report rows, whose dimensions and metrics are positional.

The feed has two grains: `channel` rows count sessions, and `funnel_event` rows count events by landing
page. They are fetched and aggregated separately, since one session can generate many events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from storelens.feeds import RUN_KEY
from storelens.functions.columns import evaluate_once, text_or_empty
from storelens.functions.dates import report_date
from storelens.functions.numbers import zero_if_null, readable_number
from storelens.functions.text import strip_query_string

CHANNEL, FUNNEL_EVENT = "channel", "funnel_event"
CHANNEL_METRICS = [
    "sessions",
    "engaged_sessions",
    "conversions",
    "ecommerce_purchases",
    "total_revenue",
]
FUNNEL_EVENTS = ["add_to_cart", "begin_checkout"]


def date_text() -> Column:
    """Return a landed row's raw date string."""
    return get("dimension_values", 0)


def landing_page_url() -> Column:
    """Return a funnel row's raw landing page URL, including the query string, or null for a channel row."""
    return when(col("record_type") == FUNNEL_EVENT, get("dimension_values", 1))


def _metric(position: int) -> Column:
    return zero_if_null(readable_number(get("metric_values", position)))


def decode_rows(rows: DataFrame) -> DataFrame:
    """Map positional values to named columns. Columns that do not apply to a row's grain are null.

    Event rows are filtered to `FUNNEL_EVENTS`. Query strings are stripped from landing pages in this
    first step, so that any tokens or addresses in them are never written to a file.
    """
    is_channel = col("record_type") == CHANNEL
    event_name = get("dimension_values", 2)
    filtered = rows.filter(is_channel | event_name.isin(FUNNEL_EVENTS))
    return evaluate_once(filtered, "metric_date", report_date(date_text())).select(
        *RUN_KEY,
        "record_type",
        "metric_date",
        when(is_channel, get("dimension_values", 1)).alias("channel_group"),
        *[
            when(is_channel, _metric(position)).alias(name)
            for position, name in enumerate(CHANNEL_METRICS)
        ],
        when(~is_channel, strip_query_string(text_or_empty(landing_page_url()))).alias(
            "landing_page"
        ),
        when(~is_channel, event_name).alias("event_name"),
        when(~is_channel, _metric(0)).alias("event_count"),
    )
