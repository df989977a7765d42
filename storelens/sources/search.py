"""Parse search report rows, whose keys are positional.

Only `daily_total` rows are complete. The source omits rare queries from its `detail` rows, so
those are used for diagnostics and are never aggregated into daily totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from storelens.feeds import RUN_KEY
from storelens.functions.columns import text_or_empty
from storelens.functions.dates import report_date
from storelens.functions.numbers import zero_if_null

DAILY_TOTAL, DETAIL = "daily_total", "detail"
DETAIL_KEYS = ["page_url", "query_text", "country", "device"]
_MEASURES = ["click_count", "impressions", "ctr", "avg_position"]


def date_text() -> Column:
    """Return a landed row's raw date string."""
    return get("row_keys", 0)


def detail_key(name: str) -> Column:
    """Return the named key of a landed detail row, or null if it is missing."""
    return get("row_keys", 1 + DETAIL_KEYS.index(name))


def decode_rows(rows: DataFrame) -> DataFrame:
    """Map the keys of both grains to named columns. Missing keys become empty strings and missing measures become 0."""
    is_detail = col("record_type") == DETAIL
    return rows.select(
        *RUN_KEY,
        "record_type",
        text_or_empty(date_text()).alias("date_text"),
        report_date(date_text()).alias("metric_date"),
        *[
            when(is_detail, text_or_empty(detail_key(name))).alias(name)
            for name in DETAIL_KEYS
        ],
        *[zero_if_null(name).alias(name) for name in _MEASURES],
    )
