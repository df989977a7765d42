"""Full-table data quality checks for data contract violations and potential PII."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_replace,
    struct,
    to_json,
    transform,
)

from storelens.feeds import (
    ADS,
    COVERING_STATUSES,
    FEED_NAMES,
    ORDERS,
    RUN_KEY,
    SEARCH,
    TRAFFIC,
    Feed,
)
from storelens.functions.columns import all_matching_labels, evaluate_once, union_all
from storelens.functions.dates import report_date
from storelens.functions.text import (
    looks_like_email,
    looks_like_phone,
    strip_query_string,
)
from storelens.operators.fetches import (
    BROKEN_FETCH,
    UNLISTED_FETCH,
    UNSOUND_PAGE,
    in_fetch_range,
)
from storelens.sources import ads, search, traffic
from storelens.sources.behavior import is_known_pack
from storelens.sources.orders import decode_pages

# Matches from a '?' to the end of the enclosing JSON string. Also works on truncated bodies.
_QUERY_STRING_IN_JSON = r'\?(?:[^"\\]++|\\.)*+'


def _find_violations(
    table_name: str,
    df: DataFrame,
    rules: Mapping[str, Column],
    content: list[str],
    **redacted: Column,
) -> DataFrame:
    """Return rows matching any violation rule, with their `reasons` and the `content` columns serialized as JSON."""
    row_struct = struct(
        *[redacted.get(name, col(name)).alias(name) for name in content]
    )
    return df.filter(greatest(lit(False), *rules.values())).select(
        lit(table_name).alias("table_name"),
        *RUN_KEY,
        all_matching_labels(rules).alias("reasons"),
        to_json(row_struct, {"timeZone": "UTC"}).alias("row_json"),
    )


def _find_feed_violations(
    feed: Feed,
    df: DataFrame,
    feed_runs: DataFrame,
    rules: Mapping[str, Column],
    content: list[str],
    **redacted: Column,
) -> DataFrame:
    fetches = feed_runs.filter(col("feed") == feed.name)
    fetches = fetches.select(*RUN_KEY, col("error_text").isNotNull().alias("is_broken"))
    rules = {
        UNLISTED_FETCH: col("is_broken").isNull(),
        BROKEN_FETCH: col("is_broken"),
        **rules,
    }
    return _find_violations(
        feed.table, df.join(fetches, RUN_KEY, "left"), rules, content, **redacted
    )


def _find_report_violations(
    feed: Feed,
    df: DataFrame,
    feed_runs: DataFrame,
    raw_date: Column,
    **redacted: Column,
) -> DataFrame:
    dated_rows = evaluate_once(df, "metric_date", report_date(raw_date))
    rules = {
        "no_date": col("metric_date").isNull(),
        "out_of_range": ~in_fetch_range(feed),
    }
    return _find_feed_violations(
        feed, dated_rows, feed_runs, rules, df.columns, **redacted
    )


def find_contract_violations(
    feed_runs: DataFrame,
    order_pages: DataFrame,
    traffic_rows: DataFrame,
    search_rows: DataFrame,
    ad_rows: DataFrame,
    responses: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Return every landed or stored row that violates the data contract, with all violation reasons.

    Query strings are redacted from URLs because these rows are quarantined for manual review.
    """
    body = regexp_replace("body", _QUERY_STRING_IN_JSON, "")
    dimensions = transform("dimension_values", lambda value: strip_query_string(value))
    pages = decode_pages(order_pages, fields=[])
    page_rules = {UNSOUND_PAGE: col("orders").isNull()}
    response_rules = {"unknown_pack": ~is_known_pack()}
    metric_rules = {
        "unknown_feed": ~col("feed").isin(FEED_NAMES),
        "bad_status": ~col("status").isin(COVERING_STATUSES),
    }
    return union_all(
        [
            _find_feed_violations(
                ORDERS, pages, feed_runs, page_rules, order_pages.columns, body=body
            ),
            _find_report_violations(
                TRAFFIC,
                traffic_rows,
                feed_runs,
                traffic.date_text(),
                dimension_values=dimensions,
            ),
            _find_report_violations(SEARCH, search_rows, feed_runs, search.date_text()),
            _find_report_violations(ADS, ad_rows, feed_runs, ads.raw_date()),
            _find_violations(
                "behavior_responses",
                responses,
                response_rules,
                responses.columns,
                body=body,
            ),
            _find_violations("stored_metrics", metrics, metric_rules, metrics.columns),
        ]
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations by table, store, run and reason. A row is counted once for each of its reasons."""
    by_reason = violations.withColumn("reason", explode("reasons")).groupBy(
        "table_name", *RUN_KEY, "reason"
    )
    return by_reason.agg(count("*").alias("row_count"))


def count_pii_values(
    plans: DataFrame, traffic_rows: DataFrame, search_rows: DataFrame
) -> DataFrame:
    """Count values that look like email addresses or phone numbers, per store and free-text field."""
    text_fields = {
        "tag_value": (plans, explode("plan_tags.tag_value")),
        "landing_page": (traffic_rows, traffic.landing_page_url()),
        "search_query": (
            search_rows.filter(col("record_type") == search.DETAIL),
            search.detail_key("query_text"),
        ),
    }
    values = union_all(
        df.select("store_id", lit(name).alias("field_name"), text.alias("text"))
        for name, (df, text) in text_fields.items()
    )
    pii_flags = values.filter(col("text").isNotNull()).withColumns(
        {"is_email": looks_like_email("text"), "is_phone": looks_like_phone("text")}
    )
    return pii_flags.groupBy("store_id", "field_name").agg(
        count("*").alias("value_count"),
        count_if("is_email").alias("email_like"),
        count_if("is_phone").alias("phone_like"),
        count_if(col("is_email") | col("is_phone")).alias("flagged"),
    )
