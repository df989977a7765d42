"""A common representation of landed business feeds, independent of wire format, and their fetch manifests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    sha2,
    shiftright,
    when,
    xxhash64,
)

from storelens.feeds import (
    ADS,
    FEEDS,
    FETCH_KEY,
    ORDERS,
    RUN_KEY,
    SEARCH,
    TRAFFIC,
    Feed,
)
from storelens.functions.columns import lookup, union_all
from storelens.functions.numbers import zero_if_null
from storelens.operators import daily, orders
from storelens.operators.fetches import (
    in_fetch_range,
    is_valid_fetch,
    validate_fetches,
    validate_report_fetches,
    filter_to_valid_fetches,
)
from storelens.session import cut_lineage
from storelens.sources import ads, search, traffic
from storelens.sources.orders import ORDER_FIELDS

_DECODERS = {
    TRAFFIC: traffic.decode_rows,
    SEARCH: search.decode_rows,
    ADS: lambda rows: ads.decode_rows(rows).filter(in_fetch_range(ADS)),
}
_PARTIAL_BUILDERS = {
    TRAFFIC: daily.traffic_parts,
    SEARCH: daily.search_parts,
    ADS: daily.ad_parts,
}

# These columns identify where a row landed rather than its content, so fetch fingerprints exclude them.
_POSITION_COLUMNS = {*RUN_KEY, "run_date", "page_no", "edge_index"}


@dataclass(frozen=True)
class LandedFeed:
    """A feed's validated `fetches`, the decoded `rows` of the valid ones, and its daily partial aggregates (`parts`).

    `unjudged_rows` is not limited to valid fetches. Aggregating it first and validating the result avoids a large join.
    """

    feed: Feed
    fetches: DataFrame
    rows: DataFrame
    unjudged_rows: DataFrame
    parts: DataFrame


def decode_report_rows(feed: Feed, table: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Decode the rows from the valid fetches of a traffic, search or ad feed."""
    return _DECODERS[feed](filter_to_valid_fetches(table, feed_runs, feed))


def build_report_partials(feed: Feed, table: DataFrame) -> DataFrame:
    """Build daily partial aggregates from a landed traffic, search or ad table, either batch or streaming."""
    return _PARTIAL_BUILDERS[feed](_DECODERS[feed](table))


def build_daily_partials(feed: Feed, table: DataFrame, stores: DataFrame) -> DataFrame:
    """Build daily partial aggregates from any feed's landed table, decoding only the required fields."""
    if feed is ORDERS:
        return daily.build_order_partials(
            orders.decode_distinct_pages(table, ["total_price"]), stores
        )
    return build_report_partials(feed, table)


def build_archived_partials(
    feed: Feed, archived_rows: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Build daily partial aggregates from a feed's archived rows. An order fetch yields partials even with no rows."""
    if feed is ORDERS:
        return daily.build_order_record_partials(
            archived_rows, fetches.filter(col("feed") == ORDERS.name)
        )
    return _PARTIAL_BUILDERS[feed](archived_rows)


def prepare_order_feed(
    pages: DataFrame,
    feed_runs: DataFrame,
    stores: DataFrame,
    fields: Sequence[str] = tuple(ORDER_FIELDS),
) -> LandedFeed:
    """Prepare the order feed, parsing `fields` from the response bodies once for all downstream steps."""
    decoded = cut_lineage(orders.decode_distinct_pages(pages, fields))
    fetches = cut_lineage(
        validate_fetches(feed_runs.filter(col("feed") == ORDERS.name), decoded, stores)
    )
    records = orders.extract_order_records(decoded, fetches)
    return LandedFeed(
        ORDERS, fetches, records, records, daily.build_order_partials(decoded, stores)
    )


def prepare_feed(
    feed: Feed, table: DataFrame, feed_runs: DataFrame, stores: DataFrame | None
) -> LandedFeed:
    """Prepare any feed for loading. Only the order feed needs `stores`, for their time zones."""
    if feed is ORDERS:
        return prepare_order_feed(table, feed_runs, stores)
    fetches = validate_report_fetches(feed_runs, feed)
    valid_rows = decode_report_rows(feed, table, feed_runs)
    return LandedFeed(
        feed,
        fetches,
        valid_rows,
        _DECODERS[feed](table),
        build_report_partials(feed, table),
    )


def _overflow_safe_sum(name: str) -> Column:
    """Sum a long column exactly. The high and low 32 bits are summed as longs to avoid a per-row decimal cast."""
    halves = shiftright(name, 32), col(name).bitwiseAND(0xFFFFFFFF)
    high, low = (F.sum(half).cast("decimal(20,0)") for half in halves)
    return high * lit(1 << 32).cast("decimal(10,0)") + low


def fingerprints(feed: Feed, rows: DataFrame) -> DataFrame:
    """Compute each fetch's `raw_row_count` and a `response_hash` over that count and a 128-bit sum of row hashes.

    A sum is order-independent and supports map-side aggregation, and unlike XOR it detects duplicate rows.
    """
    content_cols = [name for name in rows.columns if name not in _POSITION_COLUMNS]
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_inputs = [*content_cols, *[isnull(name) for name in content_cols]]
    hash_cols = {f"lane_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}
    rows_by_fetch = rows.withColumns(hash_cols).groupBy(RUN_KEY)
    hash_sums = map(_overflow_safe_sum, hash_cols)
    summary = rows_by_fetch.agg(
        count("*").alias("raw_row_count"),
        sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("response_hash"),
    )
    return summary.withColumn("feed", lit(feed.name))


def compute_feed_fingerprints(feeds: Sequence[LandedFeed]) -> DataFrame:
    """Compute `fingerprints` for every non-empty fetch of the given feeds."""
    return union_all(
        fingerprints(landed.feed, landed.unjudged_rows) for landed in feeds
    )


def build_fetch_manifests(
    feeds: Sequence[LandedFeed], daily_rows: DataFrame, fetch_fingerprints: DataFrame
) -> DataFrame:
    """Build one audit record per listed fetch, with its row counts and fingerprint or its failure reason."""
    fetches = union_all(
        landed.fetches.select(*FETCH_KEY, "failure", "error_text") for landed in feeds
    )
    metric_stats = daily_rows.groupBy(FETCH_KEY).agg(
        F.max("status").alias("status"),
        count("*").alias("daily_metric_count"),
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
    )
    fingerprint = coalesce("response_hash", sha2(lit("0"), 256))
    return (
        fetches.join(fetch_fingerprints, FETCH_KEY, "left")
        .join(metric_stats, FETCH_KEY, "left")
        .select(
            *FETCH_KEY,
            lookup({feed.name: feed.dataset for feed in FEEDS}, "feed").alias(
                "dataset"
            ),
            when(is_valid_fetch(), coalesce("status", lit("complete")))
            .otherwise("failed")
            .alias("status"),
            when(is_valid_fetch(), zero_if_null("raw_row_count")).alias(
                "raw_row_count"
            ),
            when(is_valid_fetch(), zero_if_null("daily_metric_count")).alias(
                "daily_metric_count"
            ),
            "first_date",
            "last_date",
            when(is_valid_fetch(), fingerprint).alias("response_hash"),
            "failure",
            coalesce("error_text", "failure").alias("error_text"),
        )
    )
