"""Query and page analytics on the search feed's detail rows. Queries are always compared by exact match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from storelens.feeds import RUN_KEY, SEARCH
from storelens.functions.columns import evaluate_once, alias_columns
from storelens.functions.dates import report_date
from storelens.functions.numbers import safe_divide, total
from storelens.functions.text import canonical_url
from storelens.joins import join_group_totals, never_broadcast
from storelens.operators.components import find_scoped_components
from storelens.operators.fetches import (
    get_current_rows,
    in_fetch_range,
    filter_to_valid_fetches,
)
from storelens.ranking import last_per_group, top_n_per_group
from storelens.session import cut_lineage
from storelens.sources.search import (
    DAILY_TOTAL,
    DETAIL,
    DETAIL_KEYS,
    date_text,
    detail_key,
)

TOP_QUERIES = 20
FREQUENT_SHARE = 0.0015
# A distinct-count sketch keeps the 2^14 smallest hashes: exact up to that cardinality, with about 1% error above it.
SKETCH_BITS = 14

_QUERY_KEY = ["store_id", "query_text"]
_PAGE_KEY = ["store_id", "canonical_url"]


def has_query() -> Column:
    """Return whether a detail row has a non-empty query."""
    return col("query_text") != ""


def has_page() -> Column:
    """Return whether a detail row has a non-empty page URL."""
    return col("page_url") != ""


def demand_sums() -> list[Column]:
    """Return aggregate expressions that sum the clicks and impressions of detail rows."""
    return [
        total("click_count").alias("seo_clicks"),
        total("impressions").alias("seo_impressions"),
    ]


def position_sums() -> list[Column]:
    """Return aggregate expressions for the numerator and denominator of the impression-weighted average position."""
    weight = when(
        col("avg_position").isNotNull() & (col("impressions") > 0), col("impressions")
    )
    return [
        F.sum(weight * col("avg_position")).alias("weighted_positions"),
        F.sum(weight).alias("position_weight"),
    ]


def current_details(search_rows: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Return detail rows from the latest valid fetch per store and date, with their keys as named columns."""
    details = get_current_rows(
        search_rows.filter(col("record_type") == DETAIL), feed_runs, SEARCH, date_text()
    )
    return details.select(
        "store_id",
        report_date("date_text").alias("metric_date"),
        *[detail_key(name).alias(name) for name in DETAIL_KEYS],
        "click_count",
        "impressions",
        "avg_position",
    )


def get_top_queries(details: DataFrame, limit: int = TOP_QUERIES) -> DataFrame:
    """Return each store's top queries by clicks. CTR and average position are computed after aggregation."""
    avg_position = safe_divide(*position_sums()).alias("avg_position")
    query_totals = (
        details.filter(has_query())
        .groupBy(_QUERY_KEY)
        .agg(*demand_sums(), avg_position)
    )
    order_by = [desc("seo_clicks"), desc("seo_impressions"), "query_text"]
    return top_n_per_group(
        query_totals, ["store_id"], order_by, limit, "query_rank"
    ).select(
        "store_id",
        "query_rank",
        "query_text",
        "seo_clicks",
        "seo_impressions",
        safe_divide("seo_clicks", "seo_impressions").alias("seo_ctr"),
        "avg_position",
    )


def compute_detail_share(search_rows: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Compute the share of each date's latest total that is covered by detail rows from the same fetch."""
    is_total = col("record_type") == DAILY_TOTAL
    is_detail = col("record_type") == DETAIL
    aggs = {
        "total_clicks": total(when(is_total, col("click_count"))),
        "total_impressions": total(when(is_total, col("impressions"))),
        "detail_rows": count_if(is_detail),
        "detail_clicks": total(when(is_detail, col("click_count"))),
        "detail_impressions": total(when(is_detail, col("impressions"))),
    }
    dated_rows = evaluate_once(search_rows, "metric_date", report_date(date_text()))
    daily = dated_rows.groupBy(*RUN_KEY, "metric_date").agg(
        bool_or(is_total).alias("has_total"), *alias_columns(aggs)
    )
    daily = filter_to_valid_fetches(
        daily.filter(col("has_total") & in_fetch_range(SEARCH)), feed_runs, SEARCH
    )
    return last_per_group(daily, ["store_id", "metric_date"], ["run_id"]).select(
        "store_id",
        "metric_date",
        "run_id",
        *aggs,
        safe_divide("detail_clicks", "total_clicks").alias("click_share"),
        safe_divide("detail_impressions", "total_impressions").alias(
            "impression_share"
        ),
    )


def _aggregate_query_page_pairs(details: DataFrame) -> DataFrame:
    """Sum clicks and impressions per store, query and canonical URL, and checkpoint the result for reuse."""
    df = details.filter(has_page() & has_query())
    return cut_lineage(
        df.groupBy(*_QUERY_KEY, canonical_url("page_url").alias("canonical_url")).agg(
            *demand_sums()
        )
    )


def find_competing_pages(details: DataFrame) -> DataFrame:
    """Find queries for which multiple pages of the same store rank, with the top two pages by impressions."""

    def value_at_rank(rank: int, col_name: str) -> Column:
        return F.max(when(col("page_rank") == rank, col(col_name)))

    pairs = _aggregate_query_page_pairs(details)
    query_totals = pairs.groupBy(_QUERY_KEY).agg(
        count("*").alias("pages"),
        *[F.sum(name).alias(name) for name in ("seo_clicks", "seo_impressions")],
    )
    top_pages = top_n_per_group(
        pairs, _QUERY_KEY, [desc("seo_impressions"), "canonical_url"], 2, "page_rank"
    )
    top_pages = top_pages.groupBy(_QUERY_KEY).agg(
        value_at_rank(1, "canonical_url").alias("top_page"),
        value_at_rank(2, "canonical_url").alias("second_page"),
        value_at_rank(1, "seo_impressions").alias("top_impressions"),
    )
    multi_page = query_totals.filter(col("pages") > 1).join(
        never_broadcast(top_pages), _QUERY_KEY
    )
    return multi_page.withColumn(
        "top_share", safe_divide("top_impressions", "seo_impressions")
    ).drop("top_impressions")


def cluster_pages(details: DataFrame) -> DataFrame:
    """Cluster each store's pages into connected components linked by shared queries.

    Each page of a query is linked only to that query's hub, its minimum canonical URL. This yields the same
    components as linking all pairs, with one edge per row.
    """
    pairs = _aggregate_query_page_pairs(details)
    hubs = pairs.groupBy(_QUERY_KEY).agg(F.min("canonical_url").alias("other"))
    pairs = cut_lineage(join_group_totals(pairs, hubs, _QUERY_KEY))
    components = find_scoped_components(
        pairs.withColumnRenamed("canonical_url", "node"), scope="store_id"
    )
    # A query belongs to exactly one component, so count it only at its hub page to avoid double counting.
    pages = pairs.groupBy(_PAGE_KEY).agg(
        count_if(col("canonical_url") == col("other")).alias("queries"),
        F.sum("seo_impressions").alias("impressions"),
    )
    pages = pages.join(
        never_broadcast(components.withColumnRenamed("node", "canonical_url")),
        _PAGE_KEY,
        "left",
    )
    pages = pages.withColumn("group_id", coalesce("root", "canonical_url"))
    aggs = {
        "group_pages": count("*"),
        "group_queries": F.sum("queries"),
        "group_impressions": F.sum("impressions"),
    }
    group_totals = pages.groupBy("store_id", "group_id").agg(*alias_columns(aggs))
    return join_group_totals(pages, group_totals, ["store_id", "group_id"]).select(
        *_PAGE_KEY, "group_id", *aggs
    )


def find_frequent_queries(
    details: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find queries with at least `min_share` of the total impressions across all stores.

    Totals are exact. Map-side aggregation means that even the hottest query shuffles only one row per task.
    """
    df = details.filter(has_query() & (col("impressions") > 0))
    query_totals = cut_lineage(
        df.groupBy("query_text").agg(
            F.sum("impressions").alias("estimated_impressions")
        )
    )
    (total_impressions,) = query_totals.agg(total("estimated_impressions")).first()
    frequent_queries = query_totals.filter(
        col("estimated_impressions") >= min_share * total_impressions
    )
    return frequent_queries.withColumn("total_impressions", lit(total_impressions))


def estimate_reach(search_rows: DataFrame) -> DataFrame:
    """Estimate distinct page and query counts per store and across all stores (null `store_id`).

    Per-store theta sketches are merged for the grand total, so no pages or queries are shuffled. Unlike
    `hll_sketch_agg`, their estimate depends only on the distinct values and not on input order.
    """
    keys = {"distinct_pages": "page_url", "distinct_queries": "query_text"}
    sketches = {
        name: theta_sketch_agg(nullif(detail_key(key), lit("")), SKETCH_BITS)
        for name, key in keys.items()
    }
    by_store = search_rows.filter(col("record_type") == DETAIL).groupBy("store_id")
    by_store = by_store.agg(count("*").alias("detail_rows"), *alias_columns(sketches))
    return by_store.rollup("store_id").agg(
        F.sum("detail_rows").alias("detail_rows"),
        *[
            theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
            for name in keys
        ],
    )
