"""Analysis of search queries and the pages that rank for them."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import search
from storelens.sources.tables import read_table, read_tables


def _read_search_details(spark: SparkSession, input_dir: str) -> DataFrame:
    return search.current_details(
        *read_tables(spark, input_dir, "search_rows", "feed_runs")
    )


def top_search_queries(
    spark: SparkSession, input_dir: str, limit: int = search.TOP_QUERIES
) -> DataFrame:
    """Rank each store's top search queries by clicks.

    Click-through rate and position are computed after aggregating all landed dates, to avoid overweighting
    low-traffic days.
    """
    return search.get_top_queries(_read_search_details(spark, input_dir), limit)


def search_detail_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each daily search total that the detail rows account for.

    Returns one row per store and date. The source omits rare queries, so a low share means that query-level
    and page-level jobs cover only a small part of search demand.
    """
    return search.compute_detail_share(
        *read_tables(spark, input_dir, "search_rows", "feed_runs")
    )


def competing_search_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find search queries for which multiple pages of the same store compete (keyword cannibalisation).

    Returns one row per affected query, with its top two pages by impressions. A low `top_share` indicates pages
    that could be merged or better differentiated.
    """
    return search.find_competing_pages(_read_search_details(spark, input_dir))


def search_page_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each store's pages into connected components linked by shared search queries.

    Returns one row per page, with its group's size and demand. Each group is identified by its lexicographically
    smallest URL and represents a topic whose pages should be updated together.
    """
    return search.cluster_pages(_read_search_details(spark, input_dir))


def frequent_search_queries(
    spark: SparkSession, input_dir: str, min_share: float = search.FREQUENT_SHARE
) -> DataFrame:
    """Find search queries that account for a large share of impressions across all stores.

    Returns exact metrics for the queries with at least `min_share` of the total.
    """
    return search.find_frequent_queries(
        _read_search_details(spark, input_dir), min_share
    )


def search_reach_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of queries and pages, per store and across all stores.

    Includes landed detail rows from every fetch. The rollup row for all stores has a null `store_id`.
    """
    return search.estimate_reach(read_table(spark, input_dir, "search_rows"))
