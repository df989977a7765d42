"""Order-level analysis across overlapping fetches of the order feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storelens.operators import facts, orders, pages, search, snapshots
from storelens.operators.landed import LandedFeed, prepare_order_feed
from storelens.packs import PAGE_PACK
from storelens.session import run_concurrently
from storelens.sources import behavior
from storelens.sources.tables import read_table, read_tables


def _read_orders(
    spark: SparkSession, input_dir: str, fields: Sequence[str]
) -> LandedFeed:
    """Read the order feed, parsing only the order id, the total price and `fields`."""
    tables = read_tables(spark, input_dir, "order_pages", "feed_runs", "stores")
    return prepare_order_feed(*tables, ["order_id", "total_price", *fields])


def order_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each order's status and price changes.

    Fetches overlap, so an order appears on about seven days. Returns one row per order version, valid from the
    run that first returned that version until the run that returned the next.
    """
    return orders.build_change_history(
        _read_orders(spark, input_dir, ["financial_status", "fulfillment_status"]).rows
    )


def order_revenue_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down reported revenue by payment status and currency, including the double-counted amount.

    Daily revenue sums all listed orders without adjustment. This shows how much of that total is unpaid,
    refunded, in a foreign currency, or from duplicate order ids.
    """
    feed = _read_orders(spark, input_dir, ["financial_status", "currency"])
    return orders.compute_revenue_mix(
        orders.get_revenue_orders(feed.rows, feed.fetches),
        read_table(spark, input_dir, "stores"),
    )


def order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value to complement the mean.

    Only the latest version of each order is used. Returns one row per store and currency, plus one rollup row
    per currency across all stores, with a null `store_id`.
    """
    return orders.compute_value_quantiles(
        orders.get_latest_orders(_read_orders(spark, input_dir, ["currency"]).rows)
    )


def page_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine friction, search demand and landing-page order metrics for each page.

    Returns one row per store and canonical URL, to show which high-friction pages matter commercially. The feeds
    are aggregated separately and never joined by visitor, so this is not an attribution model.
    """
    responses, stores = read_tables(spark, input_dir, "behavior_responses", "stores")
    clean_responses = snapshots.select_clean_responses(
        responses.filter(col("query_pack") == PAGE_PACK), stores
    )
    page_facts = facts.pivot_facts(
        behavior.extract_measurements(clean_responses).filter(col("raw_url") != "")
    )
    search_details, order_feed = run_concurrently(
        spark,
        partial(
            search.current_details,
            *read_tables(spark, input_dir, "search_rows", "feed_runs")
        ),
        partial(_read_orders, spark, input_dir, ["landing_site"]),
    )
    return pages.build_page_evidence(
        page_facts, search_details, orders.get_latest_orders(order_feed.rows)
    )
