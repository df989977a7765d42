"""Page-level metrics combined across feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storelens.functions.columns import alias_columns, union_all
from storelens.functions.numbers import exact_sum, total
from storelens.functions.text import canonical_url
from storelens.operators import friction

_PAGE_KEY = ["store_id", "canonical_url"]


def _aggregate_by_url(
    df: DataFrame, url_col: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by raw URL first, so that each URL variant is canonicalized only once."""
    raw_url_totals = (
        df.filter(col(url_col) != "")
        .groupBy("store_id", url_col)
        .agg(*alias_columns(aggs))
    )
    return raw_url_totals.select(
        "store_id", canonical_url(url_col).alias("canonical_url"), *aggs
    )


def build_page_evidence(
    page_facts: DataFrame, search_details: DataFrame, orders: DataFrame
) -> DataFrame:
    """Combine each page's friction, search demand and landing-page orders, without attribution.

    The three sources are unioned and aggregated rather than joined, which avoids join fan-out.
    A source's columns are null for pages it does not contain.
    """
    behavior_totals = page_facts.groupBy(_PAGE_KEY).agg(
        *friction.count_sums(friction.EVENTS)
    )
    search_aggs = {
        "seo_clicks": total("click_count"),
        "seo_impressions": total("impressions"),
    }
    order_aggs = {"orders": count("*"), "revenue": exact_sum("total_price")}
    unioned = union_all(
        [
            behavior_totals,
            _aggregate_by_url(search_details, "page_url", search_aggs),
            _aggregate_by_url(orders, "landing_site", order_aggs),
        ]
    )
    sums = {name: F.sum(name) for name in unioned.columns if name not in _PAGE_KEY} | {
        "revenue": exact_sum("revenue")
    }
    pages = unioned.groupBy(_PAGE_KEY).agg(*alias_columns(sums))
    return pages.select(
        *_PAGE_KEY,
        "sessions",
        friction.score().alias("friction_score"),
        *search_aggs,
        *order_aggs
    )
