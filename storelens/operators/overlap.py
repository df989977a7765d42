"""Overlap between a store's paid and organic search demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    col,
    count,
    explode,
    isnotnull,
    lower,
    size,
    sort_array,
    split,
    struct,
    when,
)

from storelens.feeds import ADS
from storelens.functions.numbers import exact_sum_or_zero, zero_if_null, safe_divide
from storelens.joins import broadcast_if_small, join_group_totals, never_broadcast
from storelens.operators import search
from storelens.operators.fetches import get_current_rows
from storelens.ranking import first_per_group
from storelens.session import cut_lineage
from storelens.sources import ads

_DAY_KEY = ["store_id", "metric_date"]
_ORGANIC_SUMS = [
    "seo_clicks",
    "seo_impressions",
    "weighted_positions",
    "position_weight",
]


def _words(text_col: str) -> Column:
    return sort_array(array_distinct(array_remove(split(lower(text_col), " "), "")))


def compute_paid_organic_overlap(
    ad_rows: DataFrame, search_rows: DataFrame, feed_runs: DataFrame
) -> DataFrame:
    """Compare each ad group's spend with the organic metrics of the queries that contain every word in its name."""
    paid = ads.decode_rows(get_current_rows(ad_rows, feed_runs, ADS, ads.raw_date()))
    organic = search.current_details(search_rows, feed_runs)
    shared_days = broadcast_if_small(
        cut_lineage(
            paid.select(_DAY_KEY)
            .distinct()
            .intersect(organic.select(_DAY_KEY).distinct())
        )
    )

    name_version = when(
        isnotnull("ad_group_name"), struct("metric_date", "ad_group_name")
    )
    ad_groups = paid.filter(isnotnull("ad_group_id")).join(
        shared_days, _DAY_KEY, "left_semi"
    )
    ad_groups = ad_groups.groupBy("store_id", "ad_group_id").agg(
        F.max(name_version).ad_group_name.alias("ad_group_name"),
        exact_sum_or_zero("cost").alias("ad_spend"),
        F.sum("ad_clicks").alias("ad_clicks"),
    )
    ad_groups = cut_lineage(ad_groups.withColumn("name_words", _words("ad_group_name")))
    queries = (
        organic.filter(search.has_query())
        .join(shared_days, _DAY_KEY, "left_semi")
        .groupBy("store_id", "query_text")
    )
    queries = cut_lineage(queries.agg(*search.demand_sums(), *search.position_sums()))

    matched_demand = _sum_matched_demand(
        ad_groups.select("store_id", "name_words").distinct(), queries
    )
    seo_clicks = zero_if_null("seo_clicks")
    return join_group_totals(
        ad_groups, matched_demand, ["store_id", "name_words"], "left"
    ).select(
        *ad_groups.drop("name_words").columns,
        zero_if_null("matched_queries").alias("matched_queries"),
        seo_clicks.alias("seo_clicks"),
        zero_if_null("seo_impressions").alias("seo_impressions"),
        safe_divide("weighted_positions", "position_weight").alias("avg_position"),
        safe_divide("ad_clicks", col("ad_clicks") + seo_clicks).alias("paid_share"),
    )


def _sum_matched_demand(word_sets: DataFrame, queries: DataFrame) -> DataFrame:
    """For each word set, sum the organic metrics of the store's queries that contain all of its words.

    Each set uses its least frequent word as the join key, which avoids a cross join with the store's queries.
    """
    word_key = ["store_id", "word"]
    name_key = ["store_id", "name_words"]
    inverted_index = queries.withColumn("query_words", _words("query_text")).withColumn(
        "word", explode("query_words")
    )
    word_counts = inverted_index.groupBy(word_key).count()
    candidate_words = join_group_totals(
        word_sets.withColumn("word", explode("name_words")), word_counts, word_key
    )
    rarest_words = first_per_group(candidate_words, name_key, ["count", "word"])
    has_all_words = size(array_except("name_words", "query_words")) == 0
    matches = inverted_index.join(never_broadcast(rarest_words), word_key).filter(
        has_all_words
    )
    sums = [F.sum(name).alias(name) for name in _ORGANIC_SUMS]
    return matches.groupBy(name_key).agg(count("*").alias("matched_queries"), *sums)
