"""Marketing reports on channels, landing pages and ad campaigns."""

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import marketing, overlap
from storelens.sources.tables import read_table, read_tables


def channel_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each store's traffic channels by sessions, engagement, purchases and revenue.

    Returns one row per store and channel group across all landed dates, using the latest version of each date.
    """
    return marketing.compute_channel_performance(
        *read_tables(spark, input_dir, "traffic_rows", "feed_runs")
    )


def landing_page_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each store's landing pages by drop-off between adding to cart and beginning checkout.

    Returns every landing page, without its query string, across all landed dates, using the latest version of each.
    """
    return marketing.build_landing_page_funnel(
        *read_tables(spark, input_dir, "traffic_rows", "feed_runs")
    )


def campaign_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report ad spend and return by ad group, campaign and store.

    `grain` identifies the aggregation level. Restated days are counted once, and each campaign uses its latest name.
    """
    return marketing.compute_campaign_performance(
        *read_tables(spark, input_dir, "ad_rows", "feed_runs")
    )


def ad_spend_response(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress platform-reported conversion value on daily ad spend for each store.

    Returns a least-squares fit and a correlation for each store with at least 14 days of data. A slope well
    below `roas` suggests diminishing returns on additional spend, but does not establish causation.
    """
    return marketing.fit_spend_response(read_table(spark, input_dir, "stored_metrics"))


def paid_organic_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each ad group's spend with the organic search performance of queries matching its name.

    Returns one row per store and ad group, using the latest version of each date present in both feeds. A query
    matches if it contains every word of the group's latest name, ignoring order and case. High spend with a good
    organic position suggests that paid clicks cannibalize organic ones; only an experiment can confirm that.
    """
    return overlap.compute_paid_organic_overlap(
        *read_tables(spark, input_dir, "ad_rows", "search_rows", "feed_runs")
    )
