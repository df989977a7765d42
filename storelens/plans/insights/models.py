"""Baseline models for revenue forecasting, search click-through rate and store segmentation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import click_model, forecast, search, segments
from storelens.sources.tables import read_table, read_tables


def revenue_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a daily revenue forecast for each store and evaluate it on the store's last week.

    For stores with at least 28 covered dates, the last seven are held out and returned with the actual value,
    the forecast and the value from a week earlier. The forecast is a baseline for detecting unusual weeks.
    """
    return forecast.forecast_revenue(read_table(spark, input_dir, "stored_metrics"))


def search_ctr_model(
    spark: SparkSession, input_dir: str, last_training_date: date = date(2026, 10, 29)
) -> DataFrame:
    """Model click-through rate by search position and compare later clicks with the predictions.

    Returns one row per store, page and query seen after `last_training_date`. Far fewer clicks than expected
    suggest a weak title or description rather than a poor rank.
    """
    details = search.current_details(
        *read_tables(spark, input_dir, "search_rows", "feed_runs")
    )
    return click_model.expected_clicks(details, last_training_date)


def store_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster stores into five segments by funnel, ad and search efficiency.

    Returns each store's five ratios, its `segment` and its `distance` from the segment centroid. Segments
    allow benchmarking a store against similar stores instead of all stores.
    """
    return segments.segment_stores(
        segments.compute_store_ratios(read_table(spark, input_dir, "stored_metrics"))
    )
