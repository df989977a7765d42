"""Decoding of the ad platform's nested results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from storelens.feeds import RUN_KEY
from storelens.functions.columns import evaluate_once
from storelens.functions.dates import report_date
from storelens.functions.numbers import from_micros, zero_if_null


def raw_date() -> Column:
    """Return the unparsed date column of the landed rows."""
    return col("segments.date")


def decode_rows(df: DataFrame) -> DataFrame:
    """Flatten to one row per date and ad group, with cost in currency units. Null metrics default to 0."""
    return evaluate_once(df, "metric_date", report_date(raw_date())).select(
        *RUN_KEY,
        "metric_date",
        col("campaign.id").alias("campaign_id"),
        col("campaign.name").alias("campaign_name"),
        col("ad_group.id").alias("ad_group_id"),
        col("ad_group.name").alias("ad_group_name"),
        zero_if_null("metrics.impressions").alias("impressions"),
        zero_if_null("metrics.clicks").alias("ad_clicks"),
        from_micros(zero_if_null("metrics.cost_micros")).cast("double").alias("cost"),
        zero_if_null("metrics.conversions").alias("conversions"),
        zero_if_null("metrics.conversions_value").alias("conversion_value"),
    )
