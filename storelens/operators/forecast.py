"""Forecast each store's daily revenue and backtest it on held-out dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lag,
    lit,
    row_number,
    weekday,
    when,
)

from storelens.feeds import ORDERS
from storelens.functions.numbers import exact_sum_or_zero, safe_divide
from storelens.operators.coverage import (
    WEEK_DAYS,
    store_date_window,
    filter_covered_rows,
)
from storelens.operators.kpis import extract_feed_measures

MIN_HISTORY_DAYS = 28
HALF_LIFE_DAYS = 28
# Prior weight, in store-days, that shrinks each weekday factor towards 1 to avoid overfitting with few stores.
WEEKDAY_PRIOR_DAYS = 500


def _compute_weekday_factors(training: DataFrame) -> DataFrame:
    """Compute each weekday's revenue relative to the store's daily average, pooled across all stores."""
    revenue_ratio = greatest(safe_divide("actual_revenue", "average_revenue"), lit(0.0))
    by_weekday = training.filter(col("average_revenue") > 0).groupBy("weekday")
    factor = (exact_sum_or_zero(revenue_ratio) + WEEKDAY_PRIOR_DAYS) / (
        count("*") + WEEKDAY_PRIOR_DAYS
    )
    return by_weekday.agg(factor.alias("factor"))


def forecast_revenue(metrics: DataFrame, held_out_days: int = WEEK_DAYS) -> DataFrame:
    """Forecast each store's last covered dates from earlier ones, with the prior week's value as a naive baseline.

    The forecast is the store's level, an exponentially weighted mean, times a weekday factor learned across
    all stores. Each store has one row per date, so its window partition is bounded by the date range.
    """
    revenue = extract_feed_measures(
        filter_covered_rows(metrics).filter(col("feed") == ORDERS.name), ["revenue"]
    )
    series = revenue.groupBy("store_id", "metric_date").agg(
        exact_sum_or_zero("revenue").alias("actual_revenue")
    )
    history = store_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series = series.withColumns(
        {
            "length": count("*").over(history),
            "age": count("*").over(history) - row_number().over(store_date_window()),
            "weekday": weekday("metric_date"),
            "naive_revenue": lag("actual_revenue", WEEK_DAYS).over(store_date_window()),
        }
    ).filter(col("length") >= MIN_HISTORY_DAYS)
    is_training = col("age") >= held_out_days
    average_revenue = avg(when(is_training, col("actual_revenue"))).over(history)
    factors = _compute_weekday_factors(
        series.withColumn("average_revenue", average_revenue).filter(is_training)
    )
    # Safe to broadcast: at most seven rows, one per weekday.
    series = series.join(broadcast(factors), "weekday", "left").fillna(1.0, ["factor"])
    weight = when(is_training, F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    level = safe_divide(
        F.sum(weight * col("actual_revenue")).over(history),
        F.sum(weight * col("factor")).over(history),
    )
    forecasts = series.withColumn(
        "forecast_revenue", greatest(level * col("factor"), lit(0.0))
    )
    return forecasts.filter(~is_training).select(
        "store_id", "metric_date", "actual_revenue", "naive_revenue", "forecast_revenue"
    )
