"""Expected click-through rate by search position, used to identify underperforming results.

The model is a logistic regression on log position, reciprocal position and device. Training rows are aggregated
by position bucket and device in a single pass, so the fitting iterations never rescan them.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

from storelens.functions.numbers import safe_divide
from storelens.operators.search import demand_sums, has_page, has_query
from storelens.session import cut_lineage

DEVICES = ["DESKTOP", "MOBILE", "TABLET"]
STEPS_PER_LOG_POSITION = 16
# Just enough to keep the fit well-defined when the data lacks a device or contains only one position.
REGULARISATION = 1e-6


def _feature_array() -> Column:
    log_position = (
        F.round(log("avg_position") * STEPS_PER_LOG_POSITION) / STEPS_PER_LOG_POSITION
    )
    return array(
        log_position,
        exp(-log_position),
        *[col("device").eqNullSafe(name).cast("double") for name in DEVICES],
    )


def filter_valid_details(details: DataFrame) -> DataFrame:
    """Return the detail rows that have a page, a query, and valid position, click and impression metrics."""
    has_valid_metrics = (col("avg_position") >= 1) & col("click_count").between(
        0, col("impressions")
    )
    return details.filter(
        has_page() & has_query() & (col("impressions") > 0) & has_valid_metrics
    )


def with_expected_click_rates(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the `expected_rate` from a single model fitted across all stores, and the training data's `overall_rate`."""
    bucket_totals = cut_lineage(
        training_df.groupBy(_feature_array().alias("cell")).agg(*demand_sums())
    )
    (overall_rate,) = bucket_totals.agg(
        safe_divide(F.sum("seo_clicks"), F.sum("seo_impressions"))
    ).first()
    df = df.withColumn("overall_rate", lit(overall_rate).cast("double"))
    if overall_rate in (None, 0, 1):
        # Fitting needs both clicked and unclicked impressions, so fall back to a constant rate.
        return df.withColumn("expected_rate", lit(overall_rate or 0.0))
    examples = bucket_totals.withColumns(
        {
            "features": array_to_vector("cell"),
            "label": safe_divide("seo_clicks", "seo_impressions"),
        }
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="seo_impressions",
        regParam=REGULARISATION,
        predictionCol="expected_rate",
    )
    return regression.fit(examples).transform(
        df.withColumn("features", array_to_vector(_feature_array()))
    )


def expected_clicks(details: DataFrame, last_training_date: date) -> DataFrame:
    """Train on rows through `last_training_date` and score later rows, aggregated by store, page and query.

    `baseline_clicks` uses the overall click-through rate instead, to show the predictive value of position.
    """
    valid_df = filter_valid_details(details)
    is_training = col("metric_date") <= last_training_date
    scored_df = with_expected_click_rates(
        valid_df.filter(~is_training), valid_df.filter(is_training)
    )
    return scored_df.groupBy("store_id", "page_url", "query_text").agg(
        *demand_sums(),
        (F.sum("impressions") * F.max("overall_rate")).alias("baseline_clicks"),
        # Round off floating-point differences in the sum, which depend on row order.
        F.round(F.sum(col("impressions") * col("expected_rate")), 9).alias(
            "expected_clicks"
        ),
    )
