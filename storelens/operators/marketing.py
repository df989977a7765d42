"""Channel, landing-page and campaign performance. Only the latest version of a restated day is counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    grouping_id,
    lit,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from storelens.feeds import ADS, TRAFFIC
from storelens.functions.columns import lookup, alias_columns, text_or_empty
from storelens.functions.numbers import exact_sum, exact_sum_or_zero, safe_divide, total
from storelens.joins import join_group_totals
from storelens.operators import kpis
from storelens.operators.coverage import filter_covered_rows
from storelens.operators.fetches import get_current_rows
from storelens.ranking import add_group_row_numbers
from storelens.sources import ads, traffic

MIN_FIT_DAYS = 14


def _get_current_traffic(
    traffic_rows: DataFrame, feed_runs: DataFrame, record_type: str
) -> DataFrame:
    rows = traffic_rows.filter(col("record_type") == record_type)
    return traffic.decode_rows(
        get_current_rows(rows, feed_runs, TRAFFIC, traffic.date_text())
    )


def compute_channel_performance(
    traffic_rows: DataFrame, feed_runs: DataFrame
) -> DataFrame:
    """Compute each channel's sessions, engagement, purchases, revenue and share of the store's sessions."""
    rows = _get_current_traffic(traffic_rows, feed_runs, traffic.CHANNEL)
    channel_totals = rows.groupBy(
        "store_id", text_or_empty("channel_group").alias("channel_group")
    ).agg(
        total("sessions").alias("sessions"),
        total("engaged_sessions").alias("engaged_sessions"),
        exact_sum_or_zero("conversions").alias("conversions"),
        total("ecommerce_purchases").alias("ecommerce_purchases"),
        exact_sum_or_zero("total_revenue").alias("ga4_revenue"),
    )
    store_totals = channel_totals.groupBy("store_id").agg(
        F.sum("sessions").alias("store_sessions")
    )
    rates = {
        "engagement_rate": safe_divide("engaged_sessions", "sessions"),
        "purchase_rate": safe_divide("ecommerce_purchases", "sessions"),
        "session_share": safe_divide("sessions", "store_sessions"),
    }
    return (
        join_group_totals(channel_totals, store_totals, ["store_id"])
        .withColumns(rates)
        .drop("store_sessions")
    )


def build_landing_page_funnel(
    traffic_rows: DataFrame, feed_runs: DataFrame
) -> DataFrame:
    """Count funnel events per landing page and rank each store's pages by carts abandoned before checkout."""
    rows = _get_current_traffic(traffic_rows, feed_runs, traffic.FUNNEL_EVENT)
    event_counts = {
        name: total(when(col("event_name") == name, col("event_count")))
        for name in traffic.FUNNEL_EVENTS
    }
    lost_carts = greatest(col("add_to_cart") - col("begin_checkout"), lit(0.0))
    pages = rows.groupBy("store_id", "landing_page").agg(*alias_columns(event_counts))
    pages = pages.withColumns(
        kpis.ratio_columns(["cart_to_checkout_rate"]) | {"lost_carts": lost_carts}
    )
    ranked = add_group_row_numbers(
        pages, ["store_id"], [desc("lost_carts"), "landing_page"]
    )
    return ranked.select(*pages.columns, col("position").cast("int").alias("loss_rank"))


def compute_campaign_performance(ad_rows: DataFrame, feed_runs: DataFrame) -> DataFrame:
    """Roll up ad spend and return by ad group, campaign and store, with `grain` identifying the level.

    Campaigns are grouped by ID and labeled with their latest name, so renaming a campaign never splits it.
    """
    rows = ads.decode_rows(get_current_rows(ad_rows, feed_runs, ADS, ads.raw_date()))
    campaign_key = ["store_id", "campaign_id"]
    ad_group_key = [*campaign_key, "ad_group_id"]
    rows = rows.withColumnsRenamed(
        {
            "cost": "ad_spend",
            "conversions": "ad_conversions",
            "conversion_value": "ad_conversion_value",
        }
    )
    sums = {name: F.sum(name) for name in ("impressions", "ad_clicks")}
    sums |= {
        name: exact_sum(name)
        for name in ("ad_spend", "ad_conversions", "ad_conversion_value")
    }
    name_version = when(
        col("campaign_name").isNotNull(),
        struct("run_id", "metric_date", "campaign_name"),
    )
    ad_groups = rows.groupBy(ad_group_key).agg(
        F.max(name_version).alias("naming"), *alias_columns(sums)
    )
    latest_names = ad_groups.groupBy(struct(*campaign_key).alias("campaign")).agg(
        F.max("naming").alias("newest")
    )
    rollup = ad_groups.groupingSets(
        [ad_group_key, campaign_key, ["store_id"]], *ad_group_key
    ).agg(
        lookup({0: "ad_group", 1: "campaign", 3: "store"}, grouping_id()).alias(
            "grain"
        ),
        *alias_columns(sums),
    )
    # Wrapping the join key in a struct makes the join null-safe on campaign ID.
    rollup = join_group_totals(
        rollup.withColumn("campaign", struct(*campaign_key)),
        latest_names,
        ["campaign"],
        "left",
    )
    return rollup.select(
        "store_id",
        "grain",
        "campaign_id",
        "ad_group_id",
        when(col("grain") != "store", col("newest.campaign_name")).alias(
            "campaign_name"
        ),
        *sums,
        *alias_columns(kpis.ratio_columns(["roas", "cpa"])),
    )


def fit_spend_response(metrics: DataFrame, min_days: int = MIN_FIT_DAYS) -> DataFrame:
    """Fit a least-squares regression of daily conversion value on ad spend per store. It does not imply causation."""

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    ad_metrics = filter_covered_rows(metrics).filter(col("feed") == ADS.name)
    daily = kpis.extract_feed_measures(
        ad_metrics, ["ad_spend", "ad_conversion_value"]
    ).groupBy("store_id", "metric_date")
    daily = daily.agg(
        exact_sum_or_zero("ad_spend").alias("spend"),
        exact_sum_or_zero("ad_conversion_value").alias("value"),
    )
    covariance = covar_pop("spend", "value")
    slope = when(has_variance("spend"), safe_divide(covariance, var_pop("spend")))
    correlation = safe_divide(covariance, stddev_pop("spend") * stddev_pop("value"))
    regression_stats = {
        "slope": slope,
        "intercept": avg("value") - slope * avg("spend"),
        "correlation": when(has_variance("spend") & has_variance("value"), correlation),
    }
    store_fits = daily.groupBy("store_id").agg(
        count("*").alias("days"),
        safe_divide(exact_sum("value"), exact_sum("spend")).alias("roas"),
        *[F.round(value, 9).alias(name) for name, value in regression_stats.items()],
    )
    return store_fits.filter(col("days") >= min_days)
