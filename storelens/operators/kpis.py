"""Weekly revenue, funnel, ad and search KPIs computed from the stored daily metrics.

Each measure comes from a single authoritative feed. Ratios are computed from sums, never averaged.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)

from storelens.feeds import ADS, FEED_BY_MEASURE, ORDERS, TRAFFIC, Feed
from storelens.functions.columns import alias_columns
from storelens.functions.dates import week_start
from storelens.functions.labels import (
    number_label,
    percent_label,
    period_label,
    quotient_label,
)
from storelens.functions.numbers import (
    exact_sum,
    exact_sum_or_zero,
    zero_if_null,
    safe_divide,
)
from storelens.joins import broadcast_if_small, join_group_totals
from storelens.operators.coverage import (
    WEEK_DAYS,
    WINDOW_DAYS,
    store_date_window,
    filter_covered_rows,
    is_full_window_end,
    has_all_feeds,
    has_feed,
)
from storelens.operators.daily import unpack_measures
from storelens.ranking import add_group_row_numbers
from storelens.session import cut_lineage

WEEKS = ["current", "previous"]

SUMS = [
    "revenue",
    "orders",
    "sessions",
    "add_to_cart",
    "begin_checkout",
    "ad_spend",
    "ad_clicks",
    "ad_conversions",
    "ad_conversion_value",
    "seo_clicks",
    "seo_impressions",
]

# Ratio name -> (numerator, denominator).
RATIOS = {
    "add_to_cart_rate": ("add_to_cart", "sessions"),
    "checkout_rate": ("begin_checkout", "sessions"),
    "cart_to_checkout_rate": ("begin_checkout", "add_to_cart"),
    "conversion_rate": ("orders", "sessions"),
    "aov": ("revenue", "orders"),
    "roas": ("ad_conversion_value", "ad_spend"),
    "cpa": ("ad_spend", "ad_conversions"),
    "seo_ctr": ("seo_clicks", "seo_impressions"),
}

# These ratios are currency-independent, so they are comparable across stores.
PEER_RATIOS = [
    "add_to_cart_rate",
    "cart_to_checkout_rate",
    "conversion_rate",
    "roas",
    "seo_ctr",
]

# Funnel stages in order, each mapped to the rate reported with it.
FUNNEL = {
    "sessions": None,
    "add_to_cart": "add_to_cart_rate",
    "begin_checkout": "cart_to_checkout_rate",
    "orders": "conversion_rate",
}

# Revenue is the product of these three factors.
REVENUE_FACTORS = ["sessions", "conversion_rate", "aov"]


def ratio_columns(
    names: Iterable[str] = tuple(RATIOS), prefix: str = ""
) -> dict[str, Column]:
    """Build expressions for the given ratios from already summed columns."""
    return {
        prefix + name: safe_divide(*[prefix + measure for measure in RATIOS[name]])
        for name in names
    }


def extract_feed_measures(
    metrics: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpack the given measures into columns, populating each only on rows from its authoritative feed."""
    unpacked = unpack_measures(metrics, measures)
    measure_cols = {
        name: when(col("feed") == FEED_BY_MEASURE[name].name, col(name))
        for name in measures
    }
    return unpacked.select(
        "store_id", "feed", "metric_date", *keep, *alias_columns(measure_cols)
    )


def sum_measures_on_common_dates(
    metrics: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum the given measures per store and date, keeping only dates covered by all four feeds."""
    daily = extract_feed_measures(filter_covered_rows(metrics), measures).groupBy(
        "store_id", "metric_date"
    )
    daily = daily.agg(
        has_all_feeds().alias("is_common"),
        *[exact_sum(name).alias(name) for name in measures],
    )
    return daily.filter("is_common").drop("is_common")


def scan_feed(
    metrics: DataFrame, feed: Feed, first_date: date, last_date: date
) -> DataFrame:
    """Return one feed's covered rows in an inclusive date range, with missing measures defaulting to 0."""
    predicate = (col("feed") == feed.name) & col("metric_date").between(
        first_date, last_date
    )
    rows = unpack_measures(
        filter_covered_rows(metrics).filter(predicate), feed.measures
    )
    return rows.select(
        "store_id",
        "metric_date",
        "run_id",
        *[zero_if_null(name).alias(name) for name in feed.measures],
    )


def compute_weekly_kpis(metrics: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute all sums and ratios per report window, with one row each for the `current` and `previous` week.

    JSON is parsed only after the join, so history outside the windows is scanned but never parsed.
    """
    metric_date = col("metric_date")
    rows = filter_covered_rows(metrics).join(broadcast_if_small(windows), "store_id")
    rows = rows.filter(metric_date.between(col("previous_start"), col("current_end")))
    is_current = metric_date >= col("current_start")
    period_cols = {
        "period": when(is_current, "current").otherwise("previous"),
        "period_start": when(is_current, col("current_start")).otherwise(
            col("previous_start")
        ),
        "period_end": when(is_current, col("current_end")).otherwise(
            col("previous_end")
        ),
    }
    weekly = extract_feed_measures(
        rows.withColumns(period_cols), SUMS, keep=list(period_cols)
    ).groupBy("store_id", *period_cols)
    return weekly.agg(
        *[exact_sum_or_zero(name).alias(name) for name in SUMS]
    ).withColumns(ratio_columns())


def pivot_weeks(weekly_kpis: DataFrame) -> DataFrame:
    """Pivot each store's two weeks into one row with `window`, `current` and `previous` structs."""

    def get_period_value(period: str, value: Column) -> Column:
        return any_value(when(col("period") == period, value), True)

    bounds = [
        get_period_value(p, col(f"period_{bound}")).alias(f"{p}_{bound}")
        for p in WEEKS
        for bound in ("start", "end")
    ]
    kpi_structs = [
        get_period_value(period, struct(*SUMS, *RATIOS)).alias(period)
        for period in WEEKS
    ]
    return weekly_kpis.groupBy("store_id").agg(
        struct(*bounds).alias("window"), *kpi_structs
    )


def build_funnel_comparison(pivoted_kpis: DataFrame) -> DataFrame:
    """Return four rows per store, one per funnel stage, with both weeks' counts and rates."""

    def build_stage_struct(stage_no: int, name: str, rate: str | None) -> Column:
        columns = {"stage_no": lit(stage_no), "stage": lit(name)}
        columns |= {f"{week}_count": col(week)[name] for week in WEEKS}
        for week in WEEKS:
            columns[f"{week}_rate"] = (
                col(week)[rate] if rate else lit(None).cast("double")
            )
        return struct(*alias_columns(columns))

    stages = [
        build_stage_struct(stage_no, name, rate)
        for stage_no, (name, rate) in enumerate(FUNNEL.items(), start=1)
    ]
    return pivoted_kpis.select("store_id", inline(array(*stages)))


def decompose_revenue_changes(pivoted_kpis: DataFrame) -> DataFrame:
    """Decompose each store's revenue change into the additive effects of the three revenue factors.

    Each effect is a Shapley value: the factor's marginal contribution averaged over all permutations of the factors.
    The effects are null if either week has no sessions or no orders.
    """
    current = col("current")
    previous = col("previous")

    def compute_effect(factor: str) -> Column:
        other_a, other_b = (name for name in REVENUE_FACTORS if name != factor)
        same_week = (
            current[other_a] * current[other_b] + previous[other_a] * previous[other_b]
        )
        cross_week = (
            current[other_a] * previous[other_b] + previous[other_a] * current[other_b]
        )
        return (current[factor] - previous[factor]) * (same_week / 3 + cross_week / 6)

    return pivoted_kpis.select(
        "store_id",
        "window.current_end",
        current["revenue"].alias("revenue"),
        previous["revenue"].alias("previous_revenue"),
        (current["revenue"] - previous["revenue"]).alias("revenue_change"),
        *[
            compute_effect(factor).alias(f"{factor}_effect")
            for factor in REVENUE_FACTORS
        ],
    )


def rate_label(week: str, ratio_name: str) -> Column:
    """Format a ratio from the `current` or `previous` week as a percentage."""
    return percent_label(*[col(week)[measure] for measure in RATIOS[ratio_name]])


def summary_labels() -> dict[str, Column]:
    """Build the formatted text columns for a store's week-over-week management summary."""
    return {
        "report_period": period_label("window.current_start", "window.current_end"),
        "comparison_period": period_label(
            "window.previous_start", "window.previous_end"
        ),
        "revenue": number_label("current.revenue", 2),
        "orders": number_label("current.orders"),
        "sessions": number_label("current.sessions"),
        "conversion_rate": rate_label("current", "conversion_rate"),
        "ad_spend": number_label("current.ad_spend", 2),
        "cpa": coalesce(
            quotient_label("current.ad_spend", "current.ad_conversions"), lit("n/a")
        ),
        "seo_clicks": number_label("current.seo_clicks"),
        "seo_ctr": rate_label("current", "seo_ctr"),
    }


def backfill_weekly_kpis(metrics: DataFrame) -> DataFrame:
    """Compute headline KPIs for the current and previous week at every possible report end date of each store."""
    output_measures = ["revenue", "orders", "sessions", "ad_spend"]
    ratios = ["conversion_rate", "roas"]
    required_measures = [*output_measures, "ad_conversion_value"]
    frames = {
        "": store_date_window().rowsBetween(1 - WEEK_DAYS, 0),
        "previous_": store_date_window().rowsBetween(1 - WINDOW_DAYS, -WEEK_DAYS),
    }
    rolling_sums = {
        prefix + name: zero_if_null(exact_sum(name, frame))
        for prefix, frame in frames.items()
        for name in required_measures
    }
    weekly = sum_measures_on_common_dates(metrics, required_measures).select(
        "store_id",
        col("metric_date").alias("current_end"),
        is_full_window_end().alias("is_end"),
        *alias_columns(rolling_sums),
    )
    weekly = weekly.filter("is_end").withColumns(
        ratio_columns(ratios) | ratio_columns(ratios, "previous_")
    )
    return weekly.select(
        "store_id",
        "current_end",
        *[prefix + name for prefix in frames for name in output_measures + ratios],
    )


def rank_stores(weekly_kpis: DataFrame) -> DataFrame:
    """Rank all stores on each current-week peer ratio and add the ratio's exact median.

    Values that are equal to nine decimal places share a rank. A ratio's stores are never sorted in a single task.
    """
    kpi_values = weekly_kpis.filter(col("period") == "current").unpivot(
        "store_id", PEER_RATIOS, "kpi", "kpi_value"
    )
    kpi_values = cut_lineage(kpi_values.filter(col("kpi_value").isNotNull()))
    numbered = add_group_row_numbers(
        kpi_values, ["kpi"], [desc("kpi_value"), "store_id"]
    )
    numbered = cut_lineage(numbered.withColumn("level", F.round("kpi_value", 9)))
    ranks = numbered.groupBy("kpi", "level").agg(F.min("position").alias("kpi_rank"))
    is_median_row = F.abs(2 * col("position") - col("group_size") - 1) <= 1
    medians = (
        numbered.filter(is_median_row)
        .groupBy("kpi")
        .agg(avg("kpi_value").alias("fleet_median"))
    )
    # There is one median per peer ratio, so five rows at most are broadcast.
    ranked = join_group_totals(numbered, ranks, ["kpi", "level"]).join(
        broadcast(medians), "kpi"
    )
    return ranked.select(
        "store_id",
        "kpi",
        "kpi_value",
        "kpi_rank",
        col("group_size").alias("ranked_stores"),
        "fleet_median",
    )


def reconcile_revenue(metrics: DataFrame) -> DataFrame:
    """Reconcile order feed totals with those reported by the traffic and ad platforms, per calendar week.

    Only dates covered by both the order and traffic feeds are compared. The ad conversion value is null
    unless the ad feed covers all of those dates.
    """
    compared_measures = ["orders", "revenue", "ecommerce_purchases", "ga4_revenue"]
    required_measures = [*compared_measures, "ad_conversion_value"]
    daily = extract_feed_measures(
        filter_covered_rows(metrics), required_measures
    ).groupBy("store_id", "metric_date")
    daily = daily.agg(
        (has_feed(ORDERS) & has_feed(TRAFFIC)).alias("is_shared"),
        has_feed(ADS).alias("has_ads"),
        *[exact_sum(name).alias(name) for name in required_measures],
    )
    weekly = daily.filter("is_shared").groupBy(
        "store_id", week_start("metric_date").alias("week_start")
    )
    return weekly.agg(
        count("*").cast("int").alias("shared_days"),
        *[exact_sum_or_zero(name).alias(name) for name in compared_measures],
        when(bool_and("has_ads"), exact_sum_or_zero("ad_conversion_value")).alias(
            "ad_conversion_value"
        ),
    ).withColumns(
        {
            "purchase_capture": safe_divide("ecommerce_purchases", "orders"),
            "revenue_capture": safe_divide("ga4_revenue", "revenue"),
            "ad_claim_share": safe_divide("ad_conversion_value", "revenue"),
        }
    )
