"""Week-over-week KPIs from the four business feeds."""

from pyspark.sql import DataFrame, SparkSession

from storelens.functions.columns import alias_columns
from storelens.operators import coverage, daily, kpis
from storelens.plans.ingestion.loading import incoming_days, read_landed_daily_rows
from storelens.sources.tables import read_table


def weekly_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute revenue, funnel, ad and search KPIs for each store's latest fully covered week and the previous week.

    Returns a `current` and a `previous` row for each store with an aligned window: eleven sums, each from its
    source feed, and eight derived ratios. A ratio with a zero denominator is null.
    """
    metrics = read_table(spark, input_dir, "stored_metrics")
    return kpis.compute_weekly_kpis(
        metrics, coverage.materialize_report_windows(metrics)
    )


def refreshed_weekly_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview the weekly KPIs with the landed feeds merged in, without loading them.

    Landed daily rows replace the matching stored rows before the window is selected. The output schema matches
    `weekly_kpis`.
    """
    stored_metrics = read_table(spark, input_dir, "stored_metrics")
    incoming_metrics = incoming_days(read_landed_daily_rows(spark, input_dir))
    # Every incoming row covers its date, so keeping the superseded rows in the union does not change the windows.
    windows = coverage.materialize_report_windows(
        stored_metrics.select(incoming_metrics.columns).union(incoming_metrics)
    )
    return kpis.compute_weekly_kpis(
        daily.merge_daily_rows(stored_metrics, incoming_metrics), windows
    )


def funnel_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare counts and rates for each store's four funnel stages between the current and previous week.

    Cart and order rates are relative to sessions, and the checkout rate to carts, to show where visitors drop off.
    """
    return kpis.build_funnel_comparison(kpis.pivot_weeks(weekly_kpis(spark, input_dir)))


def revenue_change_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decompose each store's week-over-week revenue change into traffic, conversion and order value effects.

    Returns one row per store with an aligned window. The three effects sum to the total change. The
    decomposition is arithmetic, not causal, but indicates which part of the report to review first.
    """
    return kpis.decompose_revenue_changes(
        kpis.pivot_weeks(weekly_kpis(spark, input_dir))
    )


def format_kpi_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each store's summary KPIs exactly as they appear in its report.

    Exact values are rounded half to even. An undefined rate is formatted as '0.00%', and an undefined cost per
    conversion as 'n/a'.
    """
    return kpis.pivot_weeks(weekly_kpis(spark, input_dir)).select(
        "store_id", *alias_columns(kpis.summary_labels())
    )


def weekly_kpi_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill each store's headline KPIs for every possible report end date.

    Returns one row per store and end date of a fully covered 14-day window. This gives new stores an immediate
    report history, and past weeks reflect any restatements.
    """
    return kpis.backfill_weekly_kpis(read_table(spark, input_dir, "stored_metrics"))


def rank_store_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each store's current ratios against those of all other stores.

    Returns one row per store and ratio, with the median across all stores as a benchmark. Only the five
    currency-independent ratios are compared. Rank 1 is the highest value, and ties share a rank.
    """
    return kpis.rank_stores(weekly_kpis(spark, input_dir))


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile weekly order feed revenue with the revenue reported by the traffic and ad platforms.

    Returns one row per store and calendar week, over the dates covered by both orders and traffic. A low
    capture rate suggests broken tracking, and ad-reported revenue close to the total suggests over-attribution.
    """
    return kpis.reconcile_revenue(read_table(spark, input_dir, "stored_metrics"))
