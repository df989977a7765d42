"""Detect KPIs in a published weekly report that later runs have restated, and any resulting trend changes.

Window partitions here are bounded by one store's two weeks or its 38 KPI values, regardless of store size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from storelens.feeds import FEED_NAMES, FEED_BY_MEASURE
from storelens.functions.columns import first_matching_label
from storelens.operators import daily, kpis

# Tolerance for treating two values as equal, relative to the larger magnitude.
TOLERANCE = 1e-9
KPIS = [*kpis.SUMS, *kpis.RATIOS]

_VERSIONS = ["published", "corrected"]
_WEEK_KEY = ["store_id", "period", "period_start", "period_end"]


def _values_differ(left: Column, right: Column) -> Column:
    exceeds_tolerance = F.abs(left - right) > TOLERANCE * greatest(
        F.abs(left), F.abs(right)
    )
    return coalesce(exceeds_tolerance, left.isNull() != right.isNull())


def _trend(value: str) -> Column:
    """Return a KPI's week-over-week trend label."""
    kpi_window = Window.partitionBy("store_id", "kpi")
    current, prior = (
        F.max(when(col("period") == week, col(value))).over(kpi_window)
        for week in kpis.WEEKS
    )
    rules = {
        "unknown": current.isNull() | prior.isNull(),
        "flat": ~_values_differ(current, prior),
        "up": current > prior,
    }
    return first_matching_label(rules, otherwise="down")


def _collect_runs_by_feed(incoming: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the contributing run IDs per store and week, one column per feed. Each set covers at most seven days."""
    day = col("metric_date")
    period = (
        when(day >= col("current_start"), "current")
        .otherwise("previous")
        .alias("period")
    )
    days = incoming.join(windows, "store_id").filter(
        day.between(col("previous_start"), col("current_end"))
    )
    run_ids = [
        collect_set(when(col("feed") == feed, col("run_id"))).alias(feed)
        for feed in FEED_NAMES
    ]
    return days.groupBy("store_id", period).agg(*run_ids)


def _kpi_comparison(kpi: str) -> Column:
    feeds = [FEED_BY_MEASURE[measure].name for measure in kpis.RATIOS.get(kpi, [kpi])]
    return struct(
        lit(kpi).alias("kpi"),
        *[col(version)[kpi].alias(f"{version}_value") for version in _VERSIONS],
        sort_array(array_distinct(concat(*feeds))).alias("run_ids"),
    )


def find_restated_kpis(
    stored: DataFrame, incoming: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return one row per store, report week and KPI whose value changes when `incoming` is upserted into `stored`."""

    def compute_kpis(metrics: DataFrame, version: str) -> DataFrame:
        return kpis.compute_weekly_kpis(metrics, windows).select(
            *_WEEK_KEY, struct(*KPIS).alias(version)
        )

    joined = compute_kpis(stored, "published").join(
        compute_kpis(daily.merge_daily_rows(stored, incoming), "corrected"), _WEEK_KEY
    )
    joined = joined.join(
        _collect_runs_by_feed(incoming, windows), ["store_id", "period"], "left"
    )
    kpi_rows = joined.select(*_WEEK_KEY, inline(array(*map(_kpi_comparison, KPIS))))
    values = [f"{name}_value" for name in _VERSIONS]
    trends = [f"{name}_trend" for name in _VERSIONS]
    changed = kpi_rows.withColumns(dict(zip(trends, map(_trend, values)))).filter(
        _values_differ(*map(col, values))
    )
    return changed.select(
        "store_id",
        "period",
        "kpi",
        "period_start",
        "period_end",
        *values,
        "run_ids",
        *trends,
    )


def build_correction_notices(restated: DataFrame, windows: DataFrame) -> DataFrame:
    """Build one notice per affected store with its `window`, `corrections` and the KPIs with `changed_trends`."""
    trend_changed = col("published_trend") != col("corrected_trend")
    corrections = restated.groupBy("store_id").agg(
        sort_array(collect_list(struct(*restated.drop("store_id").columns))).alias(
            "corrections"
        ),
        sort_array(collect_set(when(trend_changed, col("kpi")))).alias(
            "changed_trends"
        ),
    )
    window = struct(*windows.drop("store_id").columns).alias("window")
    return windows.select("store_id", "current_end", window).join(
        corrections, "store_id"
    )
