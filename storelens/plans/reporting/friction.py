"""Friction evidence and alerts from the stored behavior facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import alerts, coverage, friction
from storelens.sources.tables import read_table


def _read_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "stored_facts")


def _windows(spark: SparkSession, input_dir: str) -> DataFrame:
    return coverage.materialize_report_windows(
        read_table(spark, input_dir, "stored_metrics")
    )


def friction_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each store's friction counts and rates for its current report week.

    Only the page pack is read, since all packs describe the same visits. A store without facts in that week
    gets zeros and the status `evidence_unavailable`.
    """
    windows = _windows(spark, input_dir)
    return friction.build_weekly_summary(
        friction.filter_current_week(_read_facts(spark, input_dir), windows), windows
    )


def evidence_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the dates in each report week that have no behavior evidence.

    A report marks its evidence as available if at least one date has data, even if other snapshots are missing.
    """
    windows = _windows(spark, input_dir)
    return friction.compute_evidence_coverage(
        friction.filter_current_week(_read_facts(spark, input_dir), windows), windows
    )


def page_friction(
    spark: SparkSession,
    input_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Aggregate friction by page, device and channel over an inclusive snapshot date range (default: all dates).

    Facts without a page are excluded. Rates are events per session, so they may exceed 1.
    """
    return friction.page_friction(_read_facts(spark, input_dir), first_date, last_date)


def top_friction_pages(
    spark: SparkSession, input_dir: str, limit: int = friction.TOP_PAGES
) -> DataFrame:
    """Rank each store's top page, device and channel slices by friction score for its current report week.

    The score weights counts rather than rates, so the slices that affect the most visitors rank first. Ties
    are broken by session count, descending.
    """
    return friction.get_top_pages(
        friction.filter_current_week(
            _read_facts(spark, input_dir), _windows(spark, input_dir)
        ),
        limit,
    )


def cro_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build prioritised conversion experiment candidates from each store's highest-friction slices.

    Each slice is labelled by its highest rate. Errors get priority P1, and dead or rage clicks P2; confidence is
    high at 100 or more sessions. The observation, the inference and the validation method are reported separately.
    """
    return friction.build_experiment_candidates(
        top_friction_pages(spark, input_dir)
    ).drop("key_metric")


def page_friction_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify the week-over-week change in each page's friction.

    Pages are compared by friction score per session to control for traffic volume. A page present in only
    one of the two weeks is `new` or `gone`.
    """
    return friction.compute_page_changes(
        _read_facts(spark, input_dir), _windows(spark, input_dir)
    )


def campaign_friction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate friction and engagement by traffic source, medium and campaign.

    Labels are not normalised, and averages are weighted by sessions. High friction for a campaign suggests
    a mismatch between its ads and the landing page.
    """
    return friction.compute_campaign_friction(_read_facts(spark, input_dir))


def country_device_friction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate errors by country and device, with subtotals, to locate regional or device-specific issues.

    `grain` gives each row's aggregation level: country and device, country, device or the whole store.
    """
    return friction.compute_country_device_friction(_read_facts(spark, input_dir))


def friction_anomalies(
    spark: SparkSession, input_dir: str, severe_rate: float = alerts.SEVERE_RATE
) -> DataFrame:
    """List every store, date and measure that reached the severe threshold, with the top contributing page.

    Returns the anomalies from the daily alerts as flat rows, for dashboards and paging rules.
    """
    return alerts.anomalies(_read_facts(spark, input_dir), severe_rate)


def alert_episodes(
    spark: SparkSession, input_dir: str, severe_rate: float = alerts.SEVERE_RATE
) -> DataFrame:
    """Merge daily alerts into episodes, so that a persistent issue is reported once with its duration and peak.

    An episode is a sequence of consecutive dates on which one measure was severe. `is_open` is true if it includes
    the store's latest snapshot.
    """
    return alerts.episodes(_read_facts(spark, input_dir), severe_rate)
