"""Tests for friction rankings, CRO experiment candidates and alerts."""

import pytest

from storelens.packs import COUNTRY_PACK
from storelens.plans.reporting import documents, friction
from tests.comparing import to_sorted_rows
from tests.landing import covered_days, make_fact, july, store


@pytest.fixture(scope="module")
def week(new_landing):
    """Two stores whose current week runs from 8 to 14 July. Only store 1 has behavior facts."""
    landing = new_landing()
    landing.add(
        "stored_metrics", *covered_days(1, range(1, 15)), *covered_days(2, range(1, 15))
    )
    landing.add(
        "stored_facts",
        make_fact(1, 8, "/errors", sessions=10, error_clicks=3),
        make_fact(1, 8, "/dead", sessions=100, dead_clicks=4),
        make_fact(1, 14, "/quickbacks", sessions=20, quickbacks=5),
        make_fact(1, 14, "/tie", sessions=20, error_clicks=1, dead_clicks=1),
        make_fact(1, 14, "/unvisited", rage_clicks=2),
        make_fact(1, 14, "", sessions=50, rage_clicks=18),
        make_fact(1, 7, "/errors", sessions=10, error_clicks=9),
        make_fact(1, 7, "/dead", sessions=300, quickbacks=15),
        make_fact(1, 7, "/removed", sessions=1),
        make_fact(1, 15, "/later", sessions=999),
        make_fact(1, 14, "/errors", COUNTRY_PACK, sessions=999),
    )
    return landing.folder


def test_summary_filters_to_single_pack_and_current_week(spark, week):
    assert to_sorted_rows(
        friction.friction_summary(spark, week),
        "store_id",
        "status",
        "sessions",
        "rage_click_rate",
    ) == [
        (1, "available", 200, 0.1),
        (2, "evidence_unavailable", 0, None),
    ]


def test_evidence_coverage_lists_missing_dates(spark, week):
    assert to_sorted_rows(
        friction.evidence_coverage(spark, week).drop("current_start", "current_end")
    ) == [
        (1, 2, list(map(july, range(9, 14))), 200, 0.55),
        (2, 0, list(map(july, range(8, 15))), 0, None),
    ]


def test_ranking_breaks_score_ties_by_sessions(spark, week):
    top_pages = to_sorted_rows(
        friction.top_friction_pages(spark, week, limit=3),
        "page_rank",
        "canonical_url",
        "score",
    )
    assert top_pages == [(1, "/dead", 6), (2, "/quickbacks", 6), (3, "/errors", 6)]


def test_cro_candidates_use_highest_rate_per_page_and_ignore_quickbacks(spark, week):
    candidates = friction.cro_candidates(spark, week).toArrow()
    assert to_sorted_rows(
        candidates, "page_rank", "friction", "rate", "priority", "confidence"
    ) == [
        (1, "Dead Click", 0.04, "P2", "high"),
        (3, "Error Click", 0.3, "P1", "medium"),
        (4, "Error Click", 0.05, "P1", "medium"),
    ]
    expected_fact = "/dead on desktop via an unnamed channel had 100 sessions, and its Dead Click rate was 4.00%."
    assert (expected_fact,) in to_sorted_rows(candidates, "fact")


def test_trends_compare_friction_per_session(spark, week):
    trends = dict(
        to_sorted_rows(
            friction.page_friction_changes(spark, week), "canonical_url", "trend"
        )
    )
    assert [trends[page] for page in ("/errors", "/dead", "/removed", "/tie")] == [
        "better",
        "same",
        "gone",
        "new",
    ]


def test_page_friction_filters_by_date_range(spark, week):
    pages_df = friction.page_friction(spark, week, july(7), july(8))
    assert to_sorted_rows(pages_df, "canonical_url", "sessions") == [
        ("/dead", 400),
        ("/errors", 20),
        ("/removed", 1),
    ]


@pytest.fixture(scope="module")
def alerting(new_landing):
    landing = new_landing()
    counts_by_day = {1: (50, 5), 2: (100, 150), 3: (49, 49), 4: (50, 4), 6: (100, 20)}
    landing.add("stores", store(1))
    landing.add(
        "stored_facts",
        *[
            make_fact(1, day, sessions=n, error_clicks=errors)
            for day, (n, errors) in counts_by_day.items()
        ]
    )
    return landing.folder


def test_alert_thresholds_are_inclusive_and_missing_days_are_flagged(spark, alerting):
    alerts_df = documents.daily_alert_report(spark, alerting)
    assert to_sorted_rows(alerts_df, "snapshot_date", "status", "anomaly_rates") == [
        (july(1), "available", [0.1]),
        (july(2), "available", [1.5]),
        (july(3), "available", []),
        (july(4), "available", []),
        (july(5), "evidence_unavailable", []),
        (july(6), "available", [0.2]),
    ]


def test_severe_rate_is_configurable(spark, alerting):
    anomalies_df = friction.friction_anomalies(spark, alerting, severe_rate=0.2)
    assert to_sorted_rows(anomalies_df, "snapshot_date", "top_url_count") == [
        (july(2), 150),
        (july(6), 20),
    ]


def test_consecutive_alerts_are_grouped_into_one_episode(spark, alerting):
    episodes_df = friction.alert_episodes(spark, alerting)
    assert to_sorted_rows(
        episodes_df, "first_date", "alert_days", "peak_rate", "peak_date", "is_open"
    ) == [
        (july(1), 2, 1.5, july(2), False),
        (july(6), 1, 0.2, july(6), True),
    ]
