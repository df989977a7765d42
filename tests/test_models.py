"""Tests for the ML models: holdout accuracy, no data leakage and reproducible results."""

import numpy as np
import pytest

from storelens.operators import segments
from storelens.operators.kpis import PEER_RATIOS
from storelens.plans.insights import models
from tests.comparing import to_sorted_rows
from tests.landing import make_fetch, july, run, make_search_row, make_daily_metrics_row

RUN = run(13)


def error_ratio(predicted, baseline, actual) -> float:
    return (predicted - actual).abs().sum() / (baseline - actual).abs().sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_tables):
    forecast_pdf = models.revenue_forecast(spark, sample_tables).toPandas()
    assert (
        error_ratio(
            forecast_pdf.forecast_revenue,
            forecast_pdf.naive_revenue,
            forecast_pdf.actual_revenue,
        )
        <= 0.95
    )
    assert forecast_pdf.forecast_revenue.sum() == pytest.approx(
        forecast_pdf.actual_revenue.sum(), rel=0.2
    )


def test_holdout_revenue_does_not_leak_into_forecast(spark, new_landing):
    def run_forecast(holdout_revenue: float) -> list[tuple]:
        landing = new_landing()
        revenue_by_store = {
            1: [10 + day % 7 for day in range(21)],
            2: [None] * 21,
            3: [-5] * 21,
            4: [10] * 20,
        }
        for store_id, history in revenue_by_store.items():
            values = enumerate(history + [holdout_revenue] * 7)
            landing.add(
                "stored_metrics",
                *[
                    make_daily_metrics_row(store_id, "shopify", day, revenue=v)
                    for day, v in values
                ],
            )
        return to_sorted_rows(
            models.revenue_forecast(spark, landing.folder),
            "store_id",
            "metric_date",
            "forecast_revenue",
        )

    forecasts = run_forecast(0)
    assert forecasts == run_forecast(5000)
    assert [store_id for store_id, _, value in forecasts if value > 0] == [1] * 7
    assert [(store_id, value) for store_id, _, value in forecasts[7:]] == [
        (2, 0)
    ] * 7 + [(3, 0)] * 7


def test_ctr_model_outperforms_constant_rate_baseline(spark, sample_tables):
    scored_pdf = models.search_ctr_model(spark, sample_tables).toPandas()
    assert (
        error_ratio(
            scored_pdf.expected_clicks,
            scored_pdf.baseline_clicks,
            scored_pdf.seo_clicks,
        )
        <= 0.6
    )
    assert scored_pdf.expected_clicks.sum() == pytest.approx(
        scored_pdf.seo_clicks.sum(), rel=0.1
    )
    assert scored_pdf.expected_clicks.between(0, scored_pdf.seo_impressions).all()


@pytest.mark.parametrize("training_clicks", [0, 20])
def test_holdout_clicks_do_not_leak_into_ctr_model(spark, landing, training_clicks):
    landing.add("feed_runs", make_fetch(1, "gsc", RUN))
    landing.add(
        "search_rows",
        make_search_row(
            1, RUN, "2026-07-10", "/a", "lamp", clicks=training_clicks, impressions=100
        ),
        make_search_row(
            1, RUN, "2026-07-10", "/a", "impossible", clicks=500, impressions=100
        ),
        make_search_row(1, RUN, "2026-07-11", "/a", "lamp", clicks=10, impressions=10),
        make_search_row(1, RUN, "2026-07-11", "/a", "unplaced", position=None),
    )
    scored_df = models.search_ctr_model(
        spark, landing.folder, last_training_date=july(10)
    )
    expected = pytest.approx((training_clicks / 10, training_clicks / 10), abs=1e-3)
    assert to_sorted_rows(scored_df, "baseline_clicks", "expected_clicks") == [expected]


def make_ratios_df(spark, points):
    schema = ", ".join(["store_id bigint", *(f"{name} double" for name in PEER_RATIOS)])
    return spark.createDataFrame(
        [(store_id, *map(float, point)) for store_id, point in enumerate(points)],
        schema,
    )


def test_segmentation_recovers_known_clusters_regardless_of_partitioning(spark):
    true_labels = np.arange(100) % 5
    points = np.eye(5)[true_labels] + np.random.default_rng(4).normal(0, 0.02, (100, 5))
    points[:, 4] = 0.3
    stores_df = make_ratios_df(spark, points)
    assignments = to_sorted_rows(
        segments.segment_stores(stores_df), "store_id", "segment"
    )
    assert (
        len({(true_labels[store_id], segment) for store_id, segment in assignments})
        == 5
    )
    assert {segment for _, segment in assignments} == set(range(5))
    assert (
        to_sorted_rows(
            segments.segment_stores(stores_df.repartition(3)), "store_id", "segment"
        )
        == assignments
    )


def test_segmentation_handles_fewer_distinct_points_than_segments(spark):
    assignments = to_sorted_rows(
        segments.segment_stores(make_ratios_df(spark, [[1] * 5, [1] * 5, [2] * 5])),
        "segment",
        "distance",
    )
    assert len({segment for segment, _ in assignments}) == 2
    assert [distance for _, distance in assignments] == pytest.approx([0, 0, 0])


def test_sample_stores_are_assigned_to_nearest_centroid(spark, sample_tables):
    stores_pdf = models.store_segments(spark, sample_tables).toPandas()
    z_scores = (stores_pdf[PEER_RATIOS] - stores_pdf[PEER_RATIOS].mean()) / stores_pdf[
        PEER_RATIOS
    ].std(ddof=0)
    centroids = z_scores.groupby(stores_pdf.segment).mean().to_numpy()
    min_distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (
        len(centroids) == 5
        and np.isclose(min_distances, stores_pdf.distance).mean() >= 0.98
    )
    assert (stores_pdf.distance**2).sum() <= (z_scores.to_numpy() ** 2).sum() / 2
