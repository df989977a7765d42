"""Tests for order history and for search jobs with no SQL equivalent, checked against brute-force results."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, lit

from storelens.operators import components
from storelens.operators.search import estimate_reach
from storelens.plans.insights import marketing, orders, search
from tests.comparing import to_sorted_rows
from tests.landing import (
    make_ad_row,
    make_fetch,
    make_order,
    make_order_page,
    run,
    make_search_row,
    store,
)

RUN, DAY = run(13), "2026-07-11"


def test_order_history_adds_version_on_each_change(spark, landing):
    statuses = {10: None, 11: None, 12: "PAID", 14: "PAID", 15: None}
    landing.add("stores", store(1))
    landing.add(
        "feed_runs", *[make_fetch(1, "shopify", run(day)) for day in range(10, 16)]
    )
    pages = [
        make_order_page(
            1, run(day), make_order("a", run(9), displayFinancialStatus=status)
        )
        for day, status in statuses.items()
    ]
    landing.add(
        "order_pages", *pages, make_order_page(1, run(13), make_order(None, run(9)))
    )
    history_df = orders.order_change_history(spark, landing.folder)
    assert to_sorted_rows(
        history_df,
        "version_no",
        "financial_status",
        "valid_from",
        "valid_to",
        "sightings",
    ) == [
        (1, None, run(10), run(12), 2),
        (2, "PAID", run(12), run(15), 2),
        (3, None, run(15), None, 1),
    ]


def test_campaign_performance_deduplicates_restated_days_and_groups_by_campaign_id(
    spark, landing
):
    landing.add(
        "feed_runs", *[make_fetch(1, "google_ads", run(day)) for day in (12, 13)]
    )
    landing.add(
        "ad_rows",
        make_ad_row(1, run(12), "2026-07-10", (1, "Old name"), clicks=1),
        make_ad_row(1, run(12), DAY, (1, "Old name"), clicks=100),
        make_ad_row(1, run(13), "20260711", (1, "New name"), clicks=2),
        make_ad_row(1, run(13), DAY, None, clicks=4),
        make_ad_row(1, run(14), DAY, (1, "Unlisted"), clicks=100),
    )
    totals_df = marketing.campaign_performance(spark, landing.folder).filter(
        "grain <> 'ad_group'"
    )
    assert to_sorted_rows(
        totals_df, "grain", "campaign_id", "campaign_name", "ad_clicks"
    ) == [
        ("campaign", None, None, 4),
        ("campaign", 1, "New name", 3),
        ("store", None, None, 7),
    ]


def test_order_quantiles_are_within_one_percent_rank_error(spark, landing):
    rng = random.Random(1)
    prices = {1: [round(rng.lognormvariate(4, 1), 2) for _ in range(3000)], 2: [0.0]}
    landing.add("stores", *map(store, prices))
    for store_id, amounts in prices.items():
        store_orders = [
            make_order(str(i), run(11), amount or "n/a")
            for i, amount in enumerate(amounts)
        ]
        landing.add(
            "feed_runs",
            make_fetch(store_id, "shopify", RUN),
            make_fetch(store_id, "shopify", run(12)),
        )
        landing.add(
            "order_pages",
            make_order_page(store_id, RUN, *store_orders, make_order("", run(11), 9e6)),
        )
        landing.add(
            "order_pages",
            make_order_page(store_id, run(12), make_order("0", run(11), 9e6)),
        )
    prices[None] = prices[1] + prices[2]
    actual = to_sorted_rows(
        orders.order_value_quantiles(spark, landing.folder).drop("currency")
    )
    assert [row[0] for row in actual] == [None, 1, 2]
    for store_id, count, mean, *quantiles in actual:
        sorted_prices = sorted(prices[store_id])
        assert (count, mean) == pytest.approx(
            (len(sorted_prices), sum(sorted_prices) / len(sorted_prices))
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = math.ceil((probability + 0.01) * count)
            assert value in sorted_prices[min_rank - 1 : max_rank]


@pytest.fixture(scope="module")
def sightings():
    """Return (store, page, query, impressions) rows with random edges, a long chain and one high-degree query."""
    rng = random.Random(2)
    random_edges = [
        (1, f"/{rng.randrange(300)}", f"q{rng.randrange(400)}", rng.randrange(9))
        for _ in range(400)
    ]
    chain_pages = rng.sample(range(200), 200)
    chain_edges = [
        (2, f"/{page}", f"q{i + offset}", 1)
        for i, page in enumerate(chain_pages)
        for offset in (0, 1)
    ]
    return (
        random_edges
        + random_edges[:50]
        + chain_edges
        + [(3, f"/{page}", "lamp", 1) for page in range(4000)]
    )


@pytest.fixture(scope="module")
def search_folder(new_landing, sightings):
    landing = new_landing()
    landing.add(
        "feed_runs", *[make_fetch(store_id, "gsc", RUN) for store_id in (1, 2, 3, 4)]
    )
    detail_rows = [
        make_search_row(store_id, RUN, DAY, page, query, impressions=n)
        for store_id, page, query, n in sightings
    ]
    landing.add(
        "search_rows",
        *detail_rows,
        make_search_row(4, RUN, DAY, "", ""),
        make_search_row(4, RUN, DAY, None),
    )
    return landing.folder


@pytest.mark.parametrize("links_at_a_time", [10_000, 300, 7])
def test_page_groups_match_brute_force_connected_components(
    spark, search_folder, sightings, monkeypatch, links_at_a_time
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", links_at_a_time
    )
    monkeypatch.setattr(components, "BATCHES_PER_CONTRACTION", 1)
    group_by_page = {}
    pages_by_query = defaultdict(set)
    for store_id, page, query, _ in sightings:
        pages_by_query[store_id, query].add((store_id, page))
    for pages in pages_by_query.values():
        merged = frozenset().union(
            pages, *(group_by_page.get(page, ()) for page in pages)
        )
        group_by_page.update(dict.fromkeys(merged, merged))
    expected = []
    for group in set(group_by_page.values()):
        rows = [row for row in sightings if row[:2] in group]
        group_stats = (
            min(group)[1],
            len(group),
            len({row[2] for row in rows}),
            sum(row[3] for row in rows),
        )
        expected += [(*page, *group_stats) for page in group]
    assert to_sorted_rows(
        search.search_page_groups(isolated_spark, search_folder)
    ) == sorted(expected)


def test_frequent_queries_match_exact_counts(spark, search_folder, sightings):
    weights = Counter()
    for *_, query, impressions in sightings:
        weights[query] += impressions
    expected = [
        (query, n, weights.total())
        for query, n in weights.items()
        if n >= 0.0015 * weights.total()
    ]
    assert 1 < len(expected) < len(weights)
    assert to_sorted_rows(
        search.frequent_search_queries(spark, search_folder)
    ) == sorted(expected)


def test_reach_is_estimated_within_five_percent(spark, search_folder, sightings):
    actual = to_sorted_rows(search.search_reach_approx(spark, search_folder))
    assert [row[:2] for row in actual] == [
        (None, 4852),
        (1, 450),
        (2, 400),
        (3, 4000),
        (4, 2),
    ]
    for store_id, _, page_count, query_count in actual:
        rows = [row for row in sightings if store_id in (None, row[0])]
        exact_counts = (len({row[1] for row in rows}), len({row[2] for row in rows}))
        assert (page_count, query_count) == pytest.approx(exact_counts, rel=0.05)


def test_reach_estimate_is_independent_of_row_order_and_duplicates(spark):
    def compute_estimates(copies: int, partitions: int) -> list[tuple]:
        page_id = col("id") % 90_000
        keys = array(
            lit(DAY), page_id.cast("string"), (page_id % 50_000).cast("string")
        )
        df = spark.range(90_000 * copies, numPartitions=partitions)
        df = df.select(
            (page_id % 3).alias("store_id"),
            lit("detail").alias("record_type"),
            keys.alias("row_keys"),
        )
        return to_sorted_rows(estimate_reach(df).drop("detail_rows"))

    baseline = compute_estimates(copies=1, partitions=1)
    assert baseline[0][1:] == pytest.approx((90_000, 50_000), rel=0.05)
    assert compute_estimates(copies=3, partitions=7) == baseline
