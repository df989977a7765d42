"""Test BM25 top-k search against a brute-force reference that scores every document."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from storelens import statements
from storelens.llm import queries
from storelens.llm.lexical_search import (
    BM25Scoring,
    PostingList,
    score_top_k,
    build_index,
    search,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_conflicting_columns,
    random_words,
)


def reference_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_search(docs, items, k, k1_tenths=12, b_percent=25):
    doc_term_freqs = [
        (doc_id, Counter(reference_terms(text)))
        for doc_id, text in docs
        if reference_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    total_length = sum(tf.total() for _, tf in doc_term_freqs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def score_document(tf, query):
        length_norm = k1_tenths * (
            100
            - b_percent
            + b_percent * tf.total() * len(doc_term_freqs) // total_length
        )
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + length_norm))
            for t in reference_terms(query)
            if t in tf
        )

    results = []
    for item_id, query in items:
        top_k = sorted(
            (-score_document(tf, query), doc_id is None, doc_id or 0, doc_id)
            for doc_id, tf in doc_term_freqs
        )[:k]
        results += [
            (item_id, rank, row[3], -row[0])
            for rank, row in enumerate(top_k, 1)
            if row[0]
        ]
    return results


def test_pruning_preserves_top_k_on_random_posting_lists():
    rng = np.random.default_rng(1)
    for _ in range(500):
        k = rng.integers(1, 6)
        min_score = rng.choice([1, 1, 30])
        scores = np.zeros(40, np.int64)
        weighted_postings = []
        for size in np.sort(rng.integers(1, 41, rng.integers(8))):
            docs = np.sort(rng.choice(40, size, replace=False))
            impacts = rng.integers(4, size=size)
            weighted_postings.append(
                (PostingList(docs, impacts, impacts.max()), 40 // size)
            )
            scores[docs] += 40 // size * impacts
        expected = np.flatnonzero(scores >= max(min_score, np.sort(scores)[-k]))
        assert sorted(zip(*score_top_k(weighted_postings, 40, k, min_score))) == list(
            zip(expected, scores[expected])
        )


def test_frequent_term_is_probed_only_for_remaining_candidates():
    class SpyArray(np.ndarray):
        def __getitem__(self, indices):
            probed_indices.extend(indices)
            return np.asarray(self)[indices]

    probed_indices = []
    rare_postings = PostingList(np.array([5, 70, 900]), np.array([9, 1, 9]), 9)
    frequent_postings = PostingList(
        np.arange(1000), np.ones(1000, np.int64).view(SpyArray), 1
    )
    docs, scores = score_top_k(
        [(rare_postings, 100), (frequent_postings, 2)], 1000, k=2
    )
    assert (docs.tolist(), scores.tolist(), probed_indices) == (
        [5, 900],
        [902, 902],
        [5, 900],
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    vocabulary = random_words(400, "vocabulary")
    weights = [1 / n for n in range(1, 401)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Snake_case, KEBAB-case; x9 É",
        random_sentence(40_000, "long"),
        *["same words here"] * 30,
    ]
    rows = zip(rng.sample(range(1000), len(texts)), texts)
    return [*rows, (None, "same words here"), (2000, "one"), (2000, "one")]


@pytest.fixture(scope="module")
def index(spark, corpus):
    return build_index(
        with_conflicting_columns(documents(spark, corpus), "terms", "score"),
        segment_bytes=4000,
    )


@pytest.mark.parametrize(
    "k, scoring, block_terms",
    [(5, BM25Scoring(), 150), (40, BM25Scoring(20, 100), 10**6)],
)
def test_ranking_matches_reference_across_segments_and_blocks(
    spark, corpus, index, k, scoring, block_terms
):
    texts = [
        *(text for _, text in corpus[:20]),
        *EDGE_CASE_TEXTS,
        "SAME same, here",
        "case é É",
        "unheard",
    ]
    items = list(enumerate([*texts, random_sentence(3000, "long")]))
    queries_df = with_conflicting_columns(
        documents(spark, items + items[:3], "item_id"), "rank", "term"
    )
    expected = reference_search(corpus, items, k, scoring.k1_tenths, scoring.b_percent)
    assert (
        to_sorted_rows(search(index, queries_df, k, scoring, block_terms)) == expected
    )


def test_merges_queries_with_same_id_when_searching_persisted_index(
    spark, corpus, index, output_dir
):
    index.write.parquet(output_dir)
    results_df = search(
        spark.read.parquet(output_dir),
        documents(spark, [(None, "one"), (None, "words")], "item_id"),
    )
    assert to_sorted_rows(results_df) == reference_search(
        corpus, [(None, "one words")], 20
    )


@pytest.mark.parametrize(
    "docs, items",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_returns_no_rows_for_empty_index_or_queries(spark, docs, items):
    results_df = search(
        build_index(documents(spark, docs)), documents(spark, items, "item_id")
    )
    assert (
        results_df.columns == ["item_id", "rank", "doc_id", "score"]
        and results_df.count() == 0
    )


def test_skips_segments_without_terms(spark):
    docs = [(1, ""), (2, "b"), (3, "a")]
    results_df = search(
        build_index(documents(spark, docs), segment_bytes=1),
        documents(spark, [(1, "a")], "item_id"),
    )
    assert to_sorted_rows(results_df) == reference_search(docs, [(1, "a")], 20)


def test_sample_corpus_rankings_match_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_tables}/{table}.parquet'"
            )
        expected = connection.sql(
            statements.build_statement("bm25_rankings")
        ).to_arrow_table()
    actual = queries.benchmark_rankings(spark, sample_tables).toArrow()
    assert actual.schema.types == expected.schema.types and to_sorted_rows(
        actual
    ) == to_sorted_rows(expected)
