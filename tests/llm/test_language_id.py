"""Test language identification against reference rank-order profiles and check held-out accuracy."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from storelens.llm import ngrams, queries
from storelens.llm.language_id import identify_languages, learn_profiles
from storelens.llm.ngrams import NgramCounts
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    random_sentence,
    with_conflicting_columns,
)

SAMPLES = [
    (
        "en",
        "The weather was fine, so they walked through the old town with their children.",
    ),
    (
        "de",
        "Das Wetter war schön, und sie gingen mit ihren Kindern durch die alte Stadt.",
    ),
    ("ru", "Погода была хорошая, и они гуляли с детьми по старому городу."),
    ("zh", "天气很好，他们带着孩子们在老城里散步。"),
]


def reference_ngram_counts(text, max_n=5):
    padded = [
        f"_{word}_"
        for word in regex.findall(
            r"[\pL\pM]+", "".join(char.lower()[0] for char in text or "")
        )
    ]
    spans = (
        (word, start, n)
        for word in padded
        for n in range(1, max_n + 1)
        for start in range(len(word) - n + 1)
    )
    return Counter(
        ngram for word, start, n in spans if (ngram := word[start : start + n]) != "_"
    )


def reference_ngram_ranks(counts, size):
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size], 1
        )
    }


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.mark.parametrize("stretch, longest", [(1 << 19, 5), (7, 5), (3, 1), (50, 3)])
def test_ngram_counts_and_ranks_are_exact_for_any_chunk_size(
    monkeypatch, stretch, longest
):
    monkeypatch.setattr(ngrams, "STRETCH_CHARS", stretch)
    rng = random.Random(stretch)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices("aAbé_ 7日\n", k=rng.randrange(40))) for _ in range(30)),
    ]
    ngram_counts = NgramCounts.of(texts, np.arange(len(texts)), longest)
    actual = {
        (row, ngram_counts.spelled[ngram_id]): rank + 1
        for row, ngram_id, rank in zip(*ngram_counts.most_frequent(25))
    }
    expected_ranks = (
        reference_ngram_ranks(reference_ngram_counts(text, longest), 25)
        for text in texts
    )
    assert actual == {
        (row, ngram): rank
        for row, ranks in enumerate(expected_ranks)
        for ngram, rank in ranks.items()
    }
    assert ngram_counts.counts.sum() == sum(
        reference_ngram_counts(text, longest).total() for text in texts
    )


def test_profiles_and_distances_match_reference(spark):
    training_rows = [
        *SAMPLES,
        SAMPLES[0],
        ("xx", random_sentence(300, 1)),
        (None, "unlabelled"),
        ("mute", None),
        ("mute", "123"),
    ]
    counts = defaultdict(Counter)
    for lang, text in training_rows:
        counts[lang] += reference_ngram_counts(text)
    expected = {
        lang: reference_ngram_ranks(counts[lang], 120)
        for lang in sorted(filter(None, counts))
        if counts[lang]
    }
    profiles = learn_profiles(
        with_conflicting_columns(
            make_labelled_df(spark, training_rows), "ngram", "rank"
        ),
        size=120,
    )
    assert to_sorted_rows(profiles.ranks) == sorted(
        (lang, *entry) for lang, ranks in expected.items() for entry in ranks.items()
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "42 \u0301",
        "THEIR TOWN",
        "die Kinder",
        "город",
        "孩子",
        "the " * 9000 + random_sentence(90_000, 2),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "one"), (3, "one")]),
        "score",
        "verdict",
    )
    predictions = as_dicts(identify_languages(docs_df, profiles, document_size=50))
    assert len(predictions) == len(texts) + 2 and {
        row["verdict"] for row in predictions
    } == {"given"}
    for row in predictions:
        if not regex.search(r"\pL", row["text"] or ""):
            assert (row["lang_pred"], row["score"], row["margin"]) == ("und", 0, 0)
            continue
        doc_ranks = reference_ngram_ranks(reference_ngram_counts(row["text"]), 50)
        scores = {
            lang: 1
            - sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 120
                for ngram, rank in doc_ranks.items()
            )
            / (120 * len(doc_ranks))
            for lang, ranks in expected.items()
        }
        second_best, best = sorted(scores.values())[-2:]
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert (row["score"], row["margin"]) == pytest.approx(
            (best, best - second_best)
        )
    lang_by_text = {row["text"]: row["lang_pred"] for row in predictions}
    assert [lang_by_text[text] for text in texts[-5:]] == ["en", "de", "ru", "zh", "xx"]


def test_breaks_ties_by_language_name(spark):
    profiles = learn_profiles(
        make_labelled_df(spark, [("b", "same text"), ("a", "same text")])
    )
    assert to_sorted_rows(
        identify_languages(documents(spark, [(1, "Same text")]), profiles)
    ) == [(1, "Same text", "a", 1, 0)]


def test_handles_empty_profiles_and_empty_input(spark):
    profiles = learn_profiles(make_labelled_df(spark, []))
    assert to_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), profiles).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, sample_tables):
    ground_truth = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "lang"]
    ).to_pylist()
    predictions = collect_by_id(queries.document_languages(spark, sample_tables))
    held_out = [
        row for row in ground_truth if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(ground_truth) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
