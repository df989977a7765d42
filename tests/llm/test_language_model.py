"""Test cross-entropy difference against pure Python reference models and check its ranking of held-out documents."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from storelens.llm import queries, totals
from storelens.llm.language_model import cross_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    load_sample_texts,
    with_conflicting_columns,
    random_words,
)


def reference_losses(texts, is_target, folds, order, min_share, prior_weight):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    word_counts = Counter(
        word
        for words, in_target in zip(tokenized, is_target)
        if in_target
        for word in words
    )
    vocabulary = {
        word
        for word, count in word_counts.items()
        if count >= max(2, min_share * word_counts.total())
    }
    padded = [
        [" "] * (order - 1)
        + [word if word in vocabulary else "\t" for word in words]
        + [" "]
        for words in tokenized
    ]
    doc_ngrams = [
        [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]
        for tokens in padded
    ]
    ngram_counts = [
        Counter(ngram[start:] for ngram in ngrams for start in range(order))
        for ngrams in doc_ngrams
    ]
    context_counts = [
        Counter(ngram[start:-1] for ngram in ngrams for start in range(order))
        for ngrams in doc_ngrams
    ]

    def aggregate_counts(training_mask, held_out_fold):
        ngram_totals = Counter()
        context_totals = Counter()
        for i, fold in enumerate(folds):
            if training_mask[i] and fold != held_out_fold:
                ngram_totals.update(ngram_counts[i])
                context_totals.update(context_counts[i])
        return ngram_totals, context_totals

    def compute_losses(training_mask):
        models = {fold: aggregate_counts(training_mask, fold) for fold in set(folds)}
        target_sizes = {
            fold: aggregate_counts(is_target, fold)[1][()] for fold in models
        }
        for ngrams, fold in zip(doc_ngrams, folds):
            ngram_totals, context_totals = models[fold]
            bits = 0
            scale = target_sizes[fold] / context_totals[()]
            for ngram in ngrams:
                probability = 1 / (len(vocabulary) + 2)
                for suffix in (ngram[start:] for start in reversed(range(order))):
                    ngram_count = ngram_totals[suffix]
                    context_count = context_totals[suffix[:-1]]
                    probability = (scale * ngram_count + prior_weight * probability) / (
                        scale * context_count + prior_weight
                    )
                bits -= math.log2(probability)
            yield bits / len(ngrams)

    return list(
        zip(
            map(len, doc_ngrams),
            compute_losses(is_target),
            compute_losses([True] * len(texts)),
        )
    )


@pytest.mark.parametrize("order, senders_per_task", [(1, 100), (2, 100), (3, 2)])
def test_losses_match_reference_models(spark, monkeypatch, order, senders_per_task):
    monkeypatch.setattr(totals, "MAX_SENDERS_PER_TASK", senders_per_task)
    rng = random.Random(1)
    vocabulary = random_words(300, "vocabulary")
    weights = [1 / rank for rank in range(1, 301)]
    sizes = [60_000, *(rng.randrange(80) for _ in range(80))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes),
    ]
    texts += texts[-4:] * 2
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "is_target", "score"
    )
    is_target = when(col("doc_id") % 3 == 0, True)
    actual = collect_by_id(
        cross_entropy_difference(
            docs_df, is_target, order, 0.003, prior_weights=(2, 100), block_bytes=4000
        )
    )
    target_mask = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    folds = [actual[doc_id].pop("fold") for doc_id in range(len(texts))]
    assert len({(text or "", fold) for text, fold in zip(texts, folds)}) == len(
        {text or "" for text in texts}
    )
    losses_by_prior = [
        reference_losses(texts, target_mask, folds, order, 0.003, prior_weight)
        for prior_weight in (2, 100)
    ]
    expected = min(
        losses_by_prior,
        key=lambda losses: sum(
            token_count * loss for token_count, loss, _ in losses[::3]
        ),
    )
    for doc_id, (token_count, target_loss, background_loss) in enumerate(expected):
        assert list(actual[doc_id].values()) == pytest.approx(
            [
                doc_id,
                token_count,
                target_loss,
                background_loss,
                target_loss - background_loss,
            ]
        )


def test_large_target_vocabulary_includes_all_words_seen_twice(spark):
    vocab_size = 1_100_000
    docs_df = documents(
        spark, enumerate([" ".join(f"w{i}" for i in range(vocab_size))] * 2)
    )
    # Duplicates share a fold, so the model that scores them is uniform over the vocabulary plus the UNK and EOS tokens.
    losses = [
        row["target_loss"]
        for row in as_dicts(cross_entropy_difference(docs_df, lit(True)))
    ]
    assert losses == pytest.approx([math.log2(vocab_size + 2)] * 2, abs=1e-7)


def test_near_duplicates_share_a_fold_and_folds_are_balanced(spark):
    originals = [random_words(200, seed) for seed in range(400)]
    near_duplicates = [[*words[:50], "changed", *words[51:]] for words in originals]
    docs_df = documents(spark, enumerate(map(" ".join, originals + near_duplicates)))
    folds = [
        row["fold"]
        for _, row in sorted(
            collect_by_id(cross_entropy_difference(docs_df, lit(True))).items()
        )
    ]
    assert (
        sum(
            original_fold == duplicate_fold
            for original_fold, duplicate_fold in zip(folds[:400], folds[400:])
        )
        > 380
    )
    assert all(25 < folds[:400].count(fold) < 75 for fold in range(totals.FOLDS))


def test_handles_duplicate_rows_and_null_ids_with_empty_target(spark):
    rows = as_dicts(
        cross_entropy_difference(
            documents(spark, [(None, "a b"), (None, "a b")]), lit(False)
        )
    )
    assert [tuple(row.values()) for row in rows] == [
        (None, 3, 1.0, 1.0, 0.0, rows[0]["fold"])
    ] * 2


def test_handles_empty_input(spark):
    assert cross_entropy_difference(documents(spark, []), lit(True)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark, sample_tables):
    """Return the labelled sample documents with scores, flagging those that share most shingles with other texts."""
    scores = queries.target_likeness(spark, sample_tables).toArrow()
    texts = load_sample_texts(sample_tables)
    assert len(scores) == len(texts)
    shingles_by_text = {
        text: set(zip(*(text.split()[shift:] for shift in range(5))))
        for text in texts.values()
    }
    doc_freqs = Counter(
        shingle for shingles in shingles_by_text.values() for shingle in shingles
    )
    has_near_duplicate = {
        text: 2 * sum(doc_freqs[shingle] > 1 for shingle in shingles) > len(shingles)
        for text, shingles in shingles_by_text.items()
    }
    labelled_pdf = scores.join(
        pq.read_table(f"{sample_tables}/labels.parquet"), "doc_id"
    ).to_pandas()
    return labelled_pdf.assign(
        has_near_copy=labelled_pdf.doc_id.map(texts).map(has_near_duplicate)
    )


def pairwise_ranking_accuracy(labelled_pdf):
    good_scores, bad_scores = (
        labelled_pdf.score[labelled_pdf.quality == quality].to_numpy()
        for quality in (1, 0)
    )
    return (good_scores[:, None] < bad_scores).mean()


def test_high_quality_documents_score_lower_excluding_near_duplicates(labelled):
    assert pairwise_ranking_accuracy(labelled[~labelled.has_near_copy]) > 0.9


def test_high_quality_documents_score_lower_on_sample_corpus(labelled):
    assert pairwise_ranking_accuracy(labelled) > 0.9
