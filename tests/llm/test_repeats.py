"""Test repeated passage removal against a brute-force window search, and its k-way merge against a plain sort."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from storelens.llm import loser_tree, queries, repeats
from storelens.llm.arrays import lengths_to_offsets
from storelens.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    random_sentence,
    load_sample_texts,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, window):
    """Yield the maximal removed spans and the remaining bytes for each row."""
    contents = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, content in sorted(contents, reverse=True):
        min_id_by_window.update(
            (content[start : start + window], doc_id)
            for start in range(len(content) - window + 1)
        )
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if min_id_by_window[content[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = b"".join(
            content[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes


def assert_matches_reference(spark, rows, window=50, **options):
    actual = as_dicts(remove_repeats(documents(spark, rows), window, **options))
    expected = dict(zip(rows, reference_remove_repeats(rows, window)))
    assert len(actual) == len(rows)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["doc_id"], row["text"]], row[
            "doc_id"
        ]


def make_overlapping_texts(count):
    """Yield texts that mix random words with excerpts from one source, many of them close to the window length."""
    rng = random.Random(1)
    source = random_sentence(300, "source")
    for doc_id in rng.sample(range(-count, count), count):
        excerpts = [
            source[(start := rng.randrange(1500)) : start + rng.randint(35, 70)]
            for _ in range(4)
        ]
        yield doc_id, "".join(
            excerpt + random_sentence(rng.randrange(4), rng.random())[:-1]
            for excerpt in excerpts
        )


@pytest.mark.parametrize("window", [16, 50])
def test_overlapping_and_borderline_repeats_match_reference(spark, window):
    assert_matches_reference(
        spark, list(make_overlapping_texts(150)), window, bucket_suffixes=300
    )


def test_hot_phrase_is_split_across_buckets_and_merged_twice(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_RANGES", 3)
    phrase = "a phrase that every one of the documents has"
    rows = [
        (
            doc_id,
            f"{random_sentence(2, doc_id % 300)}{phrase}{random_sentence(2, -(doc_id % 200))}",
        )
        for doc_id in range(900)
    ]
    texts_df = documents(spark, rows).select(
        "doc_id", lit(0), col("text").cast("binary")
    )
    plan = repeats._plan_sort(
        texts_df.toDF("doc", "variant", "content"), 900 * 70, 50, 500
    )
    assert len(plan.hot_seeds) > 0 and plan.parts > 1
    assert_matches_reference(spark, rows, bucket_suffixes=500)


@pytest.mark.parametrize("max_ranges", [2, 100])
def test_duplicate_and_null_ids_only_drop_passages_seen_in_smaller_ids(
    spark, monkeypatch, max_ranges
):
    monkeypatch.setattr(repeats, "MAX_RANGES", max_ranges)
    passage = random_sentence(40, "passage")
    rows = [(1, passage[20:95]), (7, passage[150:]), (None, "ab" * 400)]
    for doc_id, shared_text in ((5, passage[:200]), (None, passage)):
        rows += [
            (
                doc_id,
                f"{random_sentence(i % 7, i)}{shared_text}{random_sentence(2, -i)}",
            )
            for i in range(90)
        ]
    assert_matches_reference(spark, rows, bucket_suffixes=600)


def test_sorted_run_deduplicates_passage_across_texts_with_same_id():
    passage = random_sentence(40, "passage").encode()
    plan = repeats._SuffixSort(
        50, 100_000, np.empty(0, "S1"), 1, np.empty(0, "S1"), ids_repeat=True
    )

    def count_emitted_suffixes(num_texts):
        batch = pa.record_batch(
            {
                "doc": [5] * num_texts,
                "variant": list(range(num_texts)),
                "content": [passage] * num_texts,
            }
        )
        return len(plan._merge(pa.Table.from_batches(plan.sort_runs([batch])))[0])

    # 150 texts still fit in a single chunk; a chunk boundary would split a suffix.
    assert count_emitted_suffixes(150) == count_emitted_suffixes(1) > 0


def test_handles_edge_case_long_and_duplicate_rows(spark):
    shared_text = random_sentence(40, "shared")
    long_text = random_sentence(30_000, "long")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, shared_text),
        (10, shared_text),
        (10, "other " + shared_text),
        (11, shared_text * 3),
    ]
    rows += [
        (None, shared_text),
        (None, long_text),
        (12, long_text),
        (13, long_text[70_000:140_000] + "é"),
        (11, random_sentence(50, "own") * 2),
    ]
    rows += [
        (14, "a" * 30_000),
        (15, "a" * 50 + "\0" * 49),
        (16, "\0" * 60),
        (17, "\0" * 50),
        (18, "é" * 24 + "ö"),
    ]
    assert_matches_reference(
        spark, [*rows, (19, "x" + "é" * 25), (20, "x" + "é" * 24 + "ö")]
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    row = collect_by_id(
        remove_repeats(
            with_conflicting_columns(
                documents(spark, [(1, "short")]), "key", "content", "N_Bytes"
            )
        )
    )[1]
    assert (row["key"], row["content"], row["n_bytes"], row["kept_bytes"]) == (
        "given",
        "given",
        5,
        b"short",
    )


def test_sample_corpus_matches_reference(spark, sample_tables):
    texts = load_sample_texts(sample_tables)
    actual = collect_by_id(queries.repeated_passages(spark, sample_tables))
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), reference_remove_repeats(texts.items(), 50)
    ):
        size = len(text.encode())
        expected = [
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert list(actual[doc_id].values()) == expected


def reference_lcp_array(strings):
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def merge_sorted_runs(runs):
    rows = np.frombuffer(b"".join(map(b"".join, runs)), np.uint8).reshape(
        sum(map(len, runs)), -1
    )
    lcps = np.concatenate([reference_lcp_array(run) for run in runs])
    order, merged_lcps = loser_tree.merge_runs(
        rows, lcps, lengths_to_offsets(list(map(len, runs)))
    )
    return [row.tobytes() for row in rows[order]], merged_lcps.tolist()


@pytest.mark.parametrize("count", [1, 2, 5, 128, 300])
def test_merged_runs_are_sorted_with_correct_lcps(count):
    rng = random.Random(count)
    sizes = [rng.randint(1, 3000 // count) for _ in range(count)]
    runs = [
        sorted(bytes(rng.choices(b"\0a\xff", [1, 20, 1], k=21)) for _ in range(size))
        for size in sizes
    ]
    expected = sorted(string for run in runs for string in run)
    assert merge_sorted_runs(runs) == (expected, reference_lcp_array(expected))


def test_merge_skips_known_common_prefix(monkeypatch):
    original_compare = loser_tree.SortKeys.compare
    prefix_lengths = []

    def spy_compare(sort_keys, left, right, known_lcps):
        prefix_lengths.extend(known_lcps.tolist())
        return original_compare(sort_keys, left, right, known_lcps)

    monkeypatch.setattr(loser_tree.SortKeys, "compare", spy_compare)
    rng = random.Random(3)
    merge_sorted_runs(
        [sorted(b"x" * 60 + rng.randbytes(4) for _ in range(20)) for _ in range(8)]
    )
    # Only the seven comparisons that build the loser tree start without a known prefix.
    assert sum(length < 60 for length in prefix_lengths) == 7 < len(prefix_lengths)
