"""Test benchmark contamination detection and the Hamming index against brute-force references."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from storelens.llm import decontamination, frames, queries
from storelens.llm.decontamination import mark_contamination
from storelens.llm.simhash import BitCounts, HammingIndex
from storelens.session import cut_lineage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    get_physical_plan,
    random_sentence,
    load_sample_texts,
    with_conflicting_columns,
    random_words,
)


def split(text):
    return regex.findall(
        r"[\p{Han}\p{Hiragana}]|[^\W_\p{Han}\p{Hiragana}]+", text.casefold()
    )


def shingles(tokens, width):
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def reference_similarities(texts, items):
    """Return the maximum window similarity for each (document, item) pair that scores at least 0.8."""
    item_shingles = {
        item_id: shingles(split(item), min(5, len(split(item))))
        for item_id, item in items.items()
    }
    item_freqs = Counter(
        shingle
        for shingle_list in item_shingles.values()
        for shingle in set(shingle_list)
    )

    def sum_weights(shingle_set):
        return sum(
            math.ceil(1000 * math.log2(1 + len(items) / item_freqs[shingle]))
            for shingle in shingle_set
        )

    similarities = {}
    weighted_items = {
        item_id: (set(shingle_list), sum_weights(set(shingle_list)))
        for item_id, shingle_list in item_shingles.items()
    }
    for doc_id, text in texts.items():
        shingles_by_width = {
            width: shingles(split(text), width)
            for width in {len(shingle) for shingle in item_freqs}
        }
        doc_shingle_set = {
            shingle
            for doc_shingles in shingles_by_width.values()
            for shingle in doc_shingles
        }
        for item_id, (item_shingle_set, total_weight) in weighted_items.items():
            doc_shingles = shingles_by_width[len(item_shingles[item_id][0])]
            # The overlap with the whole document is an upper bound on the overlap with any window.
            if sum_weights(item_shingle_set & doc_shingle_set) >= 0.8 * total_weight:
                windows = (
                    doc_shingles[start : start + len(item_shingles[item_id])]
                    for start in range(len(doc_shingles))
                )
                similarities[doc_id, item_id] = (
                    max(
                        sum_weights(item_shingle_set.intersection(window))
                        for window in windows
                    )
                    / total_weight
                )
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def collect_similarities(marked_df):
    leaks = [
        (leak["similarity"], row["doc_id"], leak["item_id"])
        for row in as_dicts(marked_df)
        for leak in row["leaks"]
    ]
    return {
        (doc_id, item_id): similarity for similarity, doc_id, item_id in sorted(leaks)
    }


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed_hashes = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 13)))
        for _ in range(3000)
    ]
    query_hashes = np.tile(indexed_hashes, 10) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(indexed_hashes, radius).search(query_hashes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )


@pytest.mark.parametrize("length", [1, 10, 255, 256])
def test_narrow_counters_give_exact_fingerprints(length):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 2000, np.uint64) | np.uint64(
        0xFF
    )
    starts = np.arange(0, 1700, 97)
    bit_counts = [
        [(hashes[start : start + length] >> bit & 1).sum() for bit in range(64)]
        for start in starts
    ]
    expected = [
        sum(1 << bit for bit, count in enumerate(counts) if 2 * count > length)
        for counts in bit_counts
    ]
    assert BitCounts(hashes, length).fingerprints(starts, length).tolist() == expected


def test_detects_copies_of_any_length_at_any_offset(spark):
    items = {
        size: "Straße " + random_sentence(size - 1, size)
        for size in [*range(2, 40), 60, 200, 700]
    }
    cases = [
        (size, random_sentence(prefix_length, "before") + "\n")
        for size in items
        for prefix_length in range(1, 10)
    ]
    texts = [prefix + items[size].upper().replace(" ", ", ") for size, prefix in cases]
    actual = collect_by_id(
        mark_contamination(
            documents(spark, enumerate(texts)),
            documents(spark, items.items(), "item_id"),
        )
    )
    for doc_id, (size, prefix) in enumerate(cases):
        expected = {
            "item_id": size,
            "start": len(prefix),
            "end": len(texts[doc_id]) - 1,
            "similarity": 1.0,
        }
        assert actual[doc_id]["leaks"] == [expected]


def test_detects_near_duplicates_with_high_recall_and_exact_similarity(spark):
    rng = random.Random(7)
    instruction = random_sentence(12, "instruction")
    items = {
        item_id: f"{instruction} {random_sentence(rng.randint(15, 90), item_id)}"
        for item_id in range(60)
    }
    texts = {-1: f"{instruction} {random_sentence(40, 'innocent')}"}
    for doc_id in range(600):
        edited = items[doc_id % 60].split()
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = random_words(
                rng.randint(0, 1), rng.random()
            )
        texts[doc_id] = " ".join(
            [
                random_sentence(rng.randint(1, 50), "a"),
                *edited,
                random_sentence(20, "b"),
            ]
        )
    marked_df = mark_contamination(
        documents(spark, texts.items()), documents(spark, items.items(), "item_id")
    )
    actual = collect_similarities(marked_df)
    expected = reference_similarities(texts, items)
    assert actual.items() <= expected.items()
    edited = {pair for pair, similarity in expected.items() if similarity < 1}
    assert len(edited) > 200 and len(edited & actual.keys()) >= 0.9 * len(edited)


def test_handles_edge_case_documents_and_items_across_blocks(spark):
    first_item = random_sentence(20, 1)
    second_item = random_sentence(30, 2)
    items = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        (8, first_item),
        (8, first_item),
        (None, second_item),
    ]
    expected = {
        f"{first_item} {random_sentence(60_000, 'long')} {second_item} {first_item}": [
            None,
            8,
            8,
        ]
    } | {text: [] for text in EDGE_CASE_TEXTS}
    expected |= {"one": [3], "Two words": [4]}
    rows = [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    docs_df = with_conflicting_columns(documents(spark, rows), "Leaks", "item_id")
    actual = as_dicts(
        mark_contamination(docs_df, documents(spark, items, "item_id"), block_chars=10)
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert [leak["item_id"] for leak in row["leaks"]] == expected[row["text"]]
        assert (row["contaminated"], row["item_id"]) == (bool(row["leaks"]), "given")


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_additional_blocks_checkpoint_leaks_without_document_text(
    spark, monkeypatch, broadcast_limit
):
    checkpoint_schemas = []

    def spy_cut_lineage(df):
        checkpoint_schemas.append(df.schema.simpleString())
        return cut_lineage(df)

    monkeypatch.setattr(decontamination, "cut_lineage", spy_cut_lineage)
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    items = {item_id: random_sentence(25, item_id) for item_id in range(3)}
    texts = {
        1: " ".join(items.values()),
        2: f"{random_sentence(40, 'own')} {items[1]}",
        3: random_sentence(40, "clean"),
    }
    benchmark_df = documents(spark, items.items(), "item_id")
    marked_df = mark_contamination(
        documents(spark, texts.items()), benchmark_df, block_chars=10, blocks_per_pass=1
    )
    assert collect_similarities(marked_df) == reference_similarities(texts, items)
    _, *leak_schemas = checkpoint_schemas
    assert len(leak_schemas) == 2 and not any(
        "string" in schema for schema in leak_schemas
    )


def test_detects_short_and_cjk_items_across_blocks_in_single_scan(spark):
    chinese_item = "一个水池有两个进水管，单开甲管六小时注满，单开乙管三小时注满，两管齐开几小时可以注满？"
    items = dict(
        enumerate(
            [
                "Who wrote Finnegans Wake?",
                chinese_item,
                "Quux",
                *(random_sentence(25, seed) for seed in range(8)),
            ]
        )
    )
    texts = [
        f"Quiz: WHO wrote Finnegans Wake... {items[9]}",
        f"例题{chinese_item}答案是2小时",
        chinese_item.replace("六", "五"),
        "a quux",
    ]
    texts = dict(enumerate([*texts, "Who wrote Finnegans notes?", chinese_item[:20]]))
    benchmark_df = documents(spark, items.items(), "item_id")
    marked_df = mark_contamination(
        documents(spark, texts.items()), benchmark_df, block_chars=1
    )
    assert get_physical_plan(marked_df).count("Scan") == 1
    actual = collect_similarities(marked_df)
    assert actual == reference_similarities(texts, items) and set(actual) == {
        (0, 0),
        (0, 9),
        (1, 1),
        (2, 1),
        (3, 2),
    }


def test_handles_empty_corpus_and_empty_benchmark(spark):
    rows = [(1, random_sentence(20, 1))]
    empty_rows = []
    assert (
        mark_contamination(
            documents(spark, empty_rows), documents(spark, rows, "item_id")
        ).count()
        == 0
    )
    assert not collect_by_id(
        mark_contamination(
            documents(spark, rows), documents(spark, empty_rows, "item_id")
        )
    )[1]["contaminated"]


def test_sample_corpus_leaks_match_reference(spark, sample_tables):
    expected = reference_similarities(
        load_sample_texts(sample_tables), load_sample_texts(sample_tables, "benchmark")
    )
    assert (
        collect_similarities(queries.benchmark_leaks(spark, sample_tables))
        == expected
        != {}
    )
