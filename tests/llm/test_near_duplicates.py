"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from storelens.llm import queries
from storelens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from storelens.llm.trie_join import find_near_duplicate_edges, iter_near_pairs
from storelens.operators import components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_dicts,
    collect_by_id,
    documents,
    random_sentence,
    load_sample_texts,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_pairs(values, max_distance):
    values = np.array(values, np.uint64)
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
            ).tolist(),
        )
    )


def reference_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {node: min(group) for node, group in groups.items()}


def expected_rows(texts):
    ids = list(texts)
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    component_ids = reference_components(
        ids,
        [(ids[left], ids[right]) for left, right in find_near_pairs(fingerprints, 2)],
    )
    return {
        doc_id: (fingerprint, component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    }


def clustered_values():
    """Generate fingerprints from random walks of 1-3 bit flips, plus a dense cluster varying only in the low 16 bits."""
    rng = random.Random(5)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(15):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return sorted(
        values | {value >> 16 << 16 | rng.getrandbits(16) for _ in range(400)}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_trie_traversal_finds_each_near_pair_once(distance):
    values = clustered_values()
    full_ranges = np.array([[0], [len(values)], [0], [len(values)]])
    pairs = np.hstack(
        list(iter_near_pairs(np.array(values, np.uint64), full_ranges, distance))
    ).T.tolist()
    assert sorted(map(tuple, pairs)) == sorted(find_near_pairs(values, distance))


def test_edges_across_small_blocks_give_same_components_as_brute_force(spark):
    values = clustered_values()
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed})), 2, block_size=40
    ).collect()
    expected = [
        (signed[left], signed[right]) for left, right in find_near_pairs(values, 2)
    ]
    assert reference_components(signed, edges) == reference_components(signed, expected)


def test_groups_match_reference_for_edge_case_long_and_similar_texts(spark):
    base = random_sentence(1500, "base")
    variants = [
        base.upper(),
        *(f"{base} {random_sentence(size, size)}" for size in range(1, 40)),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_sentence(70_000, "long"),
                "TWO\twords",
                *variants,
            ],
            -3,
        )
    )
    results = collect_by_id(
        near_duplicate_groups(
            with_conflicting_columns(
                documents(spark, texts.items()), "key", "fingerprint"
            )
        )
    )
    actual = {
        doc_id: (row["fingerprint"] % (1 << 64), row["component_id"])
        for doc_id, row in results.items()
    }
    assert actual == expected_rows(texts)
    assert len({component for _, component in actual.values()}) < len(
        {fingerprint for fingerprint, _ in actual.values()}
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (random_sentence(60, seed) for seed in range(3))
    rows = [
        (2, first),
        (2, first),
        (None, first),
        (5, first),
        (2, second),
        (None, third),
        (None, third),
        (7, None),
    ]
    deduplicated = as_dicts(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, [*rows, (8, "")]), "key")
        )
    )
    assert {(row["doc_id"], row["text"]) for row in deduplicated} == {
        (2, first),
        (2, second),
        (None, third),
        (7, None),
    }
    assert [row["key"] for row in deduplicated] == ["given"] * 4


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_components_on_sample_corpus(spark, sample_tables):
    results = collect_by_id(queries.near_duplicate_components(spark, sample_tables))
    for doc_id, (fingerprint, component) in expected_rows(
        load_sample_texts(sample_tables)
    ).items():
        assert (results[doc_id]["fingerprint"], results[doc_id]["component_id"]) == (
            f"{fingerprint:016x}",
            component,
        )


def test_edge_contraction_across_partitions_preserves_components(spark, monkeypatch):
    original_contract = components._contract_within_tasks
    partition_sizes = []

    def contract_spy(edges, scope):
        partition_sizes.extend(
            row["count"]
            for row in edges.groupBy(spark_partition_id()).count().collect()
        )
        return original_contract(edges, scope)

    monkeypatch.setattr(components, "_contract_within_tasks", contract_spy)
    texts = {
        doc_id: f"{random_sentence(300, doc_id % 30)} {random_sentence(2, doc_id)}"
        for doc_id in range(240)
    }
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    try:
        results = collect_by_id(near_duplicate_groups(documents(spark, texts.items())))
    finally:
        spark.conf.set(conf_key, original_value)
    assert 2 * max(partition_sizes) < sum(partition_sizes)
    assert all(
        results[doc_id]["component_id"] == root
        for doc_id, (_, root) in expected_rows(texts).items()
    )
