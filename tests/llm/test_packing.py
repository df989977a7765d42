"""Tests for sequence packing: lossless round trips, ordering against reference BM25, and encoder/tokenizer parity."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storelens.llm import block_pairs, claims, queries
from storelens.llm.claims import fill_from_index
from storelens.llm.neighbours import (
    EXHAUSTIVE,
    WHOLE_TEXT,
    NeighbourIndex,
    RetrievalConfig,
    find_neighbours,
)
from storelens.llm.packing import assemble_sequences, pack_documents
from storelens.llm.postings import term_hashes
from storelens.llm.tokenizing import Encoder
from storelens.session import get_checkpoint_dir
from tests.comparing import to_sorted_rows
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


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(queries.standard_tokenizer_file())
    return [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def group_contiguous_pieces(pieces, key, offset_key):
    """Group pieces by `key`, asserting that each group is contiguous and starts at offset 0."""
    groups = {
        group_id: list(group)
        for group_id, group in groupby(
            sorted(pieces, key=itemgetter(key, offset_key)), itemgetter(key)
        )
    }
    for group in groups.values():
        assert [piece[offset_key] for piece in group] == [
            0,
            *np.cumsum([piece["length"] for piece in group])[:-1],
        ]
    return groups


def sequence_lengths(pieces):
    return [
        group[-1]["offset"] + group[-1]["length"]
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_fuzzed_text(file):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    rng = random.Random(1)
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = [
        *"   \n\n\t\r.,'-7×éßЖλ日😀\0\x1c\x85\xa0\u0301\u2003",
        "'s",
        "'ll",
        "re",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    for batch_size in (1, 3000, 3000):
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(min(batch_size, 20))))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_word_cache_uses_little_memory():
    encoder = Encoder(
        Path(queries.standard_tokenizer_file()).read_text(encoding="utf-8")
    )
    rng = random.Random(5)
    texts = pa.array(
        [" ".join("".join(rng.choices("abcdefghijkl", k=8)) for _ in range(20_000))]
    )
    encoder.encode(pa.array(["warm up"] * 2))
    tracemalloc.start()
    arrow_bytes_before = pa.total_allocated_bytes()
    encoder.encode(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0]
        + pa.total_allocated_bytes()
        - arrow_bytes_before
    )
    tracemalloc.stop()
    assert retained_bytes < 20_000 * 70


def test_claim_round_uses_five_shuffles_and_no_collect_list(spark, monkeypatch):
    plans = []

    def spy_on(checkpoint):
        return lambda df: plans.append(get_physical_plan(df)) or checkpoint(df)

    for name in ("checkpoint_and_release", "checkpoint_in_loop"):
        monkeypatch.setattr(claims, name, spy_on(getattr(claims, name)))
    neighbours = spark.createDataFrame(
        [(1, [2, 3, 4]), (9, [4])], "node long, neighbours array<long>"
    )
    sizes = spark.createDataFrame(
        [(1, 14), (2, 2), (3, 9), (4, 1), (9, 20)], "node long, tokens long"
    )
    assignments = claims.fill_windows(neighbours, sizes, 10)
    assert to_sorted_rows(assignments, "seed", "node", "before", "taken") == [
        (1, 2, 0, 2),
        (1, 3, 2, 4),
    ]
    assert "".join(plans[1:-1]).count(
        "Exchange"
    ) == 5 and "collect_list" not in "".join(plans)


def test_fill_windows_removes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    neighbours = spark.createDataFrame(
        [(1, [3, 4]), (2, [3, 4])], "node long, neighbours array<long>"
    )
    sizes = spark.createDataFrame(
        [(node, 5) for node in range(1, 5)], "node long, tokens long"
    )
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assignments = claims.fill_windows(neighbours, sizes, 10)
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert to_sorted_rows(assignments, "node", "turn") == [(3, 0), (4, 1)]


def test_small_claim_rounds_write_few_files_regardless_of_shuffle_partitions(
    spark, monkeypatch
):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)

    def spy_on(checkpoint):
        def checkpoint_spy(df):
            partition_counts.append((df := checkpoint(df)).rdd.getNumPartitions())
            return df

        return checkpoint_spy

    for name in ("checkpoint_and_release", "checkpoint_in_loop"):
        monkeypatch.setattr(claims, name, spy_on(getattr(claims, name)))
    neighbours = session.createDataFrame(
        [(seed, [4, 5, 6]) for seed in (1, 2, 3)], "node long, neighbours array<long>"
    )
    sizes = session.createDataFrame(
        [(node, 5) for node in range(1, 7)], "node long, tokens long"
    )
    assert to_sorted_rows(
        claims.fill_windows(neighbours, sizes, 10), "node", "turn"
    ) == [(4, 0), (5, 1), (6, 2)]
    assert (
        max(partition_counts) <= spark.sparkContext.defaultParallelism
        and partition_counts[3:-1] == [1] * 4
    )


def test_edge_case_and_long_texts_round_trip_across_shards(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(30_000, "long"),
        *(random_sentence(size, size) for size in range(100)),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "node", "row", "ids"
    )
    packed = pack_documents(
        docs, queries.standard_tokenizer_file(), sequence_length=128, shard_bytes=10_000
    ).cache()
    pieces = as_dicts(packed)
    for doc_pieces, expected in zip(
        group_contiguous_pieces(pieces, "doc_id", "start").values(),
        reference_token_ids(texts),
        strict=True,
    ):
        assert (
            np.frombuffer(
                b"".join(piece["ids"] for piece in doc_pieces), "<u4"
            ).tolist()
            == expected
        )
    lengths = sequence_lengths(pieces)
    assert set(lengths[:-1]) == {128} and lengths[-1] <= 128

    by_sequence = group_contiguous_pieces(pieces, "sequence_id", "offset")
    for row in as_dicts(assemble_sequences(packed, 128)):
        unpadded = b"".join(piece["ids"] for piece in by_sequence[row["sequence_id"]])
        assert row["ids"] == (
            unpadded
            if row["n_tokens"].bit_count() == 1
            else unpadded.ljust(4 * 128, b"\0")
        )


def test_windows_are_filled_with_top_ranked_unused_neighbours(spark):
    rng = random.Random(2)
    doc_words = [
        rng.choices(
            random_words(40, doc_id % 6) + random_words(10, "all"),
            k=rng.randint(10, 40),
        )
        for doc_id in range(60)
    ]
    doc_freqs = Counter(word for words in doc_words for word in set(words))
    mean_length = np.mean(list(map(len, doc_words)))

    def bm25(seed, doc):
        length_norm = 1.2 * (0.25 + 0.75 * len(doc_words[doc]) / mean_length)
        term_freqs = {word: doc_words[doc].count(word) for word in doc_words[seed]}
        return sum(
            math.log(61 / (doc_freqs[word] + 0.5)) * tf * 2.2 / (tf + length_norm)
            for word, tf in term_freqs.items()
        )

    docs = documents(spark, enumerate(map(" ".join, doc_words)))
    packed = pack_documents(
        docs,
        queries.standard_tokenizer_file(),
        256,
        retrieval=EXHAUSTIVE,
        shard_bytes=1000,
    )
    pieces, unused = as_dicts(packed), set(range(60))
    token_counts = {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    for sequence_pieces in group_contiguous_pieces(
        pieces, "sequence_id", "offset"
    ).values():
        # Once the unused documents together cannot fill a window, the remainders are simply concatenated.
        if sum(token_counts[doc] for doc in unused) < 256:
            break
        seed, *neighbours = [piece["doc_id"] for piece in sequence_pieces]
        unused.discard(seed)
        for neighbour in neighbours:
            assert bm25(seed, neighbour) == pytest.approx(
                max(bm25(seed, doc) for doc in unused), rel=1e-5
            )
            unused.remove(neighbour)
    assert len(token_counts) == 60 and len(unused) < 5


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(None, 1), RetrievalConfig(1, None)]
)
def test_retrieval_continues_until_no_unused_document_shares_a_term(spark, retrieval):
    # For each "<word> sea" text, the first text is its top neighbour and the only other text with its rarest term.
    rare_terms = ["harbour", "ferry", "quay"]
    texts = [
        " ".join([*rare_terms, "sea"]),
        *(f"{word} sea" for word in rare_terms),
        "meadow",
    ]
    index = NeighbourIndex.of(
        documents(spark, enumerate(texts), "node"), retrieval, block_bytes=150
    )
    sizes = spark.createDataFrame(
        [(node, 10) for node in range(len(texts))], "node long, tokens long"
    )
    assignments = as_dicts(
        fill_from_index(index, sizes, 100, math.inf)[0].withColumnRenamed(
            "taken", "length"
        )
    )
    by_seed = group_contiguous_pieces(assignments, "seed", "before")
    assert sorted([*by_seed, *(assignment["node"] for assignment in assignments)]) == [
        0,
        1,
        2,
        3,
    ]


def reference_bm25_scores(doc_words, query_postings):
    """Return a BM25 matrix scoring each document (column) against the rarest shared terms of every other (row)."""
    vocabulary = sorted({word for words in doc_words for word in words})
    term_freqs = np.array(
        [[counts[word] for word in vocabulary] for counts in map(Counter, doc_words)]
    )
    lengths = term_freqs.sum(axis=1, keepdims=True)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    weights = (
        np.log((len(doc_words) + 1) / (doc_freqs + 0.5))
        * term_freqs
        * 2.2
        / (term_freqs + length_norm)
    )
    by_rarity = np.lexsort((term_hashes(pa.array(vocabulary)), doc_freqs))
    is_shared_term = ((term_freqs > 0) & (doc_freqs > 1))[:, by_rarity]
    within_budget = (is_shared_term * doc_freqs[by_rarity]).cumsum(axis=1) <= (
        query_postings or math.inf
    )
    scores = (
        is_shared_term & (within_budget | (is_shared_term.cumsum(axis=1) == 1))
    ) @ weights[:, by_rarity].T
    np.fill_diagonal(scores, 0)
    return scores


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(None, 8), RetrievalConfig(), RetrievalConfig(1, 2)]
)
def test_sharded_retrieval_matches_brute_force_bm25(spark, retrieval):
    rng = random.Random(3)
    vocabulary = random_words(3000, "vocabulary")
    zipf_weights = [1 / n for n in range(1, 3001)]
    doc_words = [
        rng.choices(vocabulary, zipf_weights, k=rng.randrange(200))
        + random_words(2, n % 8)
        for n in range(400)
    ]
    docs = documents(spark, enumerate(map(" ".join, doc_words)), "node")
    results = collect_by_id(
        find_neighbours(docs, retrieval, block_bytes=20_000), "node"
    )
    for seed, scores in enumerate(
        reference_bm25_scores(doc_words, retrieval.query_postings)
    ):
        top_scores = pytest.approx(
            np.sort(scores[scores > 0])[::-1][: retrieval.neighbours], rel=1e-5
        )
        assert (
            results[seed]["scores"] == top_scores
            and scores[results[seed]["neighbours"]] == top_scores
        )


def test_whole_text_retrieval_deduplicates_neighbours_at_any_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(block_pairs, "BLOCKS_PER_TASK", 4)
    rng = random.Random(4)
    vocabulary = random_words(300, "vocabulary")
    rows = [
        (node - 20, " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for node in range(60)
    ] * 3
    docs = documents(spark, rows, "node")
    large_block_results, small_block_results = (
        collect_by_id(find_neighbours(docs, WHOLE_TEXT, size), "node")
        for size in (1 << 20, 3000)
    )
    assert large_block_results == small_block_results
    for seed, scores in enumerate(
        reference_bm25_scores([text.split() for _, text in rows], None)[:60, :60]
    ):
        neighbours = small_block_results.get(seed - 20, {"neighbours": []})[
            "neighbours"
        ]
        top_scores = pytest.approx(np.sort(scores[scores > 0])[::-1][:8], rel=1e-5)
        assert (
            len(set(neighbours)) == len(neighbours)
            and scores[np.array(neighbours, int) + 20] == top_scores
        )


def test_whole_text_retrieval_emits_one_ranking_per_document_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(block_pairs, "BLOCKS_PER_TASK", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(
        session, [(node, f"harbour ferry {node}") for node in range(40)], "node"
    ).repartition(8)
    ranking_counts = []
    original_map_in_arrow = type(docs).mapInArrow

    def map_in_arrow_spy(df, *args):
        if "ranked" in (mapped := original_map_in_arrow(df, *args)).columns:
            ranking_counts.append(mapped.count())
        return mapped

    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow_spy)
    results = collect_by_id(find_neighbours(docs, WHOLE_TEXT), "node")
    assert ranking_counts == [40]
    for node in range(40):
        assert (
            results[node]["neighbours"]
            == [other for other in range(9) if other != node][:8]
        )


def test_packs_duplicate_rows_and_null_ids_next_to_identical_texts(spark):
    texts = ["harbour ferry quay", "meadow cattle barn"] * 100
    docs = documents(
        spark, [*[(-2, "a")] * 25_000, *[(None, "a")] * 2, *enumerate(texts)]
    )
    pieces = as_dicts(
        pack_documents(docs, queries.standard_tokenizer_file(), shard_bytes=100_000)
    )
    sorted_pieces = sorted(pieces, key=itemgetter("sequence_id", "offset"))
    doc_order = [piece["doc_id"] for piece in sorted_pieces if piece["start"] == 0]
    assert Counter(doc_order) == {-2: 25_000, None: 2} | dict.fromkeys(range(200), 1)
    assert (
        len(
            list(
                groupby(
                    doc_order,
                    lambda doc_id: doc_id % 2 if doc_id in range(200) else "a",
                )
            )
        )
        == 3
    )
    assert set(sequence_lengths(pieces)[:-1]) == {1024}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_empty_input_and_documents_without_terms(spark, rows):
    pieces = pack_documents(
        documents(spark, rows), queries.standard_tokenizer_file()
    ).cache()
    assert pieces.count() == len(rows) and assemble_sequences(pieces).count() == min(
        1, len(rows)
    )


def test_packed_pieces_on_sample_corpus(spark, sample_tables):
    texts = load_sample_texts(sample_tables)
    pieces = as_dicts(queries.packed_pieces(spark, sample_tables))
    by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        assert sum(piece["length"] for piece in by_doc[doc_id]) == len(ids)
        for piece in by_doc[doc_id]:
            expected_ids = np.array(
                ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
            )
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(expected_ids),
                len(ids),
            )
    assert np.mean(sequence_lengths(pieces)) > 1020
