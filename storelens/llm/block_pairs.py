"""Exact nearest-neighbour search with whole documents as queries, scoring all pairs of index blocks.

Almost any two documents share a term, so the work is quadratic in corpus size. Task memory stays bounded: each task
holds the queries of a few blocks, streams the posting lists of a few others, and keeps only the top k per query.
Each pass resumes from the previous top k, so storage and shuffle volume grow at most linearly with the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, transform

from storelens.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    slice_by_size,
)
from storelens.llm.frames import checkpoint_in_loop
from storelens.llm.postings import compress_columns, decompress_columns
from storelens.session import delete_checkpoints

_QUERIES_TYPE = (
    "struct<terms binary, nodes binary, topics binary, sizes binary, uses binary>"
)
JOIN_SIDES_SCHEMA = f"""sender long, queries {_QUERIES_TYPE},
    lists struct<terms binary, nodes binary, sizes binary, docs binary, weights binary>"""
# Maximum number of blocks whose posting lists are streamed by one task.
BLOCKS_PER_TASK = 16
# Terms found in more than 1/N of a block's documents are cheaper to score with a dense matrix than a posting list.
_COMMON_TERM_DIVISOR = 16
_SCORE_BATCH_SIZE = 1 << 20
_HIT_BATCH_SIZE = 1 << 15
# Scores are ranked as float32, so a score just below a threshold may tie with it after rounding.
_ROUNDING_FACTOR = 1 - 1e-6
_TOP_K_TYPE = "struct<askers binary, others binary, scores binary>"
_QUERY_SIDE_SCHEMA = f"sender long, queries {_QUERIES_TYPE}, best {_TOP_K_TYPE}"
_RANKED_SCHEMA = (
    "node long, topic long, sender long, ranked array<struct<loss float, node long>>"
)


class Postings(NamedTuple):
    """A block's shared terms (sorted `keys`), their corpus-wide candidate counts (`offers`) and its postings by term.

    Query postings pair the documents in `askers` with the terms in `asked`. Candidate postings pair `docs` with
    `terms` and `weights`. Terms are indices into `keys`, and documents are indices into the sorted `nodes`.
    """

    nodes: np.ndarray
    keys: np.ndarray
    offers: np.ndarray
    asked: np.ndarray
    askers: np.ndarray
    terms: np.ndarray
    docs: np.ndarray
    weights: np.ndarray


def build_join_sides(sender: int, postings: Postings) -> pa.Table:
    """Build a block's `JOIN_SIDES_SCHEMA` row, with `queries` grouped by document and posting `lists` by term."""
    query_term_pairs = np.sort(postings.askers << 32 | postings.asked)
    term_idx = query_term_pairs & 0xFFFFFFFF
    query_starts = run_starts(query_term_pairs >> 32)
    rarest_term_idx = (
        np.minimum.reduceat(
            postings.offers.take(term_idx) << 32 | term_idx, query_starts
        )
        & 0xFFFFFFFF
    )
    queries = {
        "terms": postings.keys.tobytes(),
        "nodes": postings.nodes.take(
            query_term_pairs.take(query_starts) >> 32
        ).tobytes(),
        "topics": postings.keys.take(rarest_term_idx).tobytes(),
        "sizes": compress_columns(np.diff(query_starts, append=len(term_idx))),
        "uses": compress_columns(term_idx),
    }
    (doc_idx, candidate_idx), list_starts = pd.factorize(
        postings.docs, sort=True
    ), run_starts(postings.terms)
    posting_lists = {
        "terms": postings.keys.take(postings.terms.take(list_starts)).tobytes(),
        "nodes": postings.nodes.take(candidate_idx).tobytes(),
        "sizes": compress_columns(np.diff(list_starts, append=len(doc_idx))),
        "docs": compress_columns(doc_idx),
        "weights": postings.weights.tobytes(),
    }
    return pa.table(
        {
            "sender": [sender],
            "queries": _to_binary_struct(queries),
            "lists": _to_binary_struct(posting_lists),
        }
    )


def all_pairs_top_k(
    blocks_df: DataFrame, limit: int | None, num_partitions: int
) -> DataFrame:
    """Return each query node's `topic`, top `limit` `neighbours` and their `scores`.

    `blocks_df` holds materialized `JOIN_SIDES_SCHEMA` rows. The result is checkpointed in at most `num_partitions` files.
    """
    block_ids = sorted(block.sender for block in blocks_df.select("sender").collect())
    *earlier_passes, final_pass = [
        block_ids[start : start + BLOCKS_PER_TASK]
        for start in range(0, len(block_ids) or 1, BLOCKS_PER_TASK)
    ]
    blocks_df, checkpoints = blocks_df.coalesce(len(block_ids) or 1), []
    queries_df = blocks_df.select(
        "sender", "queries", lit(None).cast(_TOP_K_TYPE).alias("best")
    )

    def cross_join_blocks(candidate_block_ids: list[int]) -> DataFrame:
        candidates_df = blocks_df.where(col("sender").isin(candidate_block_ids)).select(
            col("sender").alias("offerer"), "lists"
        )
        # A cross join streams its left side and buffers one partition of its right side.
        return candidates_df.repartition(1).crossJoin(
            queries_df.hint("shuffle_replicate_nl")
        )

    for candidate_block_ids in earlier_passes:
        partial_top_k_df = cross_join_blocks(candidate_block_ids).mapInArrow(
            lambda batches: map(_Ranking.as_block, _rank(batches, limit)),
            _QUERY_SIDE_SCHEMA,
        )
        queries_df = checkpoint_in_loop(partial_top_k_df)
        delete_checkpoints(*checkpoints)
        checkpoints = [queries_df]
    ranked_df = cross_join_blocks(final_pass).mapInArrow(
        lambda batches: map(_Ranking.as_rows, _rank(batches, limit)), _RANKED_SCHEMA
    )
    # Deduplicate by node. Duplicate rows in different blocks have the same results.
    deduped = ranked_df.repartition("node").groupBy("node")
    deduped = deduped.agg(
        *[F.min(name).alias(name) for name in ("topic", "ranked", "sender")]
    )
    scores = transform("ranked", lambda neighbour: -neighbour.loss).alias("scores")
    result_df = deduped.select(
        "node", "topic", col("ranked.node").alias("neighbours"), scores, "sender"
    )
    result_df = checkpoint_in_loop(result_df.coalesce(num_partitions))
    delete_checkpoints(*checkpoints)
    return result_df


def _to_binary_struct(fields: dict[str, bytes]) -> pa.Array:
    return pa.array([fields], pa.struct(dict.fromkeys(fields, pa.binary())))


def _rank(batches: Iterator[pa.RecordBatch], limit: int | None) -> Iterable["_Ranking"]:
    rankings: dict[int, _Ranking] = {}
    for _, pairs in groupby(
        (pair for batch in batches for pair in batch.to_pylist()), itemgetter("offerer")
    ):
        candidates = None
        for pair in pairs:
            candidates = candidates or _CandidateBlock(pair["lists"])
            if pair["sender"] not in rankings:
                rankings[pair["sender"]] = _Ranking(
                    pair["sender"], pair["queries"], pair["best"], limit
                )
            rankings[pair["sender"]].add(candidates)
    return rankings.values()


def _find_matching_indices(
    wanted: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `wanted` and into `sorted_values` (ascending) of the values present in both."""
    insertion_idx = np.searchsorted(sorted_values, wanted)
    matched_idx = np.flatnonzero(
        np.append(sorted_values, 0).take(insertion_idx) == wanted
    )
    matched_idx = matched_idx[insertion_idx.take(matched_idx) < len(sorted_values)]
    return matched_idx, insertion_idx.take(matched_idx)


class _CandidateBlock:
    """A block's posting lists. Common terms are rows of a dense matrix; all other terms map to a final zero row."""

    def __init__(self, lists: dict):
        self.nodes = np.frombuffer(lists["nodes"], np.int64)
        self._terms = np.frombuffer(lists["terms"], np.int64)
        (list_sizes,), (self._docs,) = decompress_columns(
            lists["sizes"], 1
        ), decompress_columns(lists["docs"], 1)
        self._weights = np.frombuffer(lists["weights"], np.float32).astype(np.float64)
        self._starts = lengths_to_offsets(list_sizes)
        common_idx = np.flatnonzero(list_sizes * _COMMON_TERM_DIVISOR > len(self.nodes))
        posting_idx = concat_ranges(
            self._starts.take(common_idx), list_sizes.take(common_idx)
        )
        self._matrix = np.zeros((len(common_idx) + 1, len(self.nodes)))
        self._matrix[
            owners(list_sizes.take(common_idx)), self._docs.take(posting_idx)
        ] = self._weights.take(posting_idx)
        self._rows = np.full(len(list_sizes), -1)
        self._hits = list_sizes
        self._rows[common_idx], self._hits[common_idx] = np.arange(len(common_idx)), 0

    def scores(self, queries: dict) -> Iterator[tuple[slice, np.ndarray]]:
        """Score queries against all candidate documents in batches, yielding each batch's slice and score matrix."""
        terms = np.frombuffer(queries["terms"], np.int64)
        (query_sizes,), (term_idx,) = decompress_columns(
            queries["sizes"], 1
        ), decompress_columns(queries["uses"], 1)
        (matched_idx, list_idx), query_offsets = _find_matching_indices(
            terms, self._terms
        ), lengths_to_offsets(query_sizes)
        matrix_rows = np.full(len(terms), -1)
        list_sizes = np.zeros_like(terms)
        list_starts = np.zeros_like(terms)
        matrix_rows[matched_idx], list_sizes[matched_idx], list_starts[matched_idx] = (
            array.take(list_idx) for array in (self._rows, self._hits, self._starts)
        )
        for batch in slice_by_size(
            np.full(len(query_sizes), sum(self._matrix.shape)), _SCORE_BATCH_SIZE
        ):
            batch_term_idx = term_idx[
                query_offsets[batch.start] : query_offsets[batch.stop]
            ]
            query_idx = owners(query_sizes[batch])
            query_matrix = np.zeros((batch.stop - batch.start, len(self._matrix)))
            query_matrix[query_idx, matrix_rows.take(batch_term_idx)] = 1
            scores = query_matrix @ self._matrix
            sparse_idx = np.flatnonzero(list_sizes.take(batch_term_idx))
            batch_term_idx = batch_term_idx.take(sparse_idx)
            row_offsets = query_idx.take(sparse_idx) * len(self.nodes)
            hit_counts = list_sizes.take(batch_term_idx)
            hit_starts = list_starts.take(batch_term_idx)
            for hit_batch in slice_by_size(hit_counts, _HIT_BATCH_SIZE):
                posting_idx = concat_ranges(
                    hit_starts[hit_batch], hit_counts[hit_batch]
                )
                flat_idx = np.repeat(
                    row_offsets[hit_batch], hit_counts[hit_batch]
                ) + self._docs.take(posting_idx)
                np.add.at(scores.reshape(-1), flat_idx, self._weights.take(posting_idx))
            yield batch, scores


class _Ranking:
    """Running top-k neighbours for each query in a block, initialized from the `best` results of earlier passes."""

    def __init__(
        self, sender: int, queries: dict, best: dict | None, limit: int | None
    ):
        self._sender, self._queries = sender, queries
        self._nodes, self._topics = (
            np.frombuffer(queries[name], np.int64) for name in ("nodes", "topics")
        )
        self._limit, self._floors = limit or math.inf, np.zeros(len(self._nodes))
        self._best = self._leading(
            *map(
                np.frombuffer, best.values() if best else [b""] * 3, ("i8", "i8", "f4")
            )
        )

    def add(self, candidates: _CandidateBlock) -> None:
        if not len(candidates.nodes):
            return
        partial_results = [self._best]
        for batch, scores in candidates.scores(self._queries):
            scores[_find_matching_indices(self._nodes[batch], candidates.nodes)] = 0
            thresholds = self._floors[batch]
            if self._limit < len(candidates.nodes) and len(
                unset_idx := np.flatnonzero(thresholds == 0)
            ):
                thresholds[unset_idx] = np.partition(scores[unset_idx], -self._limit)[
                    :, -self._limit
                ]
            flat_idx = np.flatnonzero(scores > thresholds[:, None] * _ROUNDING_FACTOR)
            query_idx, doc_idx = np.divmod(flat_idx, len(candidates.nodes))
            partial_results.append(
                self._leading(
                    query_idx + batch.start,
                    candidates.nodes.take(doc_idx),
                    scores.take(flat_idx).astype("f4"),
                )
            )
        self._best = self._leading(*map(np.concatenate, zip(*partial_results)))

    def _leading(
        self, query_idx: np.ndarray, neighbours: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top k distinct neighbours in rank order, raising its threshold to the k-th score, if any."""
        order = np.lexsort((neighbours, -scores, query_idx))
        order = order[
            (np.diff(query_idx.take(order), prepend=-1) != 0)
            | (np.diff(neighbours.take(order), prepend=0) != 0)
        ]
        ranks = concat_ranges(
            0, np.diff(run_starts(query_idx.take(order)), append=len(order))
        )
        kth_idx = order[ranks == self._limit - 1]
        top_k_idx = order[ranks < self._limit]
        np.maximum.at(
            self._floors,
            query_idx.take(kth_idx),
            scores.take(kth_idx).astype(np.float64),
        )
        return (
            query_idx.take(top_k_idx),
            neighbours.take(top_k_idx),
            scores.take(top_k_idx),
        )

    def as_block(self) -> pa.RecordBatch:
        top_k = _to_binary_struct(
            dict(
                zip(("askers", "others", "scores"), map(np.ndarray.tobytes, self._best))
            )
        )
        return pa.record_batch(
            {
                "sender": [self._sender],
                "queries": _to_binary_struct(self._queries),
                "best": top_k,
            }
        )

    def as_rows(self) -> pa.RecordBatch:
        query_idx, neighbours, scores = self._best
        offsets = lengths_to_offsets(np.bincount(query_idx, minlength=len(self._nodes)))
        ranked = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([-scores, neighbours], ["loss", "node"])
        )
        block_ids = np.full(len(self._nodes), self._sender)
        return pa.record_batch(
            {
                "node": self._nodes,
                "topic": self._topics,
                "sender": block_ids,
                "ranked": ranked,
            }
        )
