"""Corpus-wide BM25 neighbour search for every document, using an inverted index sharded by term.

1. The corpus is indexed in blocks, and each block fetches the global document frequencies of its terms.
2. Each block computes its posting weights and sends the postings and its query terms to the shards for those terms.
3. Each shard merges the postings of every requested term and returns the posting list to the requesting blocks.
4. Each block sums the posting weights for each of its queries and keeps the top-k documents.

A block and a shard exchange one row in each direction, listing each term once however many documents contain it.
Full-text queries would send nearly all posting lists to every block, so `block_pairs` handles steps 3 and 4 for them.
The index can be pruned to a subset of its documents and searched again without rereading the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id

from storelens.llm.arrays import (
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    run_starts,
    slice_by_size,
    unpack,
)
from storelens.llm.block_pairs import (
    JOIN_SIDES_SCHEMA,
    Postings,
    build_join_sides,
    all_pairs_top_k,
)
from storelens.llm.frames import (
    checkpoint_and_release,
    checkpoint_in_loop,
    prepare_session,
    estimate_num_partitions,
)
from storelens.llm.postings import (
    InvertedLists,
    split_terms,
    compress_columns,
    term_hashes,
    text_blocks,
    decompress_columns,
)
from storelens.llm.totals import (
    MESSAGE_SCHEMA,
    assign_buckets,
    read_replies,
    build_replies,
    build_requests,
)
from storelens.session import delete_checkpoints

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# `offers` holds each term's document frequency among the candidate neighbours, which `on_offer` flags.
_INVERTED_INDEX_SCHEMA = "nodes binary, on_offer binary, lengths binary, terms binary, sizes binary, offers binary, postings binary"
_BLOCK_SCHEMA = f"n_docs long, n_terms long, {_INVERTED_INDEX_SCHEMA}"
_PRUNED_BLOCK_SCHEMA = f"sender long, {_INVERTED_INDEX_SCHEMA}, holders binary"
_POSTING_LISTS_SCHEMA = (
    "sender long, terms binary, sizes binary, nodes binary, weights binary, shard long"
)
# A row with a negative shard holds a block's queries: for each term, the documents whose query contains it.
_SHARD_MESSAGE_SCHEMA = f"{_POSTING_LISTS_SCHEMA}, asked binary"
_NEIGHBOURS_SCHEMA = (
    "node long, topic long, neighbours array<long>, scores array<float>, sender long"
)
_SCORE_BATCH_SIZE = 1 << 20
_NO_LIMIT = 1 << 62
# Approximate size of a document and its neighbours, measured in short rows.
_SHORT_ROWS = 8


@dataclass(frozen=True)
class RetrievalConfig:
    """Per-search limits on each document's query size and number of `neighbours`. Results are exact for that query.

    As in a "more like this" search, the query consists of the document's most distinctive terms. Among the terms shared
    with another candidate row, the rarest is always used, and more are added in order of rarity while their lists total
    at most `query_postings` postings. Later searches reach further terms and neighbours, once `NeighbourIndex.narrowed`
    has removed the earlier ones. `None` disables a limit; unlimited query terms make the cost quadratic in corpus size.
    """

    query_postings: int | None = 100
    neighbours: int | None = 8


WHOLE_TEXT = RetrievalConfig(query_postings=None)
EXHAUSTIVE = RetrievalConfig(None, None)


def find_neighbours(
    texts: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Find each node's `neighbours` and their `scores`, given rows with a long `node` and a non-null `text`.

    Neighbours are sorted by descending score, then ascending node. `topic` is the hash of the node's rarest shared
    term. Nodes with no shared terms are omitted. Rows with the same node must be duplicates; each counts in the corpus
    statistics, but the node is listed once. Terms are identified by 63-bit hashes. The result is checkpointed.
    """
    index = NeighbourIndex.of(texts, retrieval, block_bytes)
    index.release_lists()
    return index.found.drop("sender")


@dataclass(frozen=True)
class NeighbourIndex:
    """A checkpointed index. `found` holds the rows of `find_neighbours`, each with its block id as `sender`."""

    found: DataFrame
    _blocks: DataFrame
    _frequencies: DataFrame
    _search: "_Search"

    @classmethod
    def of(cls, texts: DataFrame, retrieval: RetrievalConfig, block_bytes: int) -> Self:
        """Index all texts and query each one against the rest."""
        prepare_session(texts.sparkSession)
        inverted = texts.select("node", "text").mapInArrow(
            lambda batches: _build_inverted_blocks(batches, block_bytes), _BLOCK_SCHEMA
        )
        blocks = checkpoint_and_release(
            inverted.withColumn("sender", monotonically_increasing_id())
        )
        num_blocks, num_docs, num_terms = blocks.agg(
            count("*"), F.sum("n_docs"), F.sum("n_terms")
        ).first()
        return cls._searched(
            blocks,
            _Search(retrieval, num_blocks, num_blocks, num_docs or 0, num_terms or 0),
        )

    def narrowed(self, nodes: DataFrame) -> Self:
        """Search again for checkpointed rows of `node` and `sender`, using those flagged `on_offer` as candidates.

        Weights still reflect the whole corpus. This index's posting lists are released.
        """
        # Even a block with few postings or queries sends a row to every shard, so use fewer shards for fewer documents.
        num_shards = min(
            self._search.shards,
            1 + 2 * self._search.shards * nodes.count() // self._search.documents,
        )
        blocks, replies = (
            df.coalesce(self._search.tasks) for df in (self._blocks, self._frequencies)
        )
        nodes_and_replies = nodes.select("sender", "node", "on_offer").unionByName(
            replies, allowMissingColumns=True
        )
        cogrouped = blocks.groupBy("sender").cogroup(
            nodes_and_replies.toDF("block", *nodes_and_replies.columns[1:]).groupBy(
                "block"
            )
        )
        pruned = checkpoint_in_loop(
            cogrouped.applyInArrow(
                lambda block, rows: _prune_block(block, rows), _PRUNED_BLOCK_SCHEMA
            )
        )
        self.release_lists()
        return self._searched(pruned, replace(self._search, shards=num_shards))

    def release_lists(self) -> None:
        """Delete all of this index's checkpoints except `found`."""
        delete_checkpoints(self._blocks, self._frequencies)

    @classmethod
    def _searched(cls, blocks: DataFrame, search: "_Search") -> Self:
        coalesced = blocks.coalesce(search.tasks)
        num_partitions = estimate_num_partitions(
            blocks.sparkSession, _SHORT_ROWS * search.documents
        )
        requests = coalesced.select("sender", "terms", "offers").mapInArrow(
            search.ask_frequencies, MESSAGE_SCHEMA
        )
        frequencies = checkpoint_and_release(
            build_replies(requests, search.blocks, counters=1, held_out=False)
        )
        cogrouped = coalesced.groupBy("sender").cogroup(
            frequencies.coalesce(search.tasks).groupBy("sender")
        )
        if search.retrieval.query_postings is None:
            join_sides = checkpoint_in_loop(
                cogrouped.applyInArrow(
                    lambda block, replies: search.sides(block, replies),
                    JOIN_SIDES_SCHEMA,
                )
            )
            neighbours = all_pairs_top_k(
                join_sides, search.retrieval.neighbours, num_partitions
            )
            delete_checkpoints(join_sides)
            return cls(neighbours, blocks, frequencies, search)
        messages = cogrouped.applyInArrow(
            lambda block, replies: search.deal(block, replies), _SHARD_MESSAGE_SCHEMA
        )
        posting_lists = messages.groupBy("shard").applyInArrow(
            lambda rows: search.answer(rows), _POSTING_LISTS_SCHEMA
        )
        neighbours = posting_lists.groupBy("sender").applyInArrow(
            lambda rows: search.score(rows), _NEIGHBOURS_SCHEMA
        )
        return cls(
            checkpoint_in_loop(
                neighbours.dropDuplicates(["node"]).coalesce(num_partitions)
            ),
            blocks,
            frequencies,
            search,
        )


def build_hashed_postings(
    texts: pa.ChunkedArray,
) -> tuple[InvertedLists, np.ndarray, np.ndarray]:
    """Return the posting lists for `texts`, the hash of each list's term, and the number of terms in each text."""
    occurrences, lengths = map(
        np.concatenate,
        zip(*((term_hashes(terms), counts) for terms, counts in split_terms(texts))),
    )
    term_ids, hashes = pd.factorize(occurrences, size_hint=len(occurrences) // 8)
    return InvertedLists.of(term_ids, lengths), hashes, lengths


def _build_inverted_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one inverted index row per block, with documents numbered in node order."""
    for rows in text_blocks(batches, block_bytes):
        rows = rows.sort_by("node")
        postings, terms, lengths = build_hashed_postings(rows["text"])
        columns = _serialize_block(
            rows["node"].to_numpy(), np.ones(len(rows), bool), lengths, terms, postings
        )
        yield pa.RecordBatch.from_pylist(
            [{"n_docs": len(rows), "n_terms": lengths.sum()} | columns]
        )


def _serialize_block(
    nodes: np.ndarray,
    is_candidate: np.ndarray,
    lengths: np.ndarray,
    terms: np.ndarray,
    postings: InvertedLists,
) -> dict[str, bytes]:
    candidate_freqs = (
        postings.sizes
        if is_candidate.all()
        else np.diff(
            lengths_to_offsets(is_candidate.take(postings.docs)).take(postings.offsets)
        )
    )
    return {
        "nodes": nodes.tobytes(),
        "on_offer": is_candidate.tobytes(),
        "lengths": compress_columns(lengths),
        "terms": terms.tobytes(),
        "sizes": compress_columns(postings.sizes),
        "offers": compress_columns(candidate_freqs),
        "postings": postings.compressed(),
    }


def _deserialize_block(
    block: dict,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, InvertedLists]:
    """Decode a block written by `_serialize_block`."""
    nodes = np.frombuffer(block["nodes"], np.int64)
    terms = np.frombuffer(block["terms"], np.int64)
    (lengths,), (sizes,) = decompress_columns(block["lengths"], 1), decompress_columns(
        block["sizes"], 1
    )
    postings = InvertedLists.decompressed(sizes, block["postings"])
    return nodes, np.frombuffer(block["on_offer"], bool), lengths, terms, postings


def _frequencies(block: dict, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequencies of a block's terms, among candidate rows and across the whole corpus."""
    hashes = np.frombuffer(block["terms"], np.int64)
    candidate_freqs = (
        read_replies(replies, hashes)[:, 0] if len(hashes) else np.empty(0, np.int64)
    )
    return candidate_freqs, (
        decompress_columns(block["holders"], 1)[0]
        if "holders" in block
        else candidate_freqs
    )


def _prune_block(block_table: pa.Table, nodes_and_replies: pa.Table) -> pa.Table:
    """Prune a block to the selected nodes and their shared terms, keeping each node once.

    `nodes_and_replies` is the union of the selected nodes and the block's frequency replies.
    """
    (block,), selected = block_table.to_pylist(), nodes_and_replies.select(
        ["node", "on_offer"]
    ).drop_null().sort_by("node")
    nodes, _, lengths, hashes, postings = _deserialize_block(block)
    _, doc_freqs = _frequencies(
        block, nodes_and_replies.select(["bucket", "entries"]).drop_null()
    )
    docs = np.searchsorted(nodes, selected["node"].to_numpy())
    new_doc_ids = np.full(len(nodes), -1)
    new_doc_ids[docs] = np.arange(len(docs))
    indices = np.flatnonzero(
        (new_doc_ids >= 0).take(postings.docs)
        & np.repeat(doc_freqs > 1, postings.sizes)
    )
    sizes = np.diff(np.searchsorted(indices, postings.offsets))
    terms = np.flatnonzero(sizes)
    postings = InvertedLists(
        sizes.take(terms),
        new_doc_ids.take(postings.docs.take(indices)),
        postings.repeats.take(indices),
    )
    columns = _serialize_block(
        nodes.take(docs),
        selected["on_offer"].to_numpy(),
        lengths.take(docs),
        hashes.take(terms),
        postings,
    )
    return pa.Table.from_pylist(
        [
            {"sender": block["sender"]}
            | columns
            | {"holders": compress_columns(doc_freqs.take(terms))}
        ]
    )


def _leading(groups: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Return the indices of the first `limit` elements in each run of equal values in `groups`."""
    starts = run_starts(groups)
    return concat_ranges(starts, np.minimum(np.diff(starts, append=len(groups)), limit))


def _top_k_per_group(
    groups: np.ndarray, weights: np.ndarray, limit: np.ndarray | int = _NO_LIMIT
) -> np.ndarray:
    """Return the indices of the `limit` largest weights per group, sorted by group and descending weight.

    Weights must be positive. Ties keep their input order.
    """
    order = np.argsort(groups << 32 | ~weights.view(np.uint32), kind="stable")
    return order.take(_leading(groups.take(order), limit))


class _PostingLists(NamedTuple):
    """Flattened posting lists. `sizes` gives the number of `nodes` and `weights` entries for each of `terms`."""

    terms: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_rows(cls, rows: pa.Table) -> Self:
        return cls(
            *(
                unpack(rows[name], dtype)[0]
                for name, dtype in zip(cls._fields, ("i8", "i4", "i8", "f4"))
            )
        )

    @classmethod
    def of_postings(
        cls, terms: np.ndarray, nodes: np.ndarray, weights: np.ndarray
    ) -> Self:
        starts = run_starts(terms)
        return cls(
            terms.take(starts),
            np.diff(starts, append=len(terms)).astype(np.int32),
            nodes,
            weights,
        )

    def take(self, list_ids: np.ndarray) -> Self:
        indices = concat_ranges(
            lengths_to_offsets(self.sizes).take(list_ids), self.sizes.take(list_ids)
        )
        return type(self)(
            self.terms[list_ids],
            self.sizes[list_ids],
            self.nodes.take(indices),
            self.weights.take(indices),
        )

    def as_rows(self, row_offsets: np.ndarray) -> dict[str, pa.Array]:
        """Serialize the posting lists between each pair of consecutive `row_offsets` into one row."""
        field_offsets = [row_offsets] * 2 + [
            lengths_to_offsets(self.sizes).take(row_offsets)
        ] * 2
        return {
            name: pack(values, offsets)
            for name, values, offsets in zip(self._fields, self, field_offsets)
        }


@dataclass(frozen=True)
class _Search:
    """Executor-side search stages for a corpus with the given counts of `blocks`, `documents` and `terms`."""

    retrieval: RetrievalConfig
    blocks: int
    shards: int
    documents: int
    terms: int

    @property
    def tasks(self) -> int:
        """Return the task count: one per block, since additional tasks would only write empty files."""
        return max(1, self.blocks)

    def ask_frequencies(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            hashes, (candidate_freqs,) = np.frombuffer(
                block["terms"], np.int64
            ), decompress_columns(block["offers"], 1)
            yield build_requests(block["sender"], hashes, candidate_freqs, self.shards)

    def sides(self, block_table: pa.Table, replies: pa.Table) -> pa.Table:
        """Build a block's join sides: its full-text queries and its untruncated posting lists."""
        (block,) = block_table.to_pylist()
        return build_join_sides(block["sender"], self._postings(block, replies))

    def deal(self, block_table: pa.Table, replies: pa.Table) -> pa.Table:
        """Partition a block's top postings and requested terms by shard, and add one row holding its queries."""
        (block,) = block_table.to_pylist()
        postings, queries = self._weighed(block, replies)
        shards = assign_buckets(postings.terms, self.shards)
        shard_starts = run_starts(shards)
        query_starts = np.searchsorted(queries.terms, postings.terms[shard_starts])
        requested_terms = pack(
            queries.terms, np.append(query_starts, len(queries.terms))
        )
        messages = [
            postings.as_rows(np.append(shard_starts, len(shards)))
            | {"asked": requested_terms, "shard": shards[shard_starts]},
            queries.as_rows(np.array([0, len(queries.terms)]))
            | {"shard": [-1 - block["sender"]]},
        ]
        rows = pa.concat_tables(map(pa.table, messages), promote_options="default")
        return rows.add_column(0, "sender", pa.repeat(block["sender"], len(rows)))

    def _weighed(
        self, block: dict, replies: pa.Table
    ) -> tuple[_PostingLists, _PostingLists]:
        """Return the weighted postings that scoring may need and the query postings, both sorted by term."""
        (
            nodes,
            hashes,
            candidate_freqs,
            query_terms,
            query_docs,
            terms,
            docs,
            weights,
        ) = self._postings(block, replies)
        query_terms, query_docs = self._query_terms(
            query_terms, query_docs, candidate_freqs
        )
        queries = _PostingLists.of_postings(
            hashes.take(query_terms),
            nodes.take(query_docs),
            np.ones(len(query_terms), np.float32),
        )
        sizes = np.minimum(
            np.bincount(terms, minlength=len(hashes)), self._depths(candidate_freqs)
        ).astype(np.int32)
        top_k = _top_k_per_group(terms, weights, sizes[sizes > 0])
        return (
            _PostingLists(
                hashes, sizes, nodes.take(docs.take(top_k)), weights.take(top_k)
            ),
            queries,
        )

    def _postings(self, block: dict, replies: pa.Table) -> Postings:
        """Return the postings of a block's shared terms, deduplicated by node, with BM25 weights for candidates."""
        nodes, is_candidate, lengths, hashes, postings = _deserialize_block(block)
        candidate_freqs, doc_freqs = _frequencies(block, replies)
        shared = np.flatnonzero((doc_freqs > 1) & (candidate_freqs > 0))
        shared = shared.take(np.argsort(hashes.take(shared)))
        hashes = hashes.take(shared)
        candidate_freqs = candidate_freqs.take(shared)
        sizes = postings.sizes.take(shared)

        indices = concat_ranges(postings.offsets.take(shared), sizes)
        terms = owners(sizes)
        if (is_duplicate := np.append(False, nodes[1:] == nodes[:-1])).any():
            distinct = np.flatnonzero(~is_duplicate[postings.docs[indices]])
            indices = indices[distinct]
            terms = terms[distinct]
        docs = postings.docs.take(indices)
        candidate_mask = slice(None)
        query_mask = slice(None)
        if "holders" in block:
            candidate_mask = is_candidate.take(docs)
            query_mask = candidate_freqs.take(terms) > candidate_mask
        query_terms = terms[query_mask]
        query_docs = docs[query_mask]

        terms = terms[candidate_mask]
        docs = docs[candidate_mask]
        term_freqs = postings.repeats.take(indices[candidate_mask]).astype(np.float32)
        length_norm = (
            K1 * (1 - B + B * lengths * self.documents / max(1, self.terms))
        ).astype(np.float32)
        scaled_idf = (
            (K1 + 1) * np.log((self.documents + 1) / (doc_freqs.take(shared) + 0.5))
        ).astype(np.float32)
        weights = (
            scaled_idf.take(terms) * term_freqs / (term_freqs + length_norm.take(docs))
        )
        return Postings(
            nodes,
            hashes,
            candidate_freqs,
            query_terms,
            query_docs,
            terms,
            docs,
            weights,
        )

    def _query_terms(
        self, terms: np.ndarray, docs: np.ndarray, doc_freqs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each document's query terms, rarest first, and return their postings sorted by term."""
        budget = self.retrieval.query_postings or _NO_LIMIT
        freq_order = np.argsort(doc_freqs, kind="stable")
        ranks = np.empty_like(freq_order)
        min_ranks = np.full(docs.max(initial=0) + 1, len(doc_freqs))
        ranks[freq_order] = np.arange(len(doc_freqs))
        ranks = ranks.take(terms)
        np.minimum.at(min_ranks, docs, ranks)
        eligible = np.flatnonzero(
            ranks
            <= np.maximum(min_ranks, np.count_nonzero(doc_freqs <= budget) - 1).take(
                docs
            )
        )
        packed_keys = np.sort(docs.take(eligible) << 32 | ranks.take(eligible))
        docs = packed_keys >> 32
        terms = freq_order.take(packed_keys & 0xFFFFFFFF)
        doc_starts = run_starts(docs)
        cumulative_postings = lengths_to_offsets(doc_freqs.take(terms))
        num_within_budget = (
            np.searchsorted(
                cumulative_postings, cumulative_postings[doc_starts] + budget, "right"
            )
            - 1
            - doc_starts
        )
        packed_keys = np.sort(
            (terms << 32 | docs).take(_leading(docs, np.maximum(num_within_budget, 1)))
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF

    def _depths(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return the number of postings to keep from each list.

        A list that exceeds the budget only appears in single-term queries, so its top postings are sufficient.
        """
        exceeds_budget = doc_freqs > (self.retrieval.query_postings or _NO_LIMIT)
        return np.where(
            exceeds_budget, (self.retrieval.neighbours or _NO_LIMIT) + 1, doc_freqs
        )

    def answer(self, messages: pa.Table) -> pa.Table:
        """Merge a shard's postings from all blocks and return the posting lists that each block requested."""
        if messages["shard"][0].as_py() < 0:
            return messages.drop_columns("asked")
        postings, (requested_terms, request_offsets) = _PostingLists.of_rows(
            messages
        ), unpack(messages["asked"], np.int64)
        requested_ids, unique_terms = pd.factorize(requested_terms)
        terms = pd.Index(unique_terms).get_indexer(postings.terms)
        postings = postings._replace(terms=terms).take(np.flatnonzero(terms >= 0))
        node_order = np.argsort(postings.nodes)
        terms = np.repeat(postings.terms, postings.sizes).take(node_order)
        weights = postings.weights.take(node_order)
        order = _top_k_per_group(terms, weights)
        terms = terms.take(order)
        nodes = postings.nodes.take(node_order.take(order))
        weights = weights.take(order)
        distinct = np.flatnonzero(
            (np.diff(terms, prepend=-1) != 0) | (np.diff(nodes, prepend=0) != 0)
        )
        top_k = distinct.take(
            _leading(terms.take(distinct), self._depths(np.bincount(terms)))
        )
        merged = _PostingLists.of_postings(
            unique_terms.take(terms.take(top_k)), nodes.take(top_k), weights.take(top_k)
        )
        return pa.table(
            {"sender": messages["sender"]}
            | merged.take(requested_ids).as_rows(request_offsets)
            | {"shard": messages["shard"]}
        )

    def score(self, messages: pa.Table) -> pa.Table:
        """Sum the posting weights over each query's terms and keep its top-k documents."""
        is_query = pc.less(messages["shard"], 0)
        queries, postings = (
            _PostingLists.of_rows(messages.filter(mask))
            for mask in (is_query, pc.invert(is_query))
        )
        postings = postings.take(np.argsort(postings.terms))
        query_ids, query_nodes = pd.factorize(queries.nodes)
        packed_keys = np.sort(query_ids << 32 | owners(queries.sizes))
        query_ids = packed_keys >> 32
        terms = packed_keys & 0xFFFFFFFF
        bounds = np.append(run_starts(packed_keys >> 32), len(packed_keys))
        (candidate_ids, candidates), starts = pd.factorize(
            postings.nodes, sort=True
        ), lengths_to_offsets(postings.sizes)

        results = [(np.empty(0, np.int64), np.empty(0, np.float32))]
        for batch in slice_by_size(
            np.bincount(query_ids, postings.sizes.take(terms)).astype(np.int64),
            _SCORE_BATCH_SIZE,
        ):
            term_slice = slice(bounds[batch.start], bounds[batch.stop])
            sizes = postings.sizes.take(terms[term_slice])
            hits = concat_ranges(starts.take(terms[term_slice]), sizes)
            pairs, pair_ids = np.unique(
                np.repeat(query_ids[term_slice], sizes) << 32
                | candidate_ids.take(hits),
                return_inverse=True,
            )
            non_self = np.flatnonzero(
                query_nodes.take(pairs >> 32) != candidates.take(pairs & 0xFFFFFFFF)
            )
            pairs, scores = (
                pairs[non_self],
                np.bincount(pair_ids, postings.weights.take(hits)).astype(np.float32)[
                    non_self
                ],
            )
            top_k = _top_k_per_group(
                pairs >> 32, scores, self.retrieval.neighbours or _NO_LIMIT
            )
            results.append((pairs.take(top_k), scores.take(top_k)))

        pairs, scores = map(np.concatenate, zip(*results))
        offsets = lengths_to_offsets(
            np.bincount(pairs >> 32, minlength=len(query_nodes))
        )
        rarest_terms = (
            np.minimum.reduceat(
                postings.sizes.take(terms).astype(np.int64) << 32 | terms, bounds[:-1]
            )
            & 0xFFFFFFFF
        )
        list_columns = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (candidates[pairs & 0xFFFFFFFF], scores)
        ]
        columns = [
            query_nodes,
            postings.terms.take(rarest_terms),
            *list_columns,
            pa.repeat(messages["sender"][0], len(query_nodes)),
        ]
        return pa.table(columns, ["node", "topic", "neighbours", "scores", "sender"])
