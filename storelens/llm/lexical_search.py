"""Exact BM25 top-k search using term-at-a-time evaluation with accumulator pruning.

The index is partitioned by document into segments, each of which evaluates a block of queries independently. Query
terms are processed in ascending document frequency. Posting lists create new accumulators as long as the upper bounds
of the remaining terms allow an unseen document to reach the k-th partial score. After that, the long posting lists of
frequent terms are only probed for existing candidates, which are pruned once they cannot reach the threshold. This is
the "continue" strategy of Moffat and Zobel (TOIS 1996), with a stopping rule that cannot change the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    inline,
    log,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from storelens.functions.columns import empty_dataframe, union_all
from storelens.joins import broadcast_if_small, join_group_totals
from storelens.llm.arrays import batch_by_size, lengths_to_offsets, concat_ranges
from storelens.llm.frames import (
    checkpoint_and_release,
    prepare_session,
    valid_utf8_text,
)
from storelens.llm.postings import (
    InvertedLists,
    split_terms,
    extract_terms,
    text_blocks,
)
from storelens.ranking import top_n_per_group

_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<string>, sizes array<int>, postings binary"
_HITS_SCHEMA = "item_id long, doc_id long, score long"
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    `k1_tenths` controls term frequency saturation, and `b_percent` controls document length normalization.
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def dampings(self, lengths: np.ndarray, num_docs: int, terms: int) -> np.ndarray:
        """Return each document's length norm, `k1 * (1 - b + b * length / average length)`, in thousandths."""
        relative_lengths = [
            self.b_percent * length * num_docs // max(1, terms)
            for length in lengths.tolist()
        ]
        return self.k1_tenths * (
            100 - self.b_percent + np.array(relative_lengths, np.int64)
        )


class _Query(NamedTuple):
    """An item's terms that occur in the corpus, rarest first. Each weight is IDF times query term frequency."""

    item_id: int | None
    terms: list[str]
    weights: list[int]


class PostingList(NamedTuple):
    """A term's postings in one segment: ascending `docs`, their unweighted `impacts`, and the max impact, `most`."""

    docs: np.ndarray
    impacts: np.ndarray
    most: int


def build_index(docs: DataFrame, segment_bytes: int = 16 << 20) -> DataFrame:
    """Build an inverted index of `text`, with one checkpointed row per segment of about `segment_bytes`.

    Terms are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. Every row is a
    document, including duplicates and rows with a null id. Null and empty texts have no terms, and texts are never
    truncated. Empty input produces no segments, and other columns are ignored. The result can be saved as a table.
    Segments are independent, so indexes can be merged with a union.
    """
    prepare_session(docs.sparkSession)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, segment_bytes):
            tokens, lengths = zip(*split_terms(block["text"]))
            terms = pa.concat_arrays(tokens).dictionary_encode()
            lengths = np.concatenate(lengths)
            posting_lists = InvertedLists.of(terms.indices.to_numpy(), lengths)
            array_fields = {
                "doc_ids": block["doc_id"].combine_chunks(),
                "lengths": lengths,
                "terms": terms.dictionary.cast(pa.string()),
                "sizes": posting_lists.sizes.astype(np.int32),
            }
            columns = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in array_fields.items()
            }
            yield pa.record_batch(columns | {"postings": [posting_lists.compressed()]})

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text()).toDF(
        "doc_id", "text"
    )
    return checkpoint_and_release(texts.mapInArrow(build_segments, _SEGMENT_SCHEMA))


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 20,
    scoring: BM25Scoring = BM25Scoring(),
    block_terms: int = 500_000,
) -> DataFrame:
    """Rank the indexed documents for each query in `items`, which has a numeric `item_id` and a `text`.

    A term's IDF weight is `floor(1000 * ln((2N + 2) / (2df + 1)))`, where N is the number of documents with at least
    one term and df is the term's document frequency. Scores are summed over the item's terms, including repeats. Items
    are broadcast in blocks of about `block_terms` terms. Each block scans the index once and never reads the documents.

    Returns `item_id`, a 1-based `rank`, `doc_id` and `score` for the top `k` documents with a positive score. Ties are
    broken by ascending `doc_id`, nulls last. A null or empty text, or an empty index, gives no hits. Texts are never
    truncated. Rows of `items` are deduplicated, and different texts with the same id, including null, are combined into
    one query. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = index.sparkSession
    prepare_session(spark)
    lengths = index.select(explode("lengths").alias("length"))
    num_docs, total_terms = lengths.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()

    def rank_hits(hits: DataFrame) -> DataFrame:
        top_hits = top_n_per_group(
            hits, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
        )
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def search_block(block: Sequence[_Query]) -> DataFrame:
        broadcast = spark.sparkContext.broadcast(
            _QueryBlock(block, k, scoring, num_docs, total_terms)
        )
        try:
            return checkpoint_and_release(
                rank_hits(
                    index.mapInArrow(
                        lambda batches: broadcast.value.hits(batches), _HITS_SCHEMA
                    )
                )
            )
        finally:
            broadcast.destroy()

    queries = (
        _Query(*row)
        for row in _build_weighted_queries(
            index, items, num_docs, block_terms
        ).toLocalIterator()
    )
    results = [
        search_block(block)
        for block in batch_by_size(queries, lambda query: len(query.terms), block_terms)
    ]
    return (
        union_all(results)
        if results
        else rank_hits(empty_dataframe(spark, StructType.fromDDL(_HITS_SCHEMA)))
    )


def _build_weighted_queries(
    index: DataFrame, items: DataFrame, num_docs: int, block_terms: int
) -> DataFrame:
    """Build one row of `_Query` fields per item, in partitions of about `block_terms` terms."""
    texts = (
        items.select(col("item_id").cast("long"), valid_utf8_text())
        .toDF("item_id", "text")
        .distinct()
    )
    tokens = texts.select("item_id", explode(extract_terms(col("text"))).alias("term"))
    query_terms = checkpoint_and_release(tokens.groupBy("item_id", "term").count())
    index_terms = index.select(
        inline(arrays_zip("terms", "sizes")).alias("term", "size")
    )
    matched_terms = index_terms.join(
        broadcast_if_small(query_terms.select("term").distinct()), "term", "left_semi"
    )
    term_stats = join_group_totals(
        query_terms,
        matched_terms.groupBy("term").agg(F.sum("size").alias("holders")),
        ["term"],
    )
    weight = F.floor(1000 * log((2.0 * num_docs + 2) / (2 * col("holders") + 1))) * col(
        "count"
    )
    entries = sort_array(
        collect_list(struct("holders", "term", weight.alias("weight")))
    )
    queries = (
        term_stats.filter(weight > 0).groupBy("item_id").agg(entries.alias("entries"))
    )
    return queries.select("item_id", "entries.term", "entries.weight").repartition(
        1 + query_terms.count() // block_terms
    )


class _QueryBlock:
    """A block of queries that is broadcast to executors and evaluated against index segments."""

    def __init__(
        self,
        queries: Sequence[_Query],
        k: int,
        scoring: BM25Scoring,
        num_docs: int,
        terms: int,
    ):
        self._k = k
        self._scoring = scoring
        self._corpus_size = (num_docs, terms)
        self._item_ids = pa.array([query.item_id for query in queries], pa.int64())
        self._terms = pa.array(
            [term for query in queries for term in query.terms], pa.string()
        ).dictionary_encode()
        self._weights = [query.weights for query in queries]

    def hits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's top hits per query. Scores from earlier segments raise the threshold for later ones."""
        term_ids = np.split(
            self._terms.indices.to_numpy(),
            lengths_to_offsets(list(map(len, self._weights)))[1:-1],
        )
        running_top_scores = np.ones((len(self._item_ids), self._k), np.int64)
        for segment in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            doc_ids, posting_lists, results = (
                segment["doc_ids"][0].values,
                self._lists_in(segment),
                [],
            )
            tie_breakers = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
            for query_idx, top_scores in enumerate(running_top_scores):
                query_terms = zip(
                    term_ids[query_idx].tolist(), self._weights[query_idx]
                )
                weighted_postings = [
                    (posting_lists[term], weight)
                    for term, weight in query_terms
                    if term in posting_lists
                ]
                docs, scores = score_top_k(
                    weighted_postings, len(doc_ids), self._k, floor=top_scores[0]
                )
                top_indices = np.lexsort((tie_breakers[docs], -scores))[: self._k]
                top_scores[:] = np.sort(
                    np.concatenate([top_scores, scores[top_indices]])
                )[-self._k :]
                results.append(
                    (
                        np.full(len(top_indices), query_idx),
                        docs[top_indices],
                        scores[top_indices],
                    )
                )
            query_indices, docs, scores = map(np.concatenate, zip(*results))
            columns = [self._item_ids.take(query_indices), doc_ids.take(docs), scores]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def _lists_in(self, segment: pa.RecordBatch) -> dict[int, PostingList]:
        """Load a segment's posting lists for the query terms, keyed by term id."""
        inverted = InvertedLists.decompressed(
            segment["sizes"][0].values.to_numpy(), segment["postings"][0].as_py()
        )
        term_ids = pc.index_in(
            segment["terms"][0].values.cast(pa.string()), self._terms.dictionary
        )
        matched = np.flatnonzero(term_ids.is_valid())
        positions = concat_ranges(inverted.offsets[matched], inverted.sizes[matched])
        offsets = lengths_to_offsets(inverted.sizes[matched])
        docs = inverted.docs.take(positions)
        term_freqs = inverted.repeats.take(positions)
        length_norms = self._scoring.dampings(
            segment["lengths"][0].values.to_numpy(), *self._corpus_size
        )
        impacts = 10**9 * term_freqs // (1000 * term_freqs + length_norms.take(docs))
        spans = zip(
            offsets[:-1],
            offsets[1:],
            np.maximum.reduceat(impacts, offsets[:-1]).tolist(),
        )
        posting_lists = (
            PostingList(docs[start:end], impacts[start:end], max_impact)
            for start, end, max_impact in spans
        )
        return dict(zip(term_ids.drop_null().to_pylist(), posting_lists))


def score_top_k(
    weighted_postings: Sequence[tuple[PostingList, int]],
    num_docs: int,
    k: int,
    floor: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` documents, including ties, that score at least `floor`, along with their exact scores.

    `weighted_postings` holds a (posting list, weight) pair for each query term, rarest first.
    """

    def get_threshold(scores: np.ndarray) -> int:
        return max(floor, np.partition(scores, -k)[-k]) if len(scores) >= k else floor

    max_remaining = sum(
        weight * postings.most for postings, weight in weighted_postings
    )
    pending = iter(weighted_postings)
    accumulators = np.zeros(num_docs, np.int64)
    docs = np.empty(0, np.int64)
    # Use >= because a document that only ties the threshold can still win the tie-break on id.
    while max_remaining >= (threshold := get_threshold(accumulators[docs])):
        postings, weight = next(pending)
        docs = np.concatenate(
            [
                docs,
                postings.docs[
                    (accumulators[postings.docs] == 0) & (postings.impacts > 0)
                ],
            ]
        )
        accumulators[postings.docs] += weight * postings.impacts
        max_remaining -= weight * postings.most
    scores = accumulators[docs]
    for postings, weight in pending:
        candidates = np.flatnonzero(scores >= threshold - max_remaining)
        docs, scores = docs[candidates], scores[candidates]
        positions = np.minimum(
            np.searchsorted(postings.docs, docs), len(postings.docs) - 1
        )
        scores += (
            weight * postings.impacts[positions] * (postings.docs[positions] == docs)
        )
        max_remaining = max_remaining - weight * postings.most
        threshold = get_threshold(scores)
    return docs[scores >= threshold], scores[scores >= threshold]
