"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

A target n-gram model is trained on the target documents and a background model on all documents. Both use the same
vocabulary, order and smoothing, and background counts are scaled to the target size, so only the training text
differs. N-grams are not pruned. The vocabulary and counts stay distributed: the corpus is encoded in blocks, and each
block looks up the global counts of its own words, then those of its own n-grams.

A model trained on a document, or a duplicate of it, would overfit to that document. To avoid this leakage, documents
are assigned to folds by MinHash and scored using out-of-fold counts.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, monotonically_increasing_id

from storelens.functions.columns import is_true
from storelens.llm.arrays import (
    batch_by_size,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from storelens.llm.frames import (
    checkpoint_and_release,
    prepare_session,
    valid_utf8_text,
)
from storelens.llm.totals import (
    FOLD_BITS,
    FOLDS,
    MESSAGE_SCHEMA,
    read_replies,
    build_replies,
    build_requests,
)
from storelens.llm.words import (
    TEXT_BATCH_BYTES,
    TokenizedTexts,
    as_written,
    iter_text_batches,
)
from storelens.session import delete_checkpoints

# Minimum count in the target for a word to enter the vocabulary, regardless of target size.
MIN_WORD_COUNT = 2
# Sentinel hashes for the end-of-document token and for out-of-vocabulary words.
_BOUNDARY, _UNKNOWN = np.uint64(1), np.uint64(2)
_WORD_COUNT_BATCH_SIZE = 2_000_000
_FOLD_SHINGLE_WORDS = 3
_MEMBER_SCHEMA = "doc_id long, is_target boolean, fold long, n_tokens long"
_BLOCK_SCHEMA = f"members array<struct<{_MEMBER_SCHEMA}>>, ids binary, tokens binary"
_LOSSES_SCHEMA = (
    f"{_MEMBER_SCHEMA}, target_losses array<double>, background_losses array<double>"
)


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = 2,
    min_word_share: float = 0.0,
    prior_weights: Sequence[float] = (10, 100, 1_000, 10_000),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score each `text` by its similarity to the target documents relative to the corpus. Lower is more similar.

    Texts are split on ASCII whitespace without normalization, and an end-of-document token is appended. The vocabulary
    contains every word that occurs at least twice in the target, with no size limit. To shrink it, set
    `min_word_share`, a word's minimum relative frequency in the target. All other words map to a single unknown token.
    Words and n-grams are identified by 60-bit hashes.

    An n-gram's probability is `(count + weight * p) / (context count + weight)`, where `p` is the probability at the
    next lower order, ending in a uniform distribution. Each document is scored with its own fold, one of eight, held
    out. Exact duplicates always share a fold; near duplicates do so with a probability of at least their Jaccard
    similarity over three-word shingles. Both models use the value in `prior_weights` that minimizes held-out loss on
    the target documents, taking the first on a tie. To use another corpus as the target, add its rows to `docs`.

    Returns one row per input row: `doc_id`, `n_tokens`, `target_loss` and `background_loss` in bits per token, their
    difference as `score`, and `fold`. Null and empty texts contain only the end-of-document token, and a null
    `is_target` is treated as false. If no other fold has a target document, both models are uniform and the score is 0.
    Texts are never truncated. Null ids are preserved, duplicate rows are each counted and get the same score, empty
    input gives empty output, and other columns are ignored.
    """
    if not 1 <= order <= 3:
        raise ValueError("The order must be 1, 2 or 3.")
    prepare_session(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), valid_utf8_text(), is_true(is_target)
    )
    texts = texts.toDF("doc_id", "text", "is_target")
    min_count, vocab_size = _compute_vocabulary_stats(
        texts.where("is_target").select("text"), min_word_share
    )
    unmasked_blocks = checkpoint_and_release(_encode_blocks(texts, block_bytes))
    num_blocks = unmasked_blocks.count()
    blocks = checkpoint_and_release(
        _mask_rare_words(unmasked_blocks, num_blocks, min_count)
    )
    delete_checkpoints(unmasked_blocks)
    num_buckets = max(1, num_blocks * max(1, order - 1))
    uniform_prob = 1 / (vocab_size + 2)

    def request_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _NgramBlock(batch.slice(row, 1), order)
                yield build_requests(
                    batch["sender"][row].as_py(),
                    block.keys,
                    block.counts(),
                    num_buckets,
                )

    def score_block(encoded: pa.Table, replies: pa.Table) -> pa.Table:
        block = _NgramBlock(encoded, order)
        return block.losses(
            read_replies(replies, block.keys), uniform_prob, prior_weights
        )

    # Requests are by far the largest intermediate data, so release them before shuffling the blocks.
    replies = checkpoint_and_release(
        build_replies(
            blocks.mapInArrow(request_ngram_counts, MESSAGE_SCHEMA),
            num_blocks,
            counters=2,
        )
    )
    losses = (
        blocks.groupBy("sender")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(score_block, _LOSSES_SCHEMA)
    )
    losses = checkpoint_and_release(losses)
    delete_checkpoints(blocks, replies)
    return _with_best_weight(losses, len(prior_weights))


def _with_best_weight(losses: DataFrame, num_weights: int) -> DataFrame:
    """Select each document's losses for the prior weight that minimizes total loss on the target documents."""
    total_bits = [
        F.round(F.sum(col("n_tokens") * get("target_losses", i)), 3)
        for i in range(num_weights)
    ]
    best_idx = int(
        np.argmin(
            [total or 0 for total in losses.where("is_target").agg(*total_bits).first()]
        )
    )
    target, background = (
        get(f"{model}_losses", best_idx).alias(f"{model}_loss")
        for model in ("target", "background")
    )
    return losses.select(
        "doc_id",
        "n_tokens",
        target,
        background,
        (target - background).alias("score"),
        "fold",
    )


def _keys(hashes: np.ndarray) -> np.ndarray:
    """Convert word or n-gram hashes to non-negative keys, reserving the low bits for the fold."""
    return (hashes << (FOLD_BITS + 1) >> 1).view(np.int64)


def _compute_vocabulary_stats(target: DataFrame, min_share: float) -> tuple[int, int]:
    """Return the minimum target count for a word to enter the vocabulary, and the vocabulary size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            TokenizedTexts(chunk, as_written()).hashes
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        )
        for hash_batch in batch_by_size(hashes, len, _WORD_COUNT_BATCH_SIZE):
            partial_counts = pc.value_counts(_keys(np.concatenate(hash_batch)))
            yield pa.record_batch(partial_counts.flatten(), ["word", "uses"])

    counts = (
        target.mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("n"))
    )
    histogram = checkpoint_and_release(
        counts.groupBy("n").agg(count("*").alias("words"))
    )
    num_tokens = histogram.agg(F.sum(col("n") * col("words"))).first()[0] or 0
    min_count = max(MIN_WORD_COUNT, math.ceil(num_tokens * min_share))
    return (
        min_count,
        histogram.where(col("n") >= min_count).agg(F.sum("words")).first()[0] or 0,
    )


def _mask_rare_words(blocks: DataFrame, num_blocks: int, min_count: int) -> DataFrame:
    """In each block's `tokens`, mask as unknown the words occurring under `min_count` times in the whole target."""

    def request_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for encoded in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            members = pa.Table.from_struct_array(encoded["members"][0].values)
            tokens = _deserialize_tokens(encoded)
            in_target = np.repeat(
                members["is_target"].to_numpy(), members["n_tokens"].to_numpy()
            )
            codes, keys = pd.factorize(_keys(tokens))
            counts = np.bincount(
                codes.take(_deserialize_ids(encoded)[in_target]), minlength=len(keys)
            )
            yield build_requests(encoded["sender"][0].as_py(), keys, counts, num_blocks)

    def mask_block(encoded: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _deserialize_tokens(encoded)
        codes, keys = pd.factorize(_keys(tokens))
        in_vocab = (read_replies(replies, keys)[codes, 0] >= min_count) | (
            tokens == _BOUNDARY
        )
        codes, tokens = pd.factorize(np.where(in_vocab, tokens, _UNKNOWN))
        serialized = _serialize_block(codes.take(_deserialize_ids(encoded)), tokens)
        return pa.table(
            {"members": encoded["members"], **serialized, "sender": encoded["sender"]}
        )

    replies = build_replies(
        blocks.mapInArrow(request_word_counts, MESSAGE_SCHEMA),
        num_blocks,
        counters=1,
        held_out=False,
    )
    return (
        blocks.groupBy("sender")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(mask_block, f"{_BLOCK_SCHEMA}, sender long")
    )


def _assign_folds(words: TokenizedTexts) -> np.ndarray:
    """Assign each text a fold by the MinHash of its shingles. An end token ensures even empty texts have a shingle."""
    hashes = np.insert(words.hashes, words.offsets[1:], 0)
    lengths = words.counts + 1
    positions = concat_ranges(0, lengths)
    shingles = np.zeros_like(hashes)
    for lag in range(_FOLD_SHINGLE_WORDS):
        shingles = mix64(
            shingles
            + np.where(positions >= lag, np.roll(hashes, lag), 0)
            + np.uint64(1)
        )
    return (
        mix64(np.minimum.reduceat(shingles, lengths_to_offsets(lengths)[:-1])) % FOLDS
    ).astype(np.int64)


def _serialize_block(ids: np.ndarray, tokens: np.ndarray) -> dict[str, list[bytes]]:
    """Serialize a block's distinct hashes (`tokens`) and the `ids` indexing them. Frequent tokens get small ids."""
    by_frequency = np.argsort(-np.bincount(ids), kind="stable")
    byte_planes = (
        np.argsort(by_frequency)
        .astype("<u4")
        .take(ids)
        .view(np.uint8)
        .reshape(-1, 4)
        .tobytes("F")
    )
    return {
        "ids": [zstandard.compress(byte_planes, level=1)],
        "tokens": [tokens.take(by_frequency).tobytes()],
    }


def _deserialize_ids(encoded: pa.Table | pa.RecordBatch) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(encoded["ids"][0].as_py()), np.uint8
    )
    return byte_planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _deserialize_tokens(encoded: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(encoded["tokens"][0].as_py(), np.uint64)


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents as one row per block, with compressed token ids.

    The block id, `sender`, is nondeterministic, so the result must be materialized.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = min(TEXT_BATCH_BYTES - 1, block_bytes)
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy() + 1, chunk_bytes
            )
        )
        for block_chunks in batch_by_size(
            chunks, lambda chunk: chunk.nbytes, block_bytes
        ):
            hashes, folds, lengths = [], [], []
            for chunk in block_chunks:
                words = TokenizedTexts(chunk["text"].to_pylist(), as_written())
                hashes.append(np.insert(words.hashes, words.offsets[1:], _BOUNDARY))
                folds.append(_assign_folds(words))
                lengths.append(words.counts + 1)
            members = pa.concat_batches(
                [chunk.drop_columns("text") for chunk in block_chunks]
            )
            members = members.append_column("fold", pa.array(np.concatenate(folds)))
            members = members.append_column(
                "n_tokens", pa.array(np.concatenate(lengths))
            ).to_struct_array()
            member_list = pa.ListArray.from_arrays([0, len(members)], members)
            yield pa.record_batch(
                {
                    "members": member_list,
                    **_serialize_block(*pd.factorize(np.concatenate(hashes))),
                }
            )

    return texts.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
        "sender", monotonically_increasing_id()
    )


class _NgramBlock:
    """The n-grams of one encoded block, keyed by fold. Order 0 has a single n-gram, which counts all tokens."""

    def __init__(self, encoded: pa.Table | pa.RecordBatch, order: int):
        self._members = pa.Table.from_struct_array(encoded["members"][0].values)
        is_target, folds, self._lengths = (
            self._members[name].to_numpy() for name in ("is_target", "fold", "n_tokens")
        )
        self._offsets = lengths_to_offsets(self._lengths)
        self._in_target, folds = np.repeat(is_target, self._lengths), np.repeat(
            folds.astype(np.uint8), self._lengths
        )
        hashes = _deserialize_tokens(encoded).take(_deserialize_ids(encoded))

        positions = concat_ranges(0, self._lengths)
        keys = [np.arange(FOLDS)]
        self._numbers = [folds]
        ngram_hashes = np.ones(1, np.uint64)
        for lag in range(order):
            ngram_hashes = mix64(ngram_hashes) + np.where(
                positions >= lag, np.roll(hashes, lag), _BOUNDARY
            )
            codes, unique_keys = pd.factorize(_keys(ngram_hashes) | folds)
            self._numbers.append(codes + sum(map(len, keys)))
            keys.append(unique_keys)
        self.keys = np.concatenate(keys)

    def counts(self) -> np.ndarray:
        """Count each key's occurrences in the block's target documents and in all of its documents."""
        counts = np.zeros((len(self.keys), 2), np.int64)
        for codes in self._numbers:
            counts[:, 0] += np.bincount(codes[self._in_target], minlength=len(counts))
            counts[:, 1] += np.bincount(codes, minlength=len(counts))
        return counts

    def losses(
        self, totals: np.ndarray, uniform_prob: float, prior_weights: Sequence[float]
    ) -> pa.Table:
        """Compute per-document losses for both models and every prior weight from the out-of-fold counts, `totals`."""
        table = self._members
        for name, counts in zip(("target_losses", "background_losses"), totals.T):
            scale = totals[:FOLDS, 0] / np.maximum(1, counts[:FOLDS])
            counts_by_order = list(
                self._evidence(counts * scale.take(self.keys & (FOLDS - 1)))
            )
            losses = np.column_stack(
                [
                    self._mean_losses(counts_by_order, uniform_prob, weight)
                    for weight in prior_weights
                ]
            )
            table = table.append_column(
                name, pa.array(losses.tolist(), pa.list_(pa.float64()))
            )
        return table

    def _evidence(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every token's out-of-fold n-gram count and context count, for each order."""
        context_counts = counts.take(self._numbers[0])
        for level, codes in enumerate(self._numbers[1:]):
            ngram_counts = counts.take(codes)
            yield ngram_counts, context_counts
            # A token's context is the n-gram ending just before it. Document start and end counts are equal.
            start_counts = (
                ngram_counts[self._offsets[1:] - 1]
                if level == 0
                else context_counts[self._offsets[:-1]]
            )
            context_counts = np.roll(ngram_counts, 1)
            context_counts[self._offsets[:-1]] = start_counts

    def _mean_losses(
        self,
        counts_by_order: Sequence[tuple[np.ndarray, ...]],
        uniform_prob: float,
        weight: float,
    ) -> np.ndarray:
        probability = uniform_prob
        for ngram_counts, context_counts in counts_by_order:
            probability = (ngram_counts + weight * probability) / (
                context_counts + weight
            )
        return (
            np.add.reduceat(-np.log2(probability), self._offsets[:-1]) / self._lengths
        )
