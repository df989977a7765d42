"""Language identification from character n-gram rank order (Cavnar and Trenkle, SDAIR 1994).

A profile lists the most frequent n-grams of a language or a document. The out-of-place distance of a document n-gram
is the difference between its ranks in the two profiles, or the full profile length if the language lacks it. The
language with the smallest total distance is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, isnotnull

from storelens.functions.columns import evaluate_once
from storelens.joins import MAX_BROADCAST_KEYS
from storelens.llm.arrays import (
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from storelens.llm.frames import (
    checkpoint_and_release,
    restore_source_columns,
    prepare_session,
    stash_source_columns,
    valid_utf8_text,
)
from storelens.llm.ngrams import NgramCounts
from storelens.llm.words import TEXT_BATCH_BYTES
from storelens.ranking import top_n_per_group

# The code for a language that cannot be determined.
UNDETERMINED = "und"

_COUNT_BATCH_SIZE = 2_000_000
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, margin: double>"


@dataclass(frozen=True)
class LanguageProfiles:
    """A checkpointed table of `lang`, `ngram` and 1-based `rank`, with the parameters used to train it."""

    ranks: DataFrame
    size: int
    longest_ngram: int


def learn_profiles(
    docs: DataFrame, size: int = 1000, longest_ngram: int = 5
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each `lang`, counted over every `text` with that label.

    N-grams have 1 to `longest_ngram` characters and are extracted from lowercased words padded with `_` on both sides.
    Ties are broken by code point order. Unlabelled rows are skipped, and a label whose texts are all null or contain
    no letters gets no profile. Texts are never truncated and rows are not deduplicated. Counts are pre-aggregated
    within each task, so a dominant language does not become a hot key. Other columns are ignored.
    """
    if size < 1 or longest_ngram < 1:
        raise ValueError(
            "A profile needs at least one n-gram, of at least one character."
        )
    prepare_session(docs.sparkSession)

    def count_ngrams(batch: pa.RecordBatch) -> pa.Table:
        labels = batch["lang"].dictionary_encode()
        ngram_counts = NgramCounts.of(
            batch["text"].to_pylist(), labels.indices.to_numpy(), longest_ngram
        )
        ngrams = pa.array(ngram_counts.spelled, pa.string()).take(ngram_counts.grams)
        return pa.table(
            {
                "lang": labels.dictionary.take(ngram_counts.owners),
                "ngram": ngrams,
                "uses": ngram_counts.counts,
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            count_ngrams(batch[rows])
            for batch in batches
            for rows in _batch_slices(batch["text"], languages=1)
        )
        for tables in batch_by_size(partials, len, _COUNT_BATCH_SIZE):
            grouped = pa.concat_tables(tables).group_by(
                ["lang", "ngram"], use_threads=False
            )
            yield from grouped.aggregate([("uses", "sum")]).select(
                ["lang", "ngram", "uses_sum"]
            ).to_batches()

    labelled = (
        docs.filter(isnotnull("lang"))
        .select(col("lang").cast("string"), valid_utf8_text())
        .toDF("lang", "text")
    )
    counts = labelled.mapInArrow(
        aggregate_partition, "lang string, ngram string, uses_sum long"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("uses_sum").alias("uses"))
    ranks = top_n_per_group(totals, ["lang"], [desc("uses"), "ngram"], size, "rank")
    return LanguageProfiles(
        checkpoint_and_release(ranks.drop("uses")), size, longest_ngram
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 400
) -> DataFrame:
    """Predict the language of each `text` by comparing its `document_size` most frequent n-grams with every profile.

    Returns every row with `lang_pred`, its `score` and its `margin` over the second-best language. The score is 1 if
    every n-gram has the same rank in both profiles, and 0 if the language has none of them. Ties go to the first
    language by name. Texts that are null or contain no letters get `und` with a score of 0, as do all texts if there
    are no profiles. Texts are never truncated. Predictions depend only on the text, so null ids and duplicate rows are
    preserved. Empty input gives empty output, and existing columns with a result column's name are replaced.
    """
    prepare_session(docs.sparkSession)
    if profiles.ranks.count() > MAX_BROADCAST_KEYS:
        raise ValueError(
            f"All profiles together may have {MAX_BROADCAST_KEYS} n-grams. Is `lang` really a language?"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        _Classifier(profiles, min(document_size, profiles.size))
    )

    @arrow_udf(_PREDICTION_TYPE)
    def classify(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.verdicts(texts)

    df = evaluate_once(
        stash_source_columns(docs, text=valid_utf8_text()), "verdict", classify("text")
    )
    return restore_source_columns(
        df,
        docs,
        **{name: col("verdict")[name] for name in ("lang_pred", "score", "margin")},
    )


def _batch_slices(texts: pa.Array, languages: int) -> Iterator[slice]:
    """Return batch slices that bound the memory used by both the texts and their per-language scores."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + languages, TEXT_BATCH_BYTES
    )


class _Classifier:
    """An inverted index of the profiles, so a document is compared only with languages that share an n-gram with it."""

    def __init__(self, profiles: LanguageProfiles, document_size: int):
        self._size = profiles.size
        self._longest = profiles.longest_ngram
        self._document_size = document_size
        entries = profiles.ranks.toArrow().sort_by("ngram")
        names, self._languages = np.unique(
            np.array(entries["lang"].to_pylist(), object), return_inverse=True
        )
        self._names = pa.array([*names, UNDETERMINED], pa.string())
        self._ngrams = np.array(entries["ngram"].to_pylist(), f"U{self._longest}")
        self._ranks = entries["rank"].to_numpy() - 1

    def verdicts(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred`, `score` and `margin` for each text."""
        predictions = [
            self._nearest(texts[rows].to_pylist())
            for rows in _batch_slices(texts, len(self._names))
        ]
        lang_indices, score, margin = map(np.concatenate, zip(*predictions))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        names = self._names.take(
            np.where(has_letter, lang_indices, len(self._names) - 1)
        )
        columns = [names, score * has_letter, margin * has_letter]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "margin"])

    def _nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ngram_counts = NgramCounts.of(texts, np.arange(len(texts)), self._longest)
        rows, ngram_ids, ranks = ngram_counts.most_frequent(self._document_size)
        positions = np.searchsorted(ngram_counts.spelled, self._ngrams)
        is_in_batch = (
            ngram_counts.spelled[np.minimum(positions, len(ngram_counts.spelled) - 1)]
            == self._ngrams
        )
        posting_lengths = np.bincount(
            positions[is_in_batch], minlength=len(ngram_counts.spelled)
        )
        match_counts = posting_lengths.take(ngram_ids)
        entries = np.flatnonzero(is_in_batch).take(
            concat_ranges(
                lengths_to_offsets(posting_lengths).take(ngram_ids), match_counts
            )
        )
        # Each matching n-gram scores the maximum penalty minus its out-of-place distance.
        match_scores = self._size - np.abs(
            np.repeat(ranks, match_counts) - self._ranks.take(entries)
        )
        flat_indices = np.repeat(rows, match_counts) * len(
            self._names
        ) + self._languages.take(entries)
        raw_scores = np.bincount(
            flat_indices, match_scores, len(texts) * len(self._names)
        ).reshape(len(texts), -1)
        scores = (
            raw_scores
            / np.maximum(1, np.bincount(rows, minlength=len(texts)) * self._size)[
                :, None
            ]
        )
        second_best, best = np.sort(np.pad(scores, [(0, 0), (1, 0)]), axis=1)[:, -2:].T
        return raw_scores.argmax(axis=1), best, best - second_best
