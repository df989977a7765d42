"""Exact, vectorized character n-gram counting over batches of texts, without creating a Python object per n-gram."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from storelens.llm.arrays import lengths_to_offsets, concat_ranges, run_starts
from storelens.llm.words import TEXT_BATCH_BYTES, folded

# Marks the start or end of a word.
BOUNDARY = "_"
# Longer texts are processed in chunks of this many characters.
STRETCH_CHARS = 2 * TEXT_BATCH_BYTES


@cache
def _letter_lookup_table() -> np.ndarray:
    """Build a table that maps letters and marks to lowercase, and all other code points to `BOUNDARY`."""
    table = folded().copy()
    code_points = np.flatnonzero(table).astype(np.uint32)
    table[
        code_points[
            pc.indices_nonzero(
                pc.match_substring_regex(pa.array(code_points.view("U1")), r"\pN")
            )
        ]
    ] = 0
    return np.where(table == 0, np.uint32(ord(BOUNDARY)), table)


class NgramCounts(NamedTuple):
    """N-gram counts per group, as parallel arrays.

    `owners` holds the group ids, and `grams` holds indices into the sorted vocabulary `spelled`.
    """

    owners: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    spelled: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], group_ids: np.ndarray, max_n: int) -> Self:
        """Count n-grams of 1 to `max_n` characters, aggregated by each text's group id.

        Words are case-insensitive runs of letters with a boundary marker on each side. N-grams never span words.
        """
        joined = "".join(f" {text}" for text in texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        totals = None
        for start in range(0, len(joined), STRETCH_CHARS):
            chars_per_text = np.diff(np.clip(offsets, start, start + STRETCH_CHARS))
            chunk = joined[start : start + STRETCH_CHARS + max_n] + " "
            chunk_counts = cls._of_stretch(
                chunk, np.repeat(group_ids, chars_per_text), max_n
            )
            totals = chunk_counts if totals is None else totals.plus(chunk_counts)
        return totals

    @classmethod
    def _of_stretch(cls, text: str, group_ids: np.ndarray, max_n: int) -> Self:
        """Count the n-grams starting at positions covered by `group_ids`, building each from its (n-1)-gram prefix."""
        symbols, alphabet = pd.factorize(
            _letter_lookup_table().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))
        )
        boundary = symbols[-1]
        alphabet_size = len(alphabet)
        is_letter = symbols != boundary
        starts = np.flatnonzero(
            is_letter[: len(group_ids)] | is_letter[1 : len(group_ids) + 1]
        )
        ngram_ids = symbols.take(starts)
        group_keys = group_ids.take(starts).astype(np.int64) << 32
        vocab = [np.zeros((alphabet_size, max_n), np.uint32)]
        vocab[0][:, 0] = alphabet
        occurrences = [(group_keys | ngram_ids)[ngram_ids != boundary]]
        vocab_size = alphabet_size
        for offset in range(1, max_n):
            next_symbols = symbols.take(starts + offset)
            ngram_ids, pairs = pd.factorize(
                ngram_ids * alphabet_size + next_symbols, size_hint=1 << 15
            )
            vocab.append(vocab[-1][pairs // alphabet_size])
            vocab[-1][:, offset] = alphabet[pairs % alphabet_size]
            occurrences.append(group_keys | ngram_ids + vocab_size)
            vocab_size += len(pairs)
            extendable = np.flatnonzero(next_symbols != boundary)
            starts = starts.take(extendable)
            ngram_ids = ngram_ids.take(extendable)
            group_keys = group_keys.take(extendable)
        occurrences = np.concatenate(occurrences)
        occurrences.sort()
        first_indices = run_starts(occurrences)
        vocab, vocab_indices = np.unique(
            np.concatenate(vocab).view(f"U{max_n}").ravel(), return_inverse=True
        )
        distinct = occurrences.take(first_indices)
        return cls(
            distinct >> 32,
            vocab_indices.take(distinct & 0xFFFFFFFF),
            np.diff(first_indices, append=len(occurrences)),
            vocab,
        )

    def plus(self, other: Self) -> Self:
        """Merge with `other`, summing the counts for each group and n-gram."""
        vocab, vocab_indices = np.unique(
            np.concatenate([self.spelled, other.spelled]), return_inverse=True
        )
        ngram_ids = vocab_indices.take(
            np.concatenate([self.grams, other.grams + len(self.spelled)])
        )
        distinct, inverse = np.unique(
            np.concatenate([self.owners, other.owners]) << 32 | ngram_ids,
            return_inverse=True,
        )
        counts = np.bincount(
            inverse, np.concatenate([self.counts, other.counts]), len(distinct)
        ).astype(np.int64)
        return type(self)(distinct >> 32, distinct & 0xFFFFFFFF, counts, vocab)

    def most_frequent(self, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group id, n-gram index and zero-based rank of each group's `limit` most frequent n-grams.

        Ties are broken by code point order.
        """
        ngram_bits = len(self.spelled).bit_length()
        max_count = int(self.counts.max(initial=0))
        sort_keys = (
            self.owners << max_count.bit_length() | max_count - self.counts
        ) << ngram_bits | self.grams
        sort_keys.sort()
        group_sizes = np.bincount(self.owners)
        capped_sizes = np.minimum(group_sizes, limit)
        top_keys = sort_keys.take(
            concat_ranges(lengths_to_offsets(group_sizes)[:-1], capped_sizes)
        )
        return (
            top_keys >> ngram_bits + max_count.bit_length(),
            top_keys & (1 << ngram_bits) - 1,
            concat_ranges(0, capped_sizes),
        )
