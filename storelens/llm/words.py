"""Vectorized word tokenization and hashing, without creating a Python object per word."""

import sys
from collections.abc import Iterator, Sequence
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storelens.llm.arrays import mix64, lengths_to_offsets, owners, slice_by_size

# Texts are tokenized in batches of about this many bytes, so the per-character arrays fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
# All letters, marks and digits used in words lie within the first four Unicode planes.
_WORD_PLANES_END = 0x40000
# Scripts written without spaces between words. Thai has the lowest code points.
_UNSPACED_SCRIPTS = ("Thai", "Lao", "Myanmar", "Khmer", "Hiragana", "Katakana", "Han")
_FIRST_UNSPACED_CODE_POINT = 0x0E00


def iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield a column's texts in order, in small batches. A text is never split across batches."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, TEXT_BATCH_BYTES - 1
    ):
        yield texts[row_slice].to_pylist()


@cache
def as_written() -> np.ndarray:
    """Return the case-sensitive alphabet in which only ASCII whitespace separates words."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def folded() -> np.ndarray:
    """Return the case-insensitive alphabet in which words consist of letters, marks and digits."""
    code_points = np.r_[0x30:0xD800, 0xE000:_WORD_PLANES_END].astype(np.uint32)
    characters = pa.array(code_points.view("U1"))
    is_word_char = pc.match_substring_regex(characters, r"[\pL\pM\pN]")
    lowered = pc.binary_join(
        pa.ListArray.from_arrays([0, len(code_points)], pc.utf8_lower(characters)), ""
    )[0].as_py()
    alphabet = np.zeros(sys.maxunicode + 1, np.uint32)
    alphabet[code_points] = _to_code_points(lowered) * is_word_char.to_numpy(
        zero_copy_only=False
    )
    return alphabet


@cache
def _build_unspaced_script_mask() -> np.ndarray:
    """Build a mask of the code points that belong to scripts written without spaces."""
    code_points = np.r_[
        _FIRST_UNSPACED_CODE_POINT:0xD800, 0xE000:_WORD_PLANES_END
    ].astype(np.uint32)
    script_pattern = "|".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS)
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[code_points] = pc.match_substring_regex(
        pa.array(code_points.view("U1")), script_pattern
    )
    return mask


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """The words in a batch of texts, stored as parallel arrays in reading order.

    `alphabet` maps each code point to its normalized symbol, or to 0 for a word separator. With
    `split_unspaced`, each character of a script written without spaces is treated as a separate word.
    """

    def __init__(
        self, texts: Sequence[str], alphabet: np.ndarray, split_unspaced: bool = False
    ):
        self.symbols = alphabet.take(_to_code_points("\n".join(["", *texts, ""])))
        in_word = self.symbols != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        if split_unspaced and self.symbols.max() >= _FIRST_UNSPACED_CODE_POINT:
            is_unspaced = _build_unspaced_script_mask().take(self.symbols)
            split_points = (
                np.flatnonzero(
                    in_word[1:] & in_word[:-1] & (is_unspaced[1:] | is_unspaced[:-1])
                )
                + 1
            )
            boundaries = np.sort(
                np.concatenate([boundaries, split_points, split_points])
            )
        self.first_symbols = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.first_symbols, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.counts)

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each word within its text, in code points."""
        return self.first_symbols - self._text_starts[self.rows]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.prefix_hashes(slice(None), self.lengths)

    def prefix_hashes(
        self, selection: np.ndarray | slice, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the first `length` characters of each selected word."""
        starts = self.first_symbols[selection]
        shifted = self._running_hash.take(
            starts + length - 1
        ) - self._running_hash.take(starts - 1)
        return mix64(
            shifted * self._powers_of(pow(_HASH_BASE, -1, 1 << 64)).take(starts)
        )

    @cached_property
    def _running_hash(self) -> np.ndarray:
        terms = self.symbols * self._powers_of(_HASH_BASE)
        return np.cumsum(terms, out=terms)

    def _powers_of(self, base: int) -> np.ndarray:
        return _powers(base, max(len(self.symbols), TEXT_BATCH_BYTES))[
            : len(self.symbols)
        ]
