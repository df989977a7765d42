"""Build and compress the posting lists (inverted lists) for a block of texts."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, split, translate

from storelens.llm.arrays import (
    batch_by_size,
    mix64,
    lengths_to_offsets,
    owners,
    pack,
    concat_ranges,
    run_starts,
    slice_by_size,
    unpack,
)

# Non-alphanumeric ASCII characters are separators. All other characters, including non-ASCII, are part of a term.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_IS_TERM_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_SPLIT_BATCH_BYTES = 1 << 18
# Approximate per-row overhead in a block, which applies even to empty texts.
_BYTES_PER_ROW = 64


def extract_terms(text: Column) -> Column:
    """Tokenize a text into ordered terms, lowercasing ASCII letters only. Produces the same terms as `split_terms`."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return array_remove(
        split(lowercased, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with about `block_bytes` of `text` each. A text is never split across tables."""

    def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW

    chunk_bytes = min(block_bytes, _SPLIT_BATCH_BYTES)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(estimate_row_bytes(batch), chunk_bytes)
    )
    return map(
        pa.Table.from_batches,
        batch_by_size(
            chunks, lambda chunk: estimate_row_bytes(chunk).sum(), block_bytes
        ),
    )


def split_terms(texts: pa.ChunkedArray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Tokenize texts in small batches, yielding each batch's flattened terms and the term count per text."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy(), _SPLIT_BATCH_BYTES
    ):
        data, offsets = unpack(
            pc.binary_join_element_wise(
                b"", texts[row_slice].cast(pa.binary()), b"", b" "
            ),
            np.uint8,
        )
        data = data.tobytes()
        is_term_byte = np.frombuffer(data.translate(_IS_TERM_BYTE), bool)
        bounds = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1])
        term_bytes = np.frombuffer(
            data.translate(_LOWERCASE_TABLE, _SEPARATORS), np.uint8
        )
        yield pack(term_bytes, lengths_to_offsets(bounds[1::2] - bounds[::2])), np.diff(
            np.searchsorted(bounds, offsets)
        ) // 2


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Compute a 63-bit hash of each term by mixing and summing its 8-byte chunks."""
    data, offsets = unpack(terms, np.uint8)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(
            ends - starts, mode="clip"
        )

    hashes = read_chunks(offsets[:-1], offsets[1:])
    long_term_indices = np.flatnonzero(np.diff(offsets) > 8)
    starts = offsets.take(long_term_indices)
    ends = offsets.take(long_term_indices + 1)
    n_extra_chunks = (ends - starts - 1) // 8
    chunk_indices = concat_ranges(1, n_extra_chunks)
    chunks = read_chunks(
        np.repeat(starts, n_extra_chunks) + 8 * chunk_indices,
        np.repeat(ends, n_extra_chunks),
    )
    hashes[long_term_indices] += np.add.reduceat(
        mix64(mix64(chunks) + chunk_indices.view(np.uint64)),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return (mix64(hashes) >> 1).view(np.int64)


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers with zstd, after splitting them into byte planes."""
    byte_widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    byte_views = (column.astype("<u8", copy=False).view(np.uint8) for column in columns)
    planes = [
        view[byte_idx::8].copy()
        for view, width in zip(byte_views, byte_widths)
        for byte_idx in range(width)
    ]
    return bytes(byte_widths) + zstandard.compress(b"".join(planes), level=1)


def decompress_columns(data: bytes, n_columns: int) -> np.ndarray:
    """Decompress the output of `compress_columns`."""
    byte_widths = data[:n_columns]
    planes = np.frombuffer(zstandard.decompress(data[n_columns:]), np.uint8).reshape(
        sum(byte_widths), -1
    )
    values = np.zeros((n_columns, planes.shape[1]), "<i8")
    planes = iter(planes)
    for column, width in zip(values, byte_widths):
        for byte_idx in range(width):
            column.view(np.uint8)[byte_idx::8] = next(planes)
    return values


@dataclass(frozen=True)
class InvertedLists:
    """A block's per-term posting lists: their `sizes`, sorted document indices (`docs`) and term counts (`repeats`)."""

    sizes: np.ndarray
    docs: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, term_ids: np.ndarray, doc_lengths: np.ndarray) -> Self:
        """Build posting lists from flattened `term_ids` (dense, zero-based) and the number of terms per document."""
        occurrences = np.left_shift(term_ids, 32, dtype=np.int64)
        occurrences |= owners(doc_lengths)
        occurrences.sort()
        starts = run_starts(occurrences)
        postings = occurrences.take(starts)
        return cls(
            np.bincount(postings >> 32),
            postings & 0xFFFFFFFF,
            np.diff(starts, append=len(occurrences)),
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each posting list, followed by the end offset of the last one."""
        return lengths_to_offsets(self.sizes)

    def compressed(self) -> bytes:
        """Compress the postings, delta-encoding the document indices within each list."""
        gaps = np.diff(self.docs, prepend=0)
        gaps[self.offsets[:-1]] = self.docs[self.offsets[:-1]]
        return compress_columns(gaps, self.repeats)

    @classmethod
    def decompressed(cls, sizes: np.ndarray, data: bytes) -> Self:
        """Rebuild the posting lists from the output of `compressed`."""
        (gaps, term_freqs), starts = (
            decompress_columns(data, 2),
            lengths_to_offsets(sizes)[:-1],
        )
        gaps[starts[1:]] -= np.add.reduceat(gaps, starts)[:-1]
        return cls(sizes, np.cumsum(gaps), term_freqs)
