"""SimHash fingerprints over windows of hashed shingles, and multi-index hashing for Hamming distance search."""

from collections.abc import Iterator

import numpy as np

from storelens.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_size

_BLOCKS = 4
_CANDIDATE_BATCH_SIZE = 1 << 18


class BitCounts:
    """Per-bit prefix sums over a sequence of 64-bit hashes, so fingerprinting any window takes one subtraction.

    Counters use the smallest dtype that fits `max_length`, and are packed into machine words for summing. Overflow
    carries into adjacent counters, but cancels out in the difference for windows of at most `max_length` hashes.
    """

    def __init__(self, hashes: np.ndarray, max_length: int):
        self._counter = np.min_scalar_type(max_length)
        bits = np.unpackbits(
            np.append(np.uint64(0), hashes).view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        words = bits.astype(self._counter, copy=False).view(np.uint64)
        self._sums = np.cumsum(words, axis=0, out=words)

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return each window's SimHash: the bits that are set in more than half of its hashes."""
        counts = self._sums.take(starts + lengths, axis=0)
        counts -= self._sums.take(starts, axis=0)
        threshold = (np.asarray(lengths) // 2).astype(self._counter)[..., None]
        return np.packbits(
            (counts.view(self._counter) > threshold).ravel(), bitorder="little"
        ).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints within `radius` bits of a query (Norouzi, Punjani and Fleet, CVPR 2012).

    Fingerprints are split into four 16-bit blocks. Any pair within the radius differs by at most `radius // 4` bits in
    some block, so each fingerprint is indexed under all block values within that distance. A query takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        block_values = np.arange(1 << 16, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        for block in _blocks(fingerprints):
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=len(block_values))
            postings = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.min_scalar_type(len(fingerprints)))
            self._tables.append(
                (lengths_to_offsets(bucket_sizes).astype(np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query indices, fingerprint indices). A pair may appear up to four times."""
        for block, (offsets, postings) in zip(_blocks(queries), self._tables):
            starts = offsets.take(block)
            sizes = offsets[1:].take(block) - starts
            hit_indices = np.flatnonzero(sizes > 0)
            for batch_slice in slice_by_size(sizes[hit_indices], _CANDIDATE_BATCH_SIZE):
                batch = hit_indices[batch_slice]
                query_indices = np.repeat(batch, sizes[batch])
                candidate_indices = postings.take(
                    concat_ranges(starts[batch], sizes[batch])
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_indices)
                        ^ self._fingerprints.take(candidate_indices)
                    )
                    <= self._radius
                )
                yield query_indices[is_match], candidate_indices[is_match]


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
