"""A sparse suffix array that uses minimizer sampling to find every repeated fixed-length window.

A window's seed is its minimizer: the 16-byte substring with the smallest hash. The seed's position is the anchor. It
depends only on the window's bytes, so equal windows have their anchor at the same offset. Adjacent windows usually
share an anchor, and only suffixes at anchors are sorted: about one in 18 for 50-byte windows. Each suffix stores the
bytes of all its windows, including those before the anchor. Equal windows therefore sort into one contiguous range
of suffixes with the same seed, where their bytes can be compared exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from storelens.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
)
from storelens.llm.loser_tree import merge_runs

SEED_BYTES = 16
MAX_WINDOW_BYTES = 128
# Record types for a suffix's start position and a text span. `variant` distinguishes texts with the same `doc`.
ORIGIN_DTYPE = np.dtype([("doc", "<i8"), ("variant", "<i8"), ("position", "<i4")])
SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("end", "<i4")]
)
# A suffix occurrence that inherits the removed spans of variant `proxy` of the same `doc`, offset by `shift`.
FOLLOWER_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("proxy", "<i8"), ("shift", "<i4")]
)

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def seed_hashes(content: np.ndarray) -> np.ndarray:
    """Hash the seed starting at each position of a contiguous byte array."""
    words = np.ndarray(len(content) - 7, "<u8", content, strides=(1,)).copy()
    return words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:] * np.uint64(
        0xC2B2AE3D27D4EB4F
    )


def find_anchors(content: np.ndarray, window: int) -> np.ndarray:
    """Return the minimizer position for each window of a contiguous byte array, choosing the leftmost on ties."""
    minimizers = seed_hashes(content) & ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    seeds_covered = 1
    seeds_per_window = window - SEED_BYTES + 1
    while step := min(seeds_covered, seeds_per_window - seeds_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        seeds_covered = seeds_covered + step
    return (minimizers & _POSITION_MASK).view(np.int64)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = mix64(hashes ^ word)
    return hashes


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each text."""
    spans = spans[np.lexsort((spans["start"], spans["variant"], spans["doc"]))]
    text_starts = run_starts(spans[["doc", "variant"]])
    shift = owners(np.diff(text_starts, append=len(spans))) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + shift)
    group_starts = np.flatnonzero(
        spans["start"] + shift > np.append(-1, running_max_end)[:-1]
    )
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


@dataclass(frozen=True)
class Suffixes:
    """A batch of anchored suffixes. Each row of `keys` has a fixed, zero-padded layout: the bytes starting at the
    anchor, the bytes before the anchor, and the length of each."""

    window: int
    keys: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, indices: np.ndarray) -> Self:
        return Suffixes(
            self.window, self.keys.take(indices, axis=0), self.origins.take(indices)
        )

    @property
    def after(self) -> np.ndarray:
        """Number of bytes each suffix stores starting at its anchor."""
        return self.keys[:, -2].astype(np.int32)

    @property
    def before(self) -> np.ndarray:
        """Number of bytes each suffix stores before its anchor."""
        return self.keys[:, -1].astype(np.int32)

    @classmethod
    def of_texts(
        cls,
        content: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        window: int,
    ) -> Iterator[Self]:
        """Yield batches of suffixes from concatenated texts. Each window within a text belongs to exactly one suffix."""
        for base in range(0, len(content) - window + 1, _WINDOW_BATCH_SIZE):
            chunk = content[base : base + _WINDOW_BATCH_SIZE + window - 1]
            window_anchors = find_anchors(chunk, window)
            first_window = run_starts(window_anchors)
            last_window = np.append(first_window[1:], len(window_anchors)) - 1
            anchors = window_anchors[first_window]
            text_indices = np.searchsorted(offsets, base + anchors, "right") - 1
            first_window = np.maximum(first_window, offsets[text_indices] - base)
            last_window = np.minimum(
                last_window, offsets[text_indices + 1] - base - window
            )

            origins = np.empty(len(anchors), ORIGIN_DTYPE)
            origins["doc"], origins["variant"] = (
                doc_ids[text_indices],
                variants[text_indices],
            )
            origins["position"] = base + anchors - offsets[text_indices]
            in_bounds = first_window <= last_window
            after = (last_window + window - anchors)[in_bounds]
            before = (anchors - first_window)[in_bounds]
            if in_bounds.any():
                yield cls(
                    window,
                    _build_sort_keys(chunk, anchors[in_bounds], after, before, window),
                    origins[in_bounds],
                )

    @classmethod
    def concatenate(cls, batches: Sequence[Self]) -> Self:
        """Concatenate several batches of suffixes."""
        keys = np.concatenate([batch.keys for batch in batches])
        origins = np.concatenate([batch.origins for batch in batches])
        return cls(batches[0].window, keys, origins)

    def sorted(self) -> Self:
        """Return the suffixes sorted bytewise by key."""
        keys = pa.Array.from_buffers(
            pa.binary(self.keys.shape[1]), len(self), [None, pa.py_buffer(self.keys)]
        )
        return self[pc.sort_indices(keys).to_numpy().view(np.int64)]

    def lcps(self) -> np.ndarray:
        """Return the length of the longest common prefix (LCP) of each key and its predecessor."""
        is_mismatch = np.ones((len(self), self.keys.shape[1] + 1), bool)
        np.not_equal(self.keys[1:], self.keys[:-1], out=is_mismatch[1:, :-1])
        return is_mismatch.argmax(axis=1).astype(np.int16)

    def spans(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return the span [anchor - before, anchor + after) for each suffix."""
        spans = np.empty(len(self), SPAN_DTYPE)
        positions = self.origins["position"]
        spans["doc"], spans["variant"] = self.origins["doc"], self.origins["variant"]
        spans["start"], spans["end"] = positions - before, positions + after
        return spans

    def one_per_window(self) -> Self:
        """Expand to one suffix per window, keeping the anchor and storing only that window's bytes."""
        window_counts = self.before + self.after - self.window + 1
        parent_indices = owners(window_counts)
        before = concat_ranges(self.window - self.after, window_counts)
        text_bytes = np.hstack(
            [self.keys[:, self.window : -2], self.keys[:, : self.window]]
        )
        anchors = parent_indices * text_bytes.shape[1] + self.window - SEED_BYTES
        keys = _build_sort_keys(
            text_bytes.ravel(), anchors, self.window - before, before, self.window
        )
        return Suffixes(self.window, keys, self.origins[parent_indices])

    def without_copies(self, lcps: np.ndarray) -> tuple[Self, np.ndarray, np.ndarray]:
        """Deduplicate sorted suffixes by key, keeping each distinct origin that has the smallest document id.

        Returns the retained suffixes, their LCPs, and the spans of suffixes with larger ids, whose windows all repeat.
        """
        is_first = lcps < self.keys.shape[1]
        group_ids = np.cumsum(is_first) - 1
        doc_ids = self.origins["doc"]
        is_duplicate = (
            doc_ids > np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))[group_ids]
        )
        keep_mask = ~is_duplicate
        tied_indices = np.flatnonzero(
            keep_mask & (np.bincount(group_ids[keep_mask])[group_ids] > 1)
        )
        keep_mask[tied_indices] = (
            ~pd.DataFrame(self.origins[tied_indices])
            .assign(group=group_ids[tied_indices])
            .duplicated()
            .to_numpy()
        )

        keep_indices = np.flatnonzero(keep_mask)
        duplicates = self[np.flatnonzero(is_duplicate)]
        deduped_lcps = np.full(len(keep_indices), self.keys.shape[1], np.int16)
        deduped_lcps[run_starts(group_ids[keep_indices])] = lcps[is_first]
        return (
            self[keep_indices],
            deduped_lcps,
            duplicates.spans(duplicates.before, duplicates.after),
        )

    def with_proxies(
        self, lcps: np.ndarray, max_ties: int
    ) -> tuple[Self, np.ndarray, np.ndarray]:
        """Replace each group of more than `max_ties` suffixes with the same key by a single proxy.

        The input must be sorted and deduplicated, so a group shares one `doc` and therefore one result. The proxy
        belongs to a synthetic text whose variant is a hash of the key, so every task creates the same proxy.
        Returns the suffixes, their LCPs, and the replaced suffixes as followers.
        """
        group_starts = np.flatnonzero(lcps < self.keys.shape[1])
        group_sizes = np.diff(group_starts, append=len(self))
        group_starts = group_starts[group_sizes > max_ties]
        group_sizes = group_sizes[group_sizes > max_ties]
        tied_indices = concat_ranges(group_starts, group_sizes)
        proxy_ids = row_hashes(self.keys[group_starts]).view(np.int64)

        followers = np.empty(len(tied_indices), FOLLOWER_DTYPE)
        tied_origins = self.origins[tied_indices]
        followers["doc"], followers["variant"] = (
            tied_origins["doc"],
            tied_origins["variant"],
        )
        followers["proxy"], followers["shift"] = (
            np.repeat(proxy_ids, group_sizes),
            tied_origins["position"] - self.window,
        )
        origins = self.origins.copy()
        origins["variant"][group_starts], origins["position"][group_starts] = (
            proxy_ids,
            self.window,
        )
        keep_indices = np.delete(
            np.arange(len(self)), concat_ranges(group_starts + 1, group_sizes - 1)
        )
        return (
            Suffixes(self.window, self.keys, origins)[keep_indices],
            lcps[keep_indices],
            followers,
        )

    def repeated_spans(self, lcps: np.ndarray) -> np.ndarray:
        """Return the spans covered by windows that also occur under a smaller document id. Requires sorted suffixes.

        Two windows starting `lookback` bytes before their anchors are equal if their suffixes share an LCP interval of
        the remaining depth and have the same `lookback` bytes of left context. The left-context equivalence classes
        are refined one byte at a time.
        """
        shares_seed = lcps >= SEED_BYTES
        candidates = np.flatnonzero(shares_seed | np.append(shares_seed[1:], False))
        suffixes = self[candidates]
        lcps = lcps[candidates]
        before = suffixes.before
        after = suffixes.after
        doc_ids = suffixes.origins["doc"].copy()
        matched_before = np.zeros_like(before)
        matched_after = np.zeros_like(after)

        active = np.arange(len(candidates))
        left_class = np.cumsum(lcps < SEED_BYTES)
        lookback = 0
        while len(active):
            depth = self.window - lookback
            has_window = after[active] >= depth
            eligible = active[has_window]
            window_class, classes = pd.factorize(
                left_class[has_window] << 32 | np.cumsum(lcps < depth)[eligible]
            )
            min_doc_ids = np.full(len(classes), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, window_class, doc_ids[eligible])
            duplicates = eligible[doc_ids[eligible] > min_doc_ids[window_class]]
            matched_before[duplicates], matched_after[duplicates] = (
                lookback,
                np.maximum(matched_after[duplicates], depth),
            )

            lookback += 1
            can_extend = before[active] >= lookback
            active = active[can_extend]
            left_class = pd.factorize(
                left_class[can_extend] << 8 | suffixes.keys[active, -2 - lookback]
            )[0]
            shares_class = np.bincount(left_class)[left_class] > 1
            active = active[shares_class]
            left_class = left_class[shares_class]
        return suffixes.spans(matched_before, matched_after)[matched_after > 0]

    def front_coded(
        self, lcps: np.ndarray, run_offsets: np.ndarray
    ) -> tuple[list[bytes], list[bytes]]:
        """Front-code and compress consecutive sorted runs. Returns per-run headers and tails (bytes after the LCP)."""
        lcps = lcps.astype(np.uint8)
        lcps[run_offsets[:-1]] = 0
        tail_mask = _sent_byte_mask(lcps, self.after, self.before, self.window)
        tails = self.keys[tail_mask]
        tail_offsets = lengths_to_offsets(tail_mask.sum(axis=1, dtype=np.uint8))[
            run_offsets
        ]
        headers = np.column_stack(
            [
                lcps,
                self.keys[:, -2:],
                self.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize),
            ]
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        return (
            [
                compress(headers[start:end].tobytes("F"))
                for start, end in pairwise(run_offsets)
            ],
            [compress(tails[start:end]) for start, end in pairwise(tail_offsets)],
        )

    @classmethod
    def merged(
        cls, headers: Sequence[bytes], tails: Sequence[bytes], window: int
    ) -> tuple[Self, np.ndarray]:
        """Decode front-coded runs and merge them. Returns the sorted suffixes and their LCPs."""
        decompress = zstandard.ZstdDecompressor().decompress
        runs = [
            np.frombuffer(decompress(run), np.uint8).reshape(
                3 + ORIGIN_DTYPE.itemsize, -1
            )
            for run in headers
        ]
        byte_planes = np.hstack(runs)
        lcps, after, before = byte_planes[:3]

        keys = np.zeros((len(lcps), 2 * window - SEED_BYTES + 2), np.uint8)
        keys[_sent_byte_mask(lcps, after, before, window)] = np.frombuffer(
            b"".join(map(decompress, tails)), np.uint8
        )
        keys[:, -2], keys[:, -1] = after, before
        target_rows = np.arange(len(keys))
        for column in range(keys.shape[1] - 2):
            target_rows = target_rows[lcps[target_rows] > column]
            source_rows = np.maximum.accumulate(
                np.where(np.diff(target_rows, prepend=-1) > 1, target_rows - 1, 0)
            )
            keys[target_rows, column] = keys[source_rows, column]

        order, lcps = merge_runs(
            keys,
            lcps.astype(np.int16),
            lengths_to_offsets([run.shape[1] for run in runs]),
        )
        return (
            cls(window, keys, byte_planes[3:].T.copy().view(ORIGIN_DTYPE).ravel())[
                order
            ],
            lcps,
        )


def _text_byte_mask(after: np.ndarray, before: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the text bytes in each key, excluding padding and length fields."""
    max_before = window - SEED_BYTES
    columns = np.arange(window + max_before + 2)
    lengths = np.arange(window + 1)[:, None]
    is_after = columns < lengths
    is_before = (columns >= window + max_before - lengths) & (
        columns < window + max_before
    )
    return is_after.take(after, axis=0) | is_before.take(before, axis=0)


def _sent_byte_mask(
    lcps: np.ndarray, after: np.ndarray, before: np.ndarray, window: int
) -> np.ndarray:
    tail_mask = _text_byte_mask(after, before, window)
    tail_mask &= np.triu(
        np.ones((tail_mask.shape[1] + 1, tail_mask.shape[1]), bool)
    ).take(lcps, axis=0)
    return tail_mask


def _build_sort_keys(
    content: np.ndarray,
    anchors: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    window: int,
) -> np.ndarray:
    max_before = window - SEED_BYTES
    context = sliding_window_view(
        np.pad(content, (max_before, window)), max_before + window
    )[anchors]
    keys = np.empty((len(anchors), window + max_before + 2), np.uint8)
    keys[:, :window], keys[:, window:-2] = (
        context[:, max_before:],
        context[:, :max_before],
    )
    keys *= _text_byte_mask(after, before, window).view(np.uint8)
    keys[:, -2], keys[:, -1] = after, before
    return keys
