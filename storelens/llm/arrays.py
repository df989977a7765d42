"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Part = TypeVar("Part")


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and finally where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for all pairs."""
    ends = np.cumsum(lengths, dtype=np.int64)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def owners(lengths: np.ndarray) -> np.ndarray:
    """For every element of several consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes sum to at most `limit`. A larger row forms a slice alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def batch_by_size(
    parts: Iterable[Part], size: Callable[[Part], int], limit: int
) -> Iterator[list[Part]]:
    """Gather consecutive parts into lists, closing each as soon as its sizes sum to `limit`."""
    gathered, total = [], 0
    for part in parts:
        gathered.append(part)
        total += size(part)
        if total >= limit:
            yield gathered
            gathered, total = [], 0
    if gathered:
        yield gathered


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the bytes of `values` between consecutive offsets."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * width),
        pa.py_buffer(values.ravel().view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, kind: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `pack`: all values of a binary or text column without nulls, and the offsets of its rows."""
    column = column.cast(pa.large_binary())
    kind = np.dtype(kind)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(content or b"")[offsets[0] : offsets[-1]], kind)
    return values, (offsets - offsets[0]) // kind.itemsize


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack` for non-negative integers, at seven bits a byte. All bytes of a number but its last exceed 127."""
    widths = np.ones(len(values), np.uint8)
    longer = np.flatnonzero(values > 127)
    digits, rest = [], values.take(longer) >> 7
    while len(longer):
        digits.append((longer, rest.astype(np.uint8) | 128))
        widths[longer] = 1 + len(digits)
        goes_on = np.flatnonzero(rest > 127)
        longer = longer.take(goes_on)
        rest = rest.take(goes_on) >> 7
    bounds = lengths_to_offsets(widths)
    content = np.empty(bounds[-1], np.uint8)
    lasts = bounds[1:] - 1
    content[lasts] = values.astype(np.uint8) & 127
    for back, (longer, digit) in enumerate(digits, 1):
        content[lasts.take(longer) - back] = digit
    return pack(content, bounds[offsets])


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `pack_varints`."""
    content, offsets = unpack(column, np.uint8)
    lasts = np.flatnonzero(content < 128)
    values = content.take(lasts).astype(np.int64)
    longer = np.flatnonzero(content.take(lasts - 1) > 127)
    back = 1
    while len(longer):
        places = lasts.take(longer) - back
        values[longer] |= (content.take(places) & 127).astype(np.int64) << (7 * back)
        longer = longer[content.take(places - 1) > 127]
        back = back + 1
    return values, np.searchsorted(lasts, offsets)
