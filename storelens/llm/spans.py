"""Scanner result types and masking helpers for spans of sensitive text."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa

# Scanner result schema for one text. `masked` is null if there are no spans, to avoid sending unchanged text back.
FINDINGS_TYPE = (
    "struct<spans: array<struct<kind: string, start: int, end: int>>, masked: string>"
)
_FINDINGS_ARROW_TYPE = pa.struct(
    {
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        ),
        "masked": pa.string(),
    }
)


class Span(NamedTuple):
    """A text range in code points, with an exclusive end. All but its first `shown` characters are masked."""

    kind: str
    start: int
    end: int
    mask: str
    shown: int = 0


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace the sensitive part of each span with its mask. Overlapping parts are merged and use the first mask."""
    segments, cursor = [], 0
    for start, negated_end, mask in sorted(
        (span.start + span.shown, -span.end, span.mask) for span in spans
    ):
        if start >= cursor:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, -negated_end)
    return "".join([*segments, text[cursor:]])


def to_findings_array(scan_results: Iterable[tuple[str, Sequence[Span]]]) -> pa.Array:
    """Convert (text, spans) pairs to an Arrow array of `FINDINGS_TYPE`."""
    rows = [
        ([span[:3] for span in spans], mask_spans(text, spans) if spans else None)
        for text, spans in scan_results
    ]
    return pa.array(rows, _FINDINGS_ARROW_TYPE)
