"""Round-trip tests for varint encoding."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from storelens.llm.arrays import lengths_to_offsets, pack_varints, unpack_varints


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
@example(
    [[(1 << bits) - delta for bits in range(63) for delta in (0, 1)], [], [2**63 - 1]]
)
def test_varints_round_trip_with_minimal_encoded_size(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, rows)))
    packed = pack_varints(values, offsets)
    assert [part.tolist() for part in unpack_varints(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]
    expected_sizes = [
        sum(max(1, (value.bit_length() + 6) // 7) for value in row) for row in rows
    ]
    assert list(map(len, packed.to_pylist())) == expected_sizes
