"""Self-join of 64-bit fingerprints by Hamming distance, using a binary trie.

Nodes of equal depth are traversed in pairs. Each step into children with different bits adds one to the distance,
and a pair that exceeds the maximum distance is pruned along with all its descendants.

The sorted fingerprints are split into blocks of bounded size, each attached to the node for its common
prefix, so dense regions of the trie get deeper blocks. Spark joins traverse the node pairs from the root down
to the blocks, and tasks continue the traversal within each remaining pair of blocks.
"""

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    shiftright,
    struct,
    when,
)

from storelens.joins import never_broadcast
from storelens.llm.arrays import batch_by_size, pack, slice_by_size, unpack
from storelens.session import cut_lineage

_LEVELS_PER_JOIN = 6
_FINGERPRINT_BATCH_SIZE = 1 << 16
_NODE_PAIR_BATCH_SIZE = 1 << 15


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) between distinct `fingerprint` values that connect all near-duplicates.

    Each task reduces its matching pairs to a spanning forest. This preserves the connected components, while a dense
    cluster yields few edges.
    """
    blocks = cut_lineage(_blocks(fingerprints, block_size))
    pairs = _find_candidate_node_pairs(blocks.select("node").distinct(), max_distance)
    for side in ("left", "right"):
        side_blocks = blocks.select(
            *[col(name).alias(f"{side}_{name}") for name in blocks.columns]
        )
        pairs = pairs.join(never_broadcast(side_blocks), f"{side}_node")
    pairs = pairs.filter(col("left_first") <= col("right_first"))

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["size"].to_numpy(), _FINGERPRINT_BATCH_SIZE
            ):
                yield _build_spanning_forest(batch[row_slice], max_distance)

    size = shiftright(length("left_values") + length("right_values"), 3)
    is_same_block = col("left_first") == col("right_first")
    pairs = pairs.select(
        "left_values",
        "right_values",
        size.alias("size"),
        is_same_block.alias("is_same"),
    )
    return pairs.mapInArrow(join_blocks, "node long, other long")


def _ancestor_at_depth(value: Column, depth: Column) -> Column:
    """Return the trie node at `depth` on the path to `value`, as a struct of prefix, prefix mask and depth."""
    mask = when(depth == 0, 0).otherwise(
        call_function("shiftleft", lit(-1).cast("long"), 64 - depth)
    )
    return struct(
        value.bitwiseAND(mask).alias("prefix"), mask.alias("mask"), depth.alias("depth")
    )


def _blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Split fingerprints into blocks of sorted `values`, each with its `first` value and common-prefix `node`."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in batch_by_size(
            (batch[0].to_numpy() for batch in batches), len, block_size
        ):
            chunk = np.concatenate(arrays)
            for values in np.array_split(chunk, -(-len(chunk) // block_size)):
                # A chunk may span a branch near the root, but each side of that branch has a long common prefix.
                values = np.sort(values.view(np.uint64))
                split_bit = max(0, int(values[0] ^ values[-1]).bit_length() - 1)
                offsets = np.unique(
                    [
                        0,
                        np.searchsorted(values, values[-1] >> split_bit << split_bit),
                        len(values),
                    ]
                )
                first_values, last_values = (
                    values[offsets[:-1]],
                    values[offsets[1:] - 1],
                )
                depths = pa.array(
                    [
                        64 - bits.bit_length()
                        for bits in (first_values ^ last_values).tolist()
                    ],
                    pa.int32(),
                )
                columns = [first_values.view(np.int64), depths, pack(values, offsets)]
                yield pa.record_batch(columns, ["first", "depth", "values"])

    # More range partitions than full blocks would produce tiny blocks and needlessly many block pairs.
    num_full_blocks = max(1, fingerprints.count() // block_size)
    partitioned = (
        fingerprints.select("fingerprint")
        .repartitionByRange("fingerprint")
        .coalesce(num_full_blocks)
    )
    blocks = partitioned.sortWithinPartitions("fingerprint").mapInArrow(
        split_into_blocks, "first long, depth int, values binary"
    )
    return blocks.select(
        _ancestor_at_depth(col("first"), col("depth")).alias("node"), "first", "values"
    )


def _find_candidate_node_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return the ordered node pairs whose prefixes differ in at most `max_distance` bits over their shared length."""

    def ancestor_at(depth: int) -> Column:
        return _ancestor_at_depth(col("node.prefix"), least("node.depth", lit(depth)))

    left = col("left_node")
    right = col("right_node")
    distance = bit_count(
        left.prefix.bitwiseXOR(right.prefix)
        .bitwiseAND(left.mask)
        .bitwiseAND(right.mask)
    )
    nodes = cut_lineage(nodes)
    pairs = nodes.select(
        ancestor_at(0).alias("left_node"), ancestor_at(0).alias("right_node")
    ).distinct()
    for depth in range(
        0, nodes.agg(F.max("node.depth")).first()[0] or 0, _LEVELS_PER_JOIN
    ):
        # A node at its final depth is its own child, so it stays in the join while the other side descends.
        children = collect_set(ancestor_at(depth + _LEVELS_PER_JOIN)).alias("children")
        children_by_parent = nodes.groupBy(ancestor_at(depth).alias("parent")).agg(
            children
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                children_by_parent.toDF(f"{side}_node", f"{side}_children"),
                f"{side}_node",
            )
        pairs = pairs.select(
            explode("left_children").alias("left_node"), "right_children"
        )
        pairs = pairs.select(
            "left_node", explode("right_children").alias("right_node")
        ).filter(distance <= max_distance)
    return pairs


def _build_spanning_forest(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest of the near-duplicate pairs between each left block and its right block."""
    (left, left_offsets), (right, right_offsets) = (
        unpack(pairs[f"{side}_values"], np.uint64) for side in ("left", "right")
    )
    values = np.concatenate([left, right])
    is_same_block = pairs["is_same"].to_numpy(zero_copy_only=False)
    left_nodes = np.stack([left_offsets[:-1], left_offsets[1:]])
    right_nodes = np.where(
        is_same_block,
        left_nodes,
        len(left) + np.stack([right_offsets[:-1], right_offsets[1:]]),
    )

    unique_values, vertex_ids = np.unique(values.view(np.int64), return_inverse=True)
    roots = np.arange(len(unique_values))
    for endpoints in iter_near_pairs(
        values, np.vstack([left_nodes, right_nodes]), max_distance
    ):
        while np.ptp(endpoint_roots := roots[vertex_ids[endpoints]], axis=0).any():
            np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    is_non_root = roots != np.arange(len(unique_values))
    return pa.record_batch(
        {"node": unique_values[is_non_root], "other": unique_values[roots[is_non_root]]}
    )


def iter_near_pairs(
    values: np.ndarray, node_pairs: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse the trie from `node_pairs` and yield two-row batches of the indices of near-duplicate values.

    A node is a range of distinct values in ascending order, and its children are the subranges with a 0 and a 1 at the
    next bit. Each column of `node_pairs` has the start and end of one node, then those of the same or a later node.
    """

    @cache
    def count_zeros_before(bit: int) -> np.ndarray:
        return np.cumsum(np.append(False, (values >> bit) & 1 == 0), dtype=np.int32)

    stack = [
        (63, np.vstack([node_pairs, np.zeros(node_pairs.shape[1])]).astype(np.int32))
    ]
    while stack:
        bit, pairs = stack.pop()
        # Two leaves cannot branch any further, so compute their full Hamming distance in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaves = pairs[0:3:2].compress(is_leaf_pair, axis=1)
        distances = np.bitwise_count(values[leaves[0]] ^ values[leaves[1]])
        yield leaves[:, (distances <= max_distance) & (distances > 0)]
        if is_leaf_pair.all():
            continue

        left_start, left_end, right_start, right_end, mismatches = pairs.compress(
            ~is_leaf_pair, axis=1
        )
        zero_counts = count_zeros_before(bit)
        left = (
            left_start,
            left_start + zero_counts.take(left_end) - zero_counts.take(left_start),
            left_end,
        )
        right = (
            right_start,
            right_start + zero_counts.take(right_end) - zero_counts.take(right_start),
            right_end,
        )
        children = []
        for left_bit, right_bit in product((0, 1), repeat=2):
            child = [
                *left[left_bit : left_bit + 2],
                *right[right_bit : right_bit + 2],
                mismatches + (left_bit != right_bit),
            ]
            is_valid = (
                (child[0] < child[1]) & (child[2] < child[3]) & (child[0] <= child[2])
            )
            children.append(
                np.stack(child).compress(is_valid & (child[4] <= max_distance), axis=1)
            )
        children = np.hstack(children)
        for start in range(0, children.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append((bit - 1, children[:, start : start + _NODE_PAIR_BATCH_SIZE]))
