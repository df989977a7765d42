"""Subtree totals of a forest by parallel tree contraction (Miller and Reif, FOCS 1985).

Each round rakes all leaves into their parents, and then compresses the unary chains by splicing out about every second
node. The number of rounds is therefore logarithmic in the tree size, regardless of shape, and the row count shrinks
geometrically. Undoing the splices in reverse order then yields the total for every node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from storelens.joins import never_broadcast
from storelens.llm.frames import checkpoint_in_loop


def subtree_totals(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum each integer column in `weights` over every node's subtree, including the node itself.

    `nodes` has a unique long `node`, its `parent` (null for a root), its `depth` and its `n_children`. Returns `node`
    and the totals, named after the weight columns. Null weights count as 0, empty input yields empty output, and other
    columns are ignored. The leaves of a high-fanout node are pre-aggregated before the shuffle.
    """
    sums = [f"sum_{i}" for i in range(len(weights))]
    initial_forest = nodes.select(
        "node",
        "parent",
        "depth",
        (col("depth") - 1).alias("parent_depth"),
        (col("n_children") == 0).alias("is_leaf"),
        lit(None).cast("long").alias("lost_child"),
        *[
            coalesce(weight, lit(0)).cast("long").alias(name)
            for weight, name in zip(weights, sums)
        ],
    )
    return _expand(_contract(initial_forest, sums), sums).toDF("node", *weights)


def _contract(initial_forest: DataFrame, sums: Sequence[str]) -> list[DataFrame]:
    """Contract until only leaves remain. Return the initial forest and its state after each round."""
    forests = [initial_forest]
    while not forests[-1].filter(~col("is_leaf")).isEmpty():
        forests.append(
            checkpoint_in_loop(_compress(_rake(forests[-1], sums), salt=len(forests)))
        )
    return forests


def _rake(forest: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents. Record the remaining number of `children` and, for unary nodes, the `child`."""
    is_leaf = col("is_leaf")
    child_stats = forest.groupBy(col("parent").alias("node")).agg(
        count_if(~is_leaf).alias("children"),
        F.max(when(~is_leaf, col("node"))).alias("child"),
        F.max(when(~is_leaf, col("depth"))).alias("child_depth"),
        *[
            F.sum(when(is_leaf, col(name)).otherwise(0)).alias(f"raked_{name}")
            for name in sums
        ],
    )
    inner_nodes = forest.filter(~is_leaf).join(never_broadcast(child_stats), "node")
    new_sums = [(col(name) + col(f"raked_{name}")).alias(name) for name in sums]
    return inner_nodes.select(
        "node",
        "parent",
        "depth",
        "parent_depth",
        "children",
        "child",
        "child_depth",
        *new_sums,
    )


def _contraction_priority(node: str, depth_col: str, salt: int) -> Column:
    """Return a node's priority for staying in a chain.

    Ranking by the number of trailing zero bits in the depth halves a chain. A salted hash breaks ties.
    """
    trailing_zeros = bit_count(col(depth_col).bitwiseAND(-col(depth_col)) - 1)
    return struct(
        trailing_zeros.alias("halvings"), xxhash64(node, lit(str(salt))).alias("lot")
    )


def _compress(raked: DataFrame, salt: int) -> DataFrame:
    """Splice out unary nodes with a lower priority than both neighbours, so no two spliced nodes are adjacent.

    A spliced node becomes an ordinary leaf. Its child is reattached to its parent and recorded in `lost_child`.
    """
    min_neighbour_priority = least(
        _contraction_priority("parent", "parent_depth", salt),
        _contraction_priority("child", "child_depth", salt),
    )
    is_spliced = (
        (col("children") == 1)
        & isnotnull("parent")
        & (_contraction_priority("node", "depth", salt) < min_neighbour_priority)
    )
    splice_cols = {
        "is_leaf": (col("children") == 0) | is_spliced,
        "lost_child": when(is_spliced, col("child")),
    }
    marked = raked.withColumns(splice_cols).drop("children", "child", "child_depth")
    new_parents = marked.filter(isnotnull("lost_child")).select(
        "lost_child", "parent", "parent_depth"
    )
    joined = marked.join(
        never_broadcast(new_parents.toDF("node", "new_parent", "new_parent_depth")),
        "node",
        "left",
    )
    parent_cols = {
        name: coalesce(f"new_{name}", name) for name in ("parent", "parent_depth")
    }
    return joined.withColumns(parent_cols).drop("new_parent", "new_parent_depth")


def _expand(forests: Sequence[DataFrame], sums: Sequence[str]) -> DataFrame:
    """Compute each node's total as its sum when it became a leaf, plus the total of its `lost_child`, if any."""

    def get_unspliced_leaves(forest: DataFrame) -> DataFrame:
        return forest.filter(col("is_leaf") & isnull("lost_child")).select(
            "node", *sums
        )

    totals = get_unspliced_leaves(forests[-1])
    for forest, previous_forest in zip(forests[::-1], forests[-2::-1]):
        spliced = forest.filter(isnotnull("lost_child")).select(
            "lost_child", struct("node", *sums)
        )
        joined = totals.join(
            never_broadcast(spliced.toDF("node", "above")), "node", "left"
        )
        restored = struct(
            "above.node",
            *[(col(name) + col("above")[name]).alias(name) for name in sums],
        )
        expanded = joined.select(inline(array(struct("node", *sums), restored)))
        # Checkpoint each round: a single plan would grow with depth, and the driver re-renders it after every stage.
        totals = checkpoint_in_loop(expanded.filter(isnotnull("node"))).union(
            get_unspliced_leaves(previous_forest)
        )
    return totals
