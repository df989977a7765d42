"""Join strategies for cases where Spark's default choice does not scale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Broadcasting this many short keys uses about 100 MB per executor.
MAX_BROADCAST_KEYS = 1_000_000


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the input data.

    Spark estimates sizes from compressed files, so it can greatly underestimate either side.
    """
    return df.hint("merge")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count stored or checkpointed keys, then hint a broadcast join if they are few and a sort-merge join otherwise.

    Spark would make the same choice at runtime, but only after shuffling the large side of the join.
    """
    return (
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else never_broadcast(keys)
    )


def join_group_totals(
    df: DataFrame, totals_df: DataFrame, group: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, this does not send a skewed group to a single task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, so the totals
    must not keep the partitioning of their aggregation.
    """
    return df.join(never_broadcast(totals_df.hint("rebalance")), list(group), how)
