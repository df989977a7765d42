"""Skew-resistant ranking within groups that avoids processing a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, spark_partition_id, struct

from storelens.functions.columns import ColumnOrName
from storelens.session import cut_lineage


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit map-side, so each task shuffles at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _select_row_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable,
) -> DataFrame:
    """Select one row per group using `agg_func`.

    Aggregates always combine map-side, whereas a window loses its map-side limit after a skewed join.
    """
    agg_exprs = [
        agg_func(name, "_order").alias(name)
        for name in rows.columns
        if name not in group
    ]
    return rows.withColumn("_order", struct(*order)).groupBy(*group).agg(*agg_exprs)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group. Rows that tie on `order` must be exact duplicates."""
    return _select_row_per_group(rows, group, order, min_by)


def last_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row of each group. Rows that tie on `order` must be exact duplicates."""
    return _select_row_per_group(rows, group, order, max_by)


def add_group_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    A plain window would sort each group in one task. Instead, rows are evenly range-partitioned, numbered within
    each partition, and offset by the group's row count in preceding partitions. Range boundaries are sampled,
    so the partitioned rows are checkpointed: both passes, and any retried task, must see the same boundaries.
    """
    partitioned = cut_lineage(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_key = [*group, "_slice"]
    group_window = Window.partitionBy(*group)
    offsets = (
        partitioned.groupBy(partition_key)
        .count()
        .select(
            *partition_key,
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_rows_before"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    return (
        partitioned.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*partition_key).orderBy(*order)),
        )
        .join(offsets, partition_key, "left")
        .withColumn("position", col("_rows_before") + col("position"))
        .drop("_slice", "_rows_before")
    )
