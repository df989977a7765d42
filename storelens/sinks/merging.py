"""Upserts and other updates that depend on a table's existing rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from storelens.joins import broadcast_if_small
from storelens.session import cut_lineage
from storelens.sinks.table import Table


def read_by_keys(table: Table, keys: DataFrame) -> DataFrame:
    """Read the rows whose key is in the materialized DataFrame `keys`, scanning only their partitions."""
    keys = keys.select(table.spec.key)
    return table.read_partitions_of(keys).join(
        broadcast_if_small(keys), table.spec.key, "left_semi"
    )


def upsert(
    table: Table, updates_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert one row per key into a table. `merge_fn` combines a key's existing and incoming rows into one.

    Returns the merged rows for those keys, read back from storage.
    """
    if table.exists():
        updates_df = cut_lineage(updates_df)
        updates_df = merge_fn(
            updates_df.unionByName(
                read_by_keys(table, updates_df).select(updates_df.columns)
            )
        )
    return table.replace(updates_df)


def replace_changed_rows(table: Table, df: DataFrame, keys: DataFrame) -> None:
    """Like `Table.replace`, but skip unchanged rows. `df` must have one row per key, with every key in `keys`."""
    if table.exists():
        df, existing_df = cut_lineage(df), table.read_partitions_of(keys).select(
            df.columns
        )
        df, keys = df.subtract(existing_df), existing_df.subtract(df).join(
            keys, table.spec.key, "left_semi"
        )
    table.replace(df, keys)
