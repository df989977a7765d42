"""Helpers for building column expressions and DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key."""
    return [column.alias(name) for name, column in columns.items()]


def lookup(mapping: Mapping[Any, Any], key: ColumnOrName) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), as_column(key))


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or `otherwise`. Null conditions do not match."""
    return coalesce(
        *[when(condition, label) for label, condition in rules.items()], lit(otherwise)
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules in order, or an empty array if none match."""
    return array_compact(
        array(*[when(condition, label) for label, condition in rules.items()])
    )


def is_true(flag: ColumnOrName) -> Column:
    """Coalesce a null flag to false."""
    return coalesce(flag, lit(False))


def text_or_empty(text: ColumnOrName) -> Column:
    """Coalesce null to an empty string."""
    return coalesce(text, lit(""))


def array_or_empty(items: ColumnOrName) -> Column:
    """Coalesce null to an empty array."""
    return coalesce(items, array())


def evaluate_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated only once per row.

    With a plain `withColumn`, predicate pushdown inlines the expression into every downstream filter on that
    column, which would parse a JSON body several times. Such filters cannot be pushed through a generator.
    """
    return rows.withColumn(name, explode(array(costly)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, evaluating it does not start a Python worker."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
