"""Crash-safe replace-by-key for partitioned Parquet or JSON tables.

Overwriting a partition in place deletes the old files before the new ones are committed, and cannot empty a
partition at all. Instead, every write goes to a new `batch=` directory, and a small version file, published
last, lists the partition directories that make up the table. An interrupted job leaves the previous version
active, and rerunning it completes the write. A single writer is assumed.

A table with external readers must contain only active directories, so superseded ones are moved elsewhere
with their contents intact. Only directories written by the current job are ever deleted.
"""

import json
import logging
import math
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from storelens.functions.columns import empty_dataframe
from storelens.joins import broadcast_if_small
from storelens.session import cut_lineage
from storelens.sinks.files import Folder

logger = logging.getLogger(__name__)

_BATCH = "batch"
# Each streaming micro-batch adds a small directory. A partition with this many is compacted into one.
MAX_FOLDERS_PER_PARTITION = 32
# Sorting this many rows of a sparse table uses up to about 200 MB per task.
SPARSE_ROWS_PER_TASK = 500_000

# Spark reader and writer options. Documents keep null fields, while plain rows omit them.
PARQUET = {"format": "parquet"}
JSON_ROWS = {
    "format": "json",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
JSON_DOCUMENTS = JSON_ROWS | {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class Partitioning:
    """A date partition column `name`, derived from column `source`. Using dates bounds the partition count."""

    name: str
    source: str
    rule: Callable[[Column], Column]


@dataclass(frozen=True)
class TableSpec:
    """A table's path within the output directory, and the non-null key columns used to replace rows.

    A bulk table (`is_bulk`) has one row per landed row. It is written directly from the decoding tasks,
    because a shuffle would cost more than having fewer files would save.

    A sparse table (`is_sparse`) has wide, mostly null rows. They are counted before the write, so they
    should come from materialized DataFrames.
    """

    path: str
    storage: Mapping[str, str]
    key: list[str]
    partitioning: Partitioning | None = None
    is_bulk: bool = False
    is_sparse: bool = False


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    folders: list[str]
    dropped: list[str]


def _get_partition_dirs(df: DataFrame, columns: list[str]) -> set[str]:
    """Return the Hive-style partition directories of `df` for the given partition columns."""
    partitions = df.select(columns).distinct().collect()
    return {
        "/".join(
            f"{name}={row[name] or '__HIVE_DEFAULT_PARTITION__'}" for name in columns
        )
        for row in partitions
    }


def _parse_batch_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _find_dirs_to_compact(folders: list[str]) -> set[str]:
    counts = Counter(map(_parse_partition_dir, folders))
    return {
        name
        for name in folders
        if counts[_parse_partition_dir(name)] >= MAX_FOLDERS_PER_PARTITION
    }


class Table:
    """A versioned table in an output directory.

    Superseded directories are moved to `superseded_path`, if set. `own_batches` tracks the batches written by
    the current job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        superseded_path: str | None,
        own_batches: set[str],
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self._superseded_path = superseded_path
        self._own_batches = own_batches
        self._partition_columns = [spec.partitioning.name] if spec.partitioning else []
        self._versions = Folder(spark, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.last_name("*.json") is not None

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the partition column enables partition pruning."""
        version = self._required_version()
        return self._load(version.schema, version.folders)

    def schema(self) -> StructType:
        """Return the table schema without reading any data files."""
        return self._required_version().schema

    def folders(self) -> list[str]:
        """Return the paths of the directories in the current version."""
        return [f"{self.path}/{name}" for name in self._required_version().folders]

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        version = self._required_version()
        return self._load(version.schema, self._folders_near(version, df))

    def lookup(self, **filters: Any) -> DataFrame:
        """Return the rows matching the equality filters, pruning to one partition if the filters identify it."""
        df = self.read()
        partitioning = self.spec.partitioning
        if partitioning and partitioning.source in filters:
            filters[partitioning.name] = partitioning.rule(
                lit(filters[partitioning.source])
            )
        for name, value in filters.items():
            df = df.filter(col(name) == value)
        return df

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the rows read back from storage."""
        previous = self._version()
        df = self._with_partition(df)
        folders = self._write(df)
        self._publish(previous, df.schema, folders)
        return self._load(df.schema, folders)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` without modifying existing files and return the new rows read back from storage."""
        previous = self._version()
        df = self._with_partition(df)
        folders = self._write(df)
        self._publish(
            previous, df.schema, (previous.folders if previous else []) + folders
        )
        return self._load(df.schema, folders)

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Replace all existing rows that share a key with `df` and return the new rows read back from storage.

        Existing rows with a key in `keys` are also deleted, even without a replacement. `df` is computed
        once, and only directories that contain a replaced key or need compaction are rewritten.
        """
        previous = self._version()
        df = self._with_partition(df)
        folders = self._write(df)
        written_df = self._load(df.schema, folders)
        if previous:
            replaced_keys = written_df.select(self.spec.key)
            if keys is not None:
                replaced_keys = replaced_keys.unionByName(keys.select(self.spec.key))
            folders = folders + self._folders_without(previous, replaced_keys)
        self._publish(previous, df.schema, folders)
        return written_df

    def remove(self, keys: DataFrame) -> None:
        """Delete all rows matching `keys`. Only directories that contain a match or need compaction are rewritten."""
        previous = self._required_version()
        self._publish(
            previous,
            previous.schema,
            self._folders_without(previous, keys.select(self.spec.key)),
        )

    def unused_folders(self) -> list[str]:
        """List directories left by earlier versions and interrupted jobs, for cleanup while no job is running."""
        active_dirs = set(self._required_version().folders)
        all_dirs = (
            name
            for batch in Folder(self.spark, self.path).names()
            for name in self._folders_in(batch)
        )
        superseded_dirs = (
            Folder(self.spark, self._superseded_path).names()
            if self._superseded_path
            else []
        )
        return [
            f"{self.path}/{name}" for name in all_dirs if name not in active_dirs
        ] + [f"{self._superseded_path}/{name}" for name in superseded_dirs]

    def _folders_near(self, version: _Version, df: DataFrame) -> list[str]:
        """Prune a version's directories to the partitions of `df`, or return all if those cannot be derived."""
        partitioning = self.spec.partitioning
        if not partitioning or partitioning.source not in df.columns:
            return version.folders
        partitions = _get_partition_dirs(
            self._with_partition(df), self._partition_columns
        )
        return [
            name for name in version.folders if _parse_partition_dir(name) in partitions
        ]

    def _folders_without(self, version: _Version, keys: DataFrame) -> list[str]:
        """Rewrite affected directories without the given keys, compacting as needed, and return the updated list."""
        keys = cut_lineage(keys.distinct())
        pruned_df = self._scan(version.schema, self._folders_near(version, keys))
        keys = broadcast_if_small(keys)
        affected_dirs = _get_partition_dirs(
            pruned_df.join(keys, self.spec.key, "left_semi"),
            [_BATCH, *self._partition_columns],
        )
        affected_dirs |= _find_dirs_to_compact(version.folders)
        if not affected_dirs:
            return version.folders
        retained_df = self._load(version.schema, sorted(affected_dirs)).join(
            keys, self.spec.key, "left_anti"
        )
        return [
            name for name in version.folders if name not in affected_dirs
        ] + self._write(retained_df)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if partitioning := self.spec.partitioning:
            return df.withColumn(
                partitioning.name, partitioning.rule(col(partitioning.source))
            )
        return df

    def _dealt_to_writers(self, df: DataFrame) -> DataFrame:
        # Spark sizes tasks by compressed bytes. Nulls compress to almost nothing but take their full width in a sort.
        if (
            self.spec.is_sparse
            and (num_partitions := math.ceil(df.count() / SPARSE_ROWS_PER_TASK)) > 1
        ):
            return df.repartitionByRange(
                num_partitions, *self._partition_columns, *self.spec.key
            )
        if self._partition_columns and not self.spec.is_bulk:
            # Rebalance so that each task does not write a small file per date. This also splits skewed dates.
            return df.hint("rebalance", *self._partition_columns)
        return df

    def _write(self, df: DataFrame) -> list[str]:
        batch = f"{_BATCH}={uuid.uuid4().hex}"
        self._own_batches.add(batch)
        sorted_df = self._dealt_to_writers(df).sortWithinPartitions(
            *self._partition_columns, *self.spec.key
        )
        sorted_df.write.save(
            f"{self.path}/{batch}",
            partitionBy=self._partition_columns,
            **self.spec.storage,
        )
        return self._folders_in(batch)

    def _folders_in(self, batch: str) -> list[str]:
        if not self._partition_columns:
            return [batch]
        return [
            f"{batch}/{name}"
            for name in Folder(self.spark, f"{self.path}/{batch}").names()
        ]

    def _load(self, schema: StructType, folders: list[str]) -> DataFrame:
        return self._scan(schema, folders).select(schema.names)

    def _scan(self, schema: StructType, folders: list[str]) -> DataFrame:
        """Read the given directories, including the `batch` partition column."""
        schema = StructType(list(schema)).add(_BATCH, "string")
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.path}/{name}" for name in folders]
        return self.spark.read.load(
            paths, schema=schema, basePath=self.path, **self.spec.storage
        )

    def _version(self) -> _Version | None:
        name = self._versions.last_name("*.json")
        if name is None:
            return None
        metadata = json.loads(self._versions.read_text(name))
        schema = StructType.fromJson(metadata["schema"])
        return _Version(
            metadata["number"], schema, metadata["folders"], metadata.get("dropped", [])
        )

    def _required_version(self) -> _Version:
        version = self._version()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return version

    def _publish(
        self, previous: _Version | None, schema: StructType, folders: list[str]
    ) -> None:
        version_number = 1
        dropped = []
        table_dir = Folder(self.spark, self.path)
        if previous:
            version_number = previous.number + 1
            # An earlier job may have been interrupted before cleaning up the directories its version dropped.
            pending_cleanup = (
                filter(table_dir.has, previous.dropped) if self._superseded_path else []
            )
            dropped = sorted({*previous.folders, *pending_cleanup} - set(folders))
        metadata = {
            "number": version_number,
            "schema": schema.jsonValue(),
            "folders": folders,
            "dropped": dropped,
        }
        self._versions.publish_text(f"{version_number:012d}.json", json.dumps(metadata))
        logger.info(
            "Published version %d of %s, with %d folders.",
            version_number,
            self.path,
            len(folders),
        )
        if self._superseded_path:
            self._clear_away(table_dir, dropped, set(map(_parse_batch_dir, folders)))

    def _clear_away(
        self, entries: Folder, dropped: list[str], active_batches: set[str]
    ) -> None:
        """Move or delete stale directories so only active ones remain under the table path."""
        stale_batches = [
            batch
            for batch in entries.names()
            if batch.startswith(_BATCH) and batch not in active_batches
        ]
        for name in stale_batches + [
            name for name in dropped if _parse_batch_dir(name) in active_batches
        ]:
            if _parse_batch_dir(name) in self._own_batches:
                entries.delete(name)
            else:
                entries.move(name, f"{self._superseded_path}/{name.replace('/', '-')}")
