"""Identify files by path, size and modification time, without opening them."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from storelens.functions.columns import empty_dataframe, union_all

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_LISTING_SCHEMA = (
    "table_name string, file_id bigint, file_path string, file_size bigint"
)


def file_id() -> Column:
    """Return the ID of a row's source file. Rewriting a file changes its ID."""
    return expr(_FILE_ID).alias("file_id")


def filter_by_file_ids(scan: DataFrame, file_ids: Collection[int] | None) -> DataFrame:
    """Filter a scan to `file_ids`, or keep all files if `None`. Spark prunes the other files before opening any."""
    if file_ids is None:
        return scan
    return scan.filter(
        f"{_FILE_ID} IN ({', '.join(f'{id_}L' for id_ in file_ids)})"
        if file_ids
        else "false"
    )


def list_files(
    spark: SparkSession, paths_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """List each table's paths recursively, returning one row per file."""

    def list_table_files(name: str, paths: Sequence[str]) -> DataFrame:
        files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
        return files.select(
            lit(name).alias("table_name"),
            file_id(),
            "_metadata.file_path",
            "_metadata.file_size",
        )

    listings = [
        list_table_files(name, paths) for name, paths in paths_by_table.items() if paths
    ]
    files = union_all(
        listings or [empty_dataframe(spark, StructType.fromDDL(_LISTING_SCHEMA))]
    )
    # Without coalescing, Spark would plan a task for every large file, even though no content is read.
    return files.coalesce(spark.sparkContext.defaultParallelism)
