"""DataFrame helpers shared by the corpus operators."""

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from storelens.functions.columns import text_or_empty
from storelens.joins import MAX_BROADCAST_KEYS, never_broadcast
from storelens.session import cut_lineage, apply_tuning_defaults
from storelens.sinks.files import Folder

# Tables with fewer files than cores and fewer bytes per core than this are repartitioned across all cores.
SMALL_BYTES_PER_CORE = 4 << 20
# Default Arrow batch size limit, because both the JVM and Python retain the buffers of their largest batch.
BATCH_BYTES = 5 << 20
# Minimum number of narrow rows that justifies the overhead of a task and its three shuffle files.
ROWS_PER_TASK = 50_000
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `NAME.parquet` (a file or directory), repartitioning small tables to use all cores."""
    path = f"{folder}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = apply_tuning_defaults(spark).read.parquet(path)
    is_small = (
        len(df.inputFiles()) < num_cores
        and Folder(spark, path).size() < num_cores * SMALL_BYTES_PER_CORE
    )
    return df.repartition(num_cores) if is_small else df


def prepare_session(spark: SparkSession) -> None:
    """Apply session tuning defaults and add this package's location to the Python workers' `PYTHONPATH`.

    This works on a single machine or with a shared mount. On other clusters, ship the package with `--py-files`.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    environment = apply_tuning_defaults(spark).sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), root]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def valid_utf8_text() -> Column:
    """Return `text` in a form Python can decode: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty("text"))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def row_key() -> Column:
    """Return a non-null join key shared only by rows with the same `doc_id` and `text`."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def stash_source_columns(source_df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add working columns, renaming the source columns to positional placeholders to avoid name collisions."""
    placeholders = [f"given_{position}" for position in range(len(source_df.columns))]
    return source_df.select("*", *working_columns.values()).toDF(
        *placeholders, *working_columns
    )


def restore_source_columns(
    df: DataFrame, source_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo `stash_source_columns` and append the result columns, replacing source columns of the same name."""
    source_names = {
        f"given_{i}": name
        for i, name in enumerate(source_df.columns)
        if name.lower() not in results
    }
    return df.select(*source_names, *results.values()).toDF(
        *source_names.values(), *results
    )


def estimate_num_partitions(spark: SparkSession, short_rows: int) -> int:
    """Estimate the partition count for `short_rows` narrow rows, with at least one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(short_rows / ROWS_PER_TASK)
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and have Spark delete its shuffle files immediately rather than at a later garbage collection.

    Spark reads the cleanup setting when a DataFrame is created, so it applies only to this one.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        cleanup_df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return cut_lineage(cleanup_df)


def checkpoint_in_loop(df: DataFrame) -> DataFrame:
    """Like `checkpoint_and_release`, but also reset the plan's size estimate.

    Spark multiplies size estimates at every join and preserves them across checkpoints. In a loop, their digit count
    doubles with each iteration until query planning consumes all of the driver's time and memory.
    """
    spark = df.sparkSession
    jdf = checkpoint_and_release(df)._jdf
    internal_rdd = jdf.queryExecution().logical().rdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


def join_findings(df: DataFrame, findings: DataFrame, key: str, name: str) -> DataFrame:
    """Add column `name` to each row, as a sorted array of the distinct values in `findings` for the row's `key`.

    Only rows that may have a finding are shuffled. A size-bounded broadcast bitset of the keys lets all other rows
    bypass the shuffle. More keys raise the false positive rate, which shuffles extra rows but never changes the result.
    """
    findings_by_key = checkpoint_and_release(
        findings.groupBy(key).agg(sort_array(collect_set(name)).alias(name))
    )
    key_hash = xxhash64(key)
    bucket = pmod(key_hash, lit(MAX_BROADCAST_KEYS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitset = findings_by_key.groupBy(bucket.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )
    bitset = broadcast(bitset)
    may_match = (bucket == col("cell")) & (col("bits").bitwiseAND(bit_mask) != 0)
    joined = df.join(bitset, may_match, "left_semi").join(
        never_broadcast(findings_by_key), key, "left"
    )
    combined = joined.unionByName(
        df.join(bitset, may_match, "left_anti"), allowMissingColumns=True
    )
    return combined.withColumn(name, coalesce(name, array()))
