"""SparkSession setup and helpers that depend on the Spark runtime environment."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from storelens.sinks.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Defaults applied to every session that runs a job, unless already set. They do not affect results.
TUNING_CONFIG = {
    # One store can account for a third of a table, so splitting its skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds compress up to 50x, so even 1 MB of input justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    # A response body can reach 1 MB, so the default batch of 4,096 rows could exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

# Recommended for a session dedicated to these jobs. These do not affect results either.
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily run generates several hundred classes, so the default cache size of 100 would cause recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM case mappings are sufficient for host names and save seconds of startup time per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a call site for every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_tracked_dataframes: ContextVar[list[DataFrame] | None] = ContextVar(
    "held", default=None
)


def build_session(
    master: str | None = None, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("storelens").config(
        map={**SESSION_CONFIG, **(extra_config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each `TUNING_CONFIG` setting that is not already set on the session."""
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to all executors.

    Only a local-mode session may leave it unset and fall back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/storelens-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    if (tracked_dfs := _tracked_dataframes.get()) is not None:
        tracked_dfs.append(checkpointed_df)
    return checkpointed_df


def delete_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete the checkpoint files of `cut_lineage` results that the current job created and no longer needs."""
    for df in checkpointed_dfs:
        parent, _, name = (
            df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
            .rpartition("/")
        )
        Folder(df.sparkSession, parent).delete(name)


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """Delete all checkpoints created in the block on exit. The block must write its results to tables."""
    tracked_dfs = []
    token = _tracked_dataframes.set(tracked_dfs)
    try:
        yield
    finally:
        _tracked_dataframes.reset(token)
        delete_checkpoints(*tracked_dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to the default parallelism; return larger scans unchanged.

    JSON bodies compress so well that even a small file can be expensive to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def repartition_by_key(rows: DataFrame, *key_columns: Column | str) -> DataFrame:
    """Repartition by key with an explicit count, so Spark does not coalesce small but expensive partitions.

    Intended for rows that each require a call or a document. The count is at least the shuffle partition
    setting, because a cluster with dynamic allocation starts with few cores.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *key_columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
