"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from storelens.functions.columns import empty_dataframe
from storelens.session import releasing_checkpoints
from storelens.sinks.layout import Output
from storelens.sinks.table import TableSpec

FILES_PER_BATCH = 1000


def process_available_batches(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    output: Output,
    target_table: TableSpec,
) -> DataFrame:
    """Process the available micro-batches of `stream` and return the updated `target_table`.

    `apply_batch` writes each micro-batch to the table. It must be idempotent, because Spark replays
    an unfinished batch with the same batch ID after a restart.
    """
    query = (
        stream.writeStream.option(
            "checkpointLocation", f"{output.folder}/checkpoints/{target_table.path}"
        )
        .trigger(availableNow=True)
        .foreachBatch(releasing_checkpoints()(apply_batch))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not output[target_table].exists():
        apply_batch(empty_dataframe(output.spark, stream.schema), 0)
    return output[target_table].read()
