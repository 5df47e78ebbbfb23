"""Run streaming queries over all available input, resuming from a checkpoint on later runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from anteroom.session import STREAM_SETTINGS, apply_defaults
from anteroom.sources.scratch import scratch_scope


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all input that has arrived since the last checkpoint, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    Scratch data is released after each batch. An interrupted batch is replayed, so ``write_batch``
    must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    apply_defaults(stream_df.sparkSession, STREAM_SETTINGS)
    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_path,
    )
