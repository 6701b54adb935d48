"""Run streaming queries over all available input, applying each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rowsieve.sources.outputs import Outputs
from rowsieve.sources.versioned import AppendTable, KeyedTable


def run_available_now(writer: DataStreamWriter, outputs: Outputs) -> None:
    """Process all available input, recording progress in the job's ``checkpoint`` directory."""
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{outputs.root}/checkpoint"
    )
    query.awaitTermination()


def stream_to_table(
    stream_df: DataFrame,
    outputs: Outputs,
    table: AppendTable | KeyedTable,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Write all available input from a stream to ``table`` and return the table's contents.

    ``batch_fn(batch_df, batch_id)`` must write version ``batch_id`` of the table as its last step. By default, each
    micro-batch is written unchanged. Replaying an already committed micro-batch only restores the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_version():
            batch_df.write.format("noop").mode("append").save()
        elif batch_fn is None:
            table.write(batch_df, version=batch_id)
        else:
            batch_fn(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), outputs
    )
    return table.read()
