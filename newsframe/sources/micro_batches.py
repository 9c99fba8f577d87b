"""Helpers for idempotent micro-batch processing with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsframe.scale.scratch import scratch_scope
from newsframe.sources.table import Table


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler(batch_df, label)` for each micro-batch.

    A replayed batch gets the same label, so the label can be used as an idempotency key.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a label.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def deduplicate_with_ledger(
    batch_df: DataFrame, ledger: Table, label: str
) -> DataFrame:
    """Append the batch's distinct rows with a previously unseen `seq` to `ledger` and return them.

    A replayed batch returns the same rows, even though the ledger already contains them.
    """
    distinct_df = batch_df.select(ledger.schema.names).distinct()
    existing_df = ledger.prepare_lookups().read_for(batch_df)
    return ledger.append(distinct_df.join(existing_df, "seq", "left_anti"), label)
