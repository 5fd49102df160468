"""Exactly-once delivery of a stream's micro-batches to a :class:`BatchTable`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fjordtally.sources.batches import BatchTable


def start_stream(
    stream_df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes to ``table`` by calling ``write_batch(batch_df, batch_id)``.

    The checkpoint is stored in the table's directory, so restarting with the same table resumes the
    query. After a crash, Spark replays the last micro-batch, which is skipped if already committed.

    The query stops after processing all available input, unless ``every`` sets a trigger interval
    such as ``"5 minutes"``. It runs in update mode, so aggregations emit only changed rows.
    """

    def write_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.save(format="noop", mode="append")
        else:
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch_once)
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/_progress")
        .trigger(**trigger)
        .start()
    )
