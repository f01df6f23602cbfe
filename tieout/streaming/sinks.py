"""An exactly-once streaming sink that commits each micro-batch atomically across tables.

With a trigger ``interval`` such as ``"1 minute"``, a stream runs indefinitely. Without one, it
processes all available data and stops, which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.store import Store

# How long to wait on one query before checking whether another has failed.
POLL_SECONDS = 1


def merge_into_store(
    stream_df: DataFrame,
    store_dir: str,
    merge_fn: Callable[[Store, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``merge_fn(store, batch_df)`` for each batch and commit its writes with the batch ID.

    Spark may replay the last batch after a restart; the ID shows whether it was already committed.
    """
    store = Store(stream_df.sparkSession, store_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            merge_fn(store, batch_df)
            store.commit(batch_id=batch_id)
        elif batch_id == last_batch_id:
            # A streaming aggregation only commits its state if the replayed batch is executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store_dir} is at batch {last_batch_id}, its stream at {batch_id}"
            )

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{store_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
