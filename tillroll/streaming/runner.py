"""Exactly-once micro-batch writes to a store using ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sinks.store import Store
from tillroll.workspace import short_lived_results


def start_foreach_batch_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch, in one atomic commit to the store.

    Each commit records the batch ID. If the job stops after the store commits but before Spark checkpoints
    the batch as complete, the replayed batch is detected and not applied again.

    Args:
        name: Name of the query's checkpoint directory, located inside the store.
        interval: Processing-time trigger interval, such as ``"10 minutes"``. If omitted, the query
            processes all available data and stops.
    """
    last_batch_key = f"last batch of {name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.marks.get(last_batch_key, -1):
            # Force evaluation: a streaming aggregation commits its state only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_results(store.spark), store.release():
            process_batch(store, batch)
            store.marks[last_batch_key] = batch_id

    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_checkpoints/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
