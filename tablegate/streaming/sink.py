"""An exactly-once sink that can update multiple warehouse tables per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablegate.sources.warehouse import Transaction, Warehouse

# Settings for the RocksDB state store, which lets a query's state grow beyond the JVM heap.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch in a transaction, resuming from the checkpoint for ``name``.

    The batch ID is committed atomically with its changes, so a batch that Spark replays after a
    failure is not applied twice. ``every`` is a trigger interval such as ``"1 minute"``; if omitted,
    the query processes all available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id > transaction.commit.streams.get(name, -1):
                process_batch(batch_df, transaction)
                transaction.commit.streams[name] = batch_id
            else:
                # Stateful operators save their state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
        .start()
    )
