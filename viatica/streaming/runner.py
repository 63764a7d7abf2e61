"""Start streaming queries that write each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica.session import session_defaults
from viatica.sources.scratch import scratch_scope
from viatica.sources.warehouse import Warehouse

# Without a watermark, state grows unbounded, so use RocksDB to keep it on disk instead of on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch)`` for each micro-batch of ``stream_df``.

    After a restart, Spark replays any uncommitted micro-batch, which gets the same ``batch`` name;
    passing that name to the warehouse makes the writes idempotent. The checkpoint is stored in the
    warehouse alongside the output tables. ``every`` is the trigger interval, such as
    ``"5 minutes"``. If it is omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, f"{name}-{batch_id}")

    writer = (
        stream_df.writeStream.queryName(f"{warehouse.schema}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.root.path(f"_streams/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    spark = stream_df.sparkSession
    # Use one partition per core: each opens its own state stores, and streams cannot coalesce small partitions.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with session_defaults(spark, STATE_STORE_DEFAULTS | shuffle_conf):
        return writer.start()
