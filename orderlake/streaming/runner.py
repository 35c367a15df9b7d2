"""Shared streaming utilities for checkpointing and idempotent micro-batch writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from orderlake.sources.warehouse import CommitMetadata, Table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

BatchWriter = Callable[[DataFrame, int], object]


def run_available_now(
    stream_df: DataFrame, table: Table, write_batch: BatchWriter
) -> None:
    """Process the data that has arrived since the stream's last run, then stop.

    The checkpoint (offsets and state) is stored in the target table's folder. If no data has ever
    arrived, an empty table is created.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{table.home}/stream")
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    query.awaitTermination()
    if not table.exists:
        write_batch(spark.createDataFrame([], stream_df.schema).limit(0), -1)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB: with no watermark, state never expires and would outgrow the heap."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def idempotent_writer(
    table: Table, write_batch: Callable[[DataFrame, CommitMetadata], object]
) -> BatchWriter:
    """Wrap a non-idempotent write to ``table``, such as an append, so that replays are safe.

    ``write_batch(batch_df, notes)`` must commit the batch ID together with the data. If the job
    stops between that commit and the checkpoint commit, Spark replays the batch; it is then
    evaluated to update the state store but is not written again.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.notes.get("last_batch")
        if last_batch_id is None or batch_id > last_batch_id:
            write_batch(batch_df, {"last_batch": batch_id})
        else:
            batch_df.write.format("noop").mode("append").save()

    return write_once


def batch_time() -> Column:
    """Return the timestamp identifying a micro-batch. Spark keeps it fixed, even on replay."""
    return current_timestamp()


def only_in_current_batch(batch_ts: Column) -> Column:
    """Aggregate stored `batch_time` values: true if any exist and all are from this batch."""
    return F.min(batch_ts).eqNullSafe(batch_time()) & F.max(batch_ts).eqNullSafe(
        batch_time()
    )
