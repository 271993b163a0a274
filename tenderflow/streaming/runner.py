"""Helpers for starting streaming queries.

Late data is never dropped, so no job sets a watermark and state never expires. State is therefore
stored on disk in RocksDB, unless the session configures another state store provider.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderflow.session import scratch_scope

CHECKPOINT_FOLDER = "checkpoint"

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that is checkpointed in ``<output_dir>/checkpoint``.

    ``interval`` is the processing-time trigger interval, such as ``"1 minute"``. If it is ``None``,
    the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    try:
        # A query copies the session config on start, so the session can be restored afterwards.
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        checkpoint_dir = f"{output_dir}/{CHECKPOINT_FOLDER}"
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch id."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        process_with_cleanup
    )
    return start(stream.sparkSession, writer, output_dir, interval)
