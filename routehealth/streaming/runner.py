"""Helpers for starting streaming queries that store their checkpoint next to their output."""

from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routehealth.scratch import released_afterwards

# Keyword arguments of DataStreamWriter.trigger.
Trigger = Mapping[str, Any]
TEN_SECOND_TRIGGER: Trigger = {"processingTime": "10 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# These streams accept arbitrarily late data, so state is unbounded. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    output: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.output()


def for_each_batch(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, label)`` for every micro-batch.

    The label is an idempotency key: a retried batch gets the same label, and a labelled write is
    applied only once. It includes the query ID because batch IDs restart at 0 in a new checkpoint.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with released_afterwards():
            process_batch(batch, f"batch-{batch_id:08d}-{query_id}")

    _configure_state_store(stream.sparkSession)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_with_label)
    return _with_checkpoint_and_trigger(writer, location, trigger).start()


def parse_batch_number(label: str) -> int:
    """Extract the micro-batch number from a batch label."""
    return int(label.split("-")[1])


def append_rows(
    stream: DataFrame, location: str, table_name: str, trigger: Trigger
) -> RunningJob:
    """Append a stream to the Parquet table ``<location>/<table_name>``, exactly once."""
    path = f"{location}/{table_name}"
    query = _with_checkpoint_and_trigger(
        stream.writeStream.format("parquet"), location, trigger
    ).start(path)
    return RunningJob(
        query, lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )


def _with_checkpoint_and_trigger(
    writer: DataStreamWriter, location: str, trigger: Trigger
) -> DataStreamWriter:
    return writer.option("checkpointLocation", f"{location}/checkpoint").trigger(
        **trigger
    )


def _configure_state_store(spark: SparkSession) -> None:
    """Apply ``STATE_STORE_SETTINGS`` without overriding values the user has already set."""
    for key, value in STATE_STORE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
