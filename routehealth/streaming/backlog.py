"""Backlog processing in size-limited batches that preserve message arrival order.

Source rate limits split input by file or by partition, so messages could be out of order across
batches. Instead, the whole backlog is read, copied once to shared storage and split by ``seq``.
Progress is checkpointed after every batch, so a restart resumes where it left off.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routehealth.operators.ordered import OrderedRows
from routehealth.scratch import materialize, released_afterwards, create_scratch_folder
from routehealth.sinks.tables import Table
from routehealth.streaming.runner import Trigger, for_each_batch

_BATCH_LIMIT_KEY = "batchLimit"
# Up to this many batches, each one filters the unsorted backlog. Beyond that, sorting is cheaper.
_MAX_UNSORTED_BATCHES = 8
# A filter on seq can skip whole Parquet pages, but rarely those that span two source files or
# partitions. With the default of 20,000 rows, most pages in a backlog of small files would do so.
_PAGE_ROWS = 2**10


def with_batch_limit(trigger: Trigger, batch_limit: int) -> Trigger:
    """Return a trigger that limits a health job to ``batch_limit`` messages per batch."""
    if batch_limit < 1:
        raise ValueError("the batch limit must be at least 1")
    return {**trigger, _BATCH_LIMIT_KEY: batch_limit}


def for_each_feed_batch(
    messages_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` for consecutive batches of messages.

    With a :func:`with_batch_limit` trigger, batches are never empty and their labels are
    numbered from 1.
    """
    spark_trigger = dict(trigger)
    batch_limit = spark_trigger.pop(_BATCH_LIMIT_KEY, None)
    if batch_limit is None:
        return for_each_batch(messages_df, location, process_batch, spark_trigger)
    spark = messages_df.sparkSession
    progress_table = Table(
        spark, f"{location}/progress", "backlog string, taken long, batches long"
    )

    def process_backlog(backlog_df: DataFrame, label: str) -> None:
        last_label, num_processed, batch_number = progress_table.read().first() or (
            None,
            0,
            0,
        )
        num_processed = num_processed if last_label == label else 0
        for batch_df in _split_into_batches(backlog_df, batch_limit)[num_processed:]:
            num_processed = num_processed + 1
            batch_number = batch_number + 1
            with released_afterwards():
                process_batch(batch_df, f"batch-{batch_number:08d}-of-{label}")
            count_cols = [
                F.expr(f"{num_processed}L as taken"),
                F.expr(f"{batch_number}L as batches"),
            ]
            single_row_df = spark.range(1, numPartitions=1)
            progress_table.replace(
                single_row_df.select(F.lit(label).alias("backlog"), *count_cols)
            )

    return for_each_batch(messages_df, location, process_backlog, spark_trigger)


def _materialize_backlog(backlog_df: DataFrame) -> OrderedRows:
    """Materialize and count the messages in one pass, enabling range scans on ``seq``."""
    spark = backlog_df.sparkSession
    observation = Observation()
    folder = create_scratch_folder(spark, "waiting")
    observed_df = backlog_df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
        folder, "append"
    )
    materialized_df = spark.read.schema(backlog_df.schema).parquet(folder)
    return OrderedRows(
        materialized_df, [], ["seq"], stored=True, row_count=observation.get["rows"]
    )


def _split_into_batches(backlog_df: DataFrame, batch_limit: int) -> list[DataFrame]:
    ordered = _materialize_backlog(backlog_df)
    num_batches = -(-ordered.row_count // batch_limit)
    if num_batches < 2:
        return [ordered.rows] * num_batches
    if num_batches <= _MAX_UNSORTED_BATCHES:
        boundary_rows = ordered.every(batch_limit).collect()
        if not any(row.is_tied for row in boundary_rows):
            seq = F.col("seq")
            boundaries = sorted(row.seq for row in boundary_rows)
            inner_filters = [
                (seq >= low) & (seq < high) for low, high in pairwise(boundaries)
            ]
            range_filters = [
                seq.isNull() | (seq < boundaries[0]),
                *inner_filters,
                seq >= boundaries[-1],
            ]
            return [ordered.rows.filter(condition) for condition in range_filters]
    indexed_df = materialize(ordered.running(sums={"_place": F.lit(1)}, exclusive=True))
    return [
        indexed_df.filter(F.col("_place").between(start, start + batch_limit - 1)).drop(
            "_place"
        )
        for start in range(0, ordered.row_count, batch_limit)
    ]
