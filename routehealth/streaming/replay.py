"""Backfill a streaming job's tables by replaying historical data through it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.scratch import released_afterwards, create_scratch_folder
from routehealth.sources.messages import read_folder_stream
from routehealth.streaming.runner import AVAILABLE_NOW_TRIGGER, RunningJob

# A slice of a sorted table is written by only a few tasks. Small row groups keep reads parallel.
_ROW_GROUP_BYTES = 2**22


class ReplaySource(NamedTuple):
    """Historical rows and a non-null numeric column that defines their arrival order."""

    rows: DataFrame
    arrival: Column

    def slices(self, num_slices: int) -> list[DataFrame]:
        """Split the rows by arrival order into ``num_slices`` slices of roughly equal size."""
        if num_slices < 2:
            return [self.rows]
        quantiles = [i / num_slices for i in range(1, num_slices)]
        boundaries = self.rows.agg(
            F.percentile_approx(self.arrival, quantiles, 1000)
        ).first()[0]
        slices, remaining = [], self.rows
        for boundary in boundaries or [0] * len(quantiles):
            slices.append(remaining.filter(self.arrival <= boundary))
            remaining = self.rows.filter(self.arrival > boundary)
        return [*slices, remaining]


def replay(
    job: Callable[..., RunningJob],
    *sources: ReplaySource,
    batches: int = 2,
    location: str | None = None,
    **job_kwargs: object,
) -> DataFrame:
    """Replay each source through ``job`` as a stream and return the job's final output.

    The job is called as ``job(*streams, location=..., trigger=..., **job_kwargs)``. It runs
    ``batches`` times, resuming from its checkpoint, so it never reads a partially written
    slice. Without a ``location``, its tables are temporary and last until the application ends.
    """
    spark = sources[0].rows.sparkSession
    location = location or create_scratch_folder(spark, "replay")
    with released_afterwards():
        input_dirs = [create_scratch_folder(spark, "inbox") for _ in sources]
        streams = [
            read_folder_stream(spark, input_dir, source.rows.schema)
            for input_dir, source in zip(input_dirs, sources)
        ]
        for slices in zip(*[source.slices(batches) for source in sources]):
            for input_dir, slice_df in zip(input_dirs, slices):
                slice_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                    input_dir, "append"
                )
            output = job(
                *streams, location=location, trigger=AVAILABLE_NOW_TRIGGER, **job_kwargs
            ).finish()
    return output
