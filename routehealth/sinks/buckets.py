"""A batch log partitioned by bucket, so that reads list only the requested buckets."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routehealth.folders import HadoopFolder
from routehealth.sinks.versions import CHANGES, FULL


class BucketedLog:
    """A log stored under ``bucket=N/part=LABEL.ATTEMPT.KIND``, where labels sort in batch order.

    ``schema`` includes the integer column ``bucket``. An attempt's parts are committed once
    ``_complete/LABEL/ATTEMPT`` exists. A bucket that reaches ``compact_after`` parts is compacted
    into one full part, which supersedes the earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        compact_after: int = 32,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._compact_after = compact_after
        self._complete = HadoopFolder(spark, f"{location}/_complete")

    def read(self, buckets: Iterable[int], without: str) -> DataFrame:
        """Read the given buckets as they were before the batch labelled ``without``."""
        paths = [path for bucket in buckets for path in self._parts(bucket, without)]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._location
        )
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, df: DataFrame, buckets: Iterable[int], label: str) -> None:
        """Append a batch unless it is already committed. ``buckets`` must cover all its rows."""
        if HadoopFolder(self._spark, self._complete.child(label)).names():
            return
        buckets_to_compact = [
            b for b in buckets if len(self._parts(b, label)) >= self._compact_after
        ]
        attempt_id = uuid.uuid4().hex
        kind = F.when(F.col("bucket").isin(buckets_to_compact), FULL).otherwise(CHANGES)
        output_df = df.unionByName(self.read(buckets_to_compact, label)).withColumn(
            "part", F.concat(F.lit(f"{label}.{attempt_id}."), kind)
        )
        writer = output_df.hint("rebalance", "bucket").write.partitionBy(
            "bucket", "part"
        )
        writer.parquet(self._location, mode="append")
        self._complete.make(f"{label}/{attempt_id}")

    def _parts(self, bucket: int, without: str) -> list[str]:
        folder = HadoopFolder(self._spark, f"{self._location}/bucket={bucket}")
        paths = []
        for name in reversed(folder.names()):
            label, attempt_id, kind = name.removeprefix("part=").split(".")
            if label != without and self._complete.holds(f"{label}/{attempt_id}"):
                paths.append(folder.child(name))
                if kind == FULL:
                    break
        return paths
