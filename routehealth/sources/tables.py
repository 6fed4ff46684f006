"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.schemas import TABLE_SCHEMAS

# Maximum input bytes per micro-batch, for sources whose files can be processed in any order.
MAX_BATCH_BYTES = 2**36


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files in place, for jobs that do not depend on file order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The braces make the path a glob, which is the only way a file stream accepts a single file.
    path_glob = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(path_glob)
