"""Readers that load hop logs, route files and node files as numbered lines.

A folder contains either *plain* files, one log each, or *packed* files, in which every line is
``file_id|line_no|line_text``. Packing avoids the small files problem. Both layouts are
splittable, so no file has to fit in a single task. A plain file's ``file_id`` is its path.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routehealth.functions.text import unescape_line_breaks
from routehealth.operators.hop_logs import parse_hop_lines
from routehealth.operators.nodes import parse_node_lines
from routehealth.operators.routes import parse_routes
from routehealth.sinks.versions import resolve_current_folder
from routehealth.sources.tables import MAX_BATCH_BYTES


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as unnumbered lines, using LF as the only line separator."""
    return _with_split_metadata(
        spark.read.text(resolve_current_folder(spark, folder), lineSep="\n")
    )


def read_hop_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hop logs from a landing folder. Apply :func:`number_lines` to each micro-batch."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return _with_split_metadata(reader.text(str(folder), lineSep="\n"))


def order_lines(raw_df: DataFrame, packed: bool = False) -> DataFrame:
    """Convert raw lines, taken directly from the file scan, to ``(file_id, line_no, line_text)``.

    For plain files, ``line_no`` is only a position that sorts in line order and needs no extra
    scan or shuffle. :func:`resolve_positions` converts it to a line number.
    """
    if packed:
        parts = F.split("line_text", r"\|", 3)
        return raw_df.select(
            parts[0].cast("bigint").alias("file_id"),
            parts[1].cast("int").alias("line_no"),
            unescape_line_breaks(parts[2]).alias("line_text"),
        )
    position = F.struct("split_start", F.monotonically_increasing_id().alias("id"))
    return raw_df.select("file_id", position.alias("line_no"), "line_text")


def resolve_positions(
    df: DataFrame,
    raw_df: DataFrame,
    file_id_col: str = "file_id",
    line_no_col: str = "line_no",
) -> DataFrame:
    """Convert positions in the plain files of ``raw_df`` to 1-based line numbers.

    This counts the lines in a second scan, so call it late, once ``df`` has few rows left.
    """
    # Ids are consecutive within a split, so one offset per split maps ids to line numbers.
    # This window runs over one row per split, not per line.
    cumulative_window = Window.partitionBy(file_id_col).orderBy("split_start")
    offset = F.sum(F.count("*")).over(cumulative_window) - F.max("line_no.id")
    offsets_df = (
        order_lines(raw_df)
        .select(F.col("file_id").alias(file_id_col), "line_no", "line_no.split_start")
        .groupBy(file_id_col, "split_start")
        .agg(offset.alias("offset"))
    )
    return (
        df.withColumn("split_start", F.col(line_no_col)["split_start"])
        .join(offsets_df, [file_id_col, "split_start"])
        .withColumn(
            line_no_col, (F.col(line_no_col)["id"] + F.col("offset")).cast("int")
        )
        .select(*df.columns)
    )


def number_lines(raw_df: DataFrame, packed: bool = False) -> DataFrame:
    """Return the output of :func:`order_lines` with 1-based line numbers per file."""
    lines_df = order_lines(raw_df, packed)
    return lines_df if packed else resolve_positions(lines_df, raw_df)


def read_lines(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    return number_lines(read_raw_lines(spark, folder), packed)


def read_hops(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read hop logs as typed hops in one scan, skipping headers and malformed lines.

    See :func:`order_lines` for the meaning of ``line_no``.
    """
    return parse_hop_lines(order_lines(read_raw_lines(spark, folder), packed))


def read_node_details(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read node files as typed rows, skipping headers and malformed lines."""
    return parse_node_lines(read_lines(spark, folder, packed))


def read_routes(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Read headerless, variable-width route files. Each line with at least one hop is a route."""
    lines_df = read_lines(spark, folder, packed)
    return parse_routes(lines_df.withColumnRenamed("line_text", "topology"))


def read_route_strings(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read route files as ``topology`` strings, for callers that do not need line positions."""
    lines_df = order_lines(read_raw_lines(spark, folder), packed)
    return lines_df.select(F.col("line_text").alias("topology"))


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path as file_id",
        "_metadata.file_block_start as split_start",
        "value as line_text",
    )
