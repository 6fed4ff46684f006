"""Node details: the locations and hop levels observed for each IP address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.hop_logs import parse_lines_with_level
from routehealth.schemas import LOCATION_FIELDS, NODE_FIELDS


def parse_node_lines(lines: DataFrame) -> DataFrame:
    """Parse node file lines into typed rows. An address may appear more than once."""
    return parse_lines_with_level(lines, NODE_FIELDS)


def deduplicate_node_details(hops: DataFrame) -> DataFrame:
    """Deduplicate on address, location and level, keeping the first occurrence's file and line."""
    return (
        hops.groupBy(*NODE_FIELDS)
        .agg(F.min(F.struct("file_id", "line_no")).alias("seen"))
        .selectExpr(
            "seen.file_id as first_file_id",
            "seen.line_no as first_line_no",
            *NODE_FIELDS,
        )
    )


def resolve_location_consensus(nodes: DataFrame) -> DataFrame:
    """Return the most frequent location per address, breaking ties by ascending location fields.

    A row whose location fields are all empty counts towards ``sightings`` but not ``votes``.
    """
    candidates = (
        nodes.groupBy("ip", *LOCATION_FIELDS)
        .agg(
            F.count("*").alias("rows"),
            F.min("level").alias("low"),
            F.max("level").alias("high"),
        )
        .withColumn(
            "votes",
            F.when(F.concat(*LOCATION_FIELDS) != "", F.col("rows")).otherwise(0),
        )
    )
    aggregates = {
        "sightings": F.sum("rows"),
        "locations": F.count_if(F.col("votes") > 0),
        "votes": F.max("votes"),
        "min_level": F.min("low"),
        "max_level": F.max("high"),
    }
    top_location = F.min(F.struct((-F.col("votes")).alias("order"), *LOCATION_FIELDS))
    return (
        candidates.groupBy("ip")
        .agg(
            top_location.alias("winner"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .select("ip", *[f"winner.{name}" for name in LOCATION_FIELDS], *aggregates)
    )
