"""Readers for external exports: modem CSV, plant JSON and quoted semicolon-delimited text."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.schemas import EQUIPMENT_SCHEMA, CORRUPT_RECORD_COLUMN, PLANT_SCHEMA
from routehealth.scratch import materialize


class DelimitedField(NamedTuple):
    """A field to extract from a delimited line. ``position`` is zero-based."""

    position: int
    name: str
    kind: str = "string"


def read_equipment_readings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read modem CSV exports, which have a header and escape quotes by doubling them.

    For a line with an unparseable number or the wrong field count, the raw text is stored in
    ``CORRUPT_RECORD_COLUMN``, which marks the row as invalid. ``multiline`` allows line breaks
    within quoted values, but limits parallelism to one task per file.
    """
    readings_df = spark.read.csv(
        str(path),
        schema=f"{EQUIPMENT_SCHEMA}, {CORRUPT_RECORD_COLUMN} string",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        header=True,
        escape='"',
        multiLine=multiline,
    )
    # Spark validates only the columns a query selects, so materialize to parse them all once.
    return materialize(readings_df)


def read_plant_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plant devices from JSON Lines, adding a ``position`` that sorts by file and line.

    A malformed record fails the read, because a missing device would disconnect the topology.
    """
    records_df = spark.read.json(str(path), schema=PLANT_SCHEMA, mode="FAILFAST")
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return records_df.withColumn("position", position)


def load_delimited(
    spark: SparkSession,
    path: str,
    fields: Sequence[DelimitedField],
    view_name: str,
    separator: str = ";",
) -> DataFrame:
    """Register the selected fields of delimited files as a temporary view, and return it.

    The format does not escape quotes, so they are ignored when splitting and then stripped. A
    line is skipped as a header if the first selected field contains its own quoted name.
    """
    split_df = spark.read.text(str(path)).select(
        F.split("value", re.escape(separator)).alias("parts")
    )
    is_header = F.get("parts", fields[0].position).eqNullSafe(f'"{fields[0].name}"')
    typed_cols = [
        F.replace(F.get("parts", position), F.lit('"')).try_cast(data_type).alias(name)
        for position, name, data_type in fields
    ]
    split_df.filter(~is_header).select(*typed_cols).createOrReplaceTempView(view_name)
    return spark.table(view_name)
