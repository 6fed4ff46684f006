"""Batch jobs that load cable plant records and modem exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.graph.hierarchy import Hierarchy
from routehealth.graph.plant import served_by, upstream_walk
from routehealth.jobs.store import open_table
from routehealth.operators.modems import (
    get_latest_polls,
    filter_invalid_readings,
    filter_valid_readings,
)
from routehealth.schemas import EQUIPMENT_SCHEMA
from routehealth.scratch import materialize, released_afterwards
from routehealth.sinks.tables import AppendLog, KeyedTable, Table
from routehealth.sources.exports import read_equipment_readings, read_plant_records


def open_plant_table(spark: SparkSession, location: str) -> KeyedTable:
    return open_table(spark, location, "plant_devices")


def open_modem_table(spark: SparkSession, location: str) -> KeyedTable:
    return open_table(spark, location, "modems")


def load_plant(spark: SparkSession, records_path: str, location: str) -> DataFrame:
    """Upsert the last JSON record for each device into the plant table and return the table."""
    table = open_plant_table(spark, location)
    table.create()
    records = read_plant_records(spark, records_path)
    device_id = F.coalesce(
        "device_id", F.raise_error("a plant record has no device_id")
    )
    fields = F.struct(*records.drop("device_id", "position").columns)
    table.upsert(
        records.groupBy(device_id.alias("device_id"))
        .agg(F.max_by(fields, "position").alias("last"))
        .select("device_id", "last.*")
    )
    return table.read()


def load_equipment(
    spark: SparkSession, exports_path: str, location: str, multiline: bool = False
) -> DataFrame:
    """Overwrite the typed equipment table with the valid rows of CSV exports and return it.

    Invalid rows are written to ``<location>/rejected_equipment`` with the rejection reason.
    """
    readings = read_equipment_readings(spark, exports_path, multiline)
    Table(spark, f"{location}/rejected_equipment").replace(
        filter_invalid_readings(readings)
    )
    return open_table(spark, location, "equipment").replace(
        filter_valid_readings(readings)
    )


def merge_modem_export(
    readings: DataFrame, location: str, export_name: str
) -> DataFrame:
    """Merge an export into the table of latest polls and return that table.

    Existing rows retain their full poll and are deduplicated with the new rows using the usual
    tie-breaking rule, so late, duplicate and out-of-order exports are safe. Invalid rows are
    quarantined in ``<location>/rejected_polls``, once per ``export_name``.
    """
    spark = readings.sparkSession
    AppendLog(spark, f"{location}/rejected_polls").append(
        filter_invalid_readings(readings), export_name
    )
    table = open_modem_table(spark, location)
    polls = filter_valid_readings(readings).withColumn(
        "first_polled_at", F.col("polled_at")
    )
    if table.exists():
        polls = polls.unionByName(table.read_matching(polls))
    first_seen = polls.groupBy("equip_addr").agg(
        F.min("first_polled_at").alias("first_polled_at")
    )
    table.upsert(get_latest_polls(polls).join(first_seen, "equip_addr"))
    return table.read()


def refresh_plant_lookup(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    """Return the plant's stored move tables and modem roll-up.

    Both are recomputed only if the plant or modem table has a new version.
    """
    plant_table = open_plant_table(spark, location)
    modem_table = open_modem_table(spark, location)
    moves_table = Table(spark, f"{location}/plant_moves")
    rollup_table = open_table(spark, location, "plant_rollup")
    version_label = f"plant-{plant_table.version()}-modems-{modem_table.version()}"
    if not rollup_table.has(version_label):
        empty_polls = filter_valid_readings(
            spark.createDataFrame([], EQUIPMENT_SCHEMA).limit(0)
        )
        with released_afterwards():
            plant = Hierarchy(materialize(plant_table.read()))
            indexed_moves = enumerate(plant.moves_along_chains())
            move_dfs = [
                moves.withColumn("table_no", F.lit(table_no))
                for table_no, moves in indexed_moves
            ]
            moves_table.replace(reduce(DataFrame.union, move_dfs))
            rollup_table.replace(
                served_by(
                    plant, modem_table.read() if modem_table.exists() else empty_polls
                ),
                version_label,
            )
    return moves_table.read(), rollup_table.read()


def query_upstream_devices(start_devices: DataFrame, location: str) -> DataFrame:
    """Return the devices upstream of each given ``device_id``, using the stored lookup tables."""
    moves, rollup = refresh_plant_lookup(start_devices.sparkSession, location)
    max_table_no = moves.select(F.max("table_no")).first()[0] or 0
    move_tables = [
        moves.filter(F.col("table_no") == table_no)
        for table_no in range(max_table_no + 1)
    ]
    return upstream_walk(move_tables, rollup, start_devices)


def publish_upstream_view(
    upstream_devices: DataFrame, view_name: str = "upstream_devices"
) -> DataFrame:
    """Materialize an upstream traversal result, register it as a temp view and return it."""
    materialize(upstream_devices).createOrReplaceTempView(view_name)
    return upstream_devices.sparkSession.table(view_name)
