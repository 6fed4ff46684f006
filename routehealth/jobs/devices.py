"""Batch updates of the device table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.health import (
    DEFAULT_RULE,
    HEALTHY,
    HealthRule,
    get_latest_device_state,
)
from routehealth.schemas import DEVICE_FIELDS, MESSAGE_FIELDS
from routehealth.scratch import materialize, released_afterwards
from routehealth.sinks.tables import KeyedTable, Table


def upsert_devices(table: KeyedTable, readings: DataFrame) -> None:
    """Upsert the latest reading for each device and reset its status to healthy."""
    latest = get_latest_device_state(readings, HealthRule(last_n=1))
    table.upsert(latest.select(*MESSAGE_FIELDS, F.lit(HEALTHY).alias("health_status")))


def upsert_health(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert ``health_status`` by ``ip``. New addresses get nulls in all other columns."""
    with released_afterwards():
        updates = materialize(updates.select("ip", "health_status"))
        existing = table.read_matching(updates).drop("health_status")
        table.upsert(updates.join(existing, "ip", "left").select(*DEVICE_FIELDS))


def rebuild_device_table(
    readings: DataFrame, location: str, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """Overwrite the table at ``location`` with one row per device, built from the full history."""
    with released_afterwards():
        parsed = materialize(readings.select("seq", *MESSAGE_FIELDS))
        reading_counts = parsed.groupBy("ip").agg(F.count("*").alias("readings"))
        latest = get_latest_device_state(parsed, rule).selectExpr(
            *DEVICE_FIELDS, "seq as last_seq"
        )
        return Table(readings.sparkSession, location).replace(
            latest.join(reading_counts, "ip")
        )
