"""Reports that read or update the device table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routehealth.jobs.devices import rebuild_device_table, upsert_devices, upsert_health
from routehealth.jobs.store import create_device_tables, open_store, query_store
from routehealth.jobs.topology import add_routes
from routehealth.operators import devices
from routehealth.operators.health import (
    DEFAULT_RULE,
    get_latest_readings,
    get_latest_device_state,
)
from routehealth.operators.history import build_attribute_history
from routehealth.operators.telemetry import encode_messages
from routehealth.operators.views import VIEW_ROW_LIMIT, select_view
from routehealth.plans import inputs
from routehealth.schemas import MESSAGE_FIELDS
from routehealth.scratch import materialize, create_scratch_folder
from routehealth.sinks.messages import publish_to_outbox
from routehealth.sinks.tables import KeyedTable, Table
from routehealth.sources.tables import read_table

ROUTED_DEVICES_BY_PROVIDER_SQL = """
SELECT isp, health_status, count(DISTINCT device_info.ip) AS devices,
    count(DISTINCT members.ip) AS routed_devices, count(DISTINCT route_id) AS routes
FROM device_info LEFT JOIN (
    SELECT unhex(sha2(topology, 224)) AS route_id,
        explode(array_distinct(array_remove(split(topology, '[|]'), ''))) AS ip
    FROM device_topology
) AS members ON members.ip <=> device_info.ip
GROUP BY isp, health_status
"""


def device_rows_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest reading and return the updated device table."""
    table = _copy_device_table(spark, data_dir)
    upsert_devices(table, inputs.load_readings(spark, data_dir))
    return table.read()


def device_health_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the health column and return the updated device table."""
    table = _copy_device_table(spark, data_dir)
    upsert_health(table, get_latest_device_state(inputs.load_readings(spark, data_dir)))
    return table.read()


def store_sql_query(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Update a store, then count its devices and routes by provider and health using SQL."""
    location = location or create_scratch_folder(spark, "store")
    seed_dfs = (
        read_table(spark, data_dir, name) for name in ("device_info", "device_topology")
    )
    table = create_device_tables(spark, location, *seed_dfs).devices
    readings = inputs.load_readings(spark, data_dir).select("seq", *MESSAGE_FIELDS)
    latest_readings = materialize(get_latest_readings(readings, DEFAULT_RULE.last_n))
    upsert_devices(table, latest_readings)
    upsert_health(table, get_latest_device_state(latest_readings))
    add_routes(read_table(spark, data_dir, "route_lines"), location)
    return query_store(spark, location, ROUTED_DEVICES_BY_PROVIDER_SQL)


def device_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each device's latest state and health from the full message history."""
    return rebuild_device_table(
        inputs.load_readings(spark, data_dir), create_scratch_folder(spark, "devices")
    )


def device_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each device's location and owner, with validity ranges."""
    table = Table(spark, create_scratch_folder(spark, "history"))
    return table.replace(build_attribute_history(inputs.load_readings(spark, data_dir)))


def device_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored devices to an outbox as telemetry messages keyed by IP address."""
    messages = encode_messages(inputs.load_stored_devices(spark, data_dir))
    return publish_to_outbox(
        messages, create_scratch_folder(spark, "outbox"), "devices"
    )


def poi_device_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored device row for each requested IP address."""
    requested_ips = devices.parse_requested_addresses(
        read_table(spark, data_dir, "poi_requests")
    )
    return devices.lookup_devices(
        inputs.load_stored_devices(spark, data_dir), requested_ips
    )


def health_rollup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up device health by country, region and city, with a grand total."""
    rollup_columns = ["country", "region", "city"]
    return devices.health_rollup(
        inputs.load_stored_devices(spark, data_dir), rollup_columns
    )


def map_cell_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device health into 1-degree and 10-degree grid cells."""
    return devices.map_cell_health(inputs.load_stored_devices(spark, data_dir))


def device_view_first_rows(
    spark: SparkSession,
    data_dir: str,
    view: str = "devices",
    order_by: Sequence[str] = ("ip",),
    limit: int = VIEW_ROW_LIMIT,
) -> DataFrame:
    """Register the device table as a temporary view and return its first rows."""
    inputs.load_stored_devices(spark, data_dir).createOrReplaceTempView(view)
    return select_view(spark, view, order_by, limit)


def _copy_device_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = open_store(spark, create_scratch_folder(spark, "store")).devices
    table.create(inputs.load_stored_devices(spark, data_dir))
    return table
