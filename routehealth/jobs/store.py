"""The store: persistent tables under a single location, and SQL access to them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routehealth.schemas import DEVICE_SCHEMA, PLANT_SCHEMA, TOPOLOGY_SCHEMA
from routehealth.sinks.tables import KeyedTable


class TableLayout(NamedTuple):
    """A stored table's folder, keys and schema. Tables without keys are always fully overwritten."""

    folder: str
    keys: tuple[str, ...] = ()
    schema: str | None = None


# Table layouts, keyed by SQL name.
TABLES = {
    "device_info": TableLayout("devices", ("ip",), DEVICE_SCHEMA),
    "device_topology": TableLayout("topology", ("topology",), TOPOLOGY_SCHEMA),
    "device_history": TableLayout("history"),
    "route_traces": TableLayout(
        "route_traces",
        ("topology",),
        f"{TOPOLOGY_SCHEMA}, is_new boolean, traces bigint, located_hops bigint",
    ),
    "links": TableLayout("links"),
    "locations": TableLayout("locations"),
    "plant_devices": TableLayout("plant", ("device_id",), PLANT_SCHEMA),
    "plant_health": TableLayout("plant_health", ("device_id",)),
    "plant_rollup": TableLayout("plant_rollup"),
    "equipment": TableLayout("equipment"),
    "modems": TableLayout("modems", ("equip_addr",)),
}


class Store(NamedTuple):
    """The device table, keyed by address, and the topology table, keyed by the whole route."""

    devices: KeyedTable
    topology: KeyedTable


def open_table(spark: SparkSession, location: str, name: str) -> KeyedTable:
    """Open a table of the store at ``location`` by its SQL name."""
    folder, keys, schema = TABLES[name]
    return KeyedTable(spark, f"{location}/{folder}", keys, schema)


def open_store(spark: SparkSession, location: str) -> Store:
    """Open the dashboard's device and topology tables. A missing table reads as empty."""
    table_names = ("device_info", "device_topology")
    return Store(*[open_table(spark, location, name) for name in table_names])


def create_device_tables(
    spark: SparkSession,
    location: str,
    devices: DataFrame | None = None,
    topology: DataFrame | None = None,
) -> Store:
    """Create the device and topology tables if they do not exist, with optional initial rows."""
    store = open_store(spark, location)
    store.devices.create(devices)
    store.topology.create(topology)
    return store


def register_views(spark: SparkSession, location: str) -> list[str]:
    """Register each existing table's current snapshot as a temp view and return the view names."""
    tables = {name: open_table(spark, location, name) for name in TABLES}
    view_names = [name for name, table in tables.items() if table.exists()]
    for name in view_names:
        tables[name].read().createOrReplaceTempView(name)
    return view_names


def query_store(spark: SparkSession, location: str, sql: str) -> DataFrame:
    """Run a SQL query against the store's tables."""
    if not register_views(spark, location):
        raise FileNotFoundError(f"there is no store at {location}")
    return spark.sql(sql)
