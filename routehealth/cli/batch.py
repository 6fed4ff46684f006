"""Batch commands that load files and update or query the stored tables."""

import uuid
from argparse import Namespace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.cli.arguments import RULE_ARGS, command, build_health_rule
from routehealth.functions.addresses import HomeGateway
from routehealth.functions.text import WHITESPACE, join_pipe_fields
from routehealth.jobs import devices, plant, topology
from routehealth.jobs.store import open_store, query_store, open_table
from routehealth.operators.devices import parse_requested_addresses, lookup_devices
from routehealth.operators.health import get_latest_device_state
from routehealth.operators.history import build_attribute_history
from routehealth.operators.locations import get_latest_locations
from routehealth.operators.route_status import build_route_map
from routehealth.operators.routes import compute_link_usage, parse_routes
from routehealth.operators.telemetry import encode_messages, parse_telemetry
from routehealth.operators.views import count_by
from routehealth.plans.catalog import discover_reports
from routehealth.schemas import (
    CAPTURE_SCHEMA,
    EQUIPMENT_TYPES,
    GEO_RESPONSE_SCHEMA,
    CORRUPT_RECORD_COLUMN,
    MESSAGE_SCHEMA,
)
from routehealth.sinks.messages import publish_to_outbox, publish_to_topic
from routehealth.sources.database import read_query
from routehealth.sources.exports import read_equipment_readings
from routehealth.sources.messages import KAFKA_PREFIX
from routehealth.sources.text import read_route_strings


@command("captures", "geo_responses", "output")
def export_hops(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export captured traces as a hop log."""
    captures_df = spark.read.schema(CAPTURE_SCHEMA).parquet(args.captures)
    responses_df = spark.read.schema(GEO_RESPONSE_SCHEMA).parquet(args.geo_responses)
    return topology.export_hop_log(captures_df, responses_df, args.output)


@command("hop_logs", "output", "--home", "--packed")
def build_routes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate hop logs into route files."""
    home = HomeGateway(args.home)
    return topology.write_route_file(
        spark, args.hop_logs, args.output, home, args.packed
    )


@command("hop_logs", "output", "--home", "--home-location", "--packed")
def build_nodes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the node detail files from hop logs."""
    home = HomeGateway(args.home, tuple(args.home_location))
    return topology.write_node_file(
        spark, args.hop_logs, args.output, home, args.packed
    )


@command("route_files", "store", "--packed")
def load_topology(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the stored tables if absent and load route files into the topology table."""
    return topology.load_topology(spark, args.route_files, args.store, args.packed)


@command("captures", "messages", "store", "--home", *RULE_ARGS)
def route_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the stored tables from raw inputs and report each route's status."""
    captures_df = spark.read.schema(CAPTURE_SCHEMA).parquet(args.captures)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages)
    home = HomeGateway(args.home)
    rule = build_health_rule(args)
    return topology.build_route_status(captures_df, messages, args.store, home, rule)


@command("messages", "store", *RULE_ARGS)
def rebuild_devices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild and overwrite the device table from the full message history."""
    table = open_store(spark, args.store).devices
    return devices.rebuild_device_table(
        _read_readings(spark, args), table.location, build_health_rule(args)
    )


@command("messages", "store")
def upsert_devices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert each reporting device's latest reading into the device table."""
    table = open_store(spark, args.store).devices
    devices.upsert_devices(table, _read_readings(spark, args))
    return table.read()


@command("messages", "store", *RULE_ARGS)
def upsert_health(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert only the health of each reporting device."""
    table = open_store(spark, args.store).devices
    devices.upsert_health(
        table,
        get_latest_device_state(_read_readings(spark, args), build_health_rule(args)),
    )
    return table.read()


@command("messages", "store")
def build_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the change history of each device's location and owner."""
    history_df = build_attribute_history(_read_readings(spark, args))
    return open_table(spark, args.store, "device_history").replace(history_df)


@command("route_files", "store", "--packed")
def build_links(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the directed links from route files with their usage counts."""
    links_df = compute_link_usage(
        read_route_strings(spark, args.route_files, args.packed)
    )
    return open_table(spark, args.store, "links").replace(links_df)


@command("geo_responses", "store")
def build_locations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the latest location of every address."""
    responses_df = spark.read.schema(GEO_RESPONSE_SCHEMA).parquet(args.geo_responses)
    return open_table(spark, args.store, "locations").replace(
        get_latest_locations(responses_df)
    )


@command("store", "sql")
def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the stored tables."""
    return query_store(spark, args.store, args.sql)


@command("store", "addresses")
def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored devices by address."""
    is_requested = F.col("ip").isin(
        [address.strip(WHITESPACE) for address in args.addresses]
    )
    devices_df = open_store(spark, args.store).devices.read().filter(is_requested)
    return lookup_devices(devices_df, _parse_address_args(spark, args))


@command("store", "addresses")
def route_map(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the geolocated hops of every stored route through the given addresses."""
    store = open_store(spark, args.store)
    routes_df = parse_routes(store.topology.read())
    return build_route_map(
        routes_df, store.devices.read(), _parse_address_args(spark, args)
    )


@command("store", "destination")
def publish_devices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the stored devices as telemetry messages."""
    messages = encode_messages(open_store(spark, args.store).devices.read())
    return _publish_messages(messages, args.destination, "devices")


@command("exports", "destination", "--multiline", "--topic")
def publish_modems(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish modem exports as 25-field messages. Malformed lines are passed through unchanged."""
    readings_df = read_equipment_readings(spark, args.exports, args.multiline)
    payload = F.coalesce(CORRUPT_RECORD_COLUMN, join_pipe_fields(*EQUIPMENT_TYPES))
    messages = encode_messages(
        readings_df.withColumn("line", payload), ["line"], key="equip_addr"
    )
    return _publish_messages(
        messages.withColumn("topic", F.lit(args.topic)), args.destination, "modems"
    )


@command("records", "store")
def load_plant(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load JSON records into the plant table and count its devices by type."""
    plant_df = plant.load_plant(spark, args.records, args.store)
    plant.refresh_plant_lookup(spark, args.store)
    return count_by(plant_df, "device_type", "devices")


@command("exports", "store", "--multiline")
def load_equipment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load modem exports into the typed equipment table."""
    return plant.load_equipment(spark, args.exports, args.store, args.multiline)


@command("exports", "export_name", "store", "--multiline")
def merge_modems(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a modem export into the table of each modem's latest poll."""
    readings_df = read_equipment_readings(spark, args.exports, args.multiline)
    merged_df = plant.merge_modem_export(readings_df, args.store, args.export_name)
    plant.refresh_plant_lookup(spark, args.store)
    return merged_df


@command("store", "device_ids")
def plant_walk(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the devices upstream of the given plant devices, using the plant and modem tables."""
    device_ids_df = spark.createDataFrame(pa.table({"device_id": args.device_ids}))
    return plant.publish_upstream_view(
        plant.query_upstream_devices(device_ids_df, args.store)
    )


@command("url", "sql", "--split-by")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over JDBC and return its columns as strings."""
    return read_query(spark, args.url, args.sql, args.split_by)


@command("name", "data_dir")
def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined report on a directory of tables."""
    return discover_reports()[args.name](spark, args.data_dir)


def _read_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_telemetry(
        spark.read.schema(MESSAGE_SCHEMA).parquet(args.messages), "drop"
    )


def _publish_messages(messages: DataFrame, destination: str, kind: str) -> DataFrame:
    if not destination.startswith(KAFKA_PREFIX):
        return publish_to_outbox(messages, destination, f"{kind}-{uuid.uuid4().hex}")
    brokers, _, topic = destination.removeprefix(KAFKA_PREFIX).partition("/")
    publish_to_topic(messages, brokers, topic)
    return messages


def _parse_address_args(spark: SparkSession, args: Namespace) -> DataFrame:
    request = pa.table({"request_id": [0], "ips": [args.addresses]})
    return parse_requested_addresses(spark.createDataFrame(request)).select("ip")
