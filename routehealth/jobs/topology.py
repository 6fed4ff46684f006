"""Batch jobs that turn trace captures into hop logs, route and node files, and the topology table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.functions.addresses import HomeGateway
from routehealth.jobs.store import create_device_tables, open_store
from routehealth.operators.health import (
    DEFAULT_RULE,
    HealthRule,
    get_latest_readings_and_rejects,
    get_latest_device_state,
)
from routehealth.operators.hop_logs import (
    alias_home_node,
    assign_route_ids,
    build_routes,
    parse_hop_lines,
)
from routehealth.operators.locations import enrich_geo, get_latest_locations
from routehealth.operators.nodes import deduplicate_node_details
from routehealth.operators.route_status import compute_route_health
from routehealth.operators.routes import parse_routes
from routehealth.operators.traces import (
    deduplicate_traces,
    extract_hops,
    build_trace_hops,
    count_traced_routes,
)
from routehealth.schemas import DEVICE_FIELDS, HOP_FIELDS, LOCATION_FIELDS, NODE_FIELDS
from routehealth.scratch import materialize
from routehealth.sinks.tables import Table
from routehealth.sinks.text import write_delimited
from routehealth.sinks.together import run_concurrently
from routehealth.sources.text import (
    order_lines,
    read_hops,
    read_raw_lines,
    read_route_strings,
    resolve_positions,
)


def export_hop_log(
    captures: DataFrame, geo_responses: DataFrame, output_path: str
) -> DataFrame:
    """Enrich the captured hops with geolocation, write them as a hop log and return them."""
    enriched_hops = enrich_geo(
        build_trace_hops(captures), get_latest_locations(geo_responses)
    )
    hops = materialize(
        enriched_hops.select(
            "trace_id", "level", "iteration", "ip", "response_time", *LOCATION_FIELDS
        )
    )
    sorted_hops = hops.repartition("trace_id").sortWithinPartitions("trace_id", "level")
    write_delimited(sorted_hops, output_path, HOP_FIELDS, header=True)
    return hops


def write_route_file(
    spark: SparkSession,
    hop_logs_path: str,
    output_path: str,
    home: HomeGateway = HomeGateway(),
    packed: bool = False,
) -> DataFrame:
    """Convert a folder of hop logs to route files, one trace per line, and return the routes."""
    hops = alias_home_node(read_hops(spark, hop_logs_path, packed), home)
    routes = materialize(build_routes(assign_route_ids(hops)))
    write_delimited(routes.orderBy("file_id", "route_no"), output_path, ["topology"])
    return routes


def write_node_file(
    spark: SparkSession,
    hop_logs_path: str,
    output_path: str,
    home: HomeGateway = HomeGateway(),
    packed: bool = False,
) -> DataFrame:
    """Write the distinct nodes from a folder of hop logs in first-seen order and return them."""
    raw_lines = read_raw_lines(spark, hop_logs_path)
    nodes = deduplicate_node_details(
        alias_home_node(parse_hop_lines(order_lines(raw_lines, packed)), home)
    )
    if not packed:
        nodes = resolve_positions(nodes, raw_lines, "first_file_id", "first_line_no")
    nodes = materialize(nodes)
    sorted_nodes = nodes.orderBy("first_file_id", "first_line_no")
    write_delimited(sorted_nodes, output_path, NODE_FIELDS, header=True)
    return nodes


def load_topology(
    spark: SparkSession, routes_path: str, location: str, packed: bool = False
) -> DataFrame:
    """Load route files into the topology table. See :func:`add_routes`."""
    return add_routes(read_route_strings(spark, routes_path, packed), location)


def add_routes(lines: DataFrame, location: str) -> DataFrame:
    """Insert new, non-empty ``topology`` strings into the topology table verbatim.

    Returns the updated table with an ``is_new`` flag and each route's input ``line_count``.
    """
    table = create_device_tables(lines.sparkSession, location).topology
    route_counts = materialize(
        lines.filter("topology != ''")
        .groupBy("topology")
        .count()
        .join(table.read().withColumn("stored", F.lit(True)), "topology", "left")
        .selectExpr("topology", "stored is null as is_new", "count as line_count")
    )
    table.upsert(route_counts.filter("is_new").select("topology"))
    return (
        table.read()
        .join(route_counts, "topology", "left")
        .fillna({"is_new": False, "line_count": 0})
    )


def build_route_status(
    captures: DataFrame,
    messages: DataFrame,
    location: str,
    home: HomeGateway = HomeGateway(),
    rule: HealthRule = DEFAULT_RULE,
) -> DataFrame:
    """Rebuild the device and topology tables from raw inputs and return each route's status.

    Malformed messages are written to ``<location>/rejected_messages``. Each table is fully
    overwritten, so an interrupted job is safe to rerun.
    """
    spark = captures.sparkSession
    store = open_store(spark, location)
    quarantine = Table(spark, f"{location}/rejected_messages")

    def write_topology() -> DataFrame:
        route_counts = materialize(
            count_traced_routes(
                extract_hops(deduplicate_traces(captures)), home.address
            )
        )
        store.topology.replace(route_counts.select("topology"))
        return route_counts

    def write_devices() -> DataFrame:
        readings, rejects = get_latest_readings_and_rejects(messages, rule.last_n)
        latest = get_latest_device_state(readings, rule).select(*DEVICE_FIELDS)
        return run_concurrently(
            spark,
            lambda: store.devices.replace(latest),
            lambda: quarantine.replace(rejects),
        )[0]

    routes, devices = run_concurrently(spark, write_topology, write_devices)
    status = compute_route_health(parse_routes(routes), devices, keep=["traces"])
    return status.drop("first_unhealthy_level")
