"""Reports on stored and newly traced routes."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.operators import route_status, routes, similarity
from routehealth.operators.devices import parse_requested_addresses
from routehealth.plans import inputs
from routehealth.scratch import create_scratch_folder
from routehealth.sinks.tables import Table
from routehealth.sources.tables import read_table


def poi_route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hops, coordinates and health of every route through a requested IP address."""
    return route_status.build_route_map(
        inputs.load_stored_routes(spark, data_dir),
        inputs.load_stored_devices(spark, data_dir),
        parse_requested_addresses(read_table(spark, data_dir, "poi_requests")),
    )


def route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unhealthy devices on each stored route and locate the first one."""
    stored_routes = inputs.load_stored_routes(spark, data_dir)
    return route_status.compute_route_health(
        stored_routes, inputs.load_stored_devices(spark, data_dir)
    )


def fault_impact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unhealthy devices by repair priority, based on the routes each one breaks."""
    stored_routes = inputs.load_stored_routes(spark, data_dir)
    return route_status.rank_fault_impact(
        stored_routes, inputs.load_stored_devices(spark, data_dir)
    )


def healthy_route_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shortest healthy route for each access device and destination."""
    stored_routes = inputs.load_stored_routes(spark, data_dir)
    return route_status.select_shortest_healthy_routes(
        stored_routes, inputs.load_stored_devices(spark, data_dir)
    )


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices on every known route between an access device and a destination."""
    return routes.find_single_points_of_failure(
        inputs.load_stored_routes(spark, data_dir)
    )


def similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route pairs that share at least 80% of their devices and so offer little redundancy."""
    return similarity.find_similar_routes(inputs.load_stored_routes(spark, data_dir))


def link_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of directed links, with their usage and share of outgoing traffic."""
    table = Table(spark, create_scratch_folder(spark, "links"))
    return table.replace(
        routes.compute_link_usage(read_table(spark, data_dir, "route_lines"))
    )


def routing_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routing loops, in which a route revisits an IP address."""
    return routes.count_routing_loops(read_table(spark, data_dir, "route_lines"))


def topology_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that are new in the traced routes and stored links that are no longer seen."""
    traced_routes = read_table(spark, data_dir, "route_lines")
    return routes.detect_topology_drift(
        traced_routes, read_table(spark, data_dir, "device_topology")
    )
