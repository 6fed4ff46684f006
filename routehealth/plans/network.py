"""Graph analytics reports on the network topology."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.graph import components, paths, zones
from routehealth.graph.betweenness import betweenness
from routehealth.graph.links import LinkGraph, build_route_graph
from routehealth.graph.pagerank import pagerank
from routehealth.operators.health import select_unhealthy_addresses
from routehealth.operators.routes import parse_routes, explode_route_links
from routehealth.plans import inputs
from routehealth.sources.tables import read_table


def hop_distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from the home gateway to each device."""
    return paths.hop_distances(_load_stored_graph(spark, data_dir))


def devices_cut_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's reachability and detour when all unhealthy devices are avoided."""
    unhealthy_ips = select_unhealthy_addresses(
        inputs.load_stored_devices(spark, data_dir)
    )
    return paths.reachability(_load_stored_graph(spark, data_dir), unhealthy_ips)


def lowest_latency_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum path latency from the home gateway to each device."""
    return paths.lowest_latencies(inputs.load_logged_hops(spark, data_dir))


def fault_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent unhealthy devices into incidents (connected components)."""
    unhealthy_ips = select_unhealthy_addresses(
        inputs.load_stored_devices(spark, data_dir)
    )
    return components.find_fault_islands(
        explode_route_links(inputs.load_stored_routes(spark, data_dir)), unhealthy_ips
    )


def cyclic_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices in which traffic can loop (strongly connected components)."""
    return components.cyclic_groups(_load_stored_graph(spark, data_dir))


def device_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's PageRank in the graph of traced routes."""
    return pagerank(_load_traced_graph(spark, data_dir))


def device_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality: the share of shortest paths through each device."""
    return betweenness(_load_stored_graph(spark, data_dir))


def network_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a zone, a community of densely linked devices."""
    return zones.network_zones(_load_traced_graph(spark, data_dir))


def _load_stored_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return build_route_graph(inputs.load_stored_routes(spark, data_dir))


def _load_traced_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    return build_route_graph(parse_routes(read_table(spark, data_dir, "route_lines")))
