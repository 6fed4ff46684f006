"""Route health and fault impact, derived from the health of the devices on each route.

``routes`` must be parsed and deduplicated, and ``devices`` must have one row per address.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routehealth.functions.addresses import split_hops
from routehealth.functions.geo import parse_coordinates
from routehealth.operators.health import (
    UNHEALTHY,
    is_unknown,
    select_unhealthy_addresses,
)
from routehealth.operators.joins import skew_join
from routehealth.operators.ordered import OrderedRows
from routehealth.operators.routes import (
    ENDPOINT_COLUMNS,
    filter_access_routes,
    explode_route_hops,
    explode_route_members,
)


def compute_route_health(
    routes: DataFrame,
    devices: DataFrame,
    keep: Sequence[str] = (),
    count: Sequence[str] = (),
) -> DataFrame:
    """Count each route's distinct unhealthy and unknown devices, and find its first unhealthy hop.

    The route columns in ``keep`` are passed through. Each boolean device column in ``count``
    adds a count column named ``<column>_devices``.
    """
    status = F.col("health_status")
    hops = split_hops("route.topology")
    # Attach the topology string to the first hop only, to reduce shuffle size.
    members = explode_route_members(routes).withColumn(
        "route", F.when(F.col("level") == 1, F.struct("topology", *keep))
    )
    device_counts = (
        skew_join(members, devices.select("ip", "health_status", *count), "ip", "left")
        .groupBy("route_id")
        .agg(
            F.first("route", ignorenulls=True).alias("route"),
            F.count_if(status == UNHEALTHY).cast("int").alias("unhealthy_devices"),
            F.count_if(is_unknown(status)).cast("int").alias("unknown_devices"),
            F.min(F.when(status == UNHEALTHY, F.col("level"))).alias(
                "first_unhealthy_level"
            ),
            *[F.count_if(name).cast("int").alias(f"{name}_devices") for name in count],
        )
    )
    return device_counts.select(
        "route.*",
        F.size(hops).alias("hop_count"),
        *device_counts.drop("route_id", "route").columns,
        F.try_element_at(hops, "first_unhealthy_level").alias("first_unhealthy_ip"),
    )


def filter_routes_by_address(routes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the routes that contain any of the ``addresses`` as a hop."""
    matched_members = skew_join(
        explode_route_members(routes), addresses.select("ip"), "ip", "left_semi"
    )
    return routes.join(
        matched_members.select("route_id").distinct(), "route_id", "left_semi"
    )


def build_route_map(
    routes: DataFrame, devices: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return the hops, with coordinates and health, of routes containing any of the ``addresses``."""
    poi_addresses = addresses.select("ip").distinct()
    hops = explode_route_hops(filter_routes_by_address(routes, poi_addresses))
    device_points = devices.select(
        "ip", parse_coordinates().alias("point"), "health_status"
    )
    device_details = device_points.join(
        poi_addresses.withColumn("is_poi", F.lit(True)), "ip", "full"
    )
    return skew_join(hops, device_details, "ip", "left").selectExpr(
        "topology",
        "level",
        "ip",
        "next_ip",
        "is_poi is not null as is_poi",
        "point.longitude",
        "point.latitude",
        "health_status",
    )


def rank_fault_impact(routes: DataFrame, devices: DataFrame) -> DataFrame:
    """Rank unhealthy devices by the number of routes on which each is the only fault."""
    faults = select_unhealthy_addresses(devices)
    # Each window partition holds only the faults of a single route.
    route_window = Window.partitionBy("route_id")
    affected_counts = (
        skew_join(explode_route_members(routes), faults, "ip", "left_semi")
        .select(
            "ip",
            "destination",
            (F.col("level") == F.min("level").over(route_window)).alias("is_first"),
            (F.count("*").over(route_window) == 1).alias("is_sole"),
        )
        .groupBy("ip")
        .agg(
            F.count("*").alias("routes"),
            F.count_distinct("destination").alias("destinations"),
            F.count_if("is_first").alias("first_fault_routes"),
            F.count_if("is_sole").alias("sole_fault_routes"),
        )
    )
    desc_sort_keys = {
        "by_sole": -F.col("sole_fault_routes"),
        "by_routes": -F.col("routes"),
    }
    impact = (
        faults.join(affected_counts, "ip", "left").fillna(0).withColumns(desc_sort_keys)
    )
    ranking = OrderedRows(impact, [], [*desc_sort_keys, "ip"])
    return ranking.running(sums={"priority": F.lit(1)}).drop(*desc_sort_keys)


def select_shortest_healthy_routes(routes: DataFrame, devices: DataFrame) -> DataFrame:
    """Select the shortest route with no unhealthy devices for each endpoint pair."""
    is_healthy = F.col("unhealthy_devices") == 0
    shortest_route = F.min(F.when(is_healthy, F.struct("hop_count", "topology")))
    faults = devices.filter(F.col("health_status") == UNHEALTHY)
    return (
        compute_route_health(
            filter_access_routes(routes), faults, keep=ENDPOINT_COLUMNS
        )
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.count("*").alias("routes"),
            F.count_if(is_healthy).alias("clear_routes"),
            shortest_route["topology"].alias("best_topology"),
        )
    )
