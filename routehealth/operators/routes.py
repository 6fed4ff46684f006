"""Parse and analyse routes, their hops and their links.

A route is a ``topology`` string of pipe-delimited addresses. Its hops are the non-empty
fields, with 1-based levels, and a link is two consecutive hops with different addresses.
Addresses are always matched exactly, never as substrings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.functions.addresses import split_hops, hops_to_links
from routehealth.functions.text import digest
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import many_to_many_join, skew_join
from routehealth.scratch import materialize

LINK_COLUMNS = ("from_ip", "to_ip")
ENDPOINT_COLUMNS = ("access_ip", "destination")


def parse_routes(lines: DataFrame) -> DataFrame:
    """Add ``hops``, ``origin``, ``destination`` and ``route_id``, dropping lines with no hops.

    ``route_id`` is a compact hash key, shuffled with each hop instead of the full topology.
    """
    return (
        with_pushdown_barrier(lines, hops=split_hops("topology"))
        .filter("size(hops) > 0")
        .selectExpr(
            "*", "get(hops, 0) as origin", "try_element_at(hops, -1) as destination"
        )
        .withColumn("route_id", digest("topology"))
    )


def describe_routes(routes: DataFrame) -> DataFrame:
    """Replace the hops of parsed routes with hop counts and a ``path`` with no empty fields."""
    return routes.withColumns(
        {
            "hop_count": F.size("hops"),
            "distinct_hops": F.size(F.array_distinct("hops")),
            "path": F.array_join("hops", "|"),
        }
    ).drop("topology", "hops", "route_id")


def parse_distinct_routes(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse routes, recording each one's occurrence count in ``lines``."""
    return parse_routes(lines.groupBy("topology").agg(F.count("*").alias("lines")))


def explode_route_hops(routes: DataFrame) -> DataFrame:
    """Return one row per hop of parsed routes, with ``level``, ``ip`` and ``next_ip``."""
    return (
        routes.select("*", F.posexplode("hops").alias("place", "ip"))
        .selectExpr("*", "place + 1 as level", "get(hops, place + 1) as next_ip")
        .drop("place")
    )


def explode_route_members(routes: DataFrame, from_level: int = 1) -> DataFrame:
    """Return one row per distinct address of each route, with its lowest ``level``.

    Hops before ``from_level`` are ignored.
    """
    return (
        _explode_hops_with_previous_level(routes, from_level)
        .filter("previous_level is null")
        .drop("previous_level")
    )


def explode_route_links(routes: DataFrame) -> DataFrame:
    """Return one row per occurrence of a link, with the ``level`` of its ``from_ip``."""
    hop_pairs = explode_route_hops(routes).withColumnsRenamed(
        {"ip": "from_ip", "next_ip": "to_ip"}
    )
    return hop_pairs.filter("from_ip != to_ip")


def explode_distinct_links(routes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per distinct link of each parsed route, with ``extra_columns``.

    Links are deduplicated before exploding, so no task holds a copy of the route per link.
    """
    return routes.select(*extra_columns, F.inline(hops_to_links(F.col("hops"))))


def filter_access_routes(routes: DataFrame) -> DataFrame:
    """Return routes with at least three hops, adding the second hop as ``access_ip``."""
    return routes.filter("size(hops) >= 3").withColumn("access_ip", F.get("hops", 1))


def attach_routes(
    events: DataFrame, members: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Left-join each event to every route that contains its ``ip``.

    Only the routes of addresses that have an event are shuffled, so ``events`` is read twice.
    So is ``members``, unless ``hot_keys`` supplies its ``find_hot_keys`` result by address.
    """
    addresses = events.select("ip").distinct()
    routes = skew_join(
        members.select("ip", "topology", "level"), addresses, "ip", "left_semi"
    )
    return many_to_many_join(
        events, routes, ["ip"], keep_unmatched=True, frequent=hot_keys
    )


def count_route_dependents(routes: DataFrame) -> DataFrame:
    """Count the distinct routes and destinations that depend on each address."""
    return (
        explode_route_members(routes)
        .groupBy("ip")
        .agg(
            F.count("*").alias("route_count"),
            F.count_distinct("destination").alias("destination_count"),
            F.min("level").alias("min_level"),
        )
    )


def compute_link_usage(lines: DataFrame) -> DataFrame:
    """Return each link's usage counts and its share of the outgoing traversals of ``from_ip``."""
    routes = parse_distinct_routes(lines)
    distinct_links = explode_distinct_links(routes).withColumn("is_held", F.lit(True))
    links = materialize(
        explode_route_links(routes)
        .select(*LINK_COLUMNS, "lines", "level")
        .unionByName(distinct_links, allowMissingColumns=True)
        .groupBy(*LINK_COLUMNS)
        .agg(
            F.sum("lines").alias("traversals"),
            F.count("is_held").alias("routes"),
            F.min("level").alias("min_level"),
        )
    )
    outgoing_totals = links.groupBy("from_ip").agg(F.sum("traversals").alias("leaving"))
    links_with_totals = skew_join(links, outgoing_totals, "from_ip")
    return links_with_totals.withColumn(
        "out_share", F.expr("traversals / leaving")
    ).drop("leaving")


def count_routing_loops(lines: DataFrame) -> DataFrame:
    """Count routing loops: the hops from an address to its next occurrence in the same route."""
    routes_with_loops = parse_distinct_routes(lines).filter(
        "size(array_distinct(hops)) < size(hops)"
    )
    loop_path = F.expr("array_join(slice(hops, previous_level, loop_length + 1), '|')")
    return (
        _explode_hops_with_previous_level(routes_with_loops)
        .withColumn("loop_length", F.expr("level - previous_level"))
        .filter("loop_length > 0")
        .groupBy("topology", "lines", loop_path.alias("loop_path"), "loop_length")
        .agg(F.count("*").alias("per_line"))
        .groupBy("loop_path", "loop_length")
        .agg(
            F.sum(F.col("per_line") * F.col("lines")).alias("occurrences"),
            F.sum("lines").alias("line_count"),
        )
    )


def find_single_points_of_failure(routes: DataFrame) -> DataFrame:
    """Find the devices that appear on every distinct route between an endpoint pair.

    The endpoints themselves and the origins of those routes are excluded.
    """
    access_routes = filter_access_routes(routes)
    route_counts = access_routes.groupBy(*ENDPOINT_COLUMNS).agg(
        F.count("*").alias("routes")
    )
    candidates = (
        explode_route_members(access_routes)
        .filter("ip != access_ip and ip != destination")
        .groupBy(*ENDPOINT_COLUMNS, "ip")
        .agg(F.count("*").alias("routes"), F.min("level").alias("lowest_level"))
        .filter("lowest_level > 1")
        .drop("lowest_level")
    )
    return skew_join(
        candidates, route_counts, [*ENDPOINT_COLUMNS, "routes"], "left_semi"
    )


def detect_topology_drift(
    traced_routes: DataFrame, stored_routes: DataFrame
) -> DataFrame:
    """Return the links that appear in either the traced or the stored routes, but not both.

    A traced-only link is ``new``. A stored-only link is ``bypassed`` if its ``from_ip`` still
    has an outgoing traced link, and ``not_seen`` otherwise.
    """
    all_routes = traced_routes.selectExpr("topology", "true as is_traced").unionByName(
        stored_routes.selectExpr("topology", "false as is_traced")
    )
    links = materialize(
        explode_distinct_links(parse_routes(all_routes.distinct()), "is_traced")
        .groupBy(*LINK_COLUMNS)
        .agg(F.count_if("is_traced").alias("traced"), F.count("*").alias("routes"))
    )
    source_addresses = links.groupBy("from_ip").agg(
        (F.max("traced") > 0).alias("still_left")
    )
    status = (
        F.when(F.col("traced") > 0, "new")
        .when(F.col("still_left"), "bypassed")
        .otherwise("not_seen")
    )
    changed_links = skew_join(
        links.filter("traced in (0, routes)"), source_addresses, "from_ip"
    )
    return changed_links.select(*LINK_COLUMNS, status.alias("status"), "routes")


def _explode_hops_with_previous_level(
    routes: DataFrame, from_level: int = 1
) -> DataFrame:
    """Return each hop's ``ip`` and ``level``, and the ``previous_level`` of the same address.

    Sorting each route's hop array makes repeated addresses adjacent, which avoids a shuffle.
    """
    hops_sql = f"slice(hops, {from_level:d}, size(hops))"
    levels_sql = f"slice(sequence(1, size(hops)), {from_level:d}, size(hops))"
    visits_sql = f"cast(arrays_zip({hops_sql}, {levels_sql}) as array<struct<ip: string, level: int>>)"
    previous_visit_sql = "get(visits, place - 1)"
    return (
        routes.selectExpr("*", f"sort_array({visits_sql}) as visits")
        .selectExpr("*", "posexplode_outer(visits) as (place, visit)")
        .filter("place is not null")
        .selectExpr(
            *routes.columns,
            "visit.*",
            f"if({previous_visit_sql}.ip = visit.ip, {previous_visit_sql}.level, null) as previous_level",
        )
    )
