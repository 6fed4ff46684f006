"""Shortest paths from the home gateway."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.addresses import HOME_ADDRESS, HOME_NAME
from routehealth.graph.links import STEPS_PER_CHECKPOINT, LinkGraph
from routehealth.operators.hop_logs import compute_link_latency
from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize, materialize_with_metrics, release


def propagate_minimum(
    initial_values: DataFrame,
    links: DataFrame,
    message: Column,
    layers: Sequence[str] = (),
) -> DataFrame:
    """Propagate minimum values along links until convergence, with no iteration limit.

    ``initial_values`` holds the starting ``value`` of the seed nodes. ``message`` computes the
    value sent along a link from the source node's ``value`` and the link's columns. The
    ``layers`` columns, present in both inputs, identify independent graphs that are solved in
    the same passes. Returns the ``value`` of every reached node.
    """
    node_keys = [*layers, "ip"]
    # Self-loops carry each node's value forward, so an iteration reads the state only once.
    nodes = (
        links.select(*layers, F.col("to_ip").alias("ip"))
        .union(initial_values.select(*node_keys))
        .distinct()
    )
    self_loops = nodes.selectExpr(*layers, "ip as from_ip", "ip as to_ip")
    edges = materialize(links.unionByName(self_loops, allowMissingColumns=True))

    is_self_loop = F.expr("from_ip = to_ip")
    new_value = F.min(F.when(is_self_loop, F.col("value")).otherwise(message))
    old_value = F.min(F.when(is_self_loop, F.col("value")))
    agg_exprs = [
        new_value.alias("value"),
        (~new_value.eqNullSafe(old_value)).alias("changed"),
    ]
    is_active = is_self_loop | F.col("changed")
    destination = F.col("to_ip").alias("from_ip")

    state = initial_values.selectExpr(
        *layers, "ip as from_ip", "value", "true as changed"
    )
    while True:
        previous_state = state
        for _ in range(STEPS_PER_CHECKPOINT):
            messages = skew_join(state, edges, [*layers, "from_ip"]).filter(is_active)
            state = messages.groupBy(*layers, destination).agg(*agg_exprs)
        state, metrics = materialize_with_metrics(state, changes=F.count_if("changed"))
        release(previous_state)
        if not metrics["changes"]:
            release(edges)
            return state.selectExpr(*layers, "from_ip as ip", "value")


def hop_distances(graph: LinkGraph, source: str = HOME_NAME) -> DataFrame:
    """Return each node's minimum hop count from ``source`` and its predecessor on that path."""
    initial_values = graph.nodes.filter(F.col("ip") == source).withColumn(
        "value", F.expr("struct(0 as distance, string(null) as previous_ip)")
    )
    message = F.expr("struct(value.distance + 1 as distance, from_ip as previous_ip)")
    reached = propagate_minimum(initial_values, graph.links, message)
    return graph.nodes.join(reached, "ip", "left").select("ip", "value.*")


def reachability(
    graph: LinkGraph, down_nodes: DataFrame, source: str = HOME_NAME
) -> DataFrame:
    """Return each node's reachability when avoiding ``down_nodes``, and the extra hops needed."""
    down_nodes = down_nodes.select("ip", F.lit(True).alias("is_down"))
    avoid_flags = F.explode(F.lit([False, True]))
    links = (
        skew_join(
            graph.links, down_nodes.withColumnRenamed("ip", "to_ip"), "to_ip", "left"
        )
        .withColumn("avoiding", avoid_flags)
        .filter("is_down is null or not avoiding")
        .select("avoiding", "from_ip", "to_ip")
    )
    initial_values = graph.nodes.filter(F.col("ip") == source).select(
        "ip", avoid_flags.alias("avoiding"), F.lit(0).alias("value")
    )
    distances = (
        propagate_minimum(
            initial_values, links, F.col("value") + 1, layers=["avoiding"]
        )
        .groupBy("ip")
        .agg(
            F.min("value").alias("shortest"),
            F.expr("min(if(avoiding, value, null)) as clear"),
        )
    )
    status = (
        F.when(F.col("is_down"), "down")
        .when(F.isnull("shortest"), "unreachable")
        .when(F.isnull("clear"), "cut_off")
        .otherwise("reachable")
    )
    extra_links = F.expr("if(is_down, null, clear - shortest) as extra_links")
    nodes = graph.nodes.join(distances, "ip", "left").join(down_nodes, "ip", "left")
    return nodes.select("ip", status.alias("status"), extra_links)


def lowest_latencies(
    hops: DataFrame, source: str = HOME_ADDRESS, min_cost_ms: float = 0.1
) -> DataFrame:
    """Return the minimum total latency from ``source`` to each address in ``hops``.

    A link's cost is its median measured latency. Measurements can be negative, so costs are
    floored at ``min_cost_ms`` to prevent negative cycles.
    """
    if min_cost_ms < 0:
        raise ValueError("min_cost_ms must not be negative")
    nodes = materialize(hops.select("ip").distinct())
    links = compute_link_latency(hops, {"median": 50}).select(
        "from_ip", "to_ip", F.greatest("median", F.lit(min_cost_ms)).alias("cost")
    )
    initial_values = nodes.filter(F.col("ip") == source).withColumn("value", F.lit(0.0))
    reached = propagate_minimum(initial_values, links, F.expr("value + cost"))
    return nodes.join(reached, "ip", "left").withColumnRenamed("value", "latency_ms")
