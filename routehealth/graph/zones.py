"""Community detection with the Louvain method (Blondel et al., 2008).

A zone is a community of densely linked devices. Nodes move to the neighbouring zone with the
largest modularity gain, then each zone is contracted to a single node and the process repeats.
Modularity discounts links by the degree of their endpoints, so the backbone does not merge the
whole network into one zone.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.graph.links import (
    LinkGraph,
    add_reverse_links,
    filter_links_by_nodes,
    label_groups,
)
from routehealth.operators.joins import skew_join
from routehealth.scratch import keeps_only_result, materialize_with_metrics, release

# Smaller modularity changes may be floating-point noise caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


@keeps_only_result
def network_zones(graph: LinkGraph, tolerance: float = 1e-3) -> DataFrame:
    """Return each node's zone, identified by its smallest address, and the zone's size.

    Nodes are moved and zones merged until the total estimated modularity gain of the remaining
    moves is below ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    node_labels = graph.nodes.select("ip", F.col("ip").alias("label"))
    links = add_reverse_links(graph.links)
    while True:
        links, metrics = materialize_with_metrics(
            links.groupBy("from_ip", "to_ip").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            weight=F.sum("weight"),
        )
        zones = (
            _run_local_moves(links, metrics["weight"], tolerance)
            if metrics["weight"]
            else None
        )
        if zones is None:
            return label_groups(node_labels, "zone")
        node_labels = skew_join(
            node_labels, zones.toDF("label", "zone"), "label", "left"
        ).select("ip", F.coalesce("zone", "label").alias("label"))
        links = filter_links_by_nodes(links, zones).selectExpr(
            "from_zone from_ip", "to_zone to_ip", "weight"
        )


def _run_local_moves(
    links: DataFrame, total_weight: float, tolerance: float
) -> DataFrame | None:
    """Return ``(ip, zone)`` once local moves converge, or None if modularity did not improve.

    Nodes move in parallel, so individually good moves can conflict. A sweep is accepted only if
    it improves modularity; otherwise it is discarded and the fraction of nodes allowed to move
    in the next sweep is halved.
    """

    def evaluate_zones(
        nodes: DataFrame, sweep: int
    ) -> tuple[DataFrame, dict[str, float]]:
        return materialize_with_metrics(
            _find_best_moves(links, nodes, total_weight, seed=sweep // 2),
            modularity=F.sum("contribution") / total_weight,
            promise=2 * F.sum("promise") / total_weight,
        )

    degrees = links.groupBy(F.col("from_ip").alias("ip")).agg(
        F.sum("weight").alias("degree")
    )
    nodes, best_metrics = evaluate_zones(degrees.withColumn("zone", F.col("ip")), 0)
    initial_metrics, move_fraction = best_metrics, 1.0
    for sweep in count(1):
        if move_fraction * best_metrics["promise"] < tolerance:
            return (
                None if best_metrics is initial_metrics else nodes.select("ip", "zone")
            )
        is_sampled = (
            F.shiftrightunsigned(F.xxhash64("ip", F.lit(sweep)), 32)
            < move_fraction * 2**32
        )
        new_zone = F.when(
            is_sampled, F.col("upward" if sweep % 2 else "downward")
        ).otherwise(F.col("zone"))
        trial_nodes, trial_metrics = evaluate_zones(
            nodes.select("ip", "degree", new_zone.alias("zone")), sweep
        )
        if (
            trial_metrics["modularity"]
            > best_metrics["modularity"] + _ROUNDING_TOLERANCE
        ):
            release(nodes)
            nodes, best_metrics, move_fraction = (
                trial_nodes,
                trial_metrics,
                min(2 * move_fraction, 1.0),
            )
        else:
            release(trial_nodes)
            move_fraction /= 2


def _find_best_moves(
    links: DataFrame, nodes: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Add each node's modularity ``contribution``, best moves and estimated gain (``promise``).

    To stop two neighbours from simply swapping zones, a sweep applies only the ``upward`` or only
    the ``downward`` moves in a random ordering of the zones. The current zone is a candidate in
    both directions.
    """
    neighbour_zones = skew_join(
        links.filter("from_ip != to_ip"),
        nodes.selectExpr("ip as to_ip", "zone as choice"),
        "to_ip",
    ).selectExpr("from_ip as ip", "choice", "weight")
    weights_to_zones = (
        neighbour_zones.union(nodes.selectExpr("ip", "zone", "0d"))
        .groupBy("ip", "choice")
        .agg(F.sum("weight").alias("weight"))
    )
    zone_volumes = nodes.groupBy(F.col("zone").alias("choice")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = skew_join(
        skew_join(weights_to_zones, zone_volumes, "choice"), nodes, "ip"
    )

    is_current_zone = F.expr("choice = zone")
    is_upward = F.xxhash64("choice", F.lit(seed)) > F.xxhash64("zone", F.lit(seed))
    volume_without_node = F.expr("volume - if(choice = zone, degree, 0)")
    gain = F.col("weight") - F.col("degree") * volume_without_node / total_weight
    current_gain = F.max(F.when(is_current_zone, gain))

    def select_best_zone(is_allowed: Column) -> Column:
        return F.max(
            F.when(
                is_current_zone | is_allowed, F.struct(gain, is_current_zone, "choice")
            )
        )["choice"]

    return candidates.groupBy("ip", "degree", "zone").agg(
        current_gain.alias("contribution"),
        select_best_zone(is_upward).alias("upward"),
        select_best_zone(~is_upward).alias("downward"),
        (F.max(gain) - current_gain).alias("promise"),
    )
