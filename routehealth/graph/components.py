"""Weakly and strongly connected components of the device graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.graph.links import (
    LinkGraph,
    add_reverse_links,
    filter_links_by_nodes,
    label_groups,
)
from routehealth.graph.paths import propagate_minimum
from routehealth.operators.joins import skew_join
from routehealth.scratch import keeps_only_result, materialize, materialize_with_metrics


@keeps_only_result
def connected_groups(graph: LinkGraph, kind: str = "group") -> DataFrame:
    """Compute the weakly connected components, ignoring link direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into
    whichever of itself and its neighbours has the lowest hash. The graph shrinks by a constant
    factor per iteration, so even a long chain converges quickly.
    """
    node_labels = graph.nodes.select("ip", F.col("ip").alias("label"))
    links = graph.links.select("from_ip", "to_ip")
    for iteration in count():
        links, metrics = materialize_with_metrics(links, links=F.count("*"))
        if not metrics["links"]:
            break
        from_rank, to_rank = (
            F.struct(
                F.xxhash64(ip_col, F.lit(iteration)).alias("draw"),
                F.col(ip_col).alias("ip"),
            )
            for ip_col in ("from_ip", "to_ip")
        )
        merge_targets = materialize(
            add_reverse_links(links)
            .groupBy(F.col("from_ip").alias("ip"))
            .agg(F.min(F.least(from_rank, to_rank))["ip"].alias("merged"))
        )
        node_labels = skew_join(
            node_labels, merge_targets.toDF("label", "merged"), "label", "left"
        ).select("ip", F.coalesce("merged", "label").alias("label"))
        links = (
            filter_links_by_nodes(links, merge_targets)
            .selectExpr("from_merged as from_ip", "to_merged as to_ip")
            .filter("from_ip != to_ip")
            .distinct()
        )
    return label_groups(node_labels, kind)


def find_fault_islands(links: DataFrame, unhealthy_nodes: DataFrame) -> DataFrame:
    """Compute the connected components of the subgraph induced by ``unhealthy_nodes``."""
    unhealthy_links = filter_links_by_nodes(
        links.select("from_ip", "to_ip"), unhealthy_nodes
    ).distinct()
    return connected_groups(LinkGraph(unhealthy_nodes, unhealthy_links), "island")


@keeps_only_result
def cyclic_groups(graph: LinkGraph) -> DataFrame:
    """Compute the strongly connected components.

    Forward and backward propagation label each node with its top-ranked ancestor and its
    top-ranked descendant. If both are the same node, it belongs to that node's component.
    Otherwise its component lies within the nodes that share both labels, so links between
    differently labelled nodes are dropped and the search repeats. Ranking by degree resolves
    the densely connected core first.
    """
    links = graph.links.select("from_ip", "to_ip")
    resolved = graph.nodes.select("ip", F.col("ip").alias("label")).limit(0)
    for iteration in count():
        ranked, metrics = materialize_with_metrics(
            _rank_transit_nodes(links, iteration), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            break
        links = filter_links_by_nodes(links, ranked.select("ip"))
        initial_values = ranked.withColumn("forward", F.explode(F.lit([False, True])))
        reach_labels = (
            propagate_minimum(
                initial_values,
                add_reverse_links(links),
                F.col("value"),
                layers=["forward"],
            )
            .groupBy("ip")
            .agg(
                F.max_by("value.ip", "forward").alias("above"),
                F.min_by("value.ip", "forward").alias("below"),
            )
        )
        resolved = resolved.union(
            reach_labels.filter("above = below").select("ip", "above")
        )
        links = materialize(
            filter_links_by_nodes(links, reach_labels.filter("above != below"))
            .filter("from_above = to_above and from_below = to_below")
            .select("from_ip", "to_ip")
        )
    node_labels = graph.nodes.join(resolved, "ip", "left").withColumn(
        "label", F.coalesce("label", "ip")
    )
    return label_groups(node_labels, "group")


def _rank_transit_nodes(links: DataFrame, seed: int) -> DataFrame:
    """Rank nodes with both in- and out-links; the highest degree gets the smallest ``value``."""
    rank_expr = (
        f"struct(-degree as degree, xxhash64(ip, {seed:d}) as draw, ip) as value"
    )
    return (
        add_reverse_links(links)
        .groupBy(F.col("from_ip").alias("ip"))
        .agg(F.expr("least(count_if(forward), count_if(not forward)) as degree"))
        .filter("degree > 0")
        .selectExpr("ip", rank_expr)
    )
