"""The directed graph built from routes, and shared graph helpers."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.joins import skew_join
from routehealth.operators.routes import explode_route_hops
from routehealth.scratch import materialize

# Iterations per query plan. They reuse a single shuffle or broadcast of the links.
STEPS_PER_CHECKPOINT = 5


class LinkGraph(NamedTuple):
    """Distinct ``nodes`` (ip) and distinct ``links`` (from_ip, to_ip, weight) between them."""

    nodes: DataFrame
    links: DataFrame


def build_route_graph(routes: DataFrame) -> LinkGraph:
    """Build a graph from parsed routes, weighting each link by its occurrence count."""
    link_counts = materialize(
        explode_route_hops(routes)
        .groupBy("ip", "next_ip")
        .count()
        .toDF("from_ip", "to_ip", "weight")
    )
    return LinkGraph(
        link_counts.selectExpr("from_ip as ip").distinct(),
        link_counts.filter("from_ip != to_ip"),
    )


def filter_links_by_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the links with both endpoints in ``nodes``.

    Every other column of ``nodes`` is added twice, prefixed with ``from_`` and ``to_``.
    """
    for prefix in ("from", "to"):
        links = skew_join(
            links, nodes.toDF(*[f"{prefix}_{c}" for c in nodes.columns]), f"{prefix}_ip"
        )
    return links


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, with ``forward`` true for the original direction."""
    other_cols = [name for name in links.columns if name not in ("from_ip", "to_ip")]
    stack_expr = "stack(2, true, from_ip, to_ip, false, to_ip, from_ip)"
    return links.selectExpr(f"{stack_expr} as (forward, from_ip, to_ip)", *other_cols)


def label_groups(node_labels: DataFrame, prefix: str) -> DataFrame:
    """Replace the label in ``(ip, label)`` rows with the group's smallest address and its size."""
    node_labels = materialize(node_labels)
    group_stats = node_labels.groupBy("label").agg(
        F.min("ip").alias(f"{prefix}_ip"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_join(node_labels, group_stats, "label").drop("label")
