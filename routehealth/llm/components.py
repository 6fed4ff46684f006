"""Connected components of graphs whose nodes are 64-bit integers."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize, materialize_with_metrics, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each edge endpoint as ``node``, with a representative node as its ``component``.

    ``edges`` has the columns ``node`` and ``other``; self-loops are ignored. Each iteration
    contracts every node into its lowest-ranked neighbour, alternating between two rankings.
    Ranking by id collapses the star graphs from ``local_connected_components`` in one step, while
    ranking by a newly salted hash shrinks any graph by a constant factor.
    """
    edges = edges.select("node", "other").filter("node != other")
    labels = edges.toDF("node", "component").limit(0)
    stale_dfs = []
    for iteration in count():
        graph, metrics = materialize_with_metrics(edges, edges=F.count("*"))
        release(*stale_dfs)
        if not metrics["edges"]:
            return labels
        merges = materialize(_select_merge_targets(graph, iteration))
        if iteration:
            labels = _apply_merges(labels, "component", merges)
        else:
            labels = merges.toDF("node", "component")
        edges = _apply_merges(_apply_merges(graph, "node", merges), "other", merges)
        edges = edges.filter("node != other").distinct()
        stale_dfs = [graph]


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, in memory within one task."""
    labels = np.arange(num_nodes)
    while len(left):
        left, right = labels[left], labels[right]
        labels_differ = left != right
        left = left[labels_differ]
        right = right[labels_differ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(col_name: str) -> Column:
        return (
            F.xxhash64(col_name, F.lit(iteration)) if iteration % 2 else F.col(col_name)
        )

    min_endpoint = F.when(rank("other") < rank("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return (
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            min_endpoint.alias("choice"),
        )
        .groupBy("end")
        .agg(F.min_by("choice", rank("choice")).alias("merged"))
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = skew_join(df, merges.toDF(column, "merged"), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
