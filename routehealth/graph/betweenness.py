"""Approximate betweenness centrality by sampling shortest paths.

One shortest path is sampled uniformly for each of a fixed number of node pairs, and a node's
estimate is the fraction of these paths that pass through it (Riondato and Kornaropoulos, 2016).
The error depends only on the number of pairs. Each path is found by balanced bidirectional BFS,
which always expands the frontier with fewer edges to follow (Borassi and Natale, 2019). The two
frontiers meet at hub nodes instead of expanding them, so each search visits little of the graph.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.graph.links import LinkGraph, filter_links_by_nodes
from routehealth.operators.joins import skew_join
from routehealth.operators.ordered import OrderedRows
from routehealth.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    release,
)

# Number of worst-case standard errors that the tolerance must cover.
STANDARD_ERRORS = 4


@keeps_only_result
def betweenness(graph: LinkGraph, tolerance: float = 0.02, seed: int = 0) -> DataFrame:
    """Estimate each node's mean fraction of the shortest paths between two other nodes."""
    indexed_df = OrderedRows(graph.nodes, [], ["ip"]).running(
        {"id": F.lit(1)}, exclusive=True
    )
    nodes_df, metrics = materialize_with_metrics(indexed_df, nodes=F.count("*"))
    if metrics["nodes"] < 3:
        return nodes_df.select("ip", F.lit(0.0).alias("betweenness"))

    edges_df = filter_links_by_nodes(graph.links, nodes_df).selectExpr(
        "stack(2, true, from_id, to_id, false, to_id, from_id) as (forward, id, next_id)"
    )
    fanouts_df = materialize(
        edges_df.groupBy("forward", "id").agg(F.count("*").alias("fanout"))
    )
    next_fanouts_df = fanouts_df.toDF("forward", "next_id", "next_fanout")
    edges_df = materialize(
        skew_join(edges_df, next_fanouts_df, ["forward", "next_id"], "left").fillna(0)
    )

    # Pairs that have a node as an endpoint do not contribute to that node's estimate.
    eligible_fraction = 1 - 2 / metrics["nodes"]
    num_pairs = math.ceil((STANDARD_ERRORS / 2 / tolerance) ** 2 / eligible_fraction)
    endpoints_df = _sample_node_pairs(
        nodes_df.sparkSession, metrics["nodes"], num_pairs, seed
    )
    endpoints_df = endpoints_df.join(fanouts_df, ["forward", "id"], "left").fillna(0)
    path_counts_df = (
        _sample_path_inner_nodes(endpoints_df, edges_df, seed).groupBy("id").count()
    )
    centrality = F.least(
        F.zeroifnull("count") / (num_pairs * eligible_fraction), F.lit(1.0)
    )
    return nodes_df.join(path_counts_df, "id", "left").select(
        "ip", centrality.alias("betweenness")
    )


def _sample_node_pairs(
    spark: SparkSession, num_nodes: int, num_pairs: int, seed: int
) -> DataFrame:
    """Sample ordered pairs of distinct node ids, one from each equal-sized stratum of all pairs.

    Each pair has two rows: the source, with ``forward`` set to true, and the target.
    """
    position = F.expr(f"pair + {_uniform_sql(seed, 'pair')}") * (num_nodes / num_pairs)
    target_sql = f"pmod(source + offset, {num_nodes})"
    return (
        spark.range(num_pairs)
        .toDF("pair")
        .withColumn("place", position)
        .selectExpr(
            "pair",
            f"least(floor(place), {num_nodes - 1}) as source",
            f"1 + floor((place - floor(place)) * {num_nodes - 1}) as offset",
        )
        .selectExpr(
            "pair", f"stack(2, true, source, false, {target_sql}) as (forward, id)"
        )
    )


def _sample_path_inner_nodes(
    endpoints_df: DataFrame, edges_df: DataFrame, seed: int
) -> DataFrame:
    """Sample one shortest path per pair and return the ``id`` of each of its inner nodes.

    Each search keeps a row for every node visited from either endpoint. Frontier rows hold the
    number of shortest ``paths`` from their endpoint and one uniformly sampled ``path``.
    """
    visited_df = materialize(
        endpoints_df.selectExpr("*", "1d as paths", "array(id) as path")
    )
    inner_node_dfs = []
    while True:
        searches_df, metrics = materialize_with_metrics(
            _compare_frontiers(visited_df, seed), open=F.count("next_end")
        )
        inner_node_dfs.append(searches_df.selectExpr("explode(inner) as id"))
        if not metrics["open"]:
            return reduce(DataFrame.union, inner_node_dfs)
        # Safe to broadcast: one row per pair, and the pair count depends only on the tolerance.
        active_df = F.broadcast(
            searches_df.filter("next_end is not null").select("pair", "next_end")
        )
        flagged_df = visited_df.join(active_df, "pair").withColumn(
            "extending", F.expr("forward = next_end")
        )
        previous_df = visited_df
        visited_df = materialize(_expand_frontier(flagged_df, edges_df, seed))
        release(previous_df)


def _expand_frontier(
    visited_df: DataFrame, edges_df: DataFrame, seed: int
) -> DataFrame:
    """Expand the frontier on each search's ``extending`` side by one hop."""
    frontier_df = visited_df.filter("extending and paths is not null")
    neighbors_df = skew_join(frontier_df, edges_df, ["forward", "id"]).selectExpr(
        "pair",
        "next_id",
        "forward",
        "next_fanout",
        "paths",
        "array_append(path, next_id)",
    )
    existing_df = visited_df.selectExpr(
        "pair",
        "id",
        "forward",
        "fanout",
        "if(extending, null, paths) as paths",
        "if(extending, null, path) as path",
    )
    # An already visited node has a row with null paths, which excludes it from the frontier.
    on_frontier = "count(paths) = count(*)"
    return (
        existing_df.union(neighbors_df)
        .groupBy("pair", "id", "forward")
        .agg(
            F.expr("max(fanout) as fanout"),
            F.expr(f"if({on_frontier}, sum(paths), null) as paths"),
            F.expr(
                f"if({on_frontier}, {_weighted_choice_sql('path', 'paths', seed)}, null) as path"
            ),
        )
    )


def _compare_frontiers(visited_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per search, using aggregations to spread a large frontier across tasks.

    If the frontiers intersect, ``inner`` holds the path's inner nodes. Otherwise ``next_end``
    indicates whether to expand the forward side, and is null if either side has no edges left.
    """
    side_conditions = {"source": "forward", "target": "not forward"}
    side_aggs = [
        F.expr(f"first(if({condition}, {column}, null), true) as {side}_{column}")
        for side, condition in side_conditions.items()
        for column in ("fanout", "paths", "path")
    ]
    inner_nodes_sql = "array_except(concat(source_path, target_path), array(source_path[0], target_path[0]))"
    sampling_key_sql = (
        f"ln({_uniform_sql(seed, 'pair', 'id')}) / (source_paths * target_paths)"
    )
    return (
        visited_df.filter("paths is not null")
        .groupBy("pair", "id")
        .agg(*side_aggs)
        .groupBy("pair")
        .agg(
            F.expr(f"max_by({inner_nodes_sql}, {sampling_key_sql}) as inner"),
            F.sum("source_fanout").alias("ahead"),
            F.sum("target_fanout").alias("behind"),
        )
        .selectExpr(
            "pair",
            "inner",
            "if(inner is null and ahead > 0 and behind > 0, ahead <= behind, null) as next_end",
        )
    )


def _uniform_sql(seed: int, *columns: str) -> str:
    """Return SQL for a uniform value in (0, 1) that is deterministic across task retries."""
    hash_bits = f"shiftrightunsigned(xxhash64({seed:d}, {', '.join(columns)}), 12)"
    return f"({hash_bits} + 0.5d) / {2**52}"


def _weighted_choice_sql(column: str, weight: str, seed: int) -> str:
    """Return a SQL aggregate that samples one value in proportion to its non-null ``weight``."""
    return f"max_by({column}, ln({_uniform_sql(seed, 'pair', column)}) / ({weight}))"
