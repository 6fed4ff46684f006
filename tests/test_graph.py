"""Test graph algorithms against reference implementations and on pathological topologies."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from routehealth.graph.betweenness import betweenness
from routehealth.graph.components import connected_groups
from routehealth.graph.hierarchy import Hierarchy
from routehealth.graph.links import build_route_graph
from routehealth.graph.pagerank import pagerank
from routehealth.graph.zones import network_zones
from routehealth.operators.similarity import find_similar_routes
from routehealth.plans import network
from tests.helpers import make_df, make_routes, tuples


def read_paths(data_dir, table):
    topologies = pq.read_table(f"{data_dir}/{table}.parquet")["topology"].to_pylist()
    return [[hop for hop in topology.split("|") if hop] for topology in topologies]


def exact_betweenness(paths):
    nodes = sorted({hop for path in paths for hop in path})
    n = len(nodes)
    adjacency = np.zeros((n, n))
    for src, dst in {edge for path in paths for edge in pairwise(path)}:
        adjacency[nodes.index(src), nodes.index(dst)] = 1
    path_counts = np.eye(n)
    frontier = np.eye(n)
    distance = np.where(np.eye(n), 0, np.inf)
    for depth in range(1, n):
        frontier = np.where(path_counts == 0, frontier @ adjacency, 0)
        path_counts = path_counts + frontier
        distance = np.where(frontier > 0, depth, distance)
    scores = {}
    for v, node in enumerate(nodes):
        on_path = distance[:, [v]] + distance[[v], :] == distance
        path_fractions = (
            on_path
            * np.outer(path_counts[:, v], path_counts[v])
            / np.maximum(path_counts, 1)
        )
        path_fractions[v, :] = path_fractions[:, v] = 0
        scores[node] = path_fractions.sum() / ((n - 1) * (n - 2))
    return scores


def assert_close_to_exact(result, paths):
    estimates = dict(tuples(result))
    exact = exact_betweenness(paths)
    assert estimates == pytest.approx(exact, abs=0.02)
    assert all(estimates[ip] == 0 for ip, score in exact.items() if score == 0)


def test_betweenness_approximates_exact_scores_on_sample_network(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    paths = read_paths(data_dir, "device_topology")
    assert_close_to_exact(network.device_betweenness(spark, data_dir), paths)


def test_betweenness_weights_branches_by_shortest_path_count(spark):
    topologies = ["s|a|x|t", "s|b|x", "s|c|x", "s|d|y|t", "alone"]
    result = betweenness(
        build_route_graph(make_routes(spark, *topologies)), tolerance=0.01
    )
    exact = exact_betweenness([topology.split("|") for topology in topologies])
    assert dict(tuples(result)) == pytest.approx(exact, abs=0.002)


def test_betweenness_is_zero_with_fewer_than_three_nodes(spark):
    assert tuples(betweenness(build_route_graph(make_routes(spark, "a|b|a")))) == [
        ("a", 0),
        ("b", 0),
    ]


@pytest.mark.parametrize(
    "topologies", [["localhost|a|b|a"], ["a|b|c|a"], ["a"], ["a|b|a|b|c", "a|d"]]
)
def test_pagerank_matches_power_iteration(spark, topologies):
    paths = [topology.split("|") for topology in topologies]
    nodes = sorted({hop for path in paths for hop in path})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst in (edge for path in paths for edge in pairwise(path)):
        weights[nodes.index(src), nodes.index(dst)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(20):
        scores = 0.15 / len(nodes) + 0.85 * (scores / weights.sum(axis=1)) @ weights
    actual = dict(tuples(pagerank(build_route_graph(make_routes(spark, *topologies)))))
    assert actual == pytest.approx(dict(zip(nodes, scores)))
    assert sum(actual.values()) == pytest.approx(1)


def sequential_louvain(paths):
    """Run Louvain: move nodes one at a time until modularity stops improving, aggregate zones, and repeat."""
    zone_by_hop = {hop: hop for path in paths for hop in path}
    edges = [edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]]
    while True:
        graph = defaultdict(Counter)
        for src, dst in edges:
            graph[zone_by_hop[src]][zone_by_hop[dst]] += 1
            graph[zone_by_hop[dst]][zone_by_hop[src]] += 1
        zones, previous_zones = {node: node for node in graph}, None
        volume = {node: graph[node].total() for node in graph}
        while zones != previous_zones:
            previous_zones = dict(zones)
            for node, neighbours in graph.items():
                zone_weights, degree_fraction = Counter(
                    {zones[node]: 1e-9}
                ), neighbours.total() / 2 / len(edges)
                for neighbour, weight in neighbours.items():
                    zone_weights[zones[neighbour]] += weight * (neighbour != node)
                volume[zones[node]] -= neighbours.total()
                zones[node] = max(
                    zone_weights,
                    key=lambda zone: zone_weights[zone]
                    - degree_fraction * volume[zone],
                )
                volume[zones[node]] += neighbours.total()
        if len(set(zones.values())) == len(zones):
            return zone_by_hop
        zone_by_hop = {hop: zones.get(node, node) for hop, node in zone_by_hop.items()}


def compute_modularity(paths, zones):
    weights = Counter(
        edge for path in paths for edge in pairwise(path) if edge[0] != edge[1]
    )
    total_weight = sum(weights.values())
    internal_weight = 0
    volume = defaultdict(int)
    for (src, dst), weight in weights.items():
        internal_weight += weight * (zones[src] == zones[dst])
        volume[zones[src]] += weight
        volume[zones[dst]] += weight
    return internal_weight / total_weight - sum(
        (weight / 2 / total_weight) ** 2 for weight in volume.values()
    )


def test_zones_recover_cliques_that_share_a_hub(spark):
    cliques = [[f"{prefix}{n}" for n in range(5)] for prefix in "abcd"]
    topologies = [
        f"{src}|{dst}" for clique in cliques for src, dst in combinations(clique, 2)
    ]
    graph = build_route_graph(
        make_routes(spark, *topologies, "a0|hub|b0", "c0|hub|d0", "lonely")
    )
    zones = dict(tuples(network_zones(graph), "ip", "zone_ip"))
    assert all(zones[ip] == clique[0] for clique in cliques for ip in clique)
    assert zones["lonely"] == "lonely"


def test_zone_modularity_is_comparable_to_sequential_louvain(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    zones = dict(tuples(network.network_zones(spark, data_dir), "ip", "zone_ip"))
    paths = read_paths(data_dir, "route_lines")
    assert (
        compute_modularity(paths, zones)
        > compute_modularity(paths, sequential_louvain(paths)) - 0.01
    )


def test_long_chain_is_one_connected_component(spark):
    chain = "|".join(f"{n:03}" for n in range(300))
    components_df = connected_groups(
        build_route_graph(make_routes(spark, chain, "alone"))
    )
    assert tuples(components_df.drop("ip").distinct()) == [("000", 300), ("alone", 1)]


def test_hierarchy_handles_deep_tree_and_long_cycle(spark):
    rooted_rows = [(n, n - 1 if n else None) for n in range(300)]
    cyclic_rows = [(n, n + 1 if n < 1499 else 1200) for n in range(1000, 1500)]
    devices_df = make_df(
        spark, rooted_rows + cyclic_rows, "device_id bigint, next_device_id bigint"
    )
    hierarchy = Hierarchy(devices_df)
    assert tuples(hierarchy.levels()) == [
        *[(n, "rooted", 0, n) for n, _ in rooted_rows],
        *[(n, "cyclic", None, None) for n, _ in cyclic_rows],
    ]
    totals_df = hierarchy.roll_up(
        devices_df.withColumn("devices", F.lit(1)), {"devices": F.sum}
    )
    assert tuples(totals_df, "device_id", "devices") == [
        *[(n, 300 - n) for n, _ in rooted_rows],
        *[(n, n - 999 if n < 1200 else 500) for n, _ in cyclic_rows],
    ]
    chain_df = hierarchy.chains(devices_df.filter("device_id = 1000"), devices_df)
    assert tuples(chain_df, "steps", "device_id") == list(enumerate(range(1000, 1500)))


def test_chain_traverses_cycle_reached_after_full_pointer_jump(spark):
    cycle_with_tail = [(n, n + 1 if n < 6 else 4) for n in range(7)]
    devices_df = make_df(
        spark, cycle_with_tail, "device_id bigint, next_device_id bigint"
    )
    hierarchy = Hierarchy(devices_df)
    chain_df = hierarchy.chains(devices_df.filter("device_id = 0"), devices_df)
    assert tuples(chain_df, "steps", "device_id") == [(n, n) for n in range(7)]
    assert tuples(
        hierarchy.highest(devices_df.filter("device_id in (0, 6)")), "device_id"
    ) == [(6,)]


def test_route_similarity_matches_exact_jaccard_at_custom_threshold(
    spark, awkward_dir, tiny_blocks
):
    threshold = Fraction(3, 5)
    paths = read_paths(awkward_dir, "device_topology")
    hop_sets = {"|".join(path): set(path) for path in paths if path}
    expected = [
        (a, b)
        for a, b in combinations(sorted(hop_sets), 2)
        if Fraction(len(hop_sets[a] & hop_sets[b]), len(hop_sets[a] | hop_sets[b]))
        >= threshold
    ]
    result = find_similar_routes(make_routes(spark, *hop_sets), threshold)
    assert tuples(result, "topology_a", "topology_b") == expected
