"""Test reports on small synthetic inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest

from routehealth.graph.components import cyclic_groups
from routehealth.graph.links import build_route_graph
from routehealth.graph.paths import lowest_latencies, reachability
from routehealth.operators.correlation import count_shared_outages
from routehealth.operators.feed import feed_quality
from routehealth.operators.health import HealthRule
from routehealth.operators.modems import (
    COUNTER_COLUMNS,
    compute_daily_errors,
    filter_valid_readings,
)
from routehealth.operators.routes import explode_route_members, count_routing_loops
from routehealth.operators.telemetry import parse_telemetry
from routehealth.operators.traces import extract_hops, summarize_targets
from routehealth.schemas import MESSAGE_SCHEMA
from tests.helpers import (
    NOON,
    make_df,
    messages,
    make_modem_rows,
    make_payload,
    make_routes,
    tuples,
)


def addresses(spark, *ips):
    return make_df(spark, [(ip,) for ip in ips], "ip string")


def test_cycles_linked_in_one_direction_are_separate_components(spark):
    graph = build_route_graph(make_routes(spark, "a|b|a|c|d|e|c", "x|y|x", "self|self"))
    assert tuples(cyclic_groups(graph)) == [
        *[("a", "a", 2), ("b", "a", 2), ("c", "c", 3), ("d", "c", 3), ("e", "c", 3)],
        *[("self", "self", 1), ("x", "x", 2), ("y", "x", 2)],
    ]
    assert tuples(cyclic_groups(build_route_graph(make_routes(spark, "alone")))) == [
        ("alone", "alone", 1)
    ]


def test_node_failure_reroutes_or_disconnects_downstream_nodes(spark):
    routes = make_routes(
        spark, "localhost|f|a", "localhost|b|c|a", "f|behind", "island|a"
    )
    assert tuples(reachability(build_route_graph(routes), addresses(spark, "f"))) == [
        *[("a", "reachable", 1), ("b", "reachable", 0), ("behind", "cut_off", None)],
        *[("c", "reachable", 0), ("f", "down", None), ("island", "unreachable", None)],
        ("localhost", "reachable", 0),
    ]


def test_all_nodes_are_unreachable_without_home_node(spark):
    result = reachability(
        build_route_graph(make_routes(spark, "a|b|a")), addresses(spark)
    )
    assert tuples(result) == [("a", "unreachable", None), ("b", "unreachable", None)]


@pytest.mark.parametrize(
    "source, expected", [("h", [4, 4.1, 0, None]), ("none", [None] * 4)]
)
def test_lowest_latency_path_can_have_more_hops(spark, source, expected):
    traces = [
        [("h", 1), ("a", 5), ("b", 3), ("a", 1)],
        [("h", 1), ("b", 11)],
        [("x", 1)],
    ]
    rows = [
        (file_id, level, level, ip, rtt)
        for file_id, trace in enumerate(traces)
        for level, (ip, rtt) in enumerate(trace, 1)
    ]
    hops = make_df(
        spark, rows, "file_id long, line_no int, level int, ip string, rtt_ms double"
    )
    assert tuples(lowest_latencies(hops, source)) == list(zip("abhx", expected))


def test_shared_outages_require_overlapping_intervals(spark):
    # Outage intervals: a has [0, 4) and [7, inf), b has [1, 2) and [3, 5), and c has [6, inf).
    transitions = ["a-", "b-", "b+", "b-", "a+", "b+", "c-", "a-"]
    payloads = [
        make_payload(ip, *((1, 99) if sign == "-" else (99, 1)))
        for ip, sign in transitions
    ]
    links = make_df(
        spark, ["ab", "ba", "bc", "ac", "ax"], "from_ip string, to_ip string"
    )
    readings = parse_telemetry(messages(spark, payloads), "drop")
    rule = HealthRule(last_n=1)
    result = count_shared_outages(links, readings, rule)
    assert tuples(result) == [("a", "b", 2, 2), ("a", "c", 1, 0), ("b", "a", 2, 0)]
    assert count_shared_outages(links.limit(0), readings, rule).isEmpty()


def test_daily_errors_handle_counter_increments_resets_and_gaps(spark):
    polls = [
        ("01/01/25 10:00", 5, 100),
        ("01/01/25 11:00", 8, None),
        ("01/01/25 12:00", -1, 130),
        ("01/03/25 10:00", 2, 20),
        ("01/04/25 10:00", None, None),
    ]
    readings = make_modem_rows(
        spark, [("m", *poll) for poll in polls], *COUNTER_COLUMNS.values()
    )
    assert tuples(
        compute_daily_errors(filter_valid_readings(readings)).drop("equip_addr")
    ) == [
        (date(2025, 1, 1), 3, 30, 0),
        (date(2025, 1, 3), 2, 20, 1),
        (date(2025, 1, 4), 0, 0, 0),
    ]


def test_feed_quality_counts_each_defect_type(spark):
    valid_payload = make_payload("a", 1, 1)
    records = [
        ("t", 100, valid_payload),
        ("t", 100, valid_payload),
        ("t", 40, valid_payload),
        ("t", 39, valid_payload),
        ("t", None, valid_payload),
    ]
    records += [
        ("t", 999, "short"),
        ("t", 101, valid_payload),
        ("u", 0, valid_payload),
        ("v", 0, None),
    ]
    rows = [
        (
            seq,
            topic,
            None,
            (
                None
                if offset_seconds is None
                else NOON + timedelta(seconds=offset_seconds)
            ),
            payload,
        )
        for seq, (topic, offset_seconds, payload) in enumerate(records)
    ]
    assert tuples(
        feed_quality(parse_telemetry(make_df(spark, rows, MESSAGE_SCHEMA)))
    ) == [
        ("t", 7, 1, 1, 1, 1),
        ("u", 1, 0, 0, 0, 0),
        ("v", 1, 1, 0, 0, 0),
    ]


def test_target_summary_groups_hosts_case_insensitively(spark):
    host_paths = [
        ("H", "ab"),
        ("h", "ab"),
        ("h", "acab"),
        ("h", "a"),
        ("silent", ""),
        (None, "ab"),
    ]
    rows = [
        (host, "\n".join(f"({ip}) 1 ms" for ip in path)) for host, path in host_paths
    ]
    traces = extract_hops(make_df(spark, rows, "host string, trace_text string"))
    assert tuples(summarize_targets(traces)) == [("h", 4, 3, 2, 1, 4, 1, 0.5)]


def test_extracts_members_and_single_loop_from_very_long_route(spark):
    topology = "|".join(map(str, [*range(100_000), 99_998]))
    members = explode_route_members(make_routes(spark, topology), from_level=2)
    assert tuples(members.selectExpr("count(*)", "count_if(level = ip + 1)")) == [
        (99_999,) * 2
    ]
    loops = count_routing_loops(
        make_df(spark, [(topology,), ("a|a|a",)], "topology string")
    )
    assert tuples(loops) == [("99998|99999|99998", 2, 1, 1), ("a|a", 1, 2, 1)]
