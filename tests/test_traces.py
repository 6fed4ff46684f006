"""Test building hop logs, routes and nodes from synthetic captures and geolocation responses."""

import json

import pytest

from routehealth.functions.addresses import HomeGateway
from routehealth.jobs.store import open_store
from routehealth.jobs.topology import (
    build_route_status,
    export_hop_log,
    load_topology,
    write_node_file,
    write_route_file,
)
from routehealth.operators.locations import get_latest_locations
from routehealth.operators.traces import build_trace_hops
from routehealth.schemas import CAPTURE_SCHEMA, GEO_RESPONSE_SCHEMA
from routehealth.sinks.tables import Table
from tests.helpers import (
    NOON,
    make_df,
    messages,
    make_payload,
    read_published_files,
    tuples,
    write_files,
)

TRACEROUTE_OUTPUT = """traceroute to a.example (10.0.0.3), 64 hops max
 1  gateway (192.168.0.1)  1.5 ms  2.5 ms
 2  * * *
 3  b (192.168.0.10)  3 ms
    c (10.0.0.3)  1.2.5 ms
"""
GEOLOCATION_RESPONSE = r"""{"country": "L", "region": "R", "city": " C ",
    "lon": 1.50, "lat": -2, "isp": "I \"x\"", "org": ""}"""
LOG_HEADER = "iteration|level|ip_address|response_time|country|region|city|longitude|latitude|isp|org"
EXPECTED_LOG_ROWS = [
    "1|192.168.0.1|1.5 ms|||||||",
    "2|192.168.0.10|3 ms|||||||",
    '3|10.0.0.3|1.2.5 ms|L|R|C|1.50|-2|I "x"|',
]


def captures(spark, iterations):
    request = json.dumps({"hosts": [{"host": "a.example"}]})
    return make_df(
        spark,
        [(n, 1, n, NOON, request, TRACEROUTE_OUTPUT) for n in iterations],
        CAPTURE_SCHEMA,
    )


@pytest.fixture
def answers(spark):
    return make_df(
        spark, [("10.0.0.3", NOON, GEOLOCATION_RESPONSE)], GEO_RESPONSE_SCHEMA
    )


def test_hop_levels_count_only_lines_with_responses(spark):
    assert tuples(
        build_trace_hops(captures(spark, [1, 1])), "level", "ip", "rtt_ms"
    ) == [
        (1, "192.168.0.1", 1.5),
        (2, "192.168.0.10", 3.0),
        (3, "10.0.0.3", None),
    ]


def test_geolocation_requires_strictly_valid_json(spark):
    invalid_values = ["01", "1.", "+1", "NaN", "1 2", '"\\x"', '"\n"']
    invalid_bodies = [
        GEOLOCATION_RESPONSE.replace("1.50", value) for value in invalid_values
    ]
    invalid_bodies += [
        GEOLOCATION_RESPONSE + suffix
        for suffix in ("]", ",", ',{"closing":true}]', "{}", '"')
    ]
    invalid_bodies += [
        GEOLOCATION_RESPONSE.replace("{", prefix)
        for prefix in ("{1: 2, ", "{, ", "{/* note */")
    ]
    rows = [(body, NOON, body) for body in [GEOLOCATION_RESPONSE, *invalid_bodies]]
    locations = get_latest_locations(make_df(spark, rows, GEO_RESPONSE_SCHEMA)).filter(
        "located"
    )
    assert tuples(locations, "ip", "city", "longitude") == [
        (GEOLOCATION_RESPONSE, "C", "1.50")
    ]


def test_large_inputs_are_parsed_without_truncation(spark):
    org = 'a"1' * 200_000
    body = GEOLOCATION_RESPONSE.replace('"org": ""', f'"org": {json.dumps(org)}')
    locations = get_latest_locations(
        make_df(spark, [("a", NOON, body)], GEO_RESPONSE_SCHEMA)
    )
    assert locations.first().org == org

    trace_text = "\n".join(["(" * 500_000, "1" * 500_000, *["(a) 1 ms"] * 50_000])
    hops = build_trace_hops(
        make_df(spark, [(1, 1, 1, NOON, None, trace_text)], CAPTURE_SCHEMA)
    )
    assert hops.count() == 50_000


def test_each_hop_log_file_has_header_and_complete_traces(spark, answers, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_hop_log(captures(session, range(20)), answers, str(tmp_path))
    files = read_published_files(spark, tmp_path)
    assert len(files) > 1
    assert sum(len(lines) - 1 for lines in files) == 60
    for header, *lines in files:
        iterations = [line.split("|")[0] for line in lines[::3]]
        assert [header, *lines] == [
            LOG_HEADER,
            *[f"{n}|{hop}" for n in iterations for hop in EXPECTED_LOG_ROWS],
        ]

    export_hop_log(captures(spark, [7]), answers, str(tmp_path))
    assert read_published_files(spark, tmp_path) == [
        [LOG_HEADER, *[f"7|{hop}" for hop in EXPECTED_LOG_ROWS]]
    ]


def test_builds_routes_nodes_and_topology_from_captures(spark, answers, tmp_path):
    log_dir, routes_dir, nodes_dir, store_dir = (
        f"{tmp_path}/step{index}" for index in range(4)
    )
    export_hop_log(captures(spark, [1, 2]), answers, log_dir)
    route = "localhost|192.168.0.10|10.0.0.3"

    write_route_file(spark, log_dir, routes_dir)
    assert read_published_files(spark, routes_dir) == [[route, route]]

    write_node_file(spark, log_dir, nodes_dir, HomeGateway(location=tuple("abcdefg")))
    assert read_published_files(spark, nodes_dir) == [
        [
            "ip_address|country|region|city|longitude|latitude|isp|org|level",
            "localhost|a|b|c|d|e|f|g|1",
            "192.168.0.10||||||||2",
            '10.0.0.3|L|R|C|1.50|-2|I "x"||3',
        ]
    ]

    assert tuples(load_topology(spark, routes_dir, store_dir)) == [(route, True, 2)]
    extra_routes_dir = write_files(
        tmp_path / "more", routes=f"{route}\n\na|b|\na|b\r\n"
    )
    assert tuples(load_topology(spark, extra_routes_dir, store_dir)) == [
        ("a|b\r", True, 1),
        ("a|b|", True, 1),
        (route, False, 1),
    ]
    assert open_store(spark, store_dir).devices.exists()


def test_full_pipeline_is_idempotent(spark, tmp_path):
    feed = messages(
        spark,
        [make_payload("10.0.0.3", 1, 99), make_payload("localhost", 90, 1), "garbled"],
    )
    for _ in range(2):
        status = build_route_status(captures(spark, [1, 2, 2]), feed, str(tmp_path))
        assert tuples(status) == [
            ("localhost|192.168.0.10|10.0.0.3", 2, 3, 1, 1, "10.0.0.3")
        ]
    store = open_store(spark, str(tmp_path))
    devices = store.devices.read()
    assert tuples(devices, "ip", "health_status") == [("10.0.0.3", 1), ("localhost", 0)]
    assert store.topology.read().count() == 1
    assert tuples(Table(spark, f"{tmp_path}/rejected_messages").read(), "payload") == [
        ("garbled",)
    ]
