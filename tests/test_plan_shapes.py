"""Test the physical plan properties that the operators rely on at scale."""

import pytest
from pyspark.sql import functions as F

from routehealth.cli import build_parser
from routehealth.jobs.store import create_device_tables
from routehealth.jobs.topology import write_node_file, write_route_file
from routehealth.operators.health import get_latest_device_state
from routehealth.operators.joins import many_to_many_join, skew_join
from routehealth.operators.modems import SNR, get_latest_polls
from routehealth.operators.route_status import compute_route_health, build_route_map
from routehealth.operators.routes import (
    compute_link_usage,
    parse_routes,
    detect_topology_drift,
)
from routehealth.operators.traces import extract_hops, number_hops
from routehealth.plans import inputs
from routehealth.plans.catalog import discover_reports
from routehealth.sources.tables import read_table
from tests.helpers import get_executed_plan, make_df, tuples, write_files


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def nothing_is_small(spark):
    """Return a session with auto-broadcast disabled and low AQE thresholds to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_hot_key_is_split_when_joined_to_an_aggregate(nothing_is_small, how):
    skewed_df = nothing_is_small.range(0, 120_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) as ip", "xxhash64(id) as value"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("ip").count(), "ip", how)
    assert "skew=true" in get_executed_plan(joined_df.groupBy("ip").max())


def test_route_hop_lookups_use_skew_join_for_home_gateway(nothing_is_small):
    ids_df = nothing_is_small.range(0, 60_000, numPartitions=8)
    routes_df = parse_routes(
        ids_df.selectExpr("concat('localhost|a', id, '|b', id) as topology")
    )
    devices_df = ids_df.selectExpr(
        "concat('a', id) as ip",
        "'0' as longitude",
        "'0' as latitude",
        "1 as health_status",
    )
    for result, expected_skew_joins in [
        (compute_route_health(routes_df, devices_df), 1),
        (build_route_map(routes_df, devices_df, addresses=devices_df), 2),
    ]:
        assert get_executed_plan(result).count("skew=true") == expected_skew_joins


def test_many_to_many_join_distributes_hot_key_across_partitions(nothing_is_small):
    left_df = nothing_is_small.range(1001).selectExpr(
        "id div 1000 as key", "id as left_id"
    )
    right_df = nothing_is_small.range(10_000).selectExpr(
        "id div 10000 as key", "id as right_id"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], keep_unmatched=True)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 1000 * 10_000 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_link_aggregations_exclude_topology_column(spark, written_plans):
    traced_df = make_df(
        spark, [("a|b|a||b",), ("a|b|a||b",), ("a|a|b|c",), ("|",)], "topology string"
    )
    stored_df = make_df(spark, [("b|c|d|c|d",), ("a|c",), (None,)], "topology string")
    assert tuples(detect_topology_drift(traced_df, stored_df)) == [
        *[("a", "b", "new", 2), ("a", "c", "bypassed", 1), ("b", "a", "new", 1)],
        *[("c", "d", "not_seen", 1), ("d", "c", "not_seen", 1)],
    ]
    usage = tuples(
        compute_link_usage(traced_df),
        "from_ip",
        "to_ip",
        "traversals",
        "routes",
        "min_level",
    )
    assert usage == [("a", "b", 5, 2, 1), ("b", "a", 2, 1, 2), ("b", "c", 1, 1, 3)]
    aggregate_nodes = [
        node for node in "".join(written_plans).splitlines() if "Aggregate" in node
    ]
    assert aggregate_nodes
    assert not [
        node for node in aggregate_nodes if "topology" in node and "from_ip" in node
    ]


def test_message_payload_is_split_once(spark, data_dir):
    assert get_executed_plan(inputs.load_readings(spark, data_dir)).count("split(") == 1


@pytest.mark.parametrize(
    "name, batches",
    [
        ("device_table_rebuild", 1),
        ("traces_to_route_status", 1),
        ("device_health_monitor", 2),
    ],
)
def test_job_parses_messages_once_per_batch(
    spark, data_dir, written_plans, name, batches
):
    discover_reports()[name](spark, data_dir)
    assert "".join(written_plans).count("split(payload") == batches


def test_plain_text_hop_logs_avoid_line_level_joins(spark, tmp_path, written_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    lines = [f"1|{n % 20 + 1}|{n % 30}||||||||" for n in range(40)]
    logs_dir = write_files(tmp_path / "logs", a="\n".join(["header", *lines]))
    routes_df = write_route_file(session, logs_dir, f"{tmp_path}/routes")
    assert "".join(written_plans).count("] text") == 1
    assert tuples(routes_df, "route_no", "topology") == [
        (route + 1, "|".join(str(n % 30) for n in range(20 * route, 20 * route + 20)))
        for route in range(2)
    ]
    nodes_df = write_node_file(session, logs_dir, f"{tmp_path}/nodes")
    assert tuples(nodes_df, "first_line_no", "ip") == [
        (n + 2, str(n % 30)) for n in range(40)
    ]


def test_lookup_filter_is_pushed_down_to_versioned_table_scans(
    spark, data_dir, tmp_path
):
    devices_df = inputs.load_stored_devices(spark, data_dir)
    create_device_tables(spark, str(tmp_path), devices_df).devices.upsert(
        devices_df.limit(1)
    )
    args = build_parser().parse_args(["lookup", str(tmp_path), " localhost "])
    assert "EqualTo(ip,localhost)" in get_executed_plan(args.run(spark, args))


def test_latest_state_applies_window_group_limit_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(
        get_latest_device_state(inputs.load_readings(spark, data_dir))
    )
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_hops_are_numbered_without_a_shuffle(spark, data_dir):
    hops_df = number_hops(extract_hops(read_table(spark, data_dir, "trace_captures")))
    assert "Exchange" not in get_executed_plan(hops_df)


def test_latest_polls_prunes_unused_columns(spark, data_dir):
    polls_df = get_latest_polls(inputs.modem_readings(spark, data_dir), [SNR])
    assert "site_id" not in get_executed_plan(polls_df)


def test_port_type_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_executed_plan(
        discover_reports()["model_counts_for_port_type"](spark, data_dir)
    )
    assert "EqualTo(port_type,BONDED)" in plan
    assert "ReadSchema: struct<port_type:string,item_nbr:string>" in plan
