"""End-to-end CLI tests, from raw file ingestion to dashboard queries."""

import json

import pytest

from routehealth.cli import build_parser, get_commands, main
from routehealth.jobs.store import open_store, register_views
from routehealth.plans.definitions import load_sql_definition
from routehealth.schemas import CAPTURE_SCHEMA, GEO_RESPONSE_SCHEMA
from routehealth.sources.tables import read_table
from tests.compare import assert_same_rows, run_duckdb_query
from tests.helpers import NOON, make_df, messages, make_payload, tuples, write_files


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), "--save", output_path, "--show", "0"])
        return spark.read.parquet(output_path)

    return run_command


def test_missing_arguments_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["monitor", "inbox"])
    assert exc_info.value.code == 2
    assert "usage: routehealth monitor" in capsys.readouterr().err


def test_trigger_interval_defaults_to_ten_seconds():
    args = build_parser().parse_args(["monitor", "inbox", "health", "store"])
    assert (args.every, args.once) == ("10 seconds", False)


def test_streaming_command_reports_empty_input(spark, tmp_path, capsys):
    main(
        [
            "ingest-hops",
            write_files(tmp_path / "inbox"),
            str(tmp_path / "job"),
            "--once",
        ]
    )
    assert "Nothing has arrived" in capsys.readouterr().out


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """Create sample inputs for the streaming commands, keyed by argument name."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    capture = (
        1,
        1,
        1,
        NOON,
        '{"hosts": [{"host": "a.example"}]}',
        "(a) 1 ms\n(b) 200 ms",
    )
    tables = {
        "source": messages(spark, [make_payload("b", 1, 99)]),
        "captures": make_df(spark, [capture], CAPTURE_SCHEMA),
        "geo_responses": read_table(spark, data_root / "sf0.001", "geo_responses"),
        "modem_readings": read_table(
            spark, data_root / "sf0.001", "equipment_readings"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}")
    write_files(input_dir / "hop_logs", a="1|1|a|1 ms|||||||")
    main(
        [
            "load-topology",
            write_files(input_dir / "route_files", a="a|b"),
            f"{input_dir}/store",
        ]
    )
    main(["rebuild-devices", f"{input_dir}/source", f"{input_dir}/store"])
    main(
        [
            "load-plant",
            write_files(input_dir / "records", a='{"device_id": 1}'),
            f"{input_dir}/store",
        ]
    )
    return {"topics": "health", **{path.name: path for path in input_dir.iterdir()}}


@pytest.mark.parametrize(
    "command",
    [c for c in get_commands() if "--once" in c.arguments],
    ids=lambda command: command.name,
)
def test_streaming_command_processes_available_input(run, arrivals, tmp_path, command):
    arg_values = {**arrivals, "location": tmp_path, "payloads": tmp_path}
    positional_args = [
        arg_values[name] for name in command.arguments if not name.startswith("--")
    ]
    assert not run(command.name, *positional_args, "--once").isEmpty()


def test_builds_route_map_from_telemetry_and_route_files(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    store = tmp_path / "store"
    telemetry_df = messages(spark, [make_payload("10.0.0.9", 1, 99)])
    telemetry_df.union(
        messages(spark, [make_payload("a", 1, 99)], 1, topic="other")
    ).write.parquet(str(inbox))
    run(
        "load-topology",
        write_files(tmp_path / "routes", a="a|10.0.0.9\na|10.0.0.95"),
        store,
    )
    run("monitor", inbox, "health,health", store, "--once")

    assert tuples(run("route-map", store, " 10.0.0.9 ")) == [
        ("a|10.0.0.9", 1, "a", "10.0.0.9", False, None, None, None),
        ("a|10.0.0.9", 2, "10.0.0.9", None, True, 1.5, 2.5, 1),
    ]
    lookup_df = run("lookup", store, "a", "10.0.0.9")
    assert tuples(lookup_df, "ip", "found") == [("10.0.0.9", True), ("a", False)]
    published_df = run("publish-devices", store, tmp_path / "outbox")
    assert tuples(published_df) == [
        ("10.0.0.9", make_payload("10.0.0.9", "1.0000", "99.0000"))
    ]
    assert tuples(
        run("subscribe", inbox, "other", tmp_path / "raw", "--once"), "seq"
    ) == [(1,)]


def test_text_file_pipeline_and_direct_run_produce_same_topology(
    spark, run, data_root, tmp_path
):
    captures_path, geo_responses_path, telemetry_path = (
        data_root / "sf0.001" / f"{name}.parquet"
        for name in ("trace_captures", "geo_responses", "telemetry_messages")
    )
    run("export-hops", captures_path, geo_responses_path, tmp_path / "log")
    run("build-routes", tmp_path / "log", tmp_path / "routes")
    loaded_df = run("load-topology", tmp_path / "routes", tmp_path / "loaded")
    run("route-status", captures_path, telemetry_path, tmp_path / "direct")
    direct_df = open_store(spark, tmp_path / "direct").topology.read()
    assert tuples(loaded_df, "topology") == tuples(direct_df)

    nodes_df = run(
        "build-nodes",
        tmp_path / "log",
        tmp_path / "nodes",
        "--home-location",
        *"abcdefg",
    )
    assert tuples(
        nodes_df.filter("ip = 'localhost' and level = 1"), "country", "org"
    ) == [("a", "g")]


def test_newline_in_location_does_not_drop_hop(spark, run, arrivals, tmp_path):
    location = dict.fromkeys(
        ["country", "region", "city", "lon", "lat", "isp", "org"], "x\ny"
    )
    geo_responses_df = make_df(
        spark, [("a", NOON, json.dumps(location))], GEO_RESPONSE_SCHEMA
    )
    geo_responses_df.write.parquet(f"{tmp_path}/answers")
    run("export-hops", arrivals["captures"], tmp_path / "answers", tmp_path / "log")
    routes_df = run("build-routes", tmp_path / "log", tmp_path / "routes")
    assert tuples(routes_df, "topology") == [("a|b",)]


def test_new_session_can_query_stored_tables_by_name(spark, run, arrivals, tmp_path):
    for command in ("upsert-devices", "upsert-health", "build-history"):
        run(command, arrivals["source"], tmp_path)
    run("build-links", arrivals["route_files"], tmp_path)
    run("build-locations", arrivals["geo_responses"], tmp_path)
    view_names = register_views(spark.newSession(), tmp_path)
    assert view_names == ["device_info", "device_history", "links", "locations"]
    query = "SELECT from_ip, health_status FROM device_info JOIN links ON ip = to_ip"
    assert tuples(run("sql", tmp_path, query)) == [("a", 1)]


def test_runs_upstream_walk_from_plant_records_and_modem_exports(
    spark, run, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    store = tmp_path / "store"
    read_table(spark, data_dir, "plant_devices").write.json(f"{tmp_path}/records")
    read_table(spark, data_dir, "equipment_readings").write.csv(
        f"{tmp_path}/export", header=True
    )
    run("load-plant", tmp_path / "records", store)
    run("merge-modems", tmp_path / "export", "monday", store)

    expected = run_duckdb_query(data_dir, load_sql_definition("plant_upstream_walk"))
    start_device_ids = expected["start_device_id"].unique().to_pylist()
    assert_same_rows(run("plant-walk", store, 1, *start_device_ids).toArrow(), expected)
    assert spark.table("upstream_devices").count() == expected.num_rows
    assert len(list((store / "plant_rollup").iterdir())) == 2

    run("publish-modems", tmp_path / "export", tmp_path / "outbox")
    health_df = run(
        "monitor-plant", tmp_path / "outbox" / "*", "modems", store, "--once"
    )
    assert not health_df.filter("weak_modems > 0").isEmpty()


def test_report_command_prints_results(spark, data_root, capsys):
    main(["report", "low_snr_counts", str(data_root / "sf0.001")])
    assert "snr_db" in capsys.readouterr().out
