"""Test that streaming results are consistent across batch boundaries, restarts and crashes."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from routehealth.jobs.topology import write_route_file
from routehealth.operators.modems import SNR
from routehealth.operators.routes import count_route_dependents
from routehealth.operators.telemetry import encode_messages
from routehealth.plans import streams
from routehealth.plans.definitions import load_sql_definition, expand_shared_terms
from routehealth.schemas import (
    CAPTURE_SCHEMA,
    DEVICE_SCHEMA,
    LOCATION_FIELDS,
    MESSAGE_SCHEMA,
)
from routehealth.sinks import versions
from routehealth.sinks.buckets import BucketedLog
from routehealth.sinks.tables import AppendLog, KeyedTable, Table
from routehealth.sources.messages import read_folder_stream
from routehealth.sources.tables import stream_table
from routehealth.streaming import health, traces
from routehealth.streaming.backlog import with_batch_limit
from routehealth.streaming.landing import land_hop_logs, land_messages
from routehealth.streaming.plant import track_plant_health
from routehealth.streaming.replay import ReplaySource, replay
from routehealth.streaming.routes import (
    alert_on_routes,
    tag_readings_with_routes,
    track_route_health,
)
from routehealth.streaming.runner import AVAILABLE_NOW_TRIGGER
from routehealth.streaming.signals import track_signal_windows
from tests.compare import assert_same_rows, run_duckdb_query
from tests.helpers import (
    NOON,
    make_df,
    messages,
    make_modem_rows,
    make_payload,
    make_routes,
    rows_read,
    tuples,
    write_files,
)

GOOD, BAD = (80, 10), (10, 90)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to each stream's input directory, then run a job on all available data."""

    def run_job(job, *input_dfs, **kwargs):
        input_streams = []
        for index, df in enumerate(input_dfs):
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox{index}")
            input_streams.append(
                read_folder_stream(spark, f"{tmp_path}/inbox{index}", df.schema)
            )
        kwargs = {
            "location": f"{tmp_path}/job",
            "trigger": AVAILABLE_NOW_TRIGGER,
        } | kwargs
        for _ in range(8):
            try:
                return job(*input_streams, **kwargs).finish()
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
        pytest.fail("the job does not get past its crashes")

    return run_job


@pytest.fixture
def crashes(monkeypatch):
    """Simulate a crash after each table write in a micro-batch and record the written paths."""
    written_paths = []
    original_save = versions.save_marked

    def save_then_crash(writer, path):
        original_save(writer, path)
        if "batch-" in path:
            written_paths.append(path)
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(versions, "save_marked", save_then_crash)
    return written_paths


def test_monitor_counts_readings_exactly_once_across_crashes(
    spark, deliver, crashes, tmp_path
):
    # The last message is intentionally malformed.
    first_batch = messages(
        spark, [make_payload("a", *GOOD), make_payload("b", *BAD), "a|garbled"]
    )
    deliver(health.run_health_monitor, first_batch)
    second_batch = messages(
        spark,
        [make_payload("a", *BAD), make_payload("a", *BAD, isp="Other"), "b|garbled"],
        3,
    )
    devices = deliver(health.run_health_monitor, second_batch)

    assert len(crashes) == 6
    assert tuples(devices, "ip", "isp", "health_status") == [
        ("a", "Other", 0),
        ("b", "Net", 1),
    ]
    quarantine = AppendLog(spark, f"{tmp_path}/job/monitor/quarantine").read()
    assert tuples(quarantine, "seq") == [(2,), (5,)]


def test_provider_change_removes_device_from_old_group_once(spark, deliver, crashes):
    deliver(
        health.track_provider_health,
        messages(spark, [make_payload("a", *BAD, isp="Old")]),
    )
    provider_update = messages(spark, [make_payload("a", *GOOD, isp="New")], 1)
    assert tuples(deliver(health.track_provider_health, provider_update)) == [
        (0, None, None, 1, 0),
        (1, "New", None, 1, 0),
        (2, "New", "Land", 1, 0),
    ]


def test_state_stays_bounded_with_one_reading_per_batch(spark, tmp_path):
    feed = messages(
        spark, [make_payload("a", *signals) for signals in (GOOD, BAD, BAD, BAD)]
    )
    source = ReplaySource(feed, F.col("seq"))
    assert [batch.count() for batch in source.slices(4)] == [1, 1, 1, 1]
    emitted = replay(
        health.track_device_health, source, batches=4, location=str(tmp_path)
    )
    assert tuples(emitted, "seq", "strengths", "health_status") == [
        (0, "80.0000", 0),
        (1, "80.0000|10.0000", 0),
        (2, "80.0000|10.0000|10.0000", 0),
        (3, "10.0000|10.0000|10.0000", 1),
    ]
    state = KeyedTable(spark, tmp_path / "state", ["ip"]).read()
    assert tuples(state, F.size("recent")) == [(3,)]


def test_idle_timeout_evicts_and_resets_device_state(spark, deliver, tmp_path):
    def make_message_row(seq, ip, offset_seconds):
        sent_at = (
            None if offset_seconds is None else NOON + timedelta(seconds=offset_seconds)
        )
        return seq, "health", None, sent_at, make_payload(ip, *BAD)

    first_batch = [
        make_message_row(0, "gone", 0),
        make_message_row(1, "on the limit", 1),
        make_message_row(2, "fresh", 61),
    ]
    deliver(health.track_with_idle_timeout, make_df(spark, first_batch, MESSAGE_SCHEMA))
    state = Table(spark, f"{tmp_path}/job/state").read()
    assert tuples(state, "ip") == [("fresh",), ("on the limit",)]

    second_batch = [
        make_message_row(3, "gone", 2),
        make_message_row(4, "on the limit", None),
    ]
    emitted = deliver(
        health.track_with_idle_timeout, make_df(spark, second_batch, MESSAGE_SCHEMA)
    )
    assert tuples(emitted.filter("seq > 2"), "seq", "reading_count") == [(3, 1), (4, 2)]


def create_devices_df(spark, *devices):
    rows = [
        (ip, *[None] * 8, *map(Decimal, signals), status)
        for ip, signals, status in devices
    ]
    return make_df(spark, rows, DEVICE_SCHEMA)


def test_stored_signals_seed_state_only_on_first_start(spark, deliver):
    job = health.track_from_stored_devices
    deliver(
        job,
        messages(spark, [make_payload("a", *BAD)]),
        devices=create_devices_df(spark, ("a", GOOD, 1)),
    )
    updated_devices = create_devices_df(spark, ("a", BAD, 1), ("b", BAD, 1))
    state = deliver(
        job, messages(spark, [make_payload("a", *BAD)] * 2, 1), devices=updated_devices
    )
    assert tuples(state) == [("a", 10.0, 90.0, 1, 1)]


def test_writes_only_routes_with_changed_status(spark, deliver, crashes):
    job_kwargs = {
        "routes": make_routes(spark, "a|b", "a|c"),
        "devices": create_devices_df(spark, ("b", BAD, 1)),
    }
    deliver(
        track_route_health, messages(spark, [make_payload("a", *GOOD)]), **job_kwargs
    )
    second_batch = messages(
        spark, [make_payload("a", *GOOD), make_payload("b", *GOOD)], 1
    )
    status = deliver(track_route_health, second_batch, **job_kwargs)
    assert tuples(status) == [("a|b", 0, None, 2), ("a|c", 0, None, 1)]
    assert tuples(spark.read.parquet(crashes[-1]), "topology") == [("a|b",)]


@pytest.mark.parametrize("job", [track_route_health, alert_on_routes])
def test_skips_route_scan_when_batch_has_no_status_changes(
    spark, deliver, written_plans, job
):
    job_kwargs = {"routes": make_routes(spark, "a|b")}
    if job is track_route_health:
        job_kwargs["devices"] = create_devices_df(spark)
    deliver(job, messages(spark, [make_payload("b", *BAD)]), **job_kwargs)
    assert "route_id" in "".join(written_plans[-4:])
    written_plans.clear()
    assert (
        deliver(
            job, messages(spark, [make_payload("b", *BAD)], 1), **job_kwargs
        ).count()
        == 1
    )
    assert written_plans and "route_id" not in "".join(written_plans)


def test_flapping_device_alerts_are_written_to_separate_files(spark, deliver, crashes):
    flapping_payloads = [
        make_payload("f", *signals) for signals in [BAD, BAD, BAD, GOOD] * 70
    ]
    feed = messages(
        spark,
        [*flapping_payloads, make_payload("c", *BAD), make_payload("unrouted", *BAD)],
    )
    routes = [f"home|f|c|{n}" for n in range(10)]
    alerts = deliver(alert_on_routes, feed, routes=make_routes(spark, *routes))
    alert_types = {seq: "raised" for seq in [0, *range(6, 280, 4)]}
    alert_types |= dict.fromkeys(range(3, 280, 4), "cleared")
    assert tuples(alerts) == [
        *[
            (seq, route, "f", alert_types[seq], 2)
            for seq in sorted(alert_types)
            for route in routes
        ],
        *[(280, route, "c", "raised", 3) for route in routes],
        (281, None, "unrouted", "raised", None),
    ]
    files = tuples(alerts.select(F.input_file_name(), F.col("ip") == "f").distinct())
    assert len(dict(files)) == len(files)


def test_alert_batch_scans_route_index_once(spark, deliver):
    num_routes = 1000
    routes = make_routes(
        spark, None, "|", *[f"home|hub|{n}|hub" for n in range(num_routes)]
    )
    deliver(alert_on_routes, messages(spark, [make_payload("7", *BAD)]), routes=routes)
    second_batch = messages(
        spark, [make_payload("hub", *BAD), None, make_payload("home", *BAD)], 1
    )
    with rows_read(spark) as row_counts:
        alerts = deliver(
            alert_on_routes, second_batch.union(second_batch), routes=routes
        )
    assert tuples(alerts) == [
        (0, "home|hub|7|hub", "7", "raised", 3),
        *sorted(
            (1, f"home|hub|{n}|hub", "hub", "raised", 2) for n in range(num_routes)
        ),
        (3, None, "home", "raised", None),
    ]
    # The index contains each route and its two members.
    assert 2 * num_routes <= sum(row_counts) < 3.5 * num_routes


def test_multi_topic_backlog_is_processed_in_order_across_crashes(
    spark, deliver, crashes
):
    def make_backlog(*records):
        rows = [
            (topic, 0, offset, seq, payload) for seq, topic, offset, payload in records
        ]
        schema = (
            "topic string, log_partition int, log_offset long, seq long, payload string"
        )
        return make_df(spark, rows, schema)

    good_payload = make_payload("d", *GOOD)
    bad_payload = make_payload("d", *BAD)
    backlog = make_backlog(
        (30, "a", 0, None), (10, "b", 0, bad_payload), (20, "b", 1, good_payload)
    )
    processed = deliver(
        health.catch_up, backlog, trigger=with_batch_limit(AVAILABLE_NOW_TRIGGER, 2)
    )
    assert len(crashes) == 4
    assert tuples(
        processed, "seq", "topic", "log_offset", "batch_no", "health_status"
    ) == [
        (10, "b", 0, 1, 1),
        (20, "b", 1, 1, 0),
        (30, "a", 0, 2, None),
    ]


def test_late_reading_updates_windows_in_disk_backed_state(spark, deliver, tmp_path):
    window_options = {"length": "4 seconds", "slide": "2 seconds"}
    deliver(
        track_signal_windows,
        messages(spark, [make_payload("a", 10, 1)], 2),
        **window_options,
    )
    windows = deliver(
        track_signal_windows,
        messages(spark, [make_payload("b", 20, 3)], 1),
        **window_options,
    )
    expected = [(-2, 1, 20, 3, 20), (0, 2, 15, 2, 10), (2, 1, 10, 1, 10)]
    assert tuples(windows) == [
        (NOON + timedelta(seconds=s), "Net", *rest) for s, *rest in expected
    ]
    assert list(tmp_path.glob("job/checkpoint/state/0/*/*.changelog"))


def test_relocated_modem_is_removed_from_old_device_chain(
    spark, deliver, crashes, tmp_path
):
    def make_modem_messages(*polls):
        df = make_modem_rows(spark, polls, "hse_id", SNR, "node")
        return encode_messages(df, df.columns, key="equip_addr")

    device_rows = [(1, None, None), (2, 1, 20), (3, 1, 30)]
    devices = make_df(
        spark, device_rows, "device_id long, next_device_id long, hse_id long"
    )
    first_batch = [
        ("m", "01/02/25 10:00", 20, 26.0),
        ("piped", "01/02/25 10:00", 20, 1.0, "a|b"),
    ]
    deliver(track_plant_health, make_modem_messages(*first_batch), devices=devices)
    second_batch = [
        ("m", "01/03/25 10:00", 30, None),
        ("m", "01/01/25 10:00", 20, 20.0),
        ("m", "never"),
    ]
    deliver(track_plant_health, make_modem_messages(*second_batch), devices=devices)
    assert tuples(spark.table("plant_health")) == [
        (1, 1, 1, 1),
        (2, 0, 0, 0),
        (3, 1, 1, 1),
    ]
    quarantine = AppendLog(spark, f"{tmp_path}/job/plant_monitor/quarantine").read()
    assert tuples(quarantine, "error") == [("malformed",), ("no valid time",)]


def create_capture_df(spark, *trace_ids):
    trace_text = "1 a (192.168.0.1) 1 ms\n2 b (b) 200 ms"
    request = '{"hosts": [{"host": "a.example"}]}'
    rows = [
        (n, 1, 1, NOON - timedelta(seconds=n), request, trace_text) for n in trace_ids
    ]
    return make_df(spark, rows, CAPTURE_SCHEMA)


def test_link_registry_deduplicates_redelivered_captures(spark, deliver, crashes):
    deliver(traces.register_links, create_capture_df(spark, 0))
    registry = deliver(traces.register_links, create_capture_df(spark, 0, 9))
    assert tuples(registry) == [
        ("localhost", "b", 2, NOON - timedelta(seconds=9), NOON)
    ]


def test_delivered_payload_is_not_overwritten(spark, deliver, crashes):
    def make_locations(value):
        location_cols = [F.lit(value).alias(field) for field in LOCATION_FIELDS]
        return make_df(spark, [("b",)], "ip string").select("ip", *location_cols)

    deliver(
        traces.deliver_trace_requests,
        create_capture_df(spark, 0),
        locations=make_locations("old"),
    )
    result = deliver(
        traces.deliver_trace_requests,
        create_capture_df(spark, 0, 1),
        locations=make_locations("new"),
    )
    assert tuples(result, "trace_id", F.substring("payload", -4, 4)) == [
        (0, "old\n"),
        (1, "new\n"),
    ]


def test_slow_hop_join_handles_late_data_on_either_side(spark, deliver, crashes):
    deliver(
        traces.match_slow_hops,
        create_capture_df(spark, 0),
        messages(spark, [make_payload("b", *BAD)], 59),
    )
    second_batch = messages(spark, [make_payload("b", *BAD)] * 2, 60)
    matches = deliver(
        traces.match_slow_hops, create_capture_df(spark, 0, 1), second_batch
    )
    assert tuples(matches, "trace_id", "seq") == [(0, 59), (0, 60), (1, 59)]


def test_very_late_reading_scans_only_its_time_bucket(spark, deliver, monkeypatch):
    def read_and_count_files(log, buckets, without):
        df = original_read(log, buckets, without)
        file_counts.append(len(df.inputFiles()))
        return df

    def make_hourly_messages(*hours):
        timestamps = [NOON + timedelta(hours=hour, minutes=-30) for hour in hours]
        rows = [
            (seq, "health", None, sent_at, make_payload("b", *BAD))
            for seq, sent_at in zip(hours, timestamps)
        ]
        return make_df(spark, rows, MESSAGE_SCHEMA)

    file_counts, original_read = [], BucketedLog.read
    monkeypatch.setattr(BucketedLog, "read", read_and_count_files)
    deliver(
        traces.match_slow_hops,
        create_capture_df(spark, 1800),
        make_hourly_messages(*range(1, 30)),
    )
    matches = deliver(
        traces.match_slow_hops, create_capture_df(spark), make_hourly_messages(0, 30)
    )
    assert tuples(matches, "trace_id", "seq") == [(1800, 0)]
    assert max(file_counts) == 1


def test_slow_hop_join_searches_new_and_logged_readings_once(spark, deliver):
    def make_batch(first_seq):
        payloads = [
            make_payload(ip, *BAD) for ip in ["b", *["other"] * (batch_size - 1)]
        ]
        return messages(spark, payloads, first_seq).withColumn("sent_at", noon)

    batch_size = 2000
    noon = F.expr(f"timestamp_ntz '{NOON}'")
    deliver(traces.match_slow_hops, create_capture_df(spark, 0), make_batch(0))
    with rows_read(spark) as row_counts:
        matches = deliver(
            traces.match_slow_hops, create_capture_df(spark, 1), make_batch(batch_size)
        )
    assert tuples(matches, "trace_id", "seq") == [
        (0, 0),
        (0, batch_size),
        (1, 0),
        (1, batch_size),
    ]
    # New readings are scanned for parsing, time bucketing, logging and matching.
    # The log is scanned once for each side of the join.
    assert 4 * batch_size <= sum(row_counts) < 6.5 * batch_size


def test_slow_hop_join_handles_empty_batches_nulls_and_duplicates(spark, deliver):
    def make_batch(*rows):
        return make_df(
            spark, [(seq, "health", None, *rest) for seq, *rest in rows], MESSAGE_SCHEMA
        )

    payload = make_payload("b", *BAD)
    lower_bound = NOON - timedelta(seconds=60)
    invalid_rows = [(None, NOON, payload), (1, None, payload), (2, NOON, None)]
    assert not deliver(
        traces.match_slow_hops, create_capture_df(spark), make_batch(*invalid_rows[1:])
    ).count()
    boundary_rows = [
        (3, lower_bound, payload),
        (3, lower_bound, payload),
        (4, lower_bound - timedelta(microseconds=1), payload),
    ]
    assert not deliver(
        traces.match_slow_hops,
        create_capture_df(spark),
        make_batch(*invalid_rows, *boundary_rows),
    ).count()
    null_id_capture = create_capture_df(spark, 5).withColumn(
        "trace_id", F.lit(None).cast("long")
    )
    matches = deliver(
        traces.match_slow_hops,
        create_capture_df(spark, 0, 0).union(null_id_capture),
        make_batch(),
    )
    assert tuples(matches, "trace_id", "seq") == [(0, 3), (0, 3)]


def test_discovered_routes_match_delivered_payload_files(
    spark, deliver, crashes, tmp_path
):
    location_cols = [F.lit("x|\ny").alias(field) for field in LOCATION_FIELDS]
    job_kwargs = {
        "locations": make_df(spark, [("b",)], "ip string").select("ip", *location_cols),
        "payloads": f"{tmp_path}/payloads",
    }
    deliver(traces.discover_routes, create_capture_df(spark, 0), **job_kwargs)
    discovered_routes = deliver(
        traces.discover_routes, create_capture_df(spark, 0, 1), **job_kwargs
    )
    assert tuples(discovered_routes) == [("localhost|b", True, 2, 2)]
    routes = write_route_file(spark, job_kwargs["payloads"], f"{tmp_path}/routes")
    assert tuples(routes, "topology") == [("localhost|b",)] * 2


def test_multi_file_table_is_ingested_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("routehealth.sources.tables.MAX_BATCH_BYTES", 1)

    def write_and_ingest(*seqs):
        for seq in seqs:
            df = messages(spark, [None], seq).coalesce(1)
            df.write.mode("append").parquet(f"{tmp_path}/telemetry_messages.parquet")
        feed = stream_table(spark, str(tmp_path), "telemetry_messages")
        job = land_messages(feed, "health", f"{tmp_path}/job", AVAILABLE_NOW_TRIGGER)
        return tuples(job.finish(), "seq"), len(job.query.recentProgress)

    assert write_and_ingest(1, 2) == ([(1,), (2,)], 2)
    assert write_and_ingest(3) == ([(1,), (2,), (3,)], 1)


def test_readings_are_tagged_with_route_dependents_exactly_once(
    spark, deliver, crashes
):
    route_dependents = count_route_dependents(make_routes(spark, "a|b|a|c", "x|a|c"))
    for seq, ip in enumerate(["a", "ab"]):
        batch = messages(spark, [make_payload(ip, *GOOD)], seq)
        tagged = deliver(tag_readings_with_routes, batch, dependence=route_dependents)
    assert tuples(tagged) == [(0, "a", 2, 1, 1), (1, "ab", 0, 0, None)]


def test_landing_files_are_ingested_once(spark, tmp_path):
    def write_and_ingest(**files):
        landing_dir = write_files(tmp_path / "landing", **files)
        return land_hop_logs(
            spark, landing_dir, str(tmp_path), AVAILABLE_NOW_TRIGGER
        ).finish()

    write_and_ingest(a="iteration|level|||||||||\n1|1|a|2 ms|||||||\n")
    hops = write_and_ingest(b="x|2| b |slow|||||||\n").select(
        "ip", "line_no", "iteration", "rtt_ms"
    )
    assert tuples(hops) == [("a", 2, 1, 2.0), ("b", 1, None, None)]


def test_preview_shows_ten_readings_per_batch_with_correct_state(
    spark, awkward_dir, capsys
):
    preview = streams.stream_batch_preview(spark, awkward_dir)
    stdout = capsys.readouterr().out
    assert stdout.count(": readings ---") == stdout.count(": state ---") == 2
    assert tuples(preview.groupBy("batch_id").count()) == [(0, 10), (1, 10)]

    seqs = [seq for seq, in tuples(preview, "seq")]
    first_readings = run_duckdb_query(
        awkward_dir,
        expand_shared_terms("SELECT seq FROM readings ORDER BY seq LIMIT 10"),
    )
    assert seqs[:10] == first_readings["seq"].to_pylist()
    assert all(stdout.count(f"{seq}|") >= 2 for seq in seqs)
    state_query = f"FROM ({load_sql_definition('health_tracking_stream')}) WHERE seq IN {tuple(seqs)}"
    expected = run_duckdb_query(awkward_dir, state_query)
    assert_same_rows(preview.select(*expected.column_names).toArrow(), expected)
