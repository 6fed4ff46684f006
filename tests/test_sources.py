"""Test reading from files, databases and Kafka topics. Malformed records are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from routehealth.jobs.plant import (
    load_equipment,
    load_plant,
    merge_modem_export,
    open_plant_table,
)
from routehealth.operators.health import get_latest_device_state
from routehealth.operators.modems import SNR
from routehealth.operators.routes import describe_routes
from routehealth.operators.telemetry import parse_telemetry
from routehealth.schemas import (
    EQUIPMENT_TYPES,
    LOGGED_MESSAGE_SCHEMA,
    CORRUPT_RECORD_COLUMN,
)
from routehealth.sinks.messages import to_kafka_records
from routehealth.sinks.tables import AppendLog, Table
from routehealth.sinks.text import write_packed_lines
from routehealth.sources.exports import DelimitedField, load_delimited
from routehealth.sources.messages import (
    from_kafka_records,
    build_kafka_options,
    parse_topics,
)
from routehealth.sources.tables import read_table
from routehealth.sources.text import read_lines, read_node_details, read_routes
from tests.helpers import make_df, make_payload, tuples, write_files


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = ["é" * (n % 7) + "\r" * (n % 2) for n in range(2000)]
    lines_by_file = {"a": lines, "b": lines[:3], "c": lines[:9]}
    input_dir = write_files(
        tmp_path,
        **{name: "\n".join(lines_by_file[name]) + "\n" for name in lines_by_file},
    )
    actual = [
        (Path(path).stem, n, text)
        for path, n, text in tuples(read_lines(session, input_dir))
    ]
    assert actual == [
        (name, n, text)
        for name in lines_by_file
        for n, text in enumerate(lines_by_file[name], 1)
    ]


def test_packed_lines_round_trip(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "hop_log_lines")
    write_packed_lines(lines_df, str(tmp_path))
    assert tuples(read_lines(spark, str(tmp_path), packed=True)) == tuples(lines_df)


def test_reads_routes_with_variable_hop_counts(spark, tmp_path):
    routes_df = read_routes(spark, write_files(tmp_path, a="a|b||a|\n\n||\nsolo"))
    assert tuples(describe_routes(routes_df).drop("file_id")) == [
        (1, "a", "a", 3, 2, "a|b|a"),
        (4, "solo", "solo", 1, 1, "solo"),
    ]


def test_node_headers_and_malformed_lines_are_skipped(spark, tmp_path):
    text = ' a |"L||||||| 4\r\nip_address||||||||level\nshort|1\nb||||||||5|extra\n'
    nodes_df = read_node_details(spark, write_files(tmp_path, a=text))
    assert tuples(nodes_df, "ip", "country", "level") == [("a", '"L', 4), ("b", "", 5)]


def test_quoted_delimited_files_load_into_typed_view(spark, tmp_path):
    header = '"age";"job";"skipped";"balance"\n'
    input_dir = write_files(tmp_path, a=f'{header}30;" a "b"";x;"-5"\n{header};;;\n')
    fields = [
        DelimitedField(0, "age", "int"),
        DelimitedField(1, "job"),
        DelimitedField(3, "balance", "int"),
    ]
    load_delimited(spark, input_dir, fields, "people")
    assert tuples(spark.sql("select * from people")) == [
        (None, "", None),
        (30, " a b", -5),
    ]


def test_plant_records_are_upserted_atomically(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    initial_json = '{"device_id": 1, "node": "old"}\n{"device_id": 2, "node": ""}\n{"device_id": 1}'
    loaded_df = load_plant(
        spark, write_files(tmp_path / "1", a=initial_json), store_dir
    )
    assert tuples(loaded_df, "device_id", "node") == [(1, None), (2, "")]
    load_plant(
        spark,
        write_files(tmp_path / "2", a='{"device_id": 2, "node": "new"}'),
        store_dir,
    )
    with pytest.raises(PySparkException, match="no device_id"):
        load_plant(
            spark,
            write_files(tmp_path / "3", a='{"device_id": 3}\n{"node": "x"}'),
            store_dir,
        )
    assert tuples(open_plant_table(spark, store_dir).read(), "device_id", "node") == [
        (1, None),
        (2, "new"),
    ]


def test_equipment_rows_are_loaded_or_quarantined(spark, tmp_path):
    def make_csv_line(equip_addr, equip_stats_dtm_gmt, **extra_fields):
        values = {
            "equip_addr": equip_addr,
            "equip_stats_dtm_gmt": equip_stats_dtm_gmt,
            **extra_fields,
        }
        return ",".join(values.get(name, "") for name in EQUIPMENT_TYPES)

    lines = [
        ",".join(EQUIPMENT_TYPES).upper(),
        make_csv_line("007", "11/05/24 18:42", node='" a,""b"""', if_index="4"),
        make_csv_line("008", "02/30/24 18:42"),
        make_csv_line("", "11/05/24 18:42"),
        make_csv_line("009", "11/05/24 18:42", hse_id="12x", **{SNR: "2o.5"}),
        make_csv_line("010", "11/05/24 18:42").rstrip(","),
    ]
    exports_dir = write_files(tmp_path / "exports", a="\r\n".join(lines))
    loaded_df = load_equipment(spark, exports_dir, str(tmp_path))
    assert tuples(loaded_df, "equip_addr", "polled_at", "node", "if_index") == [
        ("007", datetime(2024, 11, 5, 18, 42), ' a,"b"', 4)
    ]
    rejected_df = Table(spark, f"{tmp_path}/rejected_equipment").read()
    assert tuples(rejected_df, "equip_addr", "error", CORRUPT_RECORD_COLUMN) == [
        (None, "no address", None),
        ("008", "no valid time", None),
        ("009", "malformed", lines[-2]),
        ("010", "malformed", lines[-1]),
    ]


def test_modem_merge_handles_late_and_duplicate_exports(spark, tmp_path):
    def make_export(*polls):
        polls_df = make_df(
            spark, polls, f"equip_addr string, equip_stats_dtm_gmt string, {SNR} double"
        )
        missing_columns = [
            name for name in EQUIPMENT_TYPES if name not in polls_df.columns
        ]
        return polls_df.selectExpr(
            "*", *[f"{EQUIPMENT_TYPES[name]}(null) {name}" for name in missing_columns]
        )

    new_df = make_export(("m", "01/02/25 10:00", None), ("m", "never", 1.0))
    late_df = make_export(("m", "01/01/25 10:00", 20.0), ("m", "01/02/25 10:00", 30.0))
    for batch_id, readings_df in [("new", new_df), ("late", late_df), ("new", new_df)]:
        merged_df = merge_modem_export(readings_df, str(tmp_path), batch_id)
    assert tuples(merged_df, "polled_at", SNR, "first_polled_at") == [
        (datetime(2025, 1, 2, 10), 30.0, datetime(2025, 1, 1, 10))
    ]
    assert AppendLog(spark, f"{tmp_path}/rejected_polls").read().count() == 1


def test_parse_topics_deduplicates_without_trimming_and_rejects_empty_list():
    assert parse_topics("a,b,,a, b") == ["a", "b", " b"]
    with pytest.raises(ValueError):
        parse_topics(",")


def test_messages_round_trip_through_kafka_record_schema(spark):
    sent_df = to_kafka_records(
        make_df(spark, [("k", "é|x")], "msg_key string, payload string"), "health"
    )
    received_df = sent_df.selectExpr(
        "topic",
        "binary(key) as key",
        "binary(value) as value",
        "2 as partition",
        "7L as offset",
        "timestamp '2025-03-09 02:30:00.123Z' as timestamp",
    )
    messages_df = from_kafka_records(received_df, "health").drop("seq")
    assert (
        messages_df.dtypes
        == make_df(spark, [], LOGGED_MESSAGE_SCHEMA).drop("seq").dtypes
    )
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 123000)
    assert tuples(messages_df) == [("health", "k", sent_at, "é|x", 2, 7)]
    assert build_kafka_options("kafka://broker", "a")["startingOffsets"] == "earliest"


def test_kafka_records_with_overlapping_offsets_get_unique_ordered_seq(spark):
    ordered_records = [
        ("b", 0, 900, 1),
        ("a", 0, 5, 2),
        ("a", 0, 6, 2),
        ("a", 1, 5, 2),
        ("b", 1, 5, 2),
    ]
    rows = [
        (*record, None, make_payload("d", n, 0))
        for n, record in enumerate(ordered_records)
    ]
    schema = (
        "topic string, partition int, offset long, ms long, key string, value string"
    )
    records_df = make_df(spark, rows, schema).selectExpr(
        "*", "timestamp_millis(ms) as timestamp"
    )
    readings_df = parse_telemetry(from_kafka_records(records_df, "b,a"), "drop")
    assert [
        strength for _, strength in tuples(readings_df, "seq", "signal_strength")
    ] == [*range(5)]
    assert readings_df.select("seq").distinct().count() == 5
    assert tuples(get_latest_device_state(readings_df), "avg_strength") == [(3.0,)]
