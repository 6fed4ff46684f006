"""Test telemetry parsing, encoding and health evaluation. Malformed messages are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from routehealth.operators.health import (
    HealthRule,
    order_by_device,
    flag_readings,
    get_latest_device_state,
)
from routehealth.operators.history import compare_rules
from routehealth.operators.telemetry import encode_messages, parse_telemetry
from routehealth.plans.plant import equipment_messages_encode
from routehealth.schemas import EQUIPMENT_SCHEMA, MESSAGE_FIELDS
from routehealth.sources.tables import read_table
from tests.helpers import messages, make_payload, tuples

# Map each device to its (strength, noise) readings and the expected status after each reading.
HEALTH_CASES = {
    "no warm-up": ([(10, 90)], [1]),
    "strength limit": ([(25, 90)], [0]),
    "noise limit": ([(10, 65)], [0]),
    "evicted": ([(80, 10), (10, 90), (10, 90), (10, 90)], [0, 0, 0, 1]),
    "recovery": ([(10, 90), (10, 90), (80, 10)], [1, 1, 0]),
    "mean on limit": ([(64.32, 70), (6.91, 70), (3.77, 70)], [0, 0, 0]),
}


@pytest.fixture
def readings(spark):
    payloads = [
        make_payload(ip, *signals)
        for ip, (samples, _) in HEALTH_CASES.items()
        for signals in samples
    ]
    return parse_telemetry(messages(spark, payloads), "drop")


def test_health_status_uses_last_three_readings(readings):
    flagged = tuples(flag_readings(order_by_device(readings)), "seq", "health_status")
    assert [status for _, status in flagged] == sum(
        (s for _, s in HEALTH_CASES.values()), []
    )


def test_device_health_matches_latest_reading(readings):
    latest_statuses = dict(
        tuples(get_latest_device_state(readings), "ip", "health_status")
    )
    assert latest_statuses == {
        ip: statuses[-1] for ip, (_, statuses) in HEALTH_CASES.items()
    }


def test_rules_support_custom_window_sizes_and_fractional_thresholds(readings):
    rule = HealthRule(1, Decimal("25.0001"), Decimal("64.9999"))
    assert (
        flag_readings(order_by_device(readings), rule)
        .filter("health_status = 1")
        .count()
        == 10
    )
    comparison = compare_rules(readings, [rule, HealthRule(2, -1, 65)])
    assert tuples(comparison, "last_n", "flagged_readings", "alarms") == [
        (1, 10, 6),
        (2, 0, 0),
    ]
    with pytest.raises(ValueError):
        HealthRule(last_n=0)


def test_signals_parse_to_decimal_or_null_if_invalid_or_out_of_range(spark):
    expected = {
        "5.": "5",
        " .5\t": "0.5",
        "-1e2": "-100",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 50 + "7." + "4" * 50: "7.4444",
        "99999999.99994": "99999999.9999",
        **dict.fromkeys(["99999999.99995", "1e999", "NaN", "1d", "", "1 2", " 5"]),
    }
    parsed = parse_telemetry(
        messages(spark, [make_payload("a", text, 1) for text in expected])
    )
    strengths = [strength for _, strength in tuples(parsed, "seq", "signal_strength")]
    assert strengths == [value and Decimal(value) for value in expected.values()]


def test_malformed_messages_are_kept_dropped_or_raise_by_mode(spark):
    feed = messages(
        spark,
        [
            make_payload("a", 1, 2) + "|extra",
            "a|b|c",
            make_payload("a", 1, 2, level="x"),
        ],
    )
    assert tuples(parse_telemetry(feed), "seq", "accepted", "ip", "error") == [
        (0, True, "a", None),
        (1, False, None, "fewer than 11 fields"),
        (2, False, None, "level is not an integer"),
    ]
    assert tuples(parse_telemetry(feed, "drop"), "seq") == [(0,)]
    assert parse_telemetry(feed.filter("seq = 0"), "fail").count() == 1
    with pytest.raises(PySparkException, match="message 1: fewer than 11 fields"):
        parse_telemetry(feed.filter("seq < 2"), "fail").count()
    with pytest.raises(ValueError):
        parse_telemetry(feed, "ignore")


def test_encode_parse_round_trip_preserves_readings(spark, awkward_dir):
    feed = read_table(spark, awkward_dir, "telemetry_messages")
    original = parse_telemetry(feed, "drop").select(*MESSAGE_FIELDS)
    round_tripped = parse_telemetry(encode_messages(original), "drop")
    assert tuples(round_tripped, *MESSAGE_FIELDS) == tuples(original)


def test_equipment_messages_encode_all_fields_in_schema_order(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    decoded = equipment_messages_encode(spark, data_dir).selectExpr(
        f"inline(array(from_csv(payload, '{EQUIPMENT_SCHEMA}', map('sep', '|'))))"
    )
    original = read_table(spark, data_dir, "equipment_readings").replace("", None)
    assert decoded.count() == original.count()
    assert decoded.exceptAll(original).isEmpty()
