"""Edge-case rows for every table. All of them, including the corrupted text, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from routehealth.schemas import EQUIPMENT_TYPES

# Just before the DST gap in New York, where clocks jump from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1, 55)
PRE_EPOCH_TIME = datetime(1969, 12, 31, 1, 1, 1)
NAN, INF = float("nan"), float("inf")

ADDRESSES = ["localhost", "192.168.0.1", "192.168.0.10", " 172.16.0.1", "LOCALHOST"]
ADDRESSES += ["é", "\U0001f600", "～", *[f"172.16.0.{n}" for n in range(24)]]
CHAIN_ADDRESSES = [f"172.17.0.{n}" for n in range(14)]
CYCLE_ADDRESSES = [f"172.18.0.{n}" for n in range(7)]
HOSTS = ["a.example", "A.Example", "É", "é"]
NAMES = [
    "",
    "",
    "Alpha",
    "alpha",
    " Alpha\t",
    "O'Brien",
    'A "B", C;D\\',
    "é",
    "é",
    "null",
]
COORDINATES = [
    "",
    "0",
    "-0.5",
    "10",
    " 12.5 ",
    "-1e1",
    "5.",
    "90",
    "179.99",
    "-180",
    "181",
    "NaN",
]
SIGNALS = [
    "25",
    "65",
    "24.99995",
    " 7.5e1 ",
    ".5",
    "-0.00005",
    "+48\r\n",
    "99999999.9999",
]
INVALID_SIGNALS = [
    "",
    "NaN",
    "Infinity",
    "1f",
    "4,5",
    "99999999.99995",
    "1e8",
    "٣",
    ".",
    "0x10",
]
LEVELS = ["1", "2", "+3", "-4", "007", "2147483647"]
INVALID_LEVELS = ["", "4.0", "level", "2147483648", "1e1", "٣"]
RESPONSE_TIMES = [
    "1.5 ms",
    "3 ms",
    "100 ms",
    "100.001 ms",
    "250. ms",
    ".5 ms",
    "1.2.5 ms",
    ". ms",
]
NON_HOP_LINES = [
    " 7  * * *",
    "8*",
    "\t9 *\r",
    " * * *",
    "10",
    "11 * x",
    "",
    "to (a), 64",
    "5 ms )(",
]
VALID_JSON_VALUES = ["35.10", "-0.0", "1E2", "7", '"true"', r'" a\t"', r'"é\""', '""']
INVALID_JSON_VALUES = ["true", "null", "{}", "[1]"]
EDGE_CASE_REQUESTS = [
    None,
    "",
    "{}",
    "null",
    '"a"',
    '{"hosts": []}',
    '{"hosts": {"host": "a"}}',
    '{"hosts": ["a"]}',
    '{"hosts": [{"host": 5}]}',
    '{"hosts": [{"host": true}]}',
    '{"hosts": [{"host": ""}]}',
    '{"hosts": [{"host": ["a"]}]}',
    '{"hosts": [[{"host": "a"}]]}',
    '{"hosts": [{}, {"host": "a"}]}',
    '{"hosts": [{"host": "a"}]',
    '{"hosts": [{"host": "a"}]} trailing',
    '[{"hosts": [{"host": "a"}]}]',
    "{'hosts': [{'host': 'a'}]}",
    r'{"hosts": [{"host": "AÉ\"\n"}, 5]}',
    ' {"hosts": [{"host": "true"}]}\n',
]


def write_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    """Copy the tables in ``source_dir`` to ``target_dir`` with edge-case rows appended."""
    for name, generate_rows in TABLE_GENERATORS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row))
            for row in generate_rows(random.Random(f"{name}{seed}"))
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def _default_or_rare(rng, default, *rare_values, odds=0.1):
    return rng.choice(rare_values) if rng.random() < odds else default


def _random_address(rng, *extra_addresses):
    return _default_or_rare(
        rng, rng.choice([*ADDRESSES, *extra_addresses]), "localhost", odds=0.3
    )


def _location(rng):
    names = rng.choices(NAMES, k=5)
    fields = [*names[:3], *rng.choices(COORDINATES, k=2), *names[3:]]
    return _default_or_rare(rng, fields, [""] * 7, ["Alpha"] * 7, odds=0.5)


def _random_route(rng):
    hops = [
        _random_address(rng),
        *rng.choices(ADDRESSES[8:16], k=rng.choice([0, 1, 2, 5, 9])),
    ]
    return "|".join(
        _default_or_rare(rng, hop, "", f"{hop}|", *ADDRESSES) for hop in hops
    )


def _random_line(rng, *fields):
    padded = [
        _default_or_rare(rng, field, f" {field}\t", f"\n{field}\r", odds=0.05)
        for field in fields
    ]
    return "|".join(_default_or_rare(rng, padded, padded[:-1], [*padded, "extra"], []))


def _random_payload(rng, ip, is_failing):
    signals = (
        rng.choice([("10", "90"), ("25", "90"), ("20.5", "65")])
        if is_failing
        else ("40", "60")
    )
    fields = [
        _default_or_rare(rng, ip, "", "a" * 15, "a" * 16, odds=0.02),
        *_location(rng),
        _default_or_rare(
            rng, rng.choice(LEVELS), *INVALID_LEVELS, " 4", "4\n", odds=0.04
        ),
        *[
            _default_or_rare(rng, signal, *SIGNALS, *INVALID_SIGNALS, odds=0.06)
            for signal in signals
        ],
    ]
    text = "|".join(
        _default_or_rare(rng, fields, [], fields[1:], fields * 2, odds=0.03)
    )
    return _default_or_rare(rng, text, None, odds=0.01)


def _generate_telemetry(rng):
    time = START_TIME
    failing_by_ip = dict.fromkeys(ADDRESSES, False)
    for seq in range(-300, 3000, 3):
        time += timedelta(
            seconds=_default_or_rare(
                rng, rng.choice([0, 0.25, 2]), 60, 60.000001, odds=0.01
            )
        )
        sent_at = _default_or_rare(
            rng, time, None, time - timedelta(minutes=5), PRE_EPOCH_TIME
        )
        ip = _random_address(rng)
        failing_by_ip[ip] ^= rng.random() < 0.25
        topic = rng.choice(
            ["health_access", "health_core", "Health_core", "health_core "]
        )
        yield seq, topic, None, None if seq < -290 else sent_at, _random_payload(
            rng, ip, failing_by_ip[ip]
        )


def _generate_devices(rng):
    for ip in [*ADDRESSES[1:-3], ""]:
        signals = rng.choices(
            [None, Decimal("7.5"), Decimal("-0.25"), Decimal(80)], k=2
        )
        location = [
            _default_or_rare(rng, text, None, "\x01a|b\r\n\x00", "\xa0")
            for text in _location(rng)
        ]
        yield ip, *location, rng.choice([None, -1, 3]), *signals, rng.choice(
            [0, 0, 1, 1, 2, None]
        )
    for ip in CHAIN_ADDRESSES[3:]:
        yield ip, *[None] * 10, 1


def _generate_topology(rng):
    edge_cases = [
        [],
        ["", "", ""],
        ["alone"],
        ["localhost", *CHAIN_ADDRESSES],
        [*CYCLE_ADDRESSES, *CYCLE_ADDRESSES, "x", "y", "x"],
    ]
    routes = {*map("|".join, edge_cases), *[_random_route(rng) for _ in range(90)]}
    return [(route,) for route in sorted(routes)]


def _generate_route_lines(rng):
    routes = ["", "|", " ", "a|a|a", "a|b|a|b|a\r", "a\nb|%0A%25"] * 2
    routes += [_random_route(rng) for _ in range(60)]
    return [(line_no % 3, line_no, rng.choice(routes)) for line_no in range(1, 200)]


def _generate_captures(rng):
    valid_requests = [
        json.dumps({"hosts": [{"host": host}]}) for host in rng.choices(HOSTS, k=100)
    ]
    for trace_id, request in enumerate(EDGE_CASE_REQUESTS + valid_requests):
        hops = [
            f" {n}  name ({_random_address(rng, '', '(inner')})  {rng.choice(RESPONSE_TIMES)}  9 ms (other)"
            for n in range(rng.randrange(8))
        ]
        lines = [_default_or_rare(rng, hop, *NON_HOP_LINES, odds=0.3) for hop in hops]
        capture = (
            trace_id,
            _default_or_rare(rng, 1, 2, 3),
            _default_or_rare(rng, rng.randrange(-5, 6), None),
            START_TIME + timedelta(seconds=30 * rng.randrange(-2, 50)),
            request,
            _default_or_rare(rng, rng.choice(["\n", "\r\n"]).join(lines), None),
        )
        yield from [capture] * _default_or_rare(rng, 1, 2, 3)


def _generate_geo_responses(rng):
    for _ in range(90):
        pairs = [
            f'"{key}": {_default_or_rare(rng, rng.choice(VALID_JSON_VALUES), *INVALID_JSON_VALUES, odds=0.03)}'
            for key in ("country", "region", "city", "lat", "lon", "isp", "org")
        ]
        body = "{" + ", ".join(pairs) + "}"
        malformed_bodies = [
            None,
            body[:-1],
            f"[{body}]",
            f"{body} x",
            f"{body},{{}}",
            body.replace('"', "'"),
        ]
        fetched_at = START_TIME + timedelta(days=rng.randrange(2))
        yield rng.choice([*ADDRESSES, ""]), fetched_at, _default_or_rare(
            rng, body, *malformed_bodies, odds=0.25
        )


def _generate_hop_log_lines(rng):
    for line_no in range(2, 1000, 2):
        iteration = rng.choice(LEVELS + INVALID_LEVELS)
        level = _default_or_rare(
            rng, rng.choice(["1", "2", "2", "3", "9", "9"]), "01", "+1", *INVALID_LEVELS
        )
        response_time = _default_or_rare(
            rng, rng.choice(RESPONSE_TIMES), "", "5ms", "-1e1 ms", "1e999 ms", "5  ms"
        )
        text = _random_line(
            rng,
            iteration,
            level,
            _random_address(rng, ""),
            response_time,
            *_location(rng),
        )
        yield _default_or_rare(rng, -1, 2, 3, odds=0.3), line_no, text


def _generate_node_lines(rng):
    for line_no in range(1, 200):
        level = _default_or_rare(rng, rng.choice(LEVELS), *INVALID_LEVELS)
        yield line_no % 2, line_no, _random_line(
            rng, _random_address(rng, ""), *_location(rng), level
        )


def _generate_equipment(rng):
    values_by_type = {
        "string": [None, "007", "#", "a\r\nb\r", "BONDED", "bonded", *NAMES],
        "double": [None, NAN, INF, -INF, *[-0.5, 20.0, 24.9, 25.0, 25.1, 30.0] * 6],
        "int": [None, -1, 0, 3, 7, 2**31 - 1],
        "bigint": [None, -1, 0, 3, 7, 2**40],
    }
    edge_case_times = [
        None,
        "",
        "02/30/25 10:15",
        "3/09/25 02:30",
        "03/09/25 24:00",
        "03/09/25 02:30\n",
    ]
    edge_case_times += ["02/29/00 00:00", "12/31/99 23:59"]
    for _ in range(300):
        modem_id = _default_or_rare(rng, rng.randrange(30), 0, odds=0.3)
        time = f"03/{rng.randrange(8, 11):02}/25 {rng.choice([0, 2, 23]):02}:0{rng.randrange(4)}"
        row = {
            name: rng.choice(values_by_type[data_type])
            for name, data_type in EQUIPMENT_TYPES.items()
        } | {
            "equip_addr": _default_or_rare(rng, f"modem {modem_id}", None, "", " "),
            "hse_id": _default_or_rare(rng, modem_id % 9, None, 99),
            "equip_stats_dtm_gmt": _default_or_rare(rng, time, *edge_case_times),
        }
        if modem_id % 9 < 5:
            row["equip_stats_snr_val"] = _default_or_rare(
                rng, 20.0, *values_by_type["double"]
            )
        yield from [tuple(row.values())] * _default_or_rare(rng, 1, 2)


def _generate_plant_devices(rng):
    long_chain = {n: n + 1 for n in range(1, 40)} | {40: None}
    cycle_with_tail = {n: n + 1 for n in range(50, 75)} | {75: 63}
    broken_links = {80: 80, 81: 80, 82: 9999, 83: 82, 84: 85, 85: 84, -7: 84, 0: None}
    trunk = long_chain | cycle_with_tail | broken_links
    leaves = {n: rng.choice(sorted(trunk)) for n in range(100, 130)}
    for device_id, next_id in (trunk | leaves).items():
        device_type = rng.choice(
            ["address", "address", "ADDRESS", " address", "", None]
        )
        house_id = _default_or_rare(rng, None, *range(9), odds=0.2)
        yield device_id, next_id, device_type, rng.choice([None, *NAMES]), house_id


def _generate_poi_requests(rng):
    raw_addresses = [
        None,
        "",
        " \t",
        "172.16.0.9",
        " 172.16.0.9\n",
        " 172.16.0.1",
        "172.16.0",
        "LOCALHOST",
    ]
    for request_id, device_id in enumerate([1, 1, 50, 70, 80, 83, -7, 0, 9999, None]):
        yield request_id, START_TIME, _default_or_rare(
            rng, rng.sample(raw_addresses, 4), None, [], odds=0.3
        ), device_id


TABLE_GENERATORS = {
    "telemetry_messages": _generate_telemetry,
    "device_info": _generate_devices,
    "device_topology": _generate_topology,
    "route_lines": _generate_route_lines,
    "trace_captures": _generate_captures,
    "geo_responses": _generate_geo_responses,
    "hop_log_lines": _generate_hop_log_lines,
    "node_lines": _generate_node_lines,
    "equipment_readings": _generate_equipment,
    "plant_devices": _generate_plant_devices,
    "poi_requests": _generate_poi_requests,
}
