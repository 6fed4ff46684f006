"""Shared CLI argument definitions and the ``command`` decorator."""

from argparse import Namespace
from collections.abc import Callable
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routehealth.functions.addresses import HOME_ADDRESS, HOME_LOCATION
from routehealth.operators.health import DEFAULT_RULE, HealthRule
from routehealth.plans.catalog import discover_reports
from routehealth.schemas import LOCATION_FIELDS
from routehealth.sources.messages import EARLIEST
from routehealth.streaming.runner import TEN_SECOND_TRIGGER

ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {
        "help": "folder in which Parquet files of messages arrive, or kafka://BROKERS"
    },
    "topics": {"help": "comma-separated topic names"},
    "store": {"help": "location of the stored tables"},
    "location": {"help": "folder for the job's tables and checkpoint"},
    "output": {"help": "folder in which the files are published"},
    "captures": {"help": "Parquet files of captured traces"},
    "geo_responses": {"help": "Parquet files of location service answers"},
    "messages": {"help": "Parquet files of telemetry messages"},
    "modem_readings": {
        "help": "folder in which Parquet files of modem readings arrive"
    },
    "hop_logs": {"help": "folder of hop log files"},
    "payloads": {"help": "folder to which hop log files are delivered"},
    "route_files": {"help": "folder of route files"},
    "records": {"help": "JSON lines of plant devices"},
    "exports": {"help": "CSV files of modem readings"},
    "export_name": {"help": "a name that identifies this export"},
    "destination": {"help": "outbox folder, or kafka://BROKERS/TOPIC"},
    "addresses": {"nargs": "+", "help": "addresses of interest"},
    "device_ids": {"nargs": "+", "type": int, "help": "plant devices of interest"},
    "url": {"help": "JDBC connection address"},
    "sql": {"help": "the query to run"},
    "name": {
        "choices": sorted(discover_reports()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder of the Parquet tables"},
    "--topic": {
        "default": "modems",
        "help": "the topic of messages in an outbox (%(default)s)",
    },
    "--split-by": {"help": "integer column by which to read in parallel"},
    "--packed": {
        "action": "store_true",
        "help": "every line starts with file_id|line_no|",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted values may hold line breaks",
    },
    "--home": {
        "default": HOME_ADDRESS,
        "help": "address of the home gateway (%(default)s)",
    },
    "--home-location": {
        "nargs": len(LOCATION_FIELDS),
        "default": HOME_LOCATION,
        "metavar": tuple(name.upper() for name in LOCATION_FIELDS),
    },
    "--every": {
        "default": TEN_SECOND_TRIGGER["processingTime"],
        "help": "batch interval",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--start": {
        "default": EARLIEST,
        "help": "where a first run begins: a seq, or Kafka offsets",
    },
    "--option": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("KEY", "VALUE"),
        "help": "a further option for the source",
    },
    "--batch-limit": {
        "type": int,
        "default": 10**8,
        "help": "the most messages in one batch",
    },
    "--last-n": {
        "type": int,
        "default": DEFAULT_RULE.last_n,
        "help": "readings to average",
    },
    "--max-strength": {"type": Decimal, "default": DEFAULT_RULE.max_strength},
    "--min-noise": {"type": Decimal, "default": DEFAULT_RULE.min_noise},
    "--idle-seconds": {"type": int, "help": "forget a device that is idle for longer"},
    "--show": {
        "type": int,
        "default": 20,
        "metavar": "ROWS",
        "help": "result rows to print",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder",
    },
}
RULE_ARGS = ("--last-n", "--max-strength", "--min-noise")

Action = Callable[[SparkSession, Namespace], DataFrame | None]


class Command(NamedTuple):
    """A CLI subcommand and the names of the ``ARGUMENTS`` it accepts."""

    name: str
    summary: str
    arguments: tuple[str, ...]
    run: Action


def command(*arguments: str) -> Callable[[Action], Command]:
    """Wrap a function as a subcommand named after it, using its docstring as the help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, arguments, func
    )


def build_health_rule(args: Namespace) -> HealthRule:
    return HealthRule(args.last_n, args.max_strength, args.min_noise)
