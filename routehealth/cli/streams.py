"""Streaming commands. Each runs until stopped or, with ``--once``, until it has caught up."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routehealth.cli.arguments import RULE_ARGS, command, build_health_rule
from routehealth.functions.addresses import HomeGateway
from routehealth.jobs.plant import open_plant_table
from routehealth.jobs.store import open_store
from routehealth.operators.locations import get_latest_locations
from routehealth.operators.routes import (
    parse_distinct_routes,
    parse_routes,
    count_route_dependents,
)
from routehealth.schemas import CAPTURE_SCHEMA, EQUIPMENT_SCHEMA, GEO_RESPONSE_SCHEMA
from routehealth.scratch import materialize
from routehealth.sinks.tables import UninitializedTableError
from routehealth.sources.messages import read_folder_stream, read_message_stream
from routehealth.sources.text import read_route_strings
from routehealth.streaming import health, landing, plant, routes, signals, traces
from routehealth.streaming.backlog import with_batch_limit
from routehealth.streaming.runner import AVAILABLE_NOW_TRIGGER, RunningJob

SOURCE_ARGS = ("source", "topics", "--start", "--option")
HEALTH_ARGS = (*RULE_ARGS, "--batch-limit")
SCHEDULE_ARGS = ("--every", "--once")
JOB_ARGS = ("location", *SCHEDULE_ARGS)


@command(*SOURCE_ARGS, "store", *SCHEDULE_ARGS, *HEALTH_ARGS)
def monitor(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Continuously update the device table from the telemetry stream."""
    return _run_health_job(
        health.run_health_monitor, spark, Namespace(location=args.store, **vars(args))
    )


@command(*SOURCE_ARGS, *JOB_ARGS)
def subscribe(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Ingest raw messages from the given topics into a table."""
    return _run_job(
        landing.land_messages, args, _read_messages(spark, args), args.topics
    )


@command(*SOURCE_ARGS, *JOB_ARGS, *HEALTH_ARGS)
def catch_up(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Process the backlog in bounded batches, logging each message's batch and health."""
    return _run_health_job(health.catch_up, spark, args)


@command(*SOURCE_ARGS, *JOB_ARGS, *HEALTH_ARGS)
def preview(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Print the first readings of every batch and the state after each of them."""
    return _run_health_job(health.preview_stream, spark, args)


@command(*SOURCE_ARGS, *JOB_ARGS, *HEALTH_ARGS, "--idle-seconds")
def track_health(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Log each device's health after every reading."""
    if args.idle_seconds is None:
        return _run_health_job(health.track_device_health, spark, args)
    return _run_health_job(
        health.track_with_idle_timeout, spark, args, idle_seconds=args.idle_seconds
    )


@command(*SOURCE_ARGS, "store", *JOB_ARGS, *HEALTH_ARGS)
def track_stored(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track each device's health, initializing state from the signals in the device table."""
    devices_df = open_store(spark, args.store).devices.read()
    return _run_health_job(
        health.track_from_stored_devices, spark, args, devices=devices_df
    )


@command(*SOURCE_ARGS, *JOB_ARGS, *HEALTH_ARGS)
def track_providers(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Maintain a rollup of device health by provider and country."""
    return _run_health_job(health.track_provider_health, spark, args)


@command(*SOURCE_ARGS, "store", *JOB_ARGS, *HEALTH_ARGS)
def track_routes(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track the health of every stored route."""
    devices_df, topology_df = (table.read() for table in open_store(spark, args.store))
    routes_df = parse_routes(topology_df)
    return _run_health_job(
        routes.track_route_health, spark, args, routes=routes_df, devices=devices_df
    )


@command(*SOURCE_ARGS, *JOB_ARGS)
def track_windows(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Aggregate each provider's signal quality over sliding windows."""
    return _run_job(signals.track_signal_windows, args, _read_messages(spark, args))


@command("modem_readings", *JOB_ARGS)
def track_modems(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track each modem's health based on its last three polls."""
    readings_df = read_folder_stream(spark, args.modem_readings, EQUIPMENT_SCHEMA)
    return _run_job(signals.track_modem_health, args, readings_df)


@command(*SOURCE_ARGS, "store", *SCHEDULE_ARGS)
def monitor_plant(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Track each plant device's fraction of weak modems from the modem message stream."""
    plant_table = open_plant_table(spark, args.store)
    if not plant_table.exists():
        raise FileNotFoundError(f"load the plant into {args.store} first")
    messages_df, job_args = _read_messages(spark, args), Namespace(
        location=args.store, **vars(args)
    )
    return _run_job(
        plant.track_plant_health, job_args, messages_df, materialize(plant_table.read())
    )


@command(*SOURCE_ARGS, "route_files", *JOB_ARGS)
def tag_readings(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Log each reading with the routes and destinations that depend on its device."""
    dependents_df = materialize(count_route_dependents(_load_routes(spark, args)))
    return _run_job(
        routes.tag_readings_with_routes,
        args,
        _read_messages(spark, args),
        dependents_df,
    )


@command(*SOURCE_ARGS, "route_files", *JOB_ARGS, *HEALTH_ARGS)
def alert(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Raise and clear alerts, tagged with every route through the device."""
    return _run_health_job(
        routes.alert_on_routes, spark, args, routes=_load_routes(spark, args)
    )


@command("captures", "geo_responses", *JOB_ARGS)
def trace_requests(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Emit the geolocated hop lines of each trace as its capture arrives."""
    locations_df = _load_locations(spark, args)
    return _run_job(
        traces.deliver_trace_requests, args, _read_captures(spark, args), locations_df
    )


@command("captures", "geo_responses", "payloads", "store", *SCHEDULE_ARGS, "--home")
def discover_routes(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Write incoming traces as hop log files and merge their routes into the store."""
    inputs = _read_captures(spark, args), _load_locations(spark, args), args.payloads
    job_args = Namespace(location=args.store, **vars(args))
    return _run_job(
        traces.discover_routes, job_args, *inputs, home=HomeGateway(args.home)
    )


@command("captures", *JOB_ARGS, "--home")
def register_links(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Record every traced link with its first-seen and last-seen times."""
    return _run_job(
        traces.register_links, args, _read_captures(spark, args), home=args.home
    )


@command("captures", *SOURCE_ARGS, *JOB_ARGS)
def match_slow_hops(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Join slow hops to their devices' readings from around the same time."""
    return _run_job(
        traces.match_slow_hops,
        args,
        _read_captures(spark, args),
        _read_messages(spark, args),
    )


@command("hop_logs", *JOB_ARGS, "--packed")
def ingest_hops(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Append hop logs to a typed table as they arrive in a directory."""
    return _run_job(
        landing.land_hop_logs, args, spark, args.hop_logs, packed=args.packed
    )


def _run_job(
    job: Callable[..., RunningJob], args: Namespace, *inputs: object, **options: object
) -> DataFrame | None:
    """Run a job until it terminates and return its output, or None if no batch has run yet."""
    trigger = AVAILABLE_NOW_TRIGGER if args.once else {"processingTime": args.every}
    if "batch_limit" in args:
        trigger = with_batch_limit(trigger, args.batch_limit)
    running_job = job(*inputs, location=args.location, trigger=trigger, **options)
    try:
        return running_job.finish()
    except UninitializedTableError:
        return None


def _run_health_job(
    job: Callable[..., RunningJob],
    spark: SparkSession,
    args: Namespace,
    **options: object,
) -> DataFrame | None:
    return _run_job(
        job, args, _read_messages(spark, args), rule=build_health_rule(args), **options
    )


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_message_stream(
        spark, args.source, args.topics, args.start, **dict(args.option)
    )


def _read_captures(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_folder_stream(spark, args.captures, CAPTURE_SCHEMA)


def _load_locations(spark: SparkSession, args: Namespace) -> DataFrame:
    responses_df = spark.read.schema(GEO_RESPONSE_SCHEMA).parquet(args.geo_responses)
    return materialize(get_latest_locations(responses_df))


def _load_routes(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_distinct_routes(read_route_strings(spark, args.route_files))
