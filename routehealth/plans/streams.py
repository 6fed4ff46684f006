"""Reports that replay the stored history through the streaming jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.jobs.store import open_store
from routehealth.operators.routes import parse_distinct_routes
from routehealth.plans import inputs
from routehealth.scratch import materialize, create_scratch_folder
from routehealth.sources.tables import read_table, stream_table
from routehealth.streaming import health, routes, signals, traces
from routehealth.streaming.landing import land_messages
from routehealth.streaming.replay import ReplaySource, replay
from routehealth.streaming.runner import AVAILABLE_NOW_TRIGGER


def topic_subscription_stream(
    spark: SparkSession, data_dir: str, topics: str = "health_access,health_core"
) -> DataFrame:
    """Ingest the raw messages of a comma-separated list of topics exactly once."""
    messages = stream_table(spark, data_dir, "telemetry_messages")
    return land_messages(
        messages, topics, create_scratch_folder(spark, "raw"), AVAILABLE_NOW_TRIGGER
    ).finish()


def device_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the device table incrementally from the telemetry stream."""
    location = create_scratch_folder(spark, "store")
    open_store(spark, location).devices.create(
        inputs.load_stored_devices(spark, data_dir)
    )
    return replay(
        health.run_health_monitor,
        _load_telemetry_source(spark, data_dir),
        location=location,
    )


def health_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each device's last three readings and health after every reading."""
    return replay(health.track_device_health, _load_telemetry_source(spark, data_dir))


def stream_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten readings and state rows per micro-batch, as printed by the stream."""
    return replay(health.preview_stream, _load_telemetry_source(spark, data_dir))


def warm_start_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's final health, with state initialized from the stored device table."""
    stored_devices = inputs.load_stored_devices(spark, data_dir)
    return replay(
        health.track_from_stored_devices,
        _load_telemetry_source(spark, data_dir),
        devices=stored_devices,
    )


def idle_timeout_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit health for each reading, expiring device state after 60 seconds of inactivity."""
    return replay(
        health.track_with_idle_timeout, _load_telemetry_source(spark, data_dir)
    )


def isp_health_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current device health by provider and country, with a grand total."""
    return replay(health.track_provider_health, _load_telemetry_source(spark, data_dir))


def sliding_signal_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal quality per provider over 10-second windows that slide every 2 seconds."""
    return replay(signals.track_signal_windows, _load_telemetry_source(spark, data_dir))


def route_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit raised and cleared alerts, each enriched with every route through its device."""
    traced_routes = materialize(
        parse_distinct_routes(read_table(spark, data_dir, "route_lines"))
    )
    return replay(
        routes.alert_on_routes,
        _load_telemetry_source(spark, data_dir),
        routes=traced_routes,
    )


def route_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the health of every stored route incrementally from the telemetry stream."""
    return replay(
        routes.track_route_health,
        _load_telemetry_source(spark, data_dir),
        routes=inputs.load_stored_routes(spark, data_dir),
        devices=inputs.load_stored_devices(spark, data_dir),
    )


def trace_request_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace request with the geolocated hop lines delivered for it."""
    return traces.deliver_trace_requests(
        stream_table(spark, data_dir, "trace_captures"),
        materialize(inputs.load_locations(spark, data_dir)),
        create_scratch_folder(spark, "deliveries"),
        AVAILABLE_NOW_TRIGGER,
    ).finish()


def trace_requests_to_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver all traces as hop log files, merge them into the topology table and return it."""
    store_dir = create_scratch_folder(spark, "store")
    payload_dir = create_scratch_folder(spark, "payloads")
    open_store(spark, store_dir).topology.create(
        read_table(spark, data_dir, "device_topology")
    )
    return replay(
        traces.discover_routes,
        _load_capture_source(spark, data_dir),
        location=store_dir,
        locations=materialize(inputs.load_locations(spark, data_dir)),
        payloads=payload_dir,
    )


def link_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track every traced link with its first-seen and last-seen timestamps."""
    return replay(traces.register_links, _load_capture_source(spark, data_dir))


def slow_hop_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join slow hops to their devices' readings within one minute of the trace."""
    return replay(
        traces.match_slow_hops,
        _load_capture_source(spark, data_dir),
        _load_telemetry_source(spark, data_dir),
    )


def modem_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each modem's health from its latest three polls, which arrive out of order."""
    readings = read_table(spark, data_dir, "equipment_readings")
    arrival_order = F.hash("equip_addr", "equip_stats_dtm_gmt")
    return replay(signals.track_modem_health, ReplaySource(readings, arrival_order))


def _load_telemetry_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "telemetry_messages").drop("msg_key"), F.col("seq")
    )


def _load_capture_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(
        read_table(spark, data_dir, "trace_captures"), F.col("trace_id")
    )
