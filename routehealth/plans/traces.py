"""Reports on captured traces, hop logs and node files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.functions.addresses import alias_home_gateway
from routehealth.functions.text import ascii_lower
from routehealth.jobs.topology import build_route_status, export_hop_log
from routehealth.models.latency import predict_latency, fit_latency_model
from routehealth.operators import hop_logs, traces
from routehealth.operators.correlation import health_at_trace_time
from routehealth.operators.locations import enrich_geo
from routehealth.operators.nodes import resolve_location_consensus, parse_node_lines
from routehealth.plans import inputs
from routehealth.scratch import materialize, create_scratch_folder
from routehealth.sinks.tables import Table
from routehealth.sources.tables import read_table


def traces_to_route_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status of every traced route from raw captures and raw telemetry."""
    return build_route_status(
        read_table(spark, data_dir, "trace_captures"),
        read_table(spark, data_dir, "telemetry_messages"),
        create_scratch_folder(spark, "store"),
    )


def trace_hop_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the numbered, geolocated hops of all captures to the hop log and return them."""
    return export_hop_log(
        read_table(spark, data_dir, "trace_captures"),
        read_table(spark, data_dir, "geo_responses"),
        create_scratch_folder(spark, "hop-log"),
    )


def location_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location lookup table, with one row per IP address."""
    table = Table(spark, create_scratch_folder(spark, "locations"))
    return table.replace(inputs.load_locations(spark, data_dir))


def trace_last_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's target host and last responding hop."""
    last_hops = traces.extract_last_hop(
        inputs.load_traces_with_hosts(spark, data_dir)
    ).select("trace_id", "host", "level", "ip", "response_time", "rtt_ms")
    return enrich_geo(last_hops, inputs.load_locations(spark, data_dir))


def trace_target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct paths, path lengths and routing loops for each target host."""
    return traces.summarize_targets(inputs.load_traces_with_hosts(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when the route from a collector to a host changed, and where it diverged."""
    return traces.detect_route_changes(inputs.load_traces_with_hosts(spark, data_dir))


def trace_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count probe timeouts after each device, and the traces that end in such a timeout."""
    captures = read_table(spark, data_dir, "trace_captures")
    return traces.count_timeouts_by_device(traces.deduplicate_traces(captures))


def trace_hop_health_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traced hop to its device's health as of the trace start time."""
    hops = traces.build_trace_hops(read_table(spark, data_dir, "trace_captures"))
    aliased_hops = hops.withColumn("ip", alias_home_gateway(F.col("ip")))
    return health_at_trace_time(aliased_hops, inputs.load_readings(spark, data_dir))


def hop_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and measured response times, holding out every fifth iteration."""
    hops = traces.number_hops(inputs.load_traces_with_hosts(spark, data_dir)).dropna(
        subset="rtt_ms"
    )
    examples = materialize(
        enrich_geo(hops, inputs.load_locations(spark, data_dir)).select(
            *["trace_id", "level", "ip", "rtt_ms", "collector_id", "country"],
            ascii_lower("host").alias("host"),
            F.expr("iteration % 5 <=> 0").alias("held_out"),
        )
    )
    model = fit_latency_model(examples.filter("not held_out"))
    return predict_latency(examples.filter("held_out"), model)


def link_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 95th percentile and maximum latency added by each link."""
    percentiles = {"median_ms": 50, "p95_ms": 95, "max_ms": 100}
    return hop_logs.compute_link_latency(
        inputs.load_logged_hops(spark, data_dir), percentiles
    )


def isp_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links over which each provider hands off traffic to another."""
    return hop_logs.count_provider_handoffs(inputs.load_logged_hops(spark, data_dir))


def route_geo_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged trace's geographic path length with the direct distance."""
    return hop_logs.compute_geographic_stretch(inputs.load_logged_hops(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail response times of each provider's hops."""
    return hop_logs.estimate_provider_latency(inputs.load_logged_hops(spark, data_dir))


def node_location_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's most frequently reported location and its range of levels."""
    return resolve_location_consensus(
        parse_node_lines(read_table(spark, data_dir, "node_lines"))
    )
