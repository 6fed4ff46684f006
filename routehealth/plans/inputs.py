"""Loaders for the cleaned input tables shared by several reports."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.operators.hop_logs import parse_hop_lines
from routehealth.operators.locations import get_latest_locations
from routehealth.operators.modems import filter_valid_readings
from routehealth.operators.routes import parse_routes
from routehealth.operators.telemetry import parse_telemetry
from routehealth.operators.traces import (
    deduplicate_traces,
    extract_hops,
    extract_target_host,
)
from routehealth.sources.tables import read_table


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_telemetry(read_table(spark, data_dir, "telemetry_messages"), "drop")


def load_traces_with_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    traces = deduplicate_traces(read_table(spark, data_dir, "trace_captures"))
    return extract_hops(extract_target_host(traces))


def load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_locations(read_table(spark, data_dir, "geo_responses"))


def load_logged_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_hop_lines(read_table(spark, data_dir, "hop_log_lines"))


def load_stored_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_routes(read_table(spark, data_dir, "device_topology"))


def load_stored_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_info")


def modem_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_readings(read_table(spark, data_dir, "equipment_readings"))
