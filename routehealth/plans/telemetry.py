"""Reports on the telemetry history."""

from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.models.forecast import build_forecast_examples, predict_held_out_risk
from routehealth.operators import correlation, feed, history
from routehealth.operators.health import (
    HealthRule,
    order_by_device,
    classify_health,
    rolling_signal_avg,
)
from routehealth.operators.nodes import parse_node_lines
from routehealth.operators.routes import (
    LINK_COLUMNS,
    explode_route_hops,
    explode_route_links,
)
from routehealth.operators.telemetry import parse_telemetry
from routehealth.plans import inputs
from routehealth.schemas import DEVICE_FIELDS
from routehealth.scratch import materialize
from routehealth.sources.tables import read_table


def telemetry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message with its typed fields or its rejection reason."""
    parsed = parse_telemetry(read_table(spark, data_dir, "telemetry_messages"))
    return parsed.select("seq", "accepted", *DEVICE_FIELDS, "error")


def telemetry_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per topic that are malformed, missing a timestamp, resent or late."""
    return feed.feed_quality(
        parse_telemetry(read_table(spark, data_dir, "telemetry_messages"))
    )


def rolling_signal_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-reading rolling averages and the resulting health for each reading."""
    rolling_averages = rolling_signal_avg(
        order_by_device(inputs.load_readings(spark, data_dir))
    )
    return classify_health(rolling_averages).select(
        "seq", "ip", "reading_count", "avg_strength", "avg_noise", "health_status"
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a device stayed unhealthy, with its start and recovery."""
    return history.find_outage_episodes(inputs.load_readings(spark, data_dir))


def device_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of observed time in which each device was healthy."""
    return history.compute_device_availability(inputs.load_readings(spark, data_dir))


def flapping_devices_per_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's top ten devices by number of health transitions."""
    return history.rank_flapping_devices(inputs.load_readings(spark, data_dir))


def unhealthy_devices_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known and unhealthy devices per minute."""
    return history.build_health_timeline(inputs.load_readings(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alarms raised by a grid of 27 settings around the default health rule."""
    rules = starmap(HealthRule, product((1, 3, 5), (20, 25, 30), (60, 65, 70)))
    return history.compare_rules(inputs.load_readings(spark, data_dir), list(rules))


def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify known IP addresses as reporting, no longer reporting or never reported."""
    inventories = {
        "on_route": explode_route_hops(inputs.load_stored_routes(spark, data_dir)),
        "in_node_file": parse_node_lines(read_table(spark, data_dir, "node_lines")),
        "stored": inputs.load_stored_devices(spark, data_dir),
    }
    return feed.monitoring_coverage(inputs.load_readings(spark, data_dir), inventories)


def neighbour_outage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked devices with overlapping outages, and which of them failed first."""
    links = (
        explode_route_links(inputs.load_stored_routes(spark, data_dir))
        .select(*LINK_COLUMNS)
        .distinct()
    )
    return correlation.count_shared_outages(
        links, inputs.load_readings(spark, data_dir)
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting devices, per provider and minute and overall."""
    return feed.estimate_active_devices(inputs.load_readings(spark, data_dir))


def chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses that send at least 0.1% of a topic's readings."""
    return feed.find_heavy_hitters(inputs.load_readings(spark, data_dir))


def unhealthy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of becoming unhealthy for the held-out addresses ending in 0, 1 or 2."""
    examples = materialize(
        build_forecast_examples(inputs.load_readings(spark, data_dir))
    )
    return predict_held_out_risk(
        examples, held_out=F.substring("ip", -1, 1).isin("0", "1", "2")
    )
