"""Reports on cable modems and the cable plant."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.graph import plant
from routehealth.graph.hierarchy import Hierarchy
from routehealth.jobs.plant import publish_upstream_view
from routehealth.models import profiles
from routehealth.operators import modems
from routehealth.operators.telemetry import encode_messages
from routehealth.operators.views import count_below, count_matching
from routehealth.plans import inputs
from routehealth.scratch import create_scratch_folder
from routehealth.sinks.messages import publish_to_outbox
from routehealth.sources.tables import read_table


def low_snr_counts(spark: SparkSession, data_dir: str, bound: float = 30) -> DataFrame:
    """Build a histogram of modem readings with a signal-to-noise ratio below ``bound``."""
    readings = read_table(spark, data_dir, "equipment_readings")
    return count_below(readings, modems.SNR, bound).toDF("snr_db", "readings")


def model_counts_for_port_type(
    spark: SparkSession, data_dir: str, port_type: str = "BONDED"
) -> DataFrame:
    """Count readings per modem model for the given port type."""
    readings = read_table(spark, data_dir, "equipment_readings")
    return count_matching(readings, "item_nbr", "port_type", port_type).toDF(
        "item_nbr", "readings"
    )


def equipment_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the modem exports to an outbox as 25-field messages keyed by modem."""
    readings = read_table(spark, data_dir, "equipment_readings")
    messages = encode_messages(readings, readings.columns, key="equip_addr")
    return publish_to_outbox(
        messages, create_scratch_folder(spark, "outbox"), "equipment"
    )


def fibre_node_daily_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily signal quality per head end and fibre node."""
    return modems.summarize_daily_signal(inputs.modem_readings(spark, data_dir))


def modem_error_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each modem's errors and restarts per day."""
    return modems.compute_daily_errors(inputs.modem_readings(spark, data_dir))


def modem_signal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each modem's signal-to-noise ratio."""
    return modems.fit_signal_trends(inputs.modem_readings(spark, data_dir))


def modem_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster modems into four groups by signal profile to distinguish impairment types."""
    return profiles.cluster_profiles(inputs.modem_readings(spark, data_dir))


def modem_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poll's multivariate anomaly score relative to the fleet's signals."""
    return profiles.score_anomalies(inputs.modem_readings(spark, data_dir))


def plant_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant device's hierarchy position, exposing unknown parents and cycles."""
    return _load_hierarchy(spark, data_dir).levels()


def plant_upstream_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices upstream of each requested device, with their share of weak modems."""
    requested_ids = read_table(spark, data_dir, "poi_requests").selectExpr(
        "plant_device_id as device_id"
    )
    hierarchy = _load_hierarchy(spark, data_dir)
    downstream_stats = plant.served_by(
        hierarchy, inputs.modem_readings(spark, data_dir)
    )
    upstream_paths = plant.upstream_walk(
        hierarchy.moves_along_chains(), downstream_stats, requested_ids
    )
    return publish_upstream_view(upstream_paths)


def plant_downstream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices, addresses and modems downstream of each plant device."""
    downstream_stats = plant.served_by(
        _load_hierarchy(spark, data_dir), inputs.modem_readings(spark, data_dir)
    )
    return downstream_stats.selectExpr(
        "device_id",
        "devices - 1 as devices_below",
        "addresses",
        "modems",
        "weak_modems",
        "min_snr",
    )


def plant_fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the topmost plant devices whose downstream modems are nearly all weak."""
    return plant.isolate_faults(
        _load_hierarchy(spark, data_dir), inputs.modem_readings(spark, data_dir)
    )


def _load_hierarchy(spark: SparkSession, data_dir: str) -> Hierarchy:
    return Hierarchy(read_table(spark, data_dir, "plant_devices"))
