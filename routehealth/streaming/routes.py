"""Streaming jobs that join telemetry with the route topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.health import (
    DEFAULT_RULE,
    UNHEALTHY,
    HealthRule,
    flag_readings,
    filter_health_changes,
)
from routehealth.operators.joins import skew_join
from routehealth.operators.route_status import compute_route_health
from routehealth.operators.routes import attach_routes, parse_routes
from routehealth.operators.telemetry import parse_telemetry
from routehealth.scratch import materialize, materialize_with_metrics
from routehealth.sinks.tables import AppendLog, KeyedTable
from routehealth.sinks.together import run_concurrently
from routehealth.streaming.backlog import for_each_feed_batch
from routehealth.streaming.memory import DeviceStateStore
from routehealth.streaming.route_index import RouteIndex
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    for_each_batch,
)

# A device with at least this many alerts in one batch is considered to be flapping.
FLAPPING_ALERT_THRESHOLD = 128
# Cap rows per file: reads are split by size and file, and repeated routes compress very well.
_ALERT_WRITE_OPTIONS = {"compression": "zstd", "maxRecordsPerFile": "500000"}


def tag_readings_with_routes(
    messages: DataFrame,
    dependence: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append readings to ``<location>/readings`` with their device's route and destination counts.

    ``dependence`` is the result of ``count_route_dependents``. It has one row per address, so
    the join does not fan out a backbone device's readings across its routes. Every batch reads
    it, so it should be materialized.
    """
    reading_log = AppendLog(messages.sparkSession, f"{location}/readings")

    # Join per batch, because Spark does not split hot keys in a stream-static join.
    def process_batch(batch: DataFrame, label: str) -> None:
        readings = parse_telemetry(batch, "drop").select("seq", "ip")
        enriched = skew_join(readings, dependence, "ip", "left")
        reading_log.append(
            enriched.fillna(0, ["route_count", "destination_count"]), label
        )

    return RunningJob(
        for_each_batch(messages, location, process_batch, trigger), reading_log.read
    )


def alert_on_routes(
    messages: DataFrame,
    routes: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append each health change to ``<location>/alerts``, once per route through the device.

    ``routes`` must be parsed and deduplicated. A route's first hop is the prober itself and is
    excluded. Routes are indexed on the first run, and batches with no changes do not read them.

    A flapping device repeats all of its routes with every alert, so its rows are written to
    separate files, where dictionary encoding stores each route once. Mixed with the routes of
    all other devices, they would overflow Parquet's dictionary and fall back to plain encoding.
    """
    state_store = DeviceStateStore(messages.sparkSession, location, rule)
    alert_log = AppendLog(
        messages.sparkSession, f"{location}/alerts", **_ALERT_WRITE_OPTIONS
    )
    index = RouteIndex(routes, f"{location}/index", from_level=2)
    alert_kind = F.when(F.col("health_status") == UNHEALTHY, "raised").otherwise(
        "cleared"
    )

    def append_alerts(changes: DataFrame, label: str) -> None:
        for subset, suffix in zip(_split_flapping_changes(changes), ("", "-flapping")):
            alerts = attach_routes(subset, index.through(subset), index.hubs())
            alert_log.append(
                alerts.select("seq", "topology", "ip", "kind", "level"), label + suffix
            )

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = state_store.recall_in_order(batch, label)
        changes = filter_health_changes(flag_readings(readings, rule)).filter("is_new")
        changes = materialize(changes.select("seq", "ip", alert_kind.alias("kind")))
        run_concurrently(
            messages.sparkSession,
            lambda: append_alerts(changes, label),
            lambda: state_store.remember(readings.rows, label),
        )

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger), alert_log.read
    )


def _split_flapping_changes(changes: DataFrame) -> list[DataFrame]:
    """Split changes into ``[non_flapping, flapping]``, or return ``[changes]`` if none flap."""
    flapping_counts = (
        changes.groupBy("ip").count().filter(F.col("count") >= FLAPPING_ALERT_THRESHOLD)
    )
    flapping_ips, metrics = materialize_with_metrics(
        flapping_counts.select("ip"), devices=F.count("*")
    )
    if not metrics["devices"]:
        return [changes]
    return [
        materialize(skew_join(changes, flapping_ips, "ip", how))
        for how in ("anti", "semi")
    ]


def track_route_health(
    messages: DataFrame,
    routes: DataFrame,
    devices: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Maintain the health of the parsed, deduplicated ``routes`` in ``<location>/routes``.

    Until a device reports, its status comes from ``devices``. A batch only recomputes routes
    through devices that changed, and only upserts those whose status differs. ``routes`` and
    ``devices`` are read on the first run; to change them, start in a new location.
    """
    spark = messages.sparkSession
    state_store = DeviceStateStore(spark, location, rule)
    index = RouteIndex(routes, f"{location}/index")
    route_table = KeyedTable(spark, f"{location}/routes", ["topology"])
    fault_table = KeyedTable(spark, f"{location}/stored_faults", ["ip"])

    def compute_status(
        target_routes: DataFrame, device_statuses: DataFrame
    ) -> DataFrame:
        return compute_route_health(
            target_routes, device_statuses, count=["reporting"]
        ).select(
            "topology", "unhealthy_devices", "first_unhealthy_ip", "reporting_devices"
        )

    unhealthy_devices = devices.filter(F.col("health_status") == UNHEALTHY)
    fault_table.create(
        unhealthy_devices.selectExpr("ip", "health_status", "false as reporting")
    )
    route_table.create(compute_status(routes, fault_table.read()))

    def process_batch(batch: DataFrame, label: str) -> None:
        previous_state, new_state = state_store.advance(batch, label)
        changed_ips, metrics = materialize_with_metrics(
            new_state.join(previous_state, ["ip", "health_status"], "left_anti").select(
                "ip"
            ),
            devices=F.count("*"),
        )
        if not metrics["devices"]:
            return
        affected_routes = parse_routes(materialize(index.touched_by(changed_ips)))
        hop_ips = affected_routes.select(F.explode("hops").alias("ip"))
        reporting = state_store.table.read_matching(hop_ips).selectExpr(
            "ip", "health_status", "true reporting"
        )
        non_reporting = fault_table.read_matching(hop_ips).join(
            reporting, "ip", "left_anti"
        )
        new_status = compute_status(affected_routes, reporting.union(non_reporting))
        previous_status = route_table.read_matching(affected_routes, without=label)
        route_table.upsert(
            skew_join(new_status, previous_status, new_status.columns, "left_anti"),
            label,
        )

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger),
        route_table.read,
    )
