"""Outage, availability and change analysis over the device telemetry history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routehealth.functions.text import split_pipe_fields
from routehealth.functions.times import minute_start, seconds_between
from routehealth.operators.health import (
    DEFAULT_RULE,
    HealthRule,
    violates_thresholds,
    order_by_device,
    flag_readings,
    lag_column_name,
    signal_totals,
    with_adjacent_readings,
)
from routehealth.operators.ordered import OrderedRows
from routehealth.schemas import LOCATION_FIELDS


def find_outage_episodes(
    readings: DataFrame, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per run of consecutive unhealthy readings from a device.

    The first reading after the run marks the recovery. Negative durations caused by
    out-of-order messages are clamped to 0.
    """
    episode_readings = (
        flag_readings(order_by_device(readings, "sent_at"), rule)
        .filter("health_status = 1 or previous_status = 1")
        .selectExpr(
            "ip",
            "seq",
            "sent_at",
            "signal_strength",
            "health_status = 1 as down",
            "previous_status is distinct from 1 as opens",
        )
    )
    is_down = F.col("down")
    duration = seconds_between(F.col("started_at"), F.col("recovered_at")).cast(
        "double"
    )
    return (
        OrderedRows(episode_readings, ["ip"], ["seq"])
        .running(maxima={"start_seq": F.expr("if(opens, seq, null)")})
        .groupBy("ip", "start_seq")
        .agg(
            F.min_by("sent_at", "seq").alias("started_at"),
            F.count_if(is_down).alias("readings"),
            F.min(F.when(is_down, F.col("signal_strength"))).alias("min_strength"),
            F.max(F.when(~is_down, F.col("seq"))).alias("recovered_seq"),
            F.max(F.when(~is_down, F.col("sent_at"))).alias("recovered_at"),
        )
        .withColumn("duration_seconds", F.when(duration < 0, 0.0).otherwise(duration))
    )


def compute_device_availability(
    readings: DataFrame, rule: HealthRule = DEFAULT_RULE, hold_seconds: int = 60
) -> DataFrame:
    """Return the observed time, healthy time and availability of each device.

    A status lasts until the device's next message by send time, capped at ``hold_seconds``,
    so gaps in reporting count as neither healthy nor unhealthy.
    """
    flagged = flag_readings(order_by_device(readings, "sent_at"), rule)
    order_columns = ["sent_at", "seq"]

    def build_gap_column(window: WindowSpec) -> dict[str, Column]:
        return {
            "gap": seconds_between(F.col("sent_at"), F.lead("sent_at").over(window))
        }

    observed_seconds = F.least(F.zeroifnull("gap"), F.lit(hold_seconds))
    healthy_seconds = F.when(F.col("health_status") == 0, observed_seconds).otherwise(0)
    return (
        OrderedRows(
            flagged.select("ip", *order_columns, "health_status"), ["ip"], order_columns
        )
        .over_neighbours(build_gap_column, after=1)
        .groupBy("ip")
        .agg(
            F.sum(observed_seconds).cast("double").alias("observed_seconds"),
            F.sum(healthy_seconds).cast("double").alias("healthy_seconds"),
        )
        .withColumn("availability", F.try_divide("healthy_seconds", "observed_seconds"))
    )


def rank_flapping_devices(
    readings: DataFrame, rule: HealthRule = DEFAULT_RULE, per_isp: int = 10
) -> DataFrame:
    """Return each provider's top ``per_isp`` devices by number of health status changes."""
    # Spark also applies the rank limit before the shuffle, so large providers do not cause skew.
    rank_window = Window.partitionBy("isp").orderBy(F.desc("flips"), "ip")
    return (
        flag_readings(order_by_device(readings, "isp"), rule)
        .groupBy("ip")
        .agg(
            F.max_by("isp", "seq").alias("isp"),
            F.count_if(F.expr("health_status != previous_status")).alias("flips"),
            F.count("*").alias("readings"),
        )
        .filter("flips > 0")
        .select(
            "isp",
            F.row_number().over(rank_window).alias("position"),
            "ip",
            "flips",
            "readings",
        )
        .filter(F.col("position") <= per_isp)
    )


def build_attribute_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device locations, each valid for ``[from_seq, to_seq)``."""
    # The fields were parsed from pipe-delimited text, so concatenating them is lossless.
    locations = readings.select(
        "ip", "seq", F.concat_ws("|", *LOCATION_FIELDS).alias("location")
    )

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": F.lag("location").over(window),
            "next_seq": F.lead("seq").over(window),
        }

    location_changes = (
        OrderedRows(locations, ["ip"], ["seq"])
        .over_neighbours(build_lag_lead_columns, before=1, after=1)
        .selectExpr("ip", "seq", "next_seq", "nullif(location, previous) as moved_to")
    )
    fields = [
        F.get("location", index).alias(name)
        for index, name in enumerate(LOCATION_FIELDS)
    ]
    return (
        OrderedRows(location_changes, ["ip"], ["seq"])
        .running(sums={"version": F.expr("int(moved_to is not null)")})
        .groupBy("ip", F.col("version").cast("int").alias("version"))
        .agg(
            split_pipe_fields(F.max("moved_to")).alias("location"),
            F.min("seq").alias("from_seq"),
            F.max_by("next_seq", "seq").alias("to_seq"),
            F.count("*").alias("readings"),
        )
        .select("ip", "version", *fields, "from_seq", "to_seq", "readings")
    )


def build_health_timeline(
    readings: DataFrame, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """Count known and unhealthy devices at the end of every minute that has a reading.

    Each device contributes a delta only for the minutes in which it reports. Running totals
    of the deltas produce the timeline without a cross join of devices and minutes.
    """
    latest_per_minute = (
        flag_readings(order_by_device(readings, "sent_at"), rule)
        .filter("sent_at is not null")
        .groupBy("ip", minute_start(F.col("sent_at")).alias("minute_start"))
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("health_status", "seq").alias("health_status"),
        )
    )
    # Each device has at most one row per minute here, so busy devices do not skew this window.
    device_window = Window.partitionBy("ip").orderBy("minute_start")
    latest = F.max(F.struct("seq", "health_status"))
    current_status = latest.over(device_window)["health_status"]
    previous_status = latest.over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )["health_status"]
    deltas = (
        latest_per_minute.select(
            "minute_start", current_status.alias("now"), previous_status.alias("before")
        )
        .groupBy("minute_start")
        .agg(
            F.count_if(F.isnull("before")).alias("joined"),
            F.sum(F.col("now") - F.zeroifnull("before")).alias("failed"),
        )
    )
    totals = {"known_devices": F.col("joined"), "unhealthy_devices": F.col("failed")}
    return (
        OrderedRows(deltas, [], ["minute_start"])
        .running(totals)
        .drop("joined", "failed")
    )


def compare_rules(readings: DataFrame, rules: Sequence[HealthRule]) -> DataFrame:
    """Backtest the rules in a single pass, counting what each would have flagged.

    The rules, one row each, are broadcast and joined to the rolling totals on window size.
    """
    window_sizes = sorted({rule.last_n for rule in rules})
    values_sql = ", ".join(
        f"({r.last_n}, {r.max_strength}, {r.min_noise})" for r in set(rules)
    )
    rules_df = readings.sparkSession.sql(
        f"values {values_sql} as t(last_n, max_strength, min_noise)"
    )
    totals = {
        f"totals_{n}_{offset}": signal_totals(n, offset)
        for n in window_sizes
        for offset in (0, 1)
    }
    structs_sql = ", ".join(
        f"struct({n} as span, totals_{n}_0 as now, totals_{n}_1 as earlier)"
        for n in window_sizes
    )
    is_flagged, was_flagged = (
        violates_thresholds(name, "max_strength", "min_noise")
        for name in ("now", "earlier")
    )
    counts = (
        with_adjacent_readings(
            order_by_device(readings), before=window_sizes[-1], after=1
        )
        .withColumns(totals)
        .selectExpr(
            f"{lag_column_name('noise', -1)} is null as is_last",
            f"inline(array({structs_sql}))",
        )
        .join(F.broadcast(rules_df), F.expr("span = last_n") & is_flagged)
        .groupBy(*rules_df.columns)
        .agg(
            F.count("*").alias("flagged_readings"),
            F.count_if(~was_flagged).alias("alarms"),
            F.count_if("is_last").alias("unhealthy_devices"),
        )
    )
    return rules_df.join(counts, rules_df.columns, "left").fillna(0)
