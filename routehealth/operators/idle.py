"""Health classification that resets a device's state after an idle timeout.

Idle time is measured in event time using the feed clock: the maximum send time so far across
all devices. Until a reading has a send time, the clock is null and treated as the Unix epoch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.times import epoch, seconds_interval
from routehealth.operators.health import (
    HealthRule,
    get_latest_readings,
    lag_column_name,
    signal_totals,
    with_adjacent_readings,
)
from routehealth.operators.ordered import OrderedRows
from routehealth.schemas import SIGNAL_FIELDS


def with_feed_clock(feed: OrderedRows, start: Column) -> DataFrame:
    """Replace ``sent_at`` with ``clock``, its running maximum with initial value ``start``."""
    with_clock = feed.running(maxima={"clock": F.col("sent_at")})
    return with_clock.withColumn("clock", F.greatest("clock", start)).drop("sent_at")


def classify_health_with_idle_reset(
    ordered_readings: OrderedRows, rule: HealthRule, idle_seconds: int
) -> DataFrame:
    """Add ``reading_count`` and ``health_status``, ignoring readings before an idle timeout."""
    is_same_session, masked_lags = F.lit(True), {}
    for offset in range(1, rule.last_n):
        is_same_session &= is_within_idle_timeout(
            lag_column_name("clock", offset),
            lag_column_name("clock", offset - 1),
            idle_seconds,
        )
        for signal in ("strength", "noise"):
            masked_lags[lag_column_name(signal, offset)] = F.when(
                is_same_session, F.col(lag_column_name(signal, offset))
            )
    return (
        with_adjacent_readings(ordered_readings, rule.last_n - 1, also=["clock"])
        .withColumns(masked_lags)
        .withColumn("totals", signal_totals(rule.last_n))
        .select(
            *ordered_readings.rows.columns,
            F.col("totals.readings").alias("reading_count"),
            rule.status().alias("health_status"),
        )
    )


def collect_recent_readings(
    readings_with_clock: DataFrame, last_n: int, order: Sequence[str]
) -> DataFrame:
    """Return one row per device with its ``recent`` readings and ``last_heard`` clock time."""
    reading = F.struct((-F.col("age")).alias("seq"), *SIGNAL_FIELDS, "clock")
    return (
        get_latest_readings(readings_with_clock, last_n, order)
        .groupBy("ip")
        .agg(
            F.collect_list(reading).alias("recent"), F.max("clock").alias("last_heard")
        )
    )


def is_within_idle_timeout(
    earlier: Column | str, later: Column | str, idle_seconds: int
) -> Column:
    return F.coalesce(later, epoch()) - F.coalesce(
        earlier, epoch()
    ) <= seconds_interval(idle_seconds)
