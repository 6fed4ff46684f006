"""Lookups and rollups over the device table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.geo import parse_coordinates
from routehealth.functions.text import trimmed
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.health import UNHEALTHY, is_unknown
from routehealth.operators.joins import skew_join


def parse_requested_addresses(requests: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty addresses in each request's ``ips``."""
    distinct_ips = F.array_distinct(F.transform("ips", lambda ip: trimmed(ip)))
    return requests.select("request_id", F.explode(distinct_ips).alias("ip")).filter(
        "ip != ''"
    )


def lookup_devices(devices: DataFrame, addresses: DataFrame) -> DataFrame:
    """Left join addresses to the device table, adding a ``found`` flag for matches."""
    device_columns = [name for name in devices.columns if name != "ip"]
    joined = skew_join(
        addresses, devices.withColumn("found", F.lit(True)), "ip", "left"
    )
    return joined.select(
        *addresses.columns, F.isnotnull("found").alias("found"), *device_columns
    )


def rollup_depth(by: Sequence[str]) -> Column:
    """Return the number of grouping columns not rolled up in a row of ``rollup(*by)``."""
    return (len(by) - F.bit_count(F.grouping_id())).alias("depth")


def health_rollup(devices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count devices by health at each rollup level of the string columns ``by``, and in total.

    Null grouping values become empty strings, so null marks only rolled-up columns.
    """
    status = F.col("health_status")
    count_conditions = {
        "devices": F.lit(True),
        "unhealthy": status == UNHEALTHY,
        "unknown": is_unknown(status),
    }
    flagged = (
        devices.fillna("", list(by))
        .withColumns(count_conditions)
        .select(*by, *count_conditions)
    )
    # This row affects no count, but makes Spark emit a grand total even for an empty table.
    placeholder_row = devices.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("devices")
    )
    return (
        flagged.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*by)
        .agg(
            rollup_depth(by),
            *[F.count_if(name).alias(name) for name in count_conditions],
        )
        .filter("devices > 0 or depth = 0")
        .select("depth", *by, *count_conditions)
        .withColumn("unhealthy_share", F.try_divide("unhealthy", "devices"))
    )


def map_cell_health(
    devices: DataFrame, cell_degrees: Sequence[int] = (1, 10)
) -> DataFrame:
    """Count devices with valid coordinates per square grid cell, for each cell size."""

    def cell_lower_bound(axis: str) -> Column:
        degree = F.floor(f"point.{axis}").cast("int")
        return degree - F.pmod(degree, "cell_degrees")

    return (
        with_pushdown_barrier(devices, point=parse_coordinates())
        .filter("point is not null")
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .groupBy(
            "cell_degrees",
            cell_lower_bound("longitude").alias("west"),
            cell_lower_bound("latitude").alias("south"),
        )
        .agg(
            F.count("*").alias("devices"),
            F.count_if(F.col("health_status") == UNHEALTHY).alias("unhealthy"),
            F.count_distinct(F.nullif("isp", F.lit(""))).alias("isps"),
        )
    )
