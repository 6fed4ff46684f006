"""Parse hop logs, group hops into traces, and compute metrics between consecutive hops.

Logs have no trace IDs. Within a file, each hop at level 1 starts a new trace.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from routehealth.functions.addresses import HomeGateway, alias_home_gateway
from routehealth.functions.geo import parse_coordinates, great_circle_km
from routehealth.functions.text import (
    as_integer,
    parse_milliseconds,
    split_pipe_fields,
    trimmed,
)
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import skew_join
from routehealth.operators.ordered import OrderedRows
from routehealth.schemas import HOP_FIELDS, LOCATION_FIELDS


def parse_lines_with_level(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split lines into trimmed columns named by ``field_names``, ignoring extra fields.

    Lines with too few fields or a non-integer ``level``, such as headers, are skipped.
    """
    fields = {
        name: trimmed(F.get("fields", index)) for index, name in enumerate(field_names)
    }
    level = F.when(
        F.size("fields") >= len(field_names), as_integer(fields.pop("level"))
    )
    return (
        with_pushdown_barrier(
            lines.withColumn("fields", split_pipe_fields("line_text")), level=level
        )
        .filter("level is not null")
        .withColumns(fields)
        .select("file_id", "line_no", *field_names)
    )


def parse_hop_lines(lines: DataFrame) -> DataFrame:
    """Parse hop log lines into typed hop records."""
    return parse_lines_with_level(lines, HOP_FIELDS).select(
        "file_id",
        "line_no",
        as_integer(F.col("iteration")).alias("iteration"),
        "level",
        "ip",
        "response_time",
        parse_milliseconds(F.col("response_time")).alias("rtt_ms"),
        *LOCATION_FIELDS,
    )


def alias_home_node(hops: DataFrame, home: HomeGateway = HomeGateway()) -> DataFrame:
    """Alias the home gateway's address at every level, and set its location at level 1."""
    is_home_hop = (F.col("ip") == home.address) & (F.col("level") == 1)
    location_columns = {
        name: F.when(is_home_hop, value).otherwise(F.col(name))
        for name, value in zip(LOCATION_FIELDS, home.location)
    }
    return hops.withColumns(
        {"ip": alias_home_gateway(F.col("ip"), home.address), **location_columns}
    )


def assign_route_ids(hops: DataFrame, *extra_columns: str) -> DataFrame:
    """Assign each hop a ``route_no`` within its file, keeping ``ip`` and ``extra_columns``.

    ``route_no`` is 0 for hops before the file's first level 1 hop.
    """
    route_starts = {"route_no": F.expr("int(level = 1)")}
    numbered = _order_by_file_line(hops, "ip", *extra_columns).running(
        sums=route_starts
    )
    return numbered.withColumn("route_no", F.col("route_no").cast("int"))


def build_routes(hops: DataFrame, *aggregations: Column) -> DataFrame:
    """Concatenate the addresses of each numbered trace in line order, keeping duplicates.

    ``aggregations`` are additional aggregate expressions. Each trace becomes one row, so it must
    fit in one task. This limits the size of a file with no level 1 hop, which is a single trace.
    """
    path = F.sort_array(F.collect_list(F.struct("line_no", "ip")))["ip"]
    return hops.groupBy("file_id", "route_no").agg(
        F.array_join(path, "|").alias("topology"),
        F.count("*").cast("int").alias("hop_count"),
        *aggregations,
    )


def compute_link_latency(hops: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """Return exact nearest-rank ``percentiles`` of the delay that each link adds.

    Samples are first counted per distinct delay, and ranks are running sums of those counts,
    so a link's samples are never collected into a single task.
    """

    def build_link_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "from_ip": F.lag("ip").over(window),
            "delay": F.col("rtt_ms") - F.lag("rtt_ms").over(window),
        }

    link_keys = ["from_ip", "to_ip"]
    delay_counts = (
        _order_by_file_line(hops, "ip", "rtt_ms")
        .over_neighbours(build_link_columns, before=1)
        .filter("level != 1 and from_ip != ip and delay is not null")
        .groupBy("from_ip", F.col("ip").alias("to_ip"), "delay")
        .count()
    )
    ordered_delays = OrderedRows(delay_counts, link_keys, ["delay"])
    sample_counts = ordered_delays.rows.groupBy(*link_keys).agg(
        F.sum("count").alias("samples")
    )
    cumulative_counts = ordered_delays.running(sums={"reached": F.col("count")})
    percentile_columns = [
        F.expr(f"min(if(100 * reached >= {percent:d} * samples, delay, null))").alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return (
        skew_join(cumulative_counts, sample_counts, link_keys)
        .groupBy(*link_keys, "samples")
        .agg(*percentile_columns)
    )


def estimate_provider_latency(hops: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p95 and p99 latency per provider, with relative rank error 1/``accuracy``."""
    quantiles = F.percentile_approx("rtt_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        hops.groupBy("isp")
        .agg(F.count("rtt_ms").alias("samples"), quantiles.alias("ms"))
        .filter("samples > 0")
        .selectExpr(
            "isp", "samples", "ms[0] as p50_ms", "ms[1] as p95_ms", "ms[2] as p99_ms"
        )
    )


def count_provider_handoffs(hops: DataFrame) -> DataFrame:
    """Count handoffs between providers within traces, skipping hops that have no provider."""
    provider = F.when(F.col("isp") != "", F.struct("isp", "ip"))
    return (
        _with_previous_in_trace(_order_by_file_line(hops, "isp", "ip"), provider)
        .filter("isp != '' and previous.isp != isp")
        .groupBy(F.col("previous.isp").alias("from_isp"), F.col("isp").alias("to_isp"))
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("file_id", "route_no").alias("traces"),
            F.count_distinct("previous.ip", "ip").alias("address_pairs"),
        )
    )


def compute_geographic_stretch(hops: DataFrame) -> DataFrame:
    """Compute each trace's ratio of path length to direct distance, using its geolocated hops."""
    point = F.col("point")
    geolocated_line_no = F.when(point.isNotNull(), F.col("line_no"))
    direct_km = great_circle_km(F.col("first"), F.col("last"))
    return (
        _with_previous_in_trace(
            _order_by_file_line(hops, parse_coordinates().alias("point")), point
        )
        .groupBy("file_id", "route_no")
        .agg(
            F.count(point).cast("int").alias("located_hops"),
            F.sum(great_circle_km(F.col("previous"), point)).alias("path_km"),
            F.min_by(point, geolocated_line_no).alias("first"),
            F.max_by(point, geolocated_line_no).alias("last"),
        )
        .withColumn("direct_km", F.when(F.col("located_hops") > 1, direct_km))
        .withColumn("stretch", F.expr("if(direct_km >= 1, path_km / direct_km, null)"))
        .drop("first", "last")
    )


def _order_by_file_line(hops: DataFrame, *columns: Column | str) -> OrderedRows:
    projected = hops.select("file_id", "line_no", "level", *columns)
    return OrderedRows(projected, ["file_id"], ["line_no"])


def _with_previous_in_trace(hops: OrderedRows, value: Column) -> DataFrame:
    """Add ``route_no`` and ``previous``, the last non-null ``value`` earlier in the trace."""
    running_df = hops.running(
        sums={"routes_before": F.expr("int(level = 1)")},
        maxima={
            "start_line": F.expr("if(level = 1, line_no, null)"),
            "seen": F.when(
                value.isNotNull(), F.struct("line_no", value.alias("value"))
            ),
        },
        exclusive=True,
    )
    is_same_trace = F.expr(
        "level != 1 and (start_line is null or seen.line_no >= start_line)"
    )
    return running_df.withColumns(
        {
            "route_no": F.expr("int(routes_before + int(level = 1))"),
            "previous": F.when(is_same_trace, F.col("seen.value")),
        }
    ).drop("routes_before", "start_line", "seen")
