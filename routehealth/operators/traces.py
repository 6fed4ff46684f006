"""Parse captured traceroute output into hops, target hosts and timeouts.

Each capture is one row, so its hops are parsed and numbered within that row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from routehealth.functions import json_text
from routehealth.functions.addresses import (
    HOME_ADDRESS,
    alias_home_gateway,
    hops_to_links,
)
from routehealth.functions.text import (
    parse_milliseconds,
    ascii_lower,
    join_pipe_fields,
    trimmed,
)
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.locations import enrich_geo
from routehealth.operators.ordered import OrderedRows
from routehealth.schemas import HOP_FIELDS

# Patterns for a traceroute output line: the first text in parentheses, the first response
# time, and a probe that timed out.
_ADDRESS_PATTERN = r"\A[^(]*+(\([^)]*+\))"
_RESPONSE_TIME_PATTERN = r"(?<![0-9.])[0-9.]++ ms"
_TIMEOUT_PATTERN = r"\A[0-9]++ *+\*[ *]*+\z"

_HOSTS = json_text.json_field_name("hosts")
_HOST = json_text.json_field_name("host")
# Keep entries as JSON strings at first, so a malformed later entry cannot invalidate the first.
REQUEST_SCHEMA = StructType([StructField(_HOSTS, ArrayType(StringType()))])
ENTRY_SCHEMA = StructType([StructField(_HOST, StringType())])


def deduplicate_traces(captures: DataFrame) -> DataFrame:
    """Deduplicate captures by ``trace_id``. In a stream this applies across micro-batches."""
    return captures.dropDuplicates(["trace_id"])


def extract_target_host(traces: DataFrame) -> DataFrame:
    """Add ``host`` from the request's first entry, or null if it is not a non-empty string."""
    request = json_text.parse_json_object(F.col("request_json"), REQUEST_SCHEMA)
    entry = F.from_json(F.get(request[_HOSTS], 0), ENTRY_SCHEMA)
    host = F.nullif(json_text.extract_text_value(F.col("host")), F.lit(""))
    return with_pushdown_barrier(traces, host=entry[_HOST]).withColumn("host", host)


def extract_hops(traces: DataFrame) -> DataFrame:
    """Parse ``trace_text`` into ``hops``: the ``(ip, response_time)`` of each line with both."""
    responses = F.filter(F.transform(_lines(), _parse_probe_response), _is_hop)
    hops = F.transform(
        responses, lambda hop: hop.withField("ip", _extract_address(hop))
    )
    return with_pushdown_barrier(traces, hops=hops).drop("trace_text")


def number_hops(traces: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``hops`` into one row per hop, with its ``level`` and ``rtt_ms``.

    Levels number the lines with a response, starting at 1. They differ from the printed hop
    numbers: timeouts are skipped, and each additional responder gets its own level. With
    ``keep_empty``, a trace without hops yields one row with null hop fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    other_columns = [name for name in traces.columns if name != "hops"]
    return (
        traces.select(*other_columns, explode("hops").alias("place", "hop"))
        .selectExpr(*other_columns, "place + 1 as level", "hop.*")
        .withColumn("rtt_ms", parse_milliseconds(F.col("response_time")))
    )


def build_trace_hops(captures: DataFrame) -> DataFrame:
    """Return the numbered hops of every distinct trace."""
    return number_hops(extract_hops(deduplicate_traces(captures)))


def extract_last_hop(traces: DataFrame) -> DataFrame:
    """Replace ``hops`` with the hop count, as ``level``, and the fields of the last hop."""
    last_hop = F.try_element_at("hops", F.lit(-1))
    return traces.withColumns(
        {
            "level": F.size("hops"),
            "ip": last_hop["ip"],
            "response_time": last_hop["response_time"],
            "rtt_ms": parse_milliseconds(last_hop["response_time"]),
        }
    ).drop("hops")


def render_trace_payloads(traces: DataFrame, locations: DataFrame) -> DataFrame:
    """Render each trace's geolocated hops as one ``payload`` of hop log lines."""
    hops = enrich_geo(number_hops(traces, keep_empty=True), locations)
    line = F.concat(join_pipe_fields(*HOP_FIELDS), F.lit("\n")).alias("line")
    lines = F.sort_array(
        F.collect_list(F.when(F.isnotnull("level"), F.struct("level", line)))
    )
    return hops.groupBy("trace_id", "host").agg(
        F.count("level").cast("int").alias("hop_count"),
        F.array_join(lines["line"], "").alias("payload"),
    )


def count_traced_routes(traces: DataFrame, home: str = HOME_ADDRESS) -> DataFrame:
    """Count the ``traces`` for each distinct route ``topology``."""
    topology = F.array_join(F.array_remove(_build_path(home), ""), "|")
    routes = with_pushdown_barrier(traces, topology=topology).filter("topology != ''")
    return routes.groupBy("topology").agg(F.count("*").alias("traces"))


def summarize_traced_links(traces: DataFrame, home: str = HOME_ADDRESS) -> DataFrame:
    """Return each link with its trace count and the earliest and latest trace start times."""
    return (
        with_pushdown_barrier(traces, path=_build_path(home))
        .select("started_at", F.inline(hops_to_links(F.col("path"))))
        .groupBy("from_ip", "to_ip")
        .agg(
            F.count("*").alias("traces"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def summarize_targets(traces: DataFrame) -> DataFrame:
    """Aggregate path diversity, hop counts and loops per host, ignoring traces without hops."""
    return (
        traces.filter("host is not null and size(hops) > 0")
        .groupBy(ascii_lower("host").alias("host"), F.col("hops.ip").alias("path"))
        .agg(F.count("*").alias("taken"))
        .groupBy("host")
        .agg(
            F.sum("taken").alias("traces"),
            F.count("*").alias("paths"),
            F.expr("count(distinct element_at(path, -1)) as last_hops"),
            F.expr("min(size(path)) as min_hops"),
            F.expr("max(size(path)) as max_hops"),
            F.expr("sum(if(array_distinct(path) = path, 0, taken)) as looping_traces"),
            F.expr("max(taken) / sum(taken) as top_path_share"),
        )
    )


def detect_route_changes(traces: DataFrame) -> DataFrame:
    """Return traces whose path differs from the previous one for the same collector and host."""
    paths = (
        traces.filter("host is not null and size(hops) > 0")
        .withColumns({"host": ascii_lower("host"), "path": F.col("hops.ip")})
        .select("trace_id", "collector_id", "host", "started_at", "path")
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("trace_id", "path")
        }

    hop_matches = F.zip_with(
        "previous_path", "path", lambda old, new: old.eqNullSafe(new)
    )
    partition_keys = ["collector_id", "host"]
    order_by = ["started_at", "trace_id"]
    return (
        OrderedRows(paths, partition_keys, order_by)
        .over_neighbours(build_lag_columns, before=1)
        .filter("previous_path != path")
        .withColumn("diverges_at", F.array_position(hop_matches, False).cast("int"))
        .selectExpr(
            "trace_id",
            *partition_keys,
            "previous_trace_id",
            "diverges_at",
            "get(previous_path, diverges_at - 1) as old_ip",
            "get(path, diverges_at - 1) as new_ip",
        )
    )


def count_timeouts_by_device(traces: DataFrame) -> DataFrame:
    """Count timed-out probes per device, attributing each to the last hop that responded.

    A trace that ends in a timeout counts toward ``dead_ends`` for its last responding device.
    """
    lines = traces.select("trace_id", F.posexplode(_lines()).alias("line_no", "line"))
    answer = F.col("answer")
    events = with_pushdown_barrier(
        lines, answer=_parse_probe_response(F.col("line"))
    ).select(
        "trace_id",
        "line_no",
        F.when(_is_hop(answer), _extract_address(answer)).alias("ip"),
        (~_is_hop(answer) & trimmed("line").rlike(_TIMEOUT_PATTERN)).alias("timed_out"),
    )
    # Each window partition holds only the lines of a single capture.
    trace_window = Window.partitionBy("trace_id").orderBy("line_no")
    return (
        events.filter("ip is not null or timed_out")
        .select(
            "timed_out",
            F.last("ip", ignorenulls=True).over(trace_window).alias("ip"),
            F.isnull(F.lead("line_no").over(trace_window)).alias("ends_trace"),
        )
        .filter("ip is not null")
        .groupBy("ip")
        .agg(
            F.count_if(~F.col("timed_out")).alias("visits"),
            F.count_if("timed_out").alias("timeouts_after"),
            F.count_if(F.col("timed_out") & F.col("ends_trace")).alias("dead_ends"),
        )
    )


def _lines() -> Column:
    return F.split(F.coalesce("trace_text", F.lit("")), "\n")


def _parse_probe_response(line: Column) -> Column:
    return F.struct(
        F.regexp_extract(line, _ADDRESS_PATTERN, 1).alias("ip"),
        F.regexp_extract(line, _RESPONSE_TIME_PATTERN, 0).alias("response_time"),
    )


def _is_hop(answer: Column) -> Column:
    return (answer["ip"] != "") & (answer["response_time"] != "")


def _extract_address(answer: Column) -> Column:
    return F.replace(F.replace(answer["ip"], F.lit("(")), F.lit(")"))


def _build_path(home: str) -> Column:
    return F.transform("hops", lambda hop: alias_home_gateway(hop["ip"], home))
