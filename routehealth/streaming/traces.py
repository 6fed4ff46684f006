"""Streaming jobs over captured traces.

Duplicate captures can arrive arbitrarily late, so the deduplication state keeps every trace ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.addresses import HOME_ADDRESS, HomeGateway
from routehealth.functions.times import time_bucket
from routehealth.jobs.store import open_table
from routehealth.operators.correlation import join_readings_near_hops
from routehealth.operators.hop_logs import (
    alias_home_node,
    assign_route_ids,
    build_routes,
)
from routehealth.operators.joins import skew_join
from routehealth.operators.locations import enrich_geo
from routehealth.operators.telemetry import parse_telemetry, to_readings
from routehealth.operators.traces import (
    deduplicate_traces,
    extract_hops,
    extract_target_host,
    summarize_traced_links,
    number_hops,
    build_trace_hops,
    render_trace_payloads,
)
from routehealth.schemas import HOP_FIELDS, SIGNAL_FIELDS
from routehealth.scratch import materialize, materialize_with_metrics
from routehealth.sinks.buckets import BucketedLog
from routehealth.sinks.tables import AppendLog, KeyedTable
from routehealth.sinks.text import deliver_delimited
from routehealth.sinks.together import run_concurrently
from routehealth.sources.text import read_hops
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    for_each_batch,
)

_PAYLOAD_SCHEMA = "trace_id bigint, host string, hop_count int, payload string"
_BAD_REQUEST_SCHEMA = "trace_id bigint, request_json string"
_MATCH_FIELDS = ("trace_id", "level", "seq", "ip", "rtt_ms", *SIGNAL_FIELDS)

SLOTS_PER_BUCKET = 60
# Bucket numbers wrap around after years, which bounds their count even with bogus timestamps.
_NUM_BUCKETS = 2**16


def deliver_trace_requests(
    captures: DataFrame,
    locations: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append each trace's geolocated hop lines to ``<location>/payloads``, exactly once.

    Requests without a host go to ``<location>/bad_requests`` instead. The job's output is the
    union of both, distinguished by ``status``.
    """
    spark = captures.sparkSession
    payload_log = AppendLog(spark, f"{location}/payloads", _PAYLOAD_SCHEMA)
    bad_request_log = AppendLog(spark, f"{location}/bad_requests", _BAD_REQUEST_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        traces = materialize(batch, spark)
        bad_request_log.append(
            traces.filter("host is null").select("trace_id", "request_json"), label
        )
        payload_log.append(
            render_trace_payloads(traces.filter("host is not null"), locations), label
        )

    def read_output() -> DataFrame:
        valid_requests = payload_log.read().withColumn("status", F.lit("ok"))
        bad_requests = bad_request_log.read().withColumn("status", F.lit("bad_request"))
        all_requests = valid_requests.unionByName(
            bad_requests, allowMissingColumns=True
        )
        return all_requests.select("trace_id", "host", "status", "hop_count", "payload")

    traces = extract_hops(extract_target_host(deduplicate_traces(captures)))
    return RunningJob(
        for_each_batch(traces, location, process_batch, trigger), read_output
    )


def discover_routes(
    captures: DataFrame,
    locations: DataFrame,
    payloads: str,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    home: HomeGateway = HomeGateway(),
) -> RunningJob:
    """Write traces as hop log files to ``payloads`` and merge their routes into the store.

    Routes are built by reading those files back, so the store matches what any other consumer
    of that folder would see. Requests without a host go to
    ``<location>/discovery/bad_requests``. The job's output is the topology table, with a flag
    for routes this job added and per-route counts of traces and of hops with a known country.
    """
    spark = captures.sparkSession
    job_dir = f"{location}/discovery"
    topology_table = open_table(spark, location, "device_topology")
    route_stats_table = open_table(spark, location, "route_traces")
    bad_request_log = AppendLog(spark, f"{job_dir}/bad_requests", _BAD_REQUEST_SCHEMA)
    topology_table.create()

    def write_hop_logs(traces: DataFrame, label: str) -> str:
        hops = enrich_geo(
            number_hops(traces.select("trace_id", "iteration", "hops")), locations
        )
        sorted_hops = hops.repartition("trace_id").sortWithinPartitions(
            "trace_id", "level"
        )
        return deliver_delimited(sorted_hops, payloads, HOP_FIELDS, label)

    def merge_routes(hop_log_path: str, label: str) -> None:
        logged_hops = read_hops(spark, hop_log_path).withColumn(
            "located", F.col("country") != ""
        )
        hops = assign_route_ids(alias_home_node(logged_hops, home), "located")
        routes = materialize(
            build_routes(hops, F.count_if("located").alias("located_hops"))
            .filter("topology != ''")
            .selectExpr("topology", "1L as traces", "located_hops")
        )
        existing_routes = topology_table.read_matching(
            routes, without=label
        ).selectExpr("*", "false as unknown")
        route_stats = route_stats_table.upsert(
            routes.unionByName(
                route_stats_table.read_matching(routes, without=label), True
            )
            .unionByName(existing_routes, True)
            .groupBy("topology")
            .agg(
                F.coalesce(F.max("is_new"), F.max("unknown"), F.lit(True)).alias(
                    "is_new"
                ),
                *[F.sum(name).alias(name) for name in ("traces", "located_hops")],
            ),
            label,
        )
        topology_table.upsert(
            route_stats.join(existing_routes, "topology", "left_anti").select(
                "topology"
            ),
            label,
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        traces = materialize(batch, spark)
        bad_requests = traces.filter("host is null").select("trace_id", "request_json")
        run_concurrently(
            spark,
            lambda: bad_request_log.append(bad_requests, label),
            lambda: merge_routes(
                write_hop_logs(traces.filter("host is not null"), label), label
            ),
        )

    def read_output() -> DataFrame:
        routes = topology_table.read().join(
            route_stats_table.read(), "topology", "left"
        )
        return routes.fillna({"is_new": False, "traces": 0, "located_hops": 0})

    traces = extract_hops(extract_target_host(deduplicate_traces(captures)))
    return RunningJob(
        for_each_batch(traces, job_dir, process_batch, trigger), read_output
    )


def register_links(
    captures: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    home: str = HOME_ADDRESS,
) -> RunningJob:
    """Upsert every traced link into ``<location>/links``, with when it was first and last seen."""
    link_table = KeyedTable(
        captures.sparkSession, f"{location}/links", ["from_ip", "to_ip"]
    )
    links = summarize_traced_links(extract_hops(deduplicate_traces(captures)), home)
    query = for_each_batch(
        links, location, link_table.upsert, trigger, output_mode="update"
    )
    return RunningJob(query, link_table.read)


def match_slow_hops(
    captures: DataFrame,
    messages: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    slow_ms: float = 100,
    within_seconds: int = 60,
) -> RunningJob:
    """Interval-join slow hops to their device's readings and append to ``<location>/matches``.

    Either side can be arbitrarily late, so both are buffered in a Parquet log rather than the
    state store, which could never evict a row. The log is bucketed by time, and a batch only
    reads the buckets it can match in. The join takes several passes, so readings are filtered
    once beforehand to those close in time to a slow hop.
    """
    spark = captures.sparkSession
    hops = build_trace_hops(captures).filter(F.col("rtt_ms") > slow_ms)
    hops = hops.select("trace_id", "level", "ip", "rtt_ms", "started_at")
    readings = to_readings(parse_telemetry(messages, "drop"), "sent_at").dropna(
        subset="sent_at"
    )
    events = hops.unionByName(readings, allowMissingColumns=True).withColumn(
        "slot", time_bucket(F.coalesce("started_at", "sent_at"), within_seconds)
    )
    events = events.withColumn("bucket", _bucket_for_slot())
    event_log = BucketedLog(spark, f"{location}/events", events.schema)
    match_log = AppendLog(spark, f"{location}/matches")

    def process_batch(batch: DataFrame, label: str) -> None:
        new_events = materialize(batch.dropna(subset="slot"), spark)
        time_ranges = new_events.agg(*_time_range_aggregates()).first()
        event_log.append(new_events, time_ranges["own"], label)
        stored_events = event_log.read(
            {*time_ranges["before"], *time_ranges["own"], *time_ranges["after"]},
            without=label,
        )

        def union_with_stored_events(slot_range: list[int | None]) -> DataFrame:
            stored_in_range = stored_events.filter(F.col("slot").between(*slot_range))
            return new_events.selectExpr("*", "true as is_new").union(
                stored_in_range.selectExpr("*", "false")
            )

        slow_hops = union_with_stored_events(time_ranges["near_readings"]).filter(
            "trace_id is not null"
        )
        slow_hops = materialize(slow_hops.select(*hops.columns, "slot", "is_new"))
        # Stored hops were already joined with stored readings, so they only match new readings.
        is_new_key_expr = (
            "explode(if(is_new, array(false, true), array(true))) as is_new"
        )
        keyed_hops = slow_hops.selectExpr(*hops.columns, "slot", is_new_key_expr)
        join_keys = keyed_hops.selectExpr(
            "ip", "is_new", "explode(sequence(slot - 1, slot + 1)) as slot"
        )
        candidate_readings = union_with_stored_events(time_ranges["near_hops"]).filter(
            "seq is not null"
        )
        candidate_readings = candidate_readings.select(
            *readings.columns, "slot", "is_new"
        )
        nearby_readings, metrics = materialize_with_metrics(
            skew_join(
                candidate_readings, join_keys.distinct(), join_keys.columns, "left_semi"
            ),
            slots=_matching_slot_range("sent_at"),
        )
        keyed_hops = keyed_hops.filter(F.col("slot").between(*metrics["slots"]))
        matches = join_readings_near_hops(
            keyed_hops, nearby_readings, within_seconds, on=["ip", "is_new"]
        )
        match_log.append(matches.select(*_MATCH_FIELDS), label)

    return RunningJob(
        for_each_batch(events, location, process_batch, trigger), match_log.read
    )


def _time_range_aggregates() -> list[Column]:
    """Return aggregates for the buckets and slot ranges in which a batch's events can match."""
    slot_offsets = {"before": -1, "own": 0, "after": 1}
    return [
        *[
            F.collect_set(_bucket_for_slot(offset)).alias(name)
            for name, offset in slot_offsets.items()
        ],
        _matching_slot_range("started_at").alias("near_hops"),
        _matching_slot_range("sent_at").alias("near_readings"),
    ]


def _matching_slot_range(time_column: str) -> Column:
    """Return ``[min slot - 1, max slot + 1]`` of events with ``time_column``, or nulls if none."""
    slot = F.when(F.isnotnull(time_column), F.col("slot"))
    return F.array(F.min(slot) - 1, F.max(slot) + 1)


def _bucket_for_slot(slot_offset: int = 0) -> Column:
    return F.pmod(
        F.floor((F.col("slot") + slot_offset) / SLOTS_PER_BUCKET), F.lit(_NUM_BUCKETS)
    )
