"""As-of, range and overlap joins between device health and other events, without cross joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.functions.times import seconds_interval, time_bucket
from routehealth.operators.health import (
    DEFAULT_RULE,
    HealthRule,
    order_by_device,
    flag_readings,
    filter_health_changes,
)
from routehealth.operators.joins import many_to_many_join, skew_join
from routehealth.operators.ordered import OrderedRows
from routehealth.scratch import materialize

_OPEN_END = 2**63 - 1


def health_at_trace_time(
    hops: DataFrame, readings: DataFrame, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """As-of join each hop to its device's latest reading at the start of the trace.

    Hops and readings are unioned into one timeline per address, and the latest reading is
    forward-filled.
    """
    reading_events = (
        flag_readings(order_by_device(readings, "sent_at"), rule)
        .filter("sent_at is not null")
        .selectExpr(
            "ip", "sent_at as time", "false as is_hop", "seq as id", "health_status"
        )
    )
    hop_events = hops.selectExpr(
        "ip",
        "started_at as time",
        "true as is_hop",
        "trace_id as id",
        "level",
        "rtt_ms",
    )
    timeline = reading_events.unionByName(hop_events, allowMissingColumns=True)
    reading = F.when(~F.col("is_hop"), F.struct("time", "id", "health_status"))
    return (
        OrderedRows(timeline, ["ip"], ["time", "is_hop", "id", "level"])
        .running(maxima={"latest": reading})
        .filter("is_hop")
        .selectExpr(
            "id as trace_id",
            "level",
            "ip",
            "rtt_ms",
            "latest.id as reading_seq",
            "latest.health_status",
        )
    )


def join_readings_near_hops(
    hops: DataFrame,
    readings: DataFrame,
    within_seconds: int,
    on: Sequence[str] = ("ip",),
) -> DataFrame:
    """Join each hop to its device's readings sent within ``within_seconds`` of the trace start.

    The time bucket is part of the join key, so each hop is compared only with the readings in
    its own bucket and the two adjacent ones.
    """
    hop_bucket = time_bucket(F.col("started_at"), within_seconds)
    bucketed_hops = hops.withColumn(
        "slot", F.explode(F.sequence(hop_bucket - 1, hop_bucket + 1))
    )
    bucketed_readings = readings.withColumn(
        "slot", time_bucket(F.col("sent_at"), within_seconds)
    )
    time_diff = F.abs(F.col("sent_at") - F.col("started_at"))
    return many_to_many_join(bucketed_hops, bucketed_readings, [*on, "slot"]).filter(
        time_diff <= seconds_interval(within_seconds)
    )


def count_shared_outages(
    links: DataFrame, readings: DataFrame, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """Count overlapping endpoint outages per distinct link, and how often ``from_ip`` failed first.

    For each outage of the endpoint with fewer outages, look up the other endpoint's cumulative
    number of health changes at the outage's start and end. Changes alternate between failure
    and recovery, so these two counts determine how many outages overlap. The cost for a
    flapping hub is therefore bounded by the outage counts of its neighbours.
    """
    changes = filter_health_changes(flag_readings(order_by_device(readings), rule))
    ordered_changes = OrderedRows(
        changes.select("ip", "seq", "health_status"), ["ip"], ["seq"]
    )
    timeline = ordered_changes.rows.selectExpr(
        "ip", "seq", "false as is_question"
    ).unionByName(_outage_boundaries(links, ordered_changes), allowMissingColumns=True)
    return (
        OrderedRows(timeline, ["ip"], ["seq", "is_question"])
        .running(sums={"changes": F.expr("int(not is_question)")})
        .filter("is_question")
        .groupBy("from_ip", "to_ip", "from_asks")
        .agg(
            F.expr("count_if(is_start and changes & 1 = 1)").alias("began_before"),
            F.expr("sum(if(is_start, -1, 1) * ((changes + 1) div 2))").alias(
                "began_during"
            ),
        )
        .selectExpr(
            "from_ip",
            "to_ip",
            "began_before + began_during as shared_outages",
            "if(from_asks, began_during, began_before) as from_first",
        )
        .filter("shared_outages > 0")
    )


def _outage_boundaries(links: DataFrame, changes: OrderedRows) -> DataFrame:
    """Return outage start and end rows for each link's endpoint with fewer outages.

    The rows are keyed by the other endpoint's ``ip``, so they act as probes into its timeline.
    """
    outage_counts = changes.rows.filter("health_status = 1").groupBy("ip").count()
    for endpoint in ("from", "to"):
        links = skew_join(
            links,
            outage_counts.toDF(f"{endpoint}_ip", f"{endpoint}_outages"),
            f"{endpoint}_ip",
        )
    probe_links = links.withColumn(
        "from_asks", F.expr("from_outages <= to_outages")
    ).withColumn("ip", F.expr("if(from_asks, from_ip, to_ip)"))
    outages = changes.over_neighbours(
        lambda window: {"end_seq": F.lead("seq", 1, _OPEN_END).over(window)}, after=1
    ).filter("health_status = 1")
    return many_to_many_join(outages, materialize(probe_links), ["ip"]).selectExpr(
        "from_ip",
        "to_ip",
        "from_asks",
        "if(from_asks, to_ip, from_ip) as ip",
        "stack(2, true, seq, false, end_seq) as (is_start, seq)",
        "true as is_question",
    )
