"""Coverage, data quality and volume metrics for the telemetry feed."""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.functions.text import digest
from routehealth.functions.times import minute_start, seconds_interval
from routehealth.operators.joins import skew_join
from routehealth.operators.ordered import OrderedRows
from routehealth.scratch import materialize

# 2**14 registers give the distinct count a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def monitoring_coverage(
    readings: DataFrame, inventories: Mapping[str, DataFrame], silence_seconds: int = 60
) -> DataFrame:
    """Reconcile the feed with address inventories, adding a boolean column named after each.

    A device is silent when its latest reading is more than ``silence_seconds`` older than the
    latest reading in the feed.
    """
    sources = [readings.select("ip", "sent_at", F.lit(True).alias("is_reading"))]
    sources += [
        inventory.select("ip", F.lit(True).alias(name))
        for name, inventory in inventories.items()
    ]
    devices = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("ip")
        .agg(
            *[(F.count(name) > 0).alias(name) for name in inventories],
            F.count("is_reading").alias("readings"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    max_sent_at = devices.agg(F.max("last_sent_at")).scalar()
    status = (
        F.when(F.col("readings") == 0, "never_reported")
        .when(
            F.col("last_sent_at") >= max_sent_at - seconds_interval(silence_seconds),
            "reporting",
        )
        .otherwise("silent")
    )
    return devices.filter("ip != ''").withColumn("status", status)


def feed_quality(parsed: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Count messages and data quality issues per topic. ``parsed`` must include rejected messages.

    A reading is *resent* if it duplicates the send time and payload of an earlier one in its
    topic, and *late* if it is more than ``late_seconds`` behind the topic's maximum send time
    so far.
    """
    sent_at = F.expr("if(accepted, sent_at, null) as sent_at")
    messages = parsed.select(
        "topic", "seq", "accepted", sent_at, digest("payload").alias("digest")
    )
    is_late = F.col("newest") - F.col("sent_at") > seconds_interval(late_seconds)
    return (
        OrderedRows(messages, ["topic"], ["seq"])
        .running(maxima={"newest": F.col("sent_at")})
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(not accepted) as rejected"),
            F.expr("count_if(accepted and sent_at is null) as untimed"),
            (F.count("sent_at") - F.count_distinct("sent_at", "digest")).alias(
                "resent"
            ),
            F.count_if(is_late).alias("late"),
        )
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate distinct devices per provider and minute, and per provider overall (null minute).

    The overall estimate merges the per-minute HyperLogLog sketches, so the feed is read once.
    """
    per_minute = (
        readings.filter("sent_at is not null")
        .groupBy("isp", minute_start(F.col("sent_at")).alias("minute_start"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("ip", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return per_minute.groupingSets(
        [["isp", "minute_start"], ["isp"]], "isp", "minute_start"
    ).agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
    )


def find_heavy_hitters(
    readings: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find the addresses that send at least ``min_share`` of a topic's readings.

    Partial aggregation reduces the feed to one count per sender, so exact counts cost no more
    than a sketch would.
    """
    sender_counts = materialize(
        readings.groupBy("topic", "ip").agg(F.count("*").alias("readings"))
    )
    topic_counts = sender_counts.groupBy("topic").agg(
        F.sum("readings").alias("topic_readings")
    )
    return skew_join(sender_counts, topic_counts, "topic").filter(
        F.col("readings") * min_share.denominator
        >= F.col("topic_readings") * min_share.numerator
    )
