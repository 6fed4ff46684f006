"""Streaming ingestion of raw messages and hop logs into landing tables."""

from pyspark.sql import DataFrame, SparkSession

from routehealth.operators.hop_logs import parse_hop_lines
from routehealth.sinks.tables import AppendLog
from routehealth.sources.messages import filter_by_topics
from routehealth.sources.text import number_lines, read_hop_stream
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    append_rows,
    for_each_batch,
)


def land_messages(
    messages: DataFrame,
    topics: str,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append the raw payloads of the comma-separated ``topics`` to ``<location>/messages``."""
    topic_messages = filter_by_topics(messages, topics).select(
        "seq", "topic", "payload"
    )
    return append_rows(topic_messages, location, "messages", trigger)


def land_hop_logs(
    spark: SparkSession,
    folder: str,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    packed: bool = False,
) -> RunningJob:
    """Parse each log file that arrives in ``folder`` and append its hops to ``<location>/hops``."""
    hop_log = AppendLog(spark, f"{location}/hops")

    def process_batch(batch: DataFrame, label: str) -> None:
        hop_log.append(parse_hop_lines(number_lines(batch, packed)), label)

    query = for_each_batch(
        read_hop_stream(spark, folder), location, process_batch, trigger
    )
    return RunningJob(query, hop_log.read)
