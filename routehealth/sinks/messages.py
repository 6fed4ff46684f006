"""Outbox and Kafka sinks for encoded messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.sinks.tables import AppendLog


def publish_to_outbox(messages_df: DataFrame, location: str, label: str) -> DataFrame:
    """Append messages to an outbox folder, once per ``label``, and return the stored batch."""
    return AppendLog(messages_df.sparkSession, location).append(messages_df, label)


def to_kafka_records(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka records, keyed so that each device maps to one partition."""
    return messages_df.select(
        F.lit(topic).alias("topic"),
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
    )


def publish_to_topic(messages_df: DataFrame, brokers: str, topic: str) -> None:
    """Publish messages to a Kafka topic. Requires Spark's Kafka connector."""
    writer = to_kafka_records(messages_df, topic).write.format("kafka")
    writer.option("kafka.bootstrap.servers", brokers).save()
