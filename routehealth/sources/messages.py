"""Streaming sources for telemetry messages and other incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routehealth.schemas import LOGGED_MESSAGE_SCHEMA

KAFKA_PREFIX = "kafka://"
EARLIEST = "earliest"


def parse_topics(topics: str) -> list[str]:
    """Split and deduplicate a comma-separated topic list. Names are used verbatim."""
    topic_names = list(dict.fromkeys(name for name in topics.split(",") if name))
    if not topic_names:
        raise ValueError("the topic list names no topic")
    return topic_names


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder."""
    return spark.readStream.schema(schema).parquet(str(folder))


def filter_by_topics(messages_df: DataFrame, topics: str) -> DataFrame:
    """Filter messages to those whose topic is in the comma-separated ``topics`` list."""
    return messages_df.filter(F.col("topic").isin(parse_topics(topics)))


def from_kafka_records(records_df: DataFrame, topics: str) -> DataFrame:
    """Convert Kafka records from the comma-separated ``topics`` to the message schema.

    Offsets are not unique across topics and partitions, so ``seq`` is a unique 38-digit sort key
    built from the timestamp, topic, partition and offset, in that order. It matches arrival
    order if the topics' ``message.timestamp.type`` is ``LogAppendTime``.
    """
    topic_names = sorted(parse_topics(topics))
    seq_parts = [
        (F.greatest(F.unix_millis("timestamp"), F.lit(0)), 13),
        (F.array_position(F.lit(topic_names), F.col("topic")), 4),
        (F.col("partition"), 5),
        (F.col("offset"), 16),
    ]
    seq_digits = F.concat(
        *[F.lpad(part.cast("string"), width, "0") for part, width in seq_parts]
    )
    return records_df.withColumn("seq", seq_digits.cast("decimal(38,0)")).selectExpr(
        "seq",
        "topic",
        "cast(key as string) as msg_key",
        "timestamp_ntz '1970-01-01 00:00:00' + unix_micros(timestamp) * interval 1 microsecond"
        " as sent_at",
        "cast(value as string) as payload",
        "partition as log_partition",
        "offset as log_offset",
    )


def build_kafka_options(
    source: str, topics: str, start: str = EARLIEST
) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_PREFIX),
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": start,
    }


def read_message_stream(
    spark: SparkSession, source: str, topics: str, start: str = EARLIEST, **options: str
) -> DataFrame:
    """Subscribe to comma-separated topics, forwarding ``options`` to Spark's stream reader.

    ``source`` is either a landing folder of Parquet message files, or ``kafka://`` followed by a
    broker list, which requires Spark's Kafka connector. ``start`` sets where the first run
    begins: ``earliest``, a ``seq`` for a folder, or any ``startingOffsets`` value for Kafka.
    """
    if str(source).startswith(KAFKA_PREFIX):
        reader = spark.readStream.format("kafka").options(
            **build_kafka_options(source, topics, start)
        )
        return from_kafka_records(reader.load(**options), topics)
    if start != EARLIEST and not start.isdecimal():
        raise ValueError(f"a folder starts at {EARLIEST} or at a seq, not at {start!r}")
    reader = spark.readStream.schema(LOGGED_MESSAGE_SCHEMA).options(**options)
    messages_df = filter_by_topics(reader.parquet(str(source)), topics)
    return (
        messages_df
        if start == EARLIEST
        else messages_df.filter(F.col("seq") >= int(start))
    )
