"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, length_seconds: int) -> Column:
    """Return the index of the timestamp's ``length_seconds`` bucket, counted from the Unix epoch."""
    return F.floor(
        F.floor(seconds_between(epoch(), timestamp)).cast("bigint") / length_seconds
    )


def minute_start(timestamp: Column) -> Column:
    return timestamp - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), timestamp))
