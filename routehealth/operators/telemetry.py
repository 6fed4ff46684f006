"""Parse pipe-delimited telemetry messages into typed readings, and encode rows as messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.functions.text import (
    as_integer,
    as_signal,
    split_pipe_fields,
    join_pipe_fields,
    trimmed,
)
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.schemas import (
    DEVICE_FIELDS,
    LOCATION_FIELDS,
    MESSAGE_FIELDS,
    SIGNAL_FIELDS,
)

ON_ERROR_MODES = ("keep", "drop", "fail")
MAX_IP_LENGTH = 15


def extract_sender_ip() -> Column:
    """Return the IP address in the first field of ``payload``, without parsing the rest."""
    return F.substring_index("payload", "|", 1)


def parse_telemetry(messages: DataFrame, on_error: str = "keep") -> DataFrame:
    """Parse each message's ``payload`` into typed columns, with an initial ``health_status`` of 0.

    A valid message is a *reading*. ``on_error`` controls how invalid messages are handled:
    ``keep`` sets their fields to null and records the reason in ``error``, ``drop`` removes
    them, and ``fail`` fails the job. Supports batch and streaming DataFrames.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {', '.join(ON_ERROR_MODES)}")

    def get_field(name: str) -> Column:
        return F.get("_fields", MESSAGE_FIELDS.index(name))

    parsed = (
        messages.withColumns(
            {"_fields": split_pipe_fields("payload"), "ip": extract_sender_ip()}
        )
        .withColumns(
            {name: get_field(name) for name in (*LOCATION_FIELDS, "level")}
            | {name: trimmed(get_field(name)) for name in SIGNAL_FIELDS}
        )
        .withColumns(
            {"level": as_integer(F.col("level")), "health_status": F.lit(0)}
            | {name: as_signal(F.col(name)) for name in SIGNAL_FIELDS}
        )
    )
    reason = _rejection_reason()
    if on_error == "fail":
        error_message = F.format_string("telemetry message %s: %s", "seq", reason)
        reason = F.when(reason.isNotNull(), F.raise_error(error_message)).cast("string")
    validated = with_pushdown_barrier(parsed, error=reason).drop("_fields")

    is_valid = F.isnull("error")
    if on_error != "keep":
        return validated.filter(is_valid).drop("error")
    masked_fields = {name: F.when(is_valid, F.col(name)) for name in DEVICE_FIELDS}
    return validated.withColumns({**masked_fields, "accepted": is_valid})


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("payload"), "no payload")
        .when(
            F.size("_fields") < len(MESSAGE_FIELDS),
            f"fewer than {len(MESSAGE_FIELDS)} fields",
        )
        .when(~F.length("ip").between(1, MAX_IP_LENGTH), "ip is empty or too long")
        .when(F.isnull("level"), "level is not an integer")
        .when(F.isnull("signal_strength"), "signal_strength is not a number in range")
        .when(F.isnull("signal_noise"), "signal_noise is not a number in range")
    )


def to_readings(telemetry: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns the health rule needs from parsed telemetry, plus ``extra_columns``."""
    return telemetry.select("seq", "ip", *SIGNAL_FIELDS, *extra_columns)


def encode_messages(
    df: DataFrame, columns: Sequence[str] = MESSAGE_FIELDS, key: str = "ip"
) -> DataFrame:
    """Encode each row as a ``(msg_key, payload)`` message of pipe-delimited ``columns``."""
    return df.select(
        F.col(key).cast("string").alias("msg_key"),
        join_pipe_fields(*columns).alias("payload"),
    )
