"""Per-device state that the health streams persist between micro-batches.

Spark's per-key stateful operators send all of a key's rows in a batch to one task, and the feed
is heavily skewed: one address can account for a third of it. State is therefore stored in a
table with one small row per device. Each batch prepends the stored readings to its own and runs
the same operators as a batch job, which split hot keys and stay in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routehealth.operators.health import HealthRule, get_latest_device_state
from routehealth.operators.ordered import OrderedRows
from routehealth.operators.telemetry import (
    parse_telemetry,
    extract_sender_ip,
    to_readings,
)
from routehealth.schemas import SIGNAL_FIELDS
from routehealth.sinks.tables import KeyedTable

# Stored readings sort before the current batch's readings, regardless of sequence number.
BATCH_ORDER = ("is_new", "seq")


class DeviceStateStore:
    """Stores each device's recent readings, health and latest values of the ``carry`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: HealthRule,
        carry: Sequence[str] = (),
    ):
        self.table = KeyedTable(spark, f"{location}/state", ["ip"])
        self._rule = rule
        self._carry = list(carry)

    def recall(self, messages: DataFrame, label: str) -> DataFrame:
        """Union a batch's readings (flagged ``is_new``) with its devices' stored readings."""
        sender_ips = messages.select(extract_sender_ip().alias("ip"))
        return self.with_remembered(
            parse_telemetry(messages, "drop"), sender_ips, label
        )

    def with_remembered(
        self, parsed: DataFrame, devices: DataFrame, label: str
    ) -> DataFrame:
        """Like :meth:`recall`, but for already parsed readings sent by ``devices``."""
        new_readings = to_readings(parsed, *self._carry).selectExpr(
            "*", "true as is_new"
        )
        if not self.table.exists(without=label):
            return new_readings
        stored_readings = (
            self.table.read_matching(devices, without=label)
            .select("ip", F.inline("recent"))
            .selectExpr("ip", "-age as seq", *SIGNAL_FIELDS, "false as is_new")
        )
        return new_readings.unionByName(stored_readings, allowMissingColumns=True)

    def recall_in_order(self, messages: DataFrame, label: str) -> OrderedRows:
        return OrderedRows(self.recall(messages, label), ["ip"], BATCH_ORDER)

    def summarise(self, readings: DataFrame) -> DataFrame:
        """Aggregate stored and new readings into one state row per device with a new reading."""
        state_columns = ["avg_strength", "avg_noise", "health_status", "recent"]
        latest_state = get_latest_device_state(
            readings, self._rule, BATCH_ORDER
        ).filter("is_new")
        return latest_state.select("ip", *self._carry, *SIGNAL_FIELDS, *state_columns)

    def remember(self, readings: DataFrame, label: str) -> DataFrame:
        """Upsert and return the new state of the batch's devices."""
        return self.table.upsert(self.summarise(readings), label)

    def advance(self, messages: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Apply a batch to the state and return its devices' previous and new state rows."""
        new_state = self.remember(self.recall(messages, label), label)
        return self.table.read_matching(new_state, without=label), new_state
