"""Streaming job that tracks the share of weak modems in the cable plant from modem messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.graph.hierarchy import Hierarchy
from routehealth.graph.plant import house_seats
from routehealth.jobs.store import open_table
from routehealth.operators.modems import (
    WEAK_SNR_THRESHOLD,
    get_latest_polls,
    classify_modem_health,
    parse_modem_messages,
    get_snr_polls,
    filter_invalid_readings,
    filter_valid_readings,
)
from routehealth.scratch import materialize, materialize_with_metrics
from routehealth.sinks.tables import AppendLog, KeyedTable
from routehealth.sinks.together import run_concurrently
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    for_each_batch,
)

_COUNT_COLUMNS = ("modems", "weak_modems")


def track_plant_health(
    messages: DataFrame,
    devices: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    last_n: int = 3,
    weak_snr: float = WEAK_SNR_THRESHOLD,
) -> RunningJob:
    """Maintain the store's ``plant_health`` table at ``location`` and expose it as a temp view.

    For each of the plant's ``devices``, the table counts the classified modems it serves and how
    many are weak. A batch subtracts its modems' previous state and adds their new state, so only
    deltas are propagated upstream. Out-of-order and duplicate messages are supported; invalid
    ones go to ``<location>/plant_monitor/quarantine``. The plant topology must not change for a
    given location.
    """
    spark = messages.sparkSession
    job_dir = f"{location}/plant_monitor"
    hierarchy = Hierarchy(devices.select("device_id", "next_device_id"))
    house_devices = materialize(house_seats(devices))
    modem_table = KeyedTable(spark, f"{job_dir}/modems", ["equip_addr"])
    quarantine = AppendLog(spark, f"{job_dir}/quarantine")
    health_table = open_table(spark, location, "plant_health")
    health_table.create(
        _with_weak_share(devices.selectExpr("device_id", "0L modems", "0L weak_modems"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    has_nonzero_delta = "modems != 0 or weak_modems != 0"

    def update_modem_state(valid_readings: DataFrame, label: str) -> DataFrame:
        polls = get_snr_polls(valid_readings)
        if modem_table.exists(without=label):
            previous_state = modem_table.read_matching(valid_readings, without=label)
            polls = polls.unionByName(
                previous_state.select("equip_addr", F.inline("recent"))
            )
            valid_readings = valid_readings.unionByName(
                previous_state.select(*valid_readings.columns)
            )
        health = classify_modem_health(polls, last_n, weak_snr)
        return modem_table.upsert(
            get_latest_polls(valid_readings).join(health, "equip_addr", "left"), label
        )

    def to_signed_counts(state: DataFrame, sign: int) -> DataFrame:
        classified = state.filter("health_status is not null and hse_id is not null")
        return classified.selectExpr(
            "hse_id", f"{sign} modems", f"{sign} * health_status weak_modems"
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = materialize(parse_modem_messages(batch), spark)
        new_state, _ = run_concurrently(
            spark,
            lambda: update_modem_state(filter_valid_readings(readings), label),
            lambda: quarantine.append(filter_invalid_readings(readings), label),
        )
        deltas = to_signed_counts(new_state, 1).union(
            to_signed_counts(modem_table.read_matching(new_state, without=label), -1)
        )
        house_deltas = (
            deltas.groupBy("hse_id").agg(*sum_exprs).filter(has_nonzero_delta)
        )
        device_deltas, metrics = materialize_with_metrics(
            house_deltas.join(house_devices, "hse_id"), seats=F.count("*")
        )
        if metrics["seats"]:
            upstream_deltas = hierarchy.roll_up(
                device_deltas, dict.fromkeys(_COUNT_COLUMNS, F.sum)
            ).filter(has_nonzero_delta)
            upstream_deltas = materialize(
                upstream_deltas.select("device_id", *_COUNT_COLUMNS)
            )
            previous_counts = health_table.read_matching(
                upstream_deltas, without=label
            ).select(*upstream_deltas.columns)
            new_counts = (
                previous_counts.union(upstream_deltas)
                .groupBy("device_id")
                .agg(*sum_exprs)
            )
            health_table.upsert(_with_weak_share(new_counts), label)

    def read_output() -> DataFrame:
        health_table.read().createOrReplaceTempView("plant_health")
        return spark.table("plant_health")

    return RunningJob(
        for_each_batch(messages, job_dir, process_batch, trigger), read_output
    )


def _with_weak_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "weak_share", F.zeroifnull(F.try_divide("weak_modems", "modems"))
    )
