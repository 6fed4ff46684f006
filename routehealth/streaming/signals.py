"""Streaming jobs that track signal quality over time for providers and cable modems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.operators.health import FIXED_POINT_SCALE, to_fixed_point
from routehealth.operators.modems import (
    WEAK_SNR_THRESHOLD,
    classify_modem_health,
    get_snr_polls,
    filter_valid_readings,
)
from routehealth.operators.telemetry import parse_telemetry
from routehealth.scratch import materialize
from routehealth.sinks.tables import KeyedTable
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    for_each_batch,
)


def track_signal_windows(
    messages: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    length: str = "10 seconds",
    slide: str = "2 seconds",
) -> RunningJob:
    """Aggregate each provider's signals by sliding ``sent_at`` window into ``<location>/windows``.

    There is no watermark, so a reading updates its windows no matter how late it arrives.
    """
    window_table = KeyedTable(
        messages.sparkSession, f"{location}/windows", ["window_start", "isp"]
    )
    window_stats = (
        parse_telemetry(messages, "drop")
        .withColumns(
            {
                "strength": to_fixed_point("signal_strength"),
                "noise": to_fixed_point("signal_noise"),
            }
        )
        .groupBy(
            F.window("sent_at", length, slide)["start"].alias("window_start"), "isp"
        )
        .agg(
            F.count("*").alias("readings"),
            (F.avg("strength") / FIXED_POINT_SCALE).alias("avg_strength"),
            (F.avg("noise") / FIXED_POINT_SCALE).alias("avg_noise"),
            F.min("signal_strength").alias("min_strength"),
        )
    )
    query = for_each_batch(
        window_stats, location, window_table.upsert, trigger, output_mode="update"
    )
    return RunningJob(query, window_table.read)


def track_modem_health(
    readings: DataFrame,
    location: str,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    last_n: int = 3,
    weak_snr: float = WEAK_SNR_THRESHOLD,
) -> RunningJob:
    """Upsert each modem's health, based on its ``last_n`` polls, into ``<location>/modems``.

    Those polls are stored in the modem's row and merged with each batch's polls by poll time,
    so out-of-order and duplicate rows do not affect the result.
    """
    modem_table = KeyedTable(
        readings.sparkSession, f"{location}/modems", ["equip_addr"]
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        polls = get_snr_polls(filter_valid_readings(batch))
        if modem_table.exists(without=label):
            polls = materialize(polls)
            previous_state = modem_table.read_matching(polls, without=label)
            polls = polls.unionByName(
                previous_state.select("equip_addr", F.inline("recent"))
            )
        modem_table.upsert(classify_modem_health(polls, last_n, weak_snr), label)

    query = for_each_batch(readings, location, process_batch, trigger)
    return RunningJob(query, lambda: modem_table.read().drop("recent"))
