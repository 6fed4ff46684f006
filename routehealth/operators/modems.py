"""Parse, validate, deduplicate and aggregate polls from cable modem exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehealth.functions.text import finite_or_null, split_pipe_fields
from routehealth.functions.times import time_bucket
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.ordered import OrderedRows
from routehealth.schemas import EQUIPMENT_TYPES, CORRUPT_RECORD_COLUMN

SNR = "equip_stats_snr_val"
TX = "equip_stats_tx_val"
RX = "equip_stats_rx_val"
POLL_TIME_COLUMN = "equip_stats_dtm_gmt"
COUNTER_COLUMNS = {
    "t3_errors": "equip_stats_t3_val",
    "fec_errors": "equip_stats_fec_val",
}
GAUGE_COLUMNS = [
    name for name, data_type in EQUIPMENT_TYPES.items() if data_type == "double"
]
POLL_FIELDS = [
    name for name in EQUIPMENT_TYPES if name not in ("equip_addr", POLL_TIME_COLUMN)
]

# A modem is weak below this signal-to-noise ratio, in dB.
WEAK_SNR_THRESHOLD = 25

# Poll timestamp format: MM/dd/yy HH:mm.
_POLL_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"
_TIEBREAK_COLUMNS = [SNR, *[name for name in POLL_FIELDS if name != SNR]]
_MINUTES_PER_DAY = 1440


def parse_modem_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` of 25 pipe-delimited values into a typed row. Empty values become null.

    If the field count is wrong or a cast fails, ``CORRUPT_RECORD_COLUMN`` holds the raw payload.
    """
    indexed_fields = enumerate(EQUIPMENT_TYPES)
    raw_values = {
        name: F.nullif(F.get("fields", index), F.lit(""))
        for index, name in indexed_fields
    }
    typed_values = {
        name: raw_value.try_cast(EQUIPMENT_TYPES[name])
        for name, raw_value in raw_values.items()
    }
    cast_failures = [
        raw_values[name].isNotNull() & F.isnull(name) for name in EQUIPMENT_TYPES
    ]
    is_malformed = F.greatest(F.size("fields") != len(EQUIPMENT_TYPES), *cast_failures)
    return (
        messages.select(F.coalesce("payload", F.lit("")).alias("payload"))
        .withColumn("fields", split_pipe_fields("payload"))
        .withColumns(typed_values)
        .select(
            *EQUIPMENT_TYPES,
            F.when(is_malformed, F.col("payload")).alias(CORRUPT_RECORD_COLUMN),
        )
    )


def validate_readings(readings: DataFrame) -> DataFrame:
    """Add ``polled_at``, and an ``error`` for rows that are malformed or lack an address or time."""
    month, day, year, hour, minute = (
        F.substring(POLL_TIME_COLUMN, start, 2).try_cast("int")
        for start in (1, 4, 7, 10, 13)
    )
    timestamp = F.try_make_timestamp_ntz(
        year + 2000, month, day, hour, minute, F.lit(0)
    )
    timestamped = with_pushdown_barrier(
        readings,
        polled_at=F.when(F.col(POLL_TIME_COLUMN).rlike(_POLL_TIME_PATTERN), timestamp),
    )
    is_malformed = (
        F.isnotnull(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in readings.columns
        else F.lit(False)
    )
    error = (
        F.when(is_malformed, "malformed")
        .when(F.expr("equip_addr is null or equip_addr = ''"), "no address")
        .when(F.isnull("polled_at"), "no valid time")
    )
    return timestamped.withColumn("error", error)


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return valid rows, replacing the raw time with ``polled_at`` and non-finite gauges with null."""
    columns = [
        "polled_at" if name == POLL_TIME_COLUMN else name for name in EQUIPMENT_TYPES
    ]
    return (
        validate_readings(readings)
        .filter("error is null")
        .withColumns({name: finite_or_null(F.col(name)) for name in GAUGE_COLUMNS})
        .select(*columns)
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, with the rejection reason in ``error``."""
    return validate_readings(readings).filter("error is not null").drop("polled_at")


def deduplicate_polls(
    valid_readings: DataFrame, columns: Sequence[str] = POLL_FIELDS
) -> DataFrame:
    """Deduplicate to one row per modem and minute, returning the keys and ``columns``.

    Keeps the first row ordered by SNR, then by the other columns in file order, with nulls last.
    """
    return _first_row_per_key(valid_readings, ["equip_addr", "polled_at"], [], columns)


def get_latest_polls(
    valid_readings: DataFrame, columns: Sequence[str] = POLL_FIELDS
) -> DataFrame:
    """Return ``columns`` of each modem's latest poll."""
    return _first_row_per_key(
        valid_readings, ["equip_addr"], [F.desc("polled_at")], columns
    )


def get_snr_polls(valid_readings: DataFrame) -> DataFrame:
    """Return the minimum SNR per modem and minute, dropping polls without an SNR."""
    min_snr_polls = valid_readings.groupBy("equip_addr", "polled_at").agg(
        F.min(SNR).alias(SNR)
    )
    return min_snr_polls.filter(F.isnotnull(SNR))


def _first_row_per_key(
    valid_readings: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    # Tie-breakers after the last requested column cannot change the result, so they are pruned.
    tiebreakers = _TIEBREAK_COLUMNS[: max(map(_TIEBREAK_COLUMNS.index, columns)) + 1]
    window = Window.partitionBy(*keys).orderBy(
        *order_by, *map(F.asc_nulls_last, tiebreakers)
    )
    first_rows = valid_readings.withColumn("place", F.row_number().over(window)).filter(
        "place = 1"
    )
    return first_rows.select("equip_addr", "polled_at", *columns)


def classify_modem_health(
    valid_readings: DataFrame, last_n: int = 3, weak_snr: float = WEAK_SNR_THRESHOLD
) -> DataFrame:
    """Classify each modem by the mean SNR of its ``last_n`` polls, which are listed in ``recent``."""
    recency_window = Window.partitionBy("equip_addr").orderBy(F.desc("polled_at"))
    return (
        get_snr_polls(valid_readings)
        .withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= last_n)
        .groupBy("equip_addr")
        .agg(
            F.count("*").cast("int").alias("poll_count"),
            F.max("polled_at").alias("last_polled_at"),
            F.avg(SNR).alias("avg_snr"),
            (F.round(F.avg(SNR), 6) < weak_snr).cast("int").alias("health_status"),
            F.sort_array(F.collect_list(F.struct("polled_at", SNR))).alias("recent"),
        )
    )


def summarize_daily_signal(
    valid_readings: DataFrame, weak_snr: float = WEAK_SNR_THRESHOLD
) -> DataFrame:
    """Aggregate signal quality per CMTS, fibre node and day."""
    group_keys = ["cmts_name", "node", "poll_day"]
    min_max_aggs = {
        "min_snr": (F.min, SNR),
        "max_tx": (F.max, TX),
        "min_rx": (F.min, RX),
    }
    per_modem = (
        deduplicate_polls(valid_readings, ["cmts_name", "node", SNR, TX, RX])
        .fillna("", ["cmts_name", "node"])
        .withColumn("poll_day", F.col("polled_at").cast("date"))
        .groupBy(*group_keys, "equip_addr")
        .agg(
            F.count("*").alias("polls"),
            F.sum(SNR).alias("snr_sum"),
            F.count(SNR).alias("snr_count"),
            *[
                agg_fn(gauge).alias(name)
                for name, (agg_fn, gauge) in min_max_aggs.items()
            ],
        )
    )
    return per_modem.groupBy(*group_keys).agg(
        F.sum("polls").alias("polls"),
        F.count("*").alias("modems"),
        F.count_if(F.col("min_snr") < weak_snr).alias("weak_modems"),
        F.try_divide(F.sum("snr_sum"), F.sum("snr_count")).alias("avg_snr"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in min_max_aggs.items()],
    )


def compute_daily_errors(valid_readings: DataFrame) -> DataFrame:
    """Convert cumulative error counters into error counts per modem and day.

    A decrease is treated as a counter reset, so the new value is used as the delta.
    Null and negative values are skipped.
    """
    counters = deduplicate_polls(
        valid_readings, list(COUNTER_COLUMNS.values())
    ).withColumns(
        {
            counter: F.expr(f"if({counter} >= 0, {counter}, null)")
            for counter in COUNTER_COLUMNS.values()
        }
    )
    timestamped_counters = {
        f"last_{counter}": F.when(F.isnotnull(counter), F.struct("polled_at", counter))
        for counter in COUNTER_COLUMNS.values()
    }
    totals, is_reset = [], F.lit(False)
    for name, counter in COUNTER_COLUMNS.items():
        value = F.col(counter)
        previous = F.col(f"last_{counter}.{counter}")
        delta = F.when(value < previous, value).otherwise(value - previous)
        totals.append(F.zeroifnull(F.sum(delta)).alias(name))
        is_reset = is_reset | (value < previous)
    return (
        OrderedRows(counters, ["equip_addr"], ["polled_at"])
        .running(maxima=timestamped_counters, exclusive=True)
        .groupBy("equip_addr", F.col("polled_at").cast("date").alias("poll_day"))
        .agg(*totals, F.count_if(is_reset).alias("restarts"))
    )


def fit_signal_trends(
    valid_readings: DataFrame, min_polls: int = 3, slope_tolerance: float = 1e-6
) -> DataFrame:
    """Fit a least-squares line to each modem's SNR, with the slope in dB per day."""
    # Regress on whole minutes, which doubles represent exactly, unlike fractional days.
    minute = time_bucket(F.col("polled_at"), 60)
    slope = F.regr_slope(SNR, "minute")
    slope_per_day = slope * _MINUTES_PER_DAY
    return (
        get_snr_polls(valid_readings)
        .withColumn("minute", minute)
        .groupBy("equip_addr")
        .agg(
            F.count("*").alias("polls"),
            F.when(F.abs(slope_per_day) < slope_tolerance, 0.0)
            .otherwise(slope_per_day)
            .alias("slope_per_day"),
            (F.avg(SNR) + slope * (F.max("minute") - F.avg("minute"))).alias(
                "fitted_snr"
            ),
        )
        .filter(F.col("polls") >= min_polls)
    )
