"""Health classification: a device is unhealthy while its latest readings are weak and noisy.

Signals are summed as fixed-point integers with four decimal places. The sums are exact, so
floating-point error cannot push a mean that equals a threshold across it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from routehealth.operators.ordered import OrderedRows
from routehealth.operators.telemetry import parse_telemetry, to_readings
from routehealth.schemas import DEVICE_FIELDS, SIGNAL_FIELDS
from routehealth.scratch import materialize

HEALTHY, UNHEALTHY = 0, 1
ARRIVAL_ORDER = ("seq",)
FIXED_POINT_SCALE = 10_000


def to_fixed_point(signal: str) -> Column:
    """Convert a signal to fixed point. Its twelve digits are well within double precision."""
    return F.expr(f"bigint(rint(double({signal}) * {FIXED_POINT_SCALE}))")


def violates_thresholds(totals: str, max_strength: object, min_noise: object) -> Column:
    """Return whether the means from the struct column ``totals`` violate both thresholds.

    Each threshold is a number or a column name.
    """
    return F.expr(
        f"{totals}.strength < {max_strength} * {FIXED_POINT_SCALE}L * {totals}.readings"
        f" and {totals}.noise > {min_noise} * {FIXED_POINT_SCALE}L * {totals}.readings"
    )


@dataclass(frozen=True)
class HealthRule:
    """Thresholds for classifying a device as unhealthy.

    A device is unhealthy if its mean strength is below ``max_strength`` and its mean noise is
    above ``min_noise`` over its latest ``last_n`` readings, or all of them if it has fewer.
    """

    last_n: int = 3
    max_strength: int | Decimal = 25
    min_noise: int | Decimal = 65

    def __post_init__(self) -> None:
        if self.last_n < 1:
            raise ValueError("last_n must be at least 1")
        for threshold in (self.max_strength, self.min_noise):
            if not isinstance(threshold, int | Decimal):
                raise TypeError("a limit must be exact: an int or a Decimal")

    def status(self, totals: str = "totals") -> Column:
        """Return the status (1 unhealthy, 0 healthy) for the struct column ``totals``."""
        return violates_thresholds(totals, self.max_strength, self.min_noise).cast(
            "int"
        )


DEFAULT_RULE = HealthRule()


def is_unknown(status: Column) -> Column:
    """Return whether a stored health status is null or neither healthy nor unhealthy."""
    return ~F.coalesce(status.isin(HEALTHY, UNHEALTHY), F.lit(False))


def select_unhealthy_addresses(devices: DataFrame) -> DataFrame:
    return devices.filter(F.col("health_status") == UNHEALTHY).select("ip")


def order_by_device(readings: DataFrame, *also: str) -> OrderedRows:
    """Partition readings by device in arrival order, keeping the extra columns in ``also``."""
    return OrderedRows(to_readings(readings, *also), ["ip"], ARRIVAL_ORDER)


def lag_column_name(name: str, back: int) -> str:
    """Return the name of the column holding ``name`` lagged by ``back`` rows (lead if negative)."""
    return (
        name if back == 0 else f"{name}_{'before' if back > 0 else 'after'}_{abs(back)}"
    )


def with_adjacent_readings(
    ordered_readings: OrderedRows, before: int, after: int = 0, also: Sequence[str] = ()
) -> DataFrame:
    """Add fixed-point ``strength`` and ``noise`` columns, with their lag and lead values.

    The columns in ``also`` get lag and lead values too. See :func:`lag_column_name` for naming.
    """
    signals = {
        "strength": to_fixed_point("signal_strength"),
        "noise": to_fixed_point("signal_noise"),
    }
    offsets = [offset for offset in range(-after, before + 1) if offset]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            lag_column_name(name, offset): F.lag(signals.get(name, name), offset).over(
                window
            )
            for name in (*signals, *also)
            for offset in offsets
        }

    df = (
        ordered_readings.over_neighbours(build_lag_columns, before, after)
        if offsets
        else ordered_readings.rows
    )
    return df.withColumns(signals)


def signal_totals(last_n: int, back: int = 0) -> Column:
    """Return the count and signal sums of the ``last_n`` readings ending ``back`` rows earlier."""

    def build_sum_expr(name: str, template: str) -> str:
        return " + ".join(
            template.format(lag_column_name(name, n))
            for n in range(back, back + last_n)
        )

    return _totals_struct(
        build_sum_expr("noise", "int({} is not null)"),
        build_sum_expr("strength", "coalesce({}, 0)"),
        build_sum_expr("noise", "coalesce({}, 0)"),
    )


def classify_health(totals_df: DataFrame, rule: HealthRule = DEFAULT_RULE) -> DataFrame:
    """Set ``health_status`` from the ``totals`` of each row."""
    return totals_df.withColumn("health_status", rule.status())


def rolling_signal_avg(
    ordered_readings: OrderedRows, last_n: int = DEFAULT_RULE.last_n
) -> DataFrame:
    """Add rolling ``totals`` and means over each device's trailing ``last_n`` readings.

    ``strengths`` and ``noises`` hold the window's values as pipe-delimited strings, oldest first.
    """
    strengths, noises = (
        F.concat_ws(
            "|", *[lag_column_name(name, offset) for offset in reversed(range(last_n))]
        )
        for name in SIGNAL_FIELDS
    )
    return _with_signal_averages(
        with_adjacent_readings(ordered_readings, last_n - 1, also=SIGNAL_FIELDS).select(
            *ordered_readings.rows.columns,
            signal_totals(last_n).alias("totals"),
            strengths.alias("strengths"),
            noises.alias("noises"),
        )
    )


def flag_readings(
    ordered_readings: OrderedRows, rule: HealthRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``health_status`` and ``previous_status`` (null for a device's first reading)."""
    totals = {
        "totals": signal_totals(rule.last_n),
        "earlier": signal_totals(rule.last_n, back=1),
    }
    return (
        with_adjacent_readings(ordered_readings, rule.last_n)
        .withColumns(totals)
        .select(
            *ordered_readings.rows.columns,
            rule.status().alias("health_status"),
            F.when(F.expr("earlier.readings > 0"), rule.status("earlier")).alias(
                "previous_status"
            ),
        )
    )


def filter_health_changes(flagged: DataFrame) -> DataFrame:
    """Keep the flagged readings where the status changes. The initial status is healthy."""
    return flagged.filter(f"health_status != coalesce(previous_status, {HEALTHY})")


def get_latest_readings(
    readings: DataFrame, last_n: int, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return each device's latest ``last_n`` readings, ranked by ``age`` (1 is the latest).

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows
    per device, even for a hot key.
    """
    ranked = readings.withColumn(
        "age", F.row_number().over(_latest_first_window(order))
    )
    return ranked.filter(F.col("age") <= last_n)


def get_latest_readings_and_rejects(
    messages: DataFrame, last_n: int
) -> tuple[DataFrame, DataFrame]:
    """Parse messages in a single pass, materializing only what the device table needs.

    Returns each device's latest readings, and the malformed messages with their ``error``.
    """
    rejected = F.when(~F.col("accepted"), F.struct(*messages.columns, "error"))
    # Each rejected message has its own window partition, so it passes the rank filter.
    age = F.rank().over(Window.partitionBy("ip", "rejected.seq").orderBy(F.desc("seq")))
    latest_and_rejected = materialize(
        parse_telemetry(messages)
        .select("seq", *DEVICE_FIELDS, rejected.alias("rejected"))
        .withColumn("age", age)
        .filter(F.col("age") <= last_n)
    )
    readings = latest_and_rejected.filter("rejected is null").drop("rejected", "age")
    return readings, latest_and_rejected.filter("rejected is not null").select(
        "rejected.*"
    )


def get_latest_device_state(
    readings: DataFrame,
    rule: HealthRule = DEFAULT_RULE,
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return each device's latest reading, with the health status of its recent readings.

    ``recent`` holds the signals of those readings, oldest first.
    """
    # The unbounded frame is cheap: at this point each device has at most ``last_n`` rows.
    device_window = _latest_first_window(order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    strength, noise = (
        F.sum(to_fixed_point(name)).over(device_window) for name in SIGNAL_FIELDS
    )
    recent = F.collect_list(F.struct("age", *SIGNAL_FIELDS)).over(device_window)
    latest = (
        get_latest_readings(readings, rule.last_n, order)
        .withColumns(
            {"recent": F.reverse(recent), "strength": strength, "noise": noise}
        )
        .filter("age = 1")
        .withColumn("totals", _totals_struct("size(recent)", "strength", "noise"))
        .drop("age", "strength", "noise")
    )
    return classify_health(_with_signal_averages(latest), rule)


def _latest_first_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("ip").orderBy(*map(F.desc, order))


def _totals_struct(count_expr: str, strength_expr: str, noise_expr: str) -> Column:
    return F.expr(
        f"struct({count_expr} as readings, {strength_expr} as strength, {noise_expr} as noise)"
    )


def _with_signal_averages(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr(
        "*",
        "totals.readings as reading_count",
        f"totals.strength / ({FIXED_POINT_SCALE}L * totals.readings) as avg_strength",
        f"totals.noise / ({FIXED_POINT_SCALE}L * totals.readings) as avg_noise",
    )
