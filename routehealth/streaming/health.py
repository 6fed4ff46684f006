"""Streaming jobs that classify device health from each device's most recent readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.jobs.store import open_store
from routehealth.operators.devices import rollup_depth
from routehealth.operators.health import (
    DEFAULT_RULE,
    HealthRule,
    classify_health,
    flag_readings,
    get_latest_readings_and_rejects,
    rolling_signal_avg,
)
from routehealth.operators.idle import (
    classify_health_with_idle_reset,
    is_within_idle_timeout,
    collect_recent_readings,
    with_feed_clock,
)
from routehealth.operators.ordered import OrderedRows
from routehealth.operators.telemetry import parse_telemetry, to_readings
from routehealth.schemas import (
    DEVICE_FIELDS,
    LOCATION_FIELDS,
    MESSAGE_FIELDS,
    SIGNAL_FIELDS,
)
from routehealth.scratch import materialize
from routehealth.sinks.console import PREVIEW_ROWS, print_preview
from routehealth.sinks.tables import AppendLog, KeyedTable, Table
from routehealth.sinks.together import run_concurrently
from routehealth.streaming.backlog import for_each_feed_batch
from routehealth.streaming.memory import BATCH_ORDER, DeviceStateStore
from routehealth.streaming.runner import (
    TEN_SECOND_TRIGGER,
    RunningJob,
    Trigger,
    parse_batch_number,
)

_LOCATION_AND_LEVEL_FIELDS = (*LOCATION_FIELDS, "level")
_STATE_FIELDS = ("avg_strength", "strengths", "avg_noise", "noises", "health_status")


def run_health_monitor(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    preview_rows: int = PREVIEW_ROWS,
) -> RunningJob:
    """Upsert device health into the store's device table at ``location``, creating it if needed.

    Each device is written once per batch with its final health status, so readers never see an
    intermediate one. Malformed messages go to ``<location>/monitor/quarantine``.
    """
    spark = messages.sparkSession
    job_dir = f"{location}/monitor"
    device_table = open_store(spark, location).devices
    device_table.create()
    state_store = DeviceStateStore(
        spark, job_dir, rule, carry=_LOCATION_AND_LEVEL_FIELDS
    )
    quarantine = AppendLog(spark, f"{job_dir}/quarantine")

    def update_devices(readings: DataFrame, label: str) -> DataFrame:
        state = state_store.remember(
            state_store.with_remembered(readings, readings, label), label
        )
        device_table.upsert(state.select(*DEVICE_FIELDS), label)
        return state

    def process_batch(batch: DataFrame, label: str) -> None:
        readings, rejects = get_latest_readings_and_rejects(batch, rule.last_n)
        state, _ = run_concurrently(
            spark,
            lambda: update_devices(readings, label),
            lambda: quarantine.append(rejects, label),
        )
        print_preview(f"{label}: readings", readings, preview_rows)
        print_preview(
            f"{label}: state",
            state.drop(*_LOCATION_AND_LEVEL_FIELDS, *SIGNAL_FIELDS),
            preview_rows,
        )

    return RunningJob(
        for_each_feed_batch(messages, job_dir, process_batch, trigger),
        device_table.read,
    )


def track_device_health(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append the device's state after each reading to ``<location>/health``."""
    state_store = DeviceStateStore(messages.sparkSession, location, rule)
    health_log = AppendLog(messages.sparkSession, f"{location}/health")

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = state_store.recall_in_order(batch, label)
        health = _classify_new_readings(readings, rule).select(
            "seq", "ip", *_STATE_FIELDS
        )
        run_concurrently(
            messages.sparkSession,
            lambda: health_log.append(health, label),
            lambda: state_store.remember(readings.rows, label),
        )

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger), health_log.read
    )


def catch_up(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Append an audit row to ``<location>/messages`` for every message in a partitioned log.

    Each row holds the message's partition and offset, its batch number, and the device's
    resulting health status (null if the message is not a reading). With a trigger from
    ``with_batch_limit``, the backlog from an outage is processed in bounded batches, in
    arrival order.
    """
    state_store = DeviceStateStore(messages.sparkSession, location, rule)
    id_columns = ("topic", "log_partition", "log_offset", "seq")
    schema = messages.selectExpr(
        *id_columns, "0 as batch_no", "int(null) as health_status"
    ).schema
    audit_log = AppendLog(messages.sparkSession, f"{location}/messages", schema)

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = state_store.recall_in_order(batch, label)
        flags = (
            flag_readings(readings, rule)
            .filter("is_new")
            .select("seq", "health_status")
        )
        audit_rows = batch.join(flags, "seq", "left").selectExpr(
            *id_columns, f"{parse_batch_number(label)} as batch_no", "health_status"
        )
        run_concurrently(
            messages.sparkSession,
            lambda: audit_log.append(audit_rows, label),
            lambda: state_store.remember(readings.rows, label),
        )

    projected = messages.select(*id_columns, "payload")
    return RunningJob(
        for_each_feed_batch(projected, location, process_batch, trigger), audit_log.read
    )


def preview_stream(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    rows: int = PREVIEW_ROWS,
) -> RunningJob:
    """Track health, printing each batch's first readings and the state after each of them.

    The printed rows are also appended to ``<location>/previews`` with their batch number.
    """
    state_store = DeviceStateStore(
        messages.sparkSession, location, rule, carry=_LOCATION_AND_LEVEL_FIELDS
    )
    preview_log = AppendLog(messages.sparkSession, f"{location}/previews")

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = materialize(state_store.recall(batch, label))
        first_readings = readings.filter("is_new").orderBy("seq").limit(rows)
        ordered = OrderedRows(
            first_readings.union(readings.filter("not is_new")), ["ip"], BATCH_ORDER
        )
        preview = _classify_new_readings(ordered, rule).selectExpr(
            f"{parse_batch_number(label)}L as batch_id",
            "seq",
            *MESSAGE_FIELDS,
            *_STATE_FIELDS,
        )
        preview = preview_log.append(preview, label).orderBy("seq")
        print_preview(
            f"{label}: readings", preview.select("seq", *MESSAGE_FIELDS), rows
        )
        print_preview(
            f"{label}: state", preview.select("seq", "ip", *_STATE_FIELDS), rows
        )
        state_store.remember(readings, label)

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger),
        preview_log.read,
    )


def track_from_stored_devices(
    messages: DataFrame,
    devices: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Track health, seeding each device's state with its signals in ``devices`` as a first reading.

    ``devices`` is only read on the first run. ``flagged_readings`` counts the streamed
    readings after which a device was unhealthy.
    """
    state_store = DeviceStateStore(messages.sparkSession, location, rule)
    seed_readings = devices.dropna(subset=list(SIGNAL_FIELDS)).selectExpr(
        "ip", *SIGNAL_FIELDS, "0L as seq", "true as is_new"
    )
    state_store.table.create(
        state_store.summarise(seed_readings).selectExpr("*", "0L as flagged_readings")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        readings = state_store.recall_in_order(batch, label)
        previous_state = state_store.table.read_matching(readings.rows, without=label)
        flagged_counts = (
            flag_readings(readings, rule)
            .filter("is_new")
            .selectExpr("ip", "health_status as flagged_readings")
            .union(previous_state.select("ip", "flagged_readings"))
            .groupBy("ip")
            .agg(F.sum("flagged_readings").alias("flagged_readings"))
        )
        state_store.table.upsert(
            state_store.summarise(readings.rows).join(flagged_counts, "ip"), label
        )

    def read_output() -> DataFrame:
        return state_store.table.read().drop("recent", *SIGNAL_FIELDS)

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger), read_output
    )


def track_with_idle_timeout(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
    idle_seconds: int = 60,
) -> RunningJob:
    """Append each reading's health to ``<location>/health``, expiring the state of idle devices.

    The timeout uses event time (the maximum ``sent_at`` so far), so a replay expires the same
    devices at the same readings. A batch only reads and writes state for its own devices;
    expired state is evicted when the state table is next rewritten.
    """
    spark = messages.sparkSession
    state_table = KeyedTable(spark, f"{location}/state", ["ip"])
    clock_table = Table(spark, f"{location}/clock", "sent_at timestamp_ntz")
    health_log = AppendLog(spark, f"{location}/health")

    def update_state(
        batch_readings: DataFrame, timed_readings: DataFrame, label: str
    ) -> None:
        previous_clock = clock_table.read(without=label)
        new_clock = (
            batch_readings.select("sent_at")
            .union(previous_clock)
            .agg(F.max("sent_at").alias("sent_at"))
        )
        was_active, is_active = (
            is_within_idle_timeout("last_heard", clock.scalar(), idle_seconds)
            for clock in (previous_clock, clock_table.replace(new_clock, label))
        )
        active_state = collect_recent_readings(
            timed_readings, rule.last_n, BATCH_ORDER
        ).filter(is_active)
        state_table.upsert(active_state, label, retain=was_active)

    def process_batch(batch: DataFrame, label: str) -> None:
        batch_readings = OrderedRows(
            to_readings(parse_telemetry(batch, "drop"), "sent_at"), [], ["seq"]
        )
        readings = with_feed_clock(
            batch_readings, start=clock_table.read(without=label).scalar()
        )
        readings = readings.selectExpr("*", "true as is_new")
        if state_table.exists(without=label):
            previous_state = state_table.read_matching(
                batch_readings.rows, without=label
            )
            readings = readings.unionByName(
                previous_state.selectExpr("ip", "inline(recent)", "false as is_new")
            )
        timed_readings = OrderedRows(readings, ["ip"], BATCH_ORDER)
        classified = classify_health_with_idle_reset(
            timed_readings, rule, idle_seconds
        ).filter("is_new")
        health = classified.select("seq", "ip", "reading_count", "health_status")
        run_concurrently(
            spark,
            lambda: health_log.append(health, label),
            lambda: update_state(batch_readings.rows, timed_readings.rows, label),
        )

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger), health_log.read
    )


def track_provider_health(
    messages: DataFrame,
    location: str,
    rule: HealthRule = DEFAULT_RULE,
    trigger: Trigger = TEN_SECOND_TRIGGER,
) -> RunningJob:
    """Maintain total and unhealthy device counts by provider and country in ``<location>/rollup``.

    The update is incremental: a batch subtracts its devices from their old groups and adds them
    to their new ones, so devices that did not report are not recounted.
    """
    group_columns = ["isp", "country"]
    state_store = DeviceStateStore(
        messages.sparkSession, location, rule, carry=group_columns
    )
    rollup_table = Table(messages.sparkSession, f"{location}/rollup")
    sum_exprs = [F.sum(name).alias(name) for name in ("devices", "unhealthy")]

    def to_signed_counts(state: DataFrame, sign: int) -> DataFrame:
        return state.selectExpr(
            *group_columns, f"{sign} as devices", f"{sign} * health_status as unhealthy"
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        previous_state, new_state = state_store.advance(batch, label)
        deltas = to_signed_counts(new_state, 1).union(
            to_signed_counts(previous_state, -1)
        )
        totals = deltas.rollup(*group_columns).agg(
            rollup_depth(group_columns), *sum_exprs
        )
        if rollup_table.exists(without=label):
            totals = totals.unionByName(rollup_table.read(without=label))
        rollup_table.replace(
            totals.groupBy("depth", *group_columns)
            .agg(*sum_exprs)
            .filter("devices > 0"),
            label,
        )

    return RunningJob(
        for_each_feed_batch(messages, location, process_batch, trigger),
        rollup_table.read,
    )


def _classify_new_readings(readings: OrderedRows, rule: HealthRule) -> DataFrame:
    return classify_health(rolling_signal_avg(readings, rule.last_n), rule).filter(
        "is_new"
    )
