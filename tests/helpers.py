"""Helpers for building small test inputs and inspecting results."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from routehealth.operators import joins, ordered
from routehealth.operators.routes import parse_routes
from routehealth.schemas import EQUIPMENT_SCHEMA, EQUIPMENT_TYPES, MESSAGE_SCHEMA
from routehealth.sinks.versions import resolve_current_folder

NOON = datetime(2025, 1, 1, 12)


@contextmanager
def everything_is_skewed():
    """Lower the skew thresholds so that small inputs exercise the skew-handling code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_ROWS_PER_MARK", 2)
        patch.setattr(ordered, "MARKS_PER_BLOCK", 2)
        patch.setattr(joins, "SHARD_ROWS", 3)
        yield


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_routes(spark, *topologies):
    return parse_routes(
        make_df(spark, [(topology,) for topology in topologies], "topology string")
    )


def make_payload(ip, strength, noise, isp="Net", level=2):
    return f"{ip}|Land|LA|Town|1.5|2.5|{isp}|Org|{level}|{strength}|{noise}"


def messages(spark, payloads, first_seq=0, topic="health"):
    """Create a DataFrame of consecutive messages, sent one second apart."""
    numbered_payloads = enumerate(payloads, first_seq)
    rows = [
        (seq, topic, None, NOON + timedelta(seconds=seq), payload)
        for seq, payload in numbered_payloads
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_modem_rows(spark, rows, *extra_columns):
    """Create a modem export DataFrame from tuples of address, time and ``extra_columns`` values."""
    records = [
        dict(zip(["equip_addr", "equip_stats_dtm_gmt", *extra_columns], row))
        for row in rows
    ]
    return make_df(
        spark,
        [tuple(map(record.get, EQUIPMENT_TYPES)) for record in records],
        EQUIPMENT_SCHEMA,
    )


def tuples(result, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples, nulls first."""
    selected_df = result.select(*columns) if columns else result
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(folder: Path, **contents: str) -> str:
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.txt").write_bytes(text.encode())
    return str(folder)


def read_published_files(spark, location) -> list[list[str]]:
    """Return the lines of each non-empty part file of the current version, in file order."""
    files = sorted(Path(resolve_current_folder(spark, str(location))).glob("part-*"))
    return [file.read_text().splitlines() for file in files if file.stat().st_size]


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the input record count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    input_counts = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield input_counts
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        input_counts.append(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        )


def get_executed_plan(result) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
