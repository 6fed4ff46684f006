"""Test table and scratch storage under replayed batches, failed writes and long-running jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from routehealth.folders import HadoopFolder
from routehealth.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    release,
    released_afterwards,
    get_checkpoint_folder,
)
from routehealth.sinks import versions
from routehealth.sinks.buckets import BucketedLog
from routehealth.sinks.tables import AppendLog, KeyedTable, Table
from routehealth.sinks.text import write_delimited
from routehealth.sinks.together import run_concurrently
from tests.helpers import make_df, read_published_files, tuples

SCHEMA = "id int, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, records, SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame whose write fails after some of its tasks have succeeded."""
    value_expr = "if(id < 3, 'partial', raise_error('executor lost')) as value"
    return spark.range(0, 4, numPartitions=4).selectExpr("int(id) as id", value_expr)


def test_failed_write_preserves_previous_table_version(spark, rows, failing, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"])
    table.replace(rows((1, "a")))
    for write in (table.replace, table.upsert):
        with pytest.raises(PySparkException):
            write(failing, "batch")
        assert tuples(KeyedTable(spark, tmp_path, ["id"]).read()) == [(1, "a")]
    table.upsert(rows((2, "b")), "batch")
    assert tuples(table.read()) == [(1, "a"), (2, "b")]


def test_create_does_not_overwrite_existing_table(spark, rows, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()
    table = Table(spark, tmp_path, SCHEMA)
    table.create()
    assert table.exists() and tuples(table.read()) == []
    table.replace(rows((1, "a")))
    table.create(rows((2, "b")))
    assert tuples(table.read()) == [(1, "a")]


def test_replayed_batch_is_idempotent_and_can_read_previous_state(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=1)
    table.replace(rows((0, "kept"), (1, "0")))
    for batch_id in "123":
        table.upsert(rows((1, batch_id)), batch_id)
        assert tuples(table.upsert(rows((1, "again")), batch_id)) == [(1, batch_id)]
        assert tuples(table.read()) == [(0, "kept"), (1, batch_id)]
        previous_df = table.read_matching(rows((1, "")), without=batch_id)
        assert tuples(previous_df) == [(1, str(int(batch_id) - 1))]


def test_long_running_writer_cleans_up_only_its_own_versions(spark, rows, tmp_path):
    Table(spark, tmp_path).replace(rows((0, "earlier run")))
    existing_paths = set(tmp_path.iterdir())
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=1)
    for row_id in range(1, 8):
        table.upsert(rows((row_id, None)))
    assert table.read().count() == 8
    assert existing_paths < set(tmp_path.iterdir())
    assert len(list(tmp_path.iterdir())) <= 5


def test_small_deltas_compact_without_rewriting_base_even_after_crash(
    spark, rows, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=2)
    table.replace(
        spark.range(5000).selectExpr("int(id) as id", "md5(string(id)) as value")
    )
    for batch_id in "12":
        table.upsert(rows((0, batch_id), (int(batch_id), "new")), batch_id)

    def write_without_marker(writer, path):
        writer.mode("append").save(path)
        Path(path, versions.SUCCESS_MARKER).unlink()
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(versions, "save_marked", write_without_marker)
        table.upsert(rows((0, "lost")), "3")
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=2)
    for batch_id in "345":
        table.upsert(rows((0, batch_id), (int(batch_id), "new")), batch_id)
    assert tuples(table.read().filter("id <= 5")) == [
        (0, "5"),
        *[(n, "new") for n in range(1, 6)],
    ]
    assert tuples(table.read(without="5").filter("id = 0")) == [(0, "4")]
    assert table.read().count() == 5000
    assert len(list(tmp_path.glob("*.full"))) == 1


def test_compaction_applies_retention_filter(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=1)
    for record in [(1, "idle"), (2, "active"), (3, "active")]:
        table.upsert(rows(record), retain=F.expr("value = 'active'"))
    assert tuples(table.read(), "id") == [(2,), (3,)]


def test_bucket_file_count_stays_bounded_as_log_grows(spark, tmp_path):
    def make_batch(batch_no):
        return make_df(
            spark, [(batch_no, 0), (batch_no, batch_no)], "id int, bucket long"
        ).coalesce(1)

    log = BucketedLog(spark, str(tmp_path), make_batch(0).schema, compact_after=3)
    for batch_no in [*range(1, 22), 21]:
        log.append(make_batch(batch_no), [0, batch_no], f"{batch_no:02}")
    bucket_df = log.read([0], without="22")
    assert tuples(bucket_df, "id") == [(batch_no,) for batch_no in range(1, 22)]
    assert len(bucket_df.inputFiles()) <= 3
    assert len(log.read([20, 21], without="21").inputFiles()) == 1


def test_append_log_commits_each_batch_exactly_once(spark, rows, failing, tmp_path):
    log = AppendLog(spark, tmp_path)
    log.append(rows((1, "a")), "first")
    with pytest.raises(PySparkException):
        log.append(failing, "second")
    for _ in range(2):
        AppendLog(spark, tmp_path).append(rows((2, "b")), "second")
    assert tuples(log.read()) == [(1, "a"), (2, "b")]
    assert tuples(log.read(without="second")) == [(1, "a")]


def test_write_delimited_raises_on_existing_output_when_replace_is_false(
    spark, rows, tmp_path
):
    write_delimited(rows((None, 'a "b"')), str(tmp_path), ["id", "value"])
    with pytest.raises(FileExistsError):
        write_delimited(rows((2, "c")), str(tmp_path), ["id", "value"], replace=False)
    assert read_published_files(spark, tmp_path) == [['|a "b"']]


def test_hadoop_folder_deletes_only_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = HadoopFolder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.make("theirs")
    folder.make("ours")
    for name in folder.names():
        folder.discard(name)
    assert folder.names() == ["theirs"]


def test_scratch_tables_use_checkpoint_dir_and_are_released_on_scope_exit(spark, rows):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(rows((1, "a"))))
    with released_afterwards():
        scoped_file = get_first_file(materialize(rows((2, "b"))))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(get_checkpoint_folder(spark)).path)


def test_job_deletes_intermediates_and_retains_result_until_released(spark, rows):
    def run_job():
        intermediate_dfs.append(materialize(rows((1, "a"))))
        return intermediate_dfs[0].select("id")

    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    intermediate_dfs = []
    result = keeps_only_result(run_job)()
    release(result.select("id"))
    assert tuples(result) == [(1,)] and not exists_on_disk(intermediate_dfs[0])
    release(result)
    assert not exists_on_disk(result)


def test_concurrent_writes_inherit_caller_context_and_finish_when_one_fails(
    spark, rows
):
    def write():
        group = spark.sparkContext.getLocalProperty("test.group")
        completed_writes.append(
            (group, Path(urlparse(materialize(rows((1, "a"))).inputFiles()[0]).path))
        )

    completed_writes = []
    spark.sparkContext.setLocalProperty("test.group", "ours")
    with released_afterwards(), pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, write)
    [(group, scratch_file)] = completed_writes
    assert group == "ours" and not scratch_file.exists()


def test_task_retries_do_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated loss of an executor")

    flaky_df = spark.range(0, 30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    materialized_df, metrics = materialize_with_metrics(flaky_df, rows=F.count("*"))
    assert (
        materialized_df.distinct().count()
        == materialized_df.count()
        == metrics["rows"]
        == 30_000
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
