"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from routehealth.folders import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)

_Arguments = ParamSpec("_Arguments")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="routehealth-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    return _create_folder_with_cleanup(spark, prefix)[0]


@contextmanager
def released_afterwards() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Streaming jobs need this."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Besides truncating the lineage, this gives the optimizer accurate size statistics and
    enables column pruning in later scans. ``reader`` is the session that reads the table,
    by default the one that wrote it.
    """
    spark = reader or rows.sparkSession
    path, cleanup = _create_folder_with_cleanup(spark, "rows")
    rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if cleanup := _cleanup_callbacks.pop(df, None):
            cleanup()


def keeps_only_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with released_afterwards():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper


def _create_folder_with_cleanup(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], None]]:
    parent = HadoopFolder(spark, get_checkpoint_folder(spark))
    name = f"{prefix}-{uuid.uuid4().hex}"
    path = parent.make(name, temporary=True)
    cleanup = partial(parent.discard, name)
    if stack := _cleanup_stack.get():
        stack.callback(cleanup)
    return path, cleanup
