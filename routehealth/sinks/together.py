"""Concurrent execution of independent writes."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], T]) -> list[T]:
    """Run independent writes concurrently and return their results.

    This lets one write use the executors that another leaves idle between stages. The writes
    inherit the caller's job group and scratch cleanup scope. Exceptions are raised only after
    all writes have finished.
    """
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]
