"""Helpers that prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, which would parse the same line many times. A filter cannot be pushed below the
    generator that produces its input, so the columns are emitted by a single-row generator.
    """
    record = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(record)))
