"""Joins that handle data skew from hot keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of matches per row and salted key in a many-to-many join.
SHARD_ROWS = 64


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns so that adaptive query execution (AQE) can split a hot key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A side that was just aggregated by
    the join key, as lookup tables usually are, silently disables this optimization. Null-safe
    equality partitions by derived expressions, which satisfies both conditions. A side that
    is small at runtime is still broadcast. Two consecutive skew joins on the same key would
    share their partitioning again, so combine their lookup tables first.

    ``how`` must be an inner or left join type. Null keys match each other, and the result
    keeps the left side's key columns.
    """
    key_aliases = {
        name: f"_right_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    conditions = [F.equal_null(name, alias) for name, alias in key_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with more than ``SHARD_ROWS`` rows, with their shard count in ``_shards``."""
    return (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / SHARD_ROWS).alias("_shards"))
        .filter("_shards > 1")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    keep_unmatched: bool = False,
    frequent: DataFrame | None = None,
) -> DataFrame:
    """Join with salting, for keys that may be hot on both sides and cause row explosion.

    AQE detects skew by input size, so it would leave all of a hot key's matches to one task.
    Instead, the key's right rows are salted into shards and its left rows are replicated to
    every shard, which bounds each task's output to a multiple of its input.

    ``right`` is read twice unless its :func:`find_hot_keys` result is passed as ``frequent``.
    In that case ``right`` must contain every key in ``frequent`` that also occurs in ``left``.
    """
    if frequent is None:
        frequent = find_hot_keys(right, on)
    num_shards = F.coalesce("_shards", F.lit(1))
    salted_right = skew_join(right, frequent, on, "left").select(
        *right.columns,
        F.pmod(F.xxhash64(*right.columns), num_shards).alias("_shard"),
        F.lit(True).alias("_matched"),
    )
    replicated_left = skew_join(left, frequent, on, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    how = "left" if keep_unmatched else "inner"
    joined = skew_join(
        replicated_left, salted_right.hint("merge"), [*on, "_shard"], how
    )
    return joined.filter("_matched or _shards is null").drop(
        "_shards", "_shard", "_matched"
    )
