"""Exact window functions that tolerate key skew.

A standard window sends all rows of a key to one task, and a single address or file can account
for a third of the data. This module range-partitions each hot key into contiguous blocks and
evaluates the window per block.

Block boundaries are chosen from boundary samples (``_marks``): the sort keys of a small hash
sample of the key's rows. A new block starts every ``MARKS_PER_BLOCK`` samples, or more often on
a very large cluster. Sampling only affects partitioning; it never changes a result.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from routehealth.scratch import materialize_with_metrics

MIN_ROWS_PER_MARK = 8
MARKS_PER_BLOCK = 64
BLOCKS_PER_PARTITION = 4
# Caps the boundary samples, which are collected and broadcast, regardless of input size. If the
# cap is too low for the partition count, each block gets fewer samples and block sizes vary more.
MAX_MARKS = 2**19
MIN_SAMPLES_PER_BLOCK = 4
# Up to this many blocks are selected with a range filter, which lets the scan skip the others.
MAX_FILTERED_BLOCKS = 32

_HELPER_COLUMNS = ("_everything", "_marks", "_position", "_block", "_window")


class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    With no ``keys``, the ordering is global. The constructor materializes the input, so select
    the required columns first; the ``rows`` attribute reads it back. Set ``stored`` to skip
    materialization for rows read directly from an immutable table, and pass ``row_count`` to
    also skip the count. ``order`` must leave no ties between rows that differ in a windowed value.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        stored: bool = False,
        row_count: int | None = None,
    ):
        self._keys = list(keys) or ["_everything"]
        self._order = list(order)
        keyed = rows if keys else rows.withColumn("_everything", F.lit(True))
        if stored:
            self._keyed = keyed
            metrics = {"rows": keyed.count() if row_count is None else row_count}
        else:
            self._keyed, metrics = materialize_with_metrics(keyed, rows=F.count("*"))
        self.row_count: int = metrics["rows"]
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_samples, self._spacing = plan_boundary_samples(num_partitions)
        self._marks, self._most_marks = self._mark_large_keys(
            self.row_count, target_samples
        )
        self.rows = self._keyed.drop("_everything")

    def over_neighbours(
        self,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows.

        Samples are actual rows, so the n rows past a block boundary lie within n samples of it.
        That overlap is replicated into the adjacent block, which gives every row its complete
        window frame in a single shuffle.
        """
        if self._marks is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return self._keyed.withColumns(build_columns(window)).drop(*_HELPER_COLUMNS)

        spacing = max(self._spacing, before + 1, after)
        near_end_sql = _at_or_after_boundary_sql(f"(_block + 1) * {spacing} - {before}")
        near_start_sql = f"_block > 0 and not {_at_or_after_boundary_sql(f'_block * {spacing} + {after}')}"
        window_ids_sql = (
            f"sequence(_block - int({near_start_sql}), _block + int({near_end_sql}))"
        )
        window = Window.partitionBy(*self._keys, "_window").orderBy(*self._order)
        return (
            self._in_blocks(spacing)
            .selectExpr("*", f"explode_outer({window_ids_sql}) as _window")
            .withColumns(build_columns(window))
            .filter("_window = _block")
            .drop(*_HELPER_COLUMNS)
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        exclusive: bool = False,
    ) -> DataFrame:
        """Add running sums and maxima, seeding each block with the totals of preceding blocks.

        Nulls are skipped, and an empty sum is 0. With ``exclusive``, the frame excludes the
        current row. To forward-fill a value, take the maximum of a struct that begins with the
        order columns, which yields the latest one.
        """
        aggregates = [
            (name, value, F.sum, _null_safe_add) for name, value in (sums or {}).items()
        ]
        aggregates += [
            (name, value, F.max, F.greatest) for name, value in (maxima or {}).items()
        ]
        carry_columns = {name: f"_carried_{name}" for name, *_ in aggregates}

        if self._marks is None:
            partition_keys = self._keys
            rows = self._keyed.withColumns(
                dict.fromkeys(carry_columns.values(), F.lit(None))
            )
        else:
            partition_keys = [*self._keys, "_block"]
            blocks = self._in_blocks(self._spacing)
            preceding_window = _cumulative_window(
                self._keys, ["_block"], exclusive=True
            )
            preceding_totals = [
                agg_fn(agg_fn(value)).over(preceding_window).alias(carry_columns[name])
                for name, value, agg_fn, _ in aggregates
            ]
            # Safe to broadcast: one row per block of a hot key, so fewer rows than samples.
            block_offsets = (
                blocks.filter("_marks is not null")
                .groupBy(*partition_keys)
                .agg(*preceding_totals)
            )
            rows = blocks.join(F.broadcast(block_offsets), partition_keys, "left")

        window = _cumulative_window(partition_keys, self._order, exclusive)
        totals = {
            name: merge_fn(carry_columns[name], agg_fn(value).over(window))
            for name, value, agg_fn, merge_fn in aggregates
        }
        return rows.withColumns(totals).drop(*_HELPER_COLUMNS, *carry_columns.values())

    def every(self, step: int) -> DataFrame:
        """Return the key and order columns at each zero-based index ``step``, ``2 * step``, etc.

        ``is_tied`` is true if the previous row has the same order values. Only blocks containing
        a selected row are shuffled and sorted, and no other columns are read.
        """
        if self._marks is None:
            partition_keys = self._keys
            rows = self._keyed.withColumn("_before", F.lit(0).cast("long"))
        else:
            partition_keys = [*self._keys, "_block"]
            blocks = self._in_blocks(self._spacing)
            row_offset = F.sum("_rows").over(
                _cumulative_window(self._keys, ["_block"], exclusive=True)
            )
            bounds = F.min(self._order[0]).alias("_low"), F.max(self._order[0]).alias(
                "_high"
            )
            block_stats = (
                blocks.filter("_marks is not null")
                .groupBy(*partition_keys)
                .agg(F.count("*").alias("_rows"), *bounds)
                .withColumn("_before", F.zeroifnull(row_offset))
            )
            has_selected_row = F.expr(
                f"if(_before = 0, {step:d}, pmod(-_before, {step:d})) < _rows"
            )
            rows = self._pick_blocks(blocks, block_stats.filter(has_selected_row))
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        row_number = F.row_number().over(window)
        row_index = F.col("_before") + row_number - 1
        is_tied = F.rank().over(window) < row_number
        return (
            rows.select(
                *self._keys,
                *self._order,
                row_index.alias("_place"),
                is_tied.alias("is_tied"),
            )
            .filter(f"_place > 0 and _place % {step:d} = 0")
            .drop("_place", *_HELPER_COLUMNS)
        )

    def _pick_blocks(self, blocks: DataFrame, selected_blocks: DataFrame) -> DataFrame:
        """Filter to unsplit keys and ``selected_blocks``, adding the row offset as ``_before``."""
        leading_column = self._order[0]
        is_exact_numeric = isinstance(
            blocks.schema[leading_column].dataType, IntegralType | DecimalType
        )
        if is_exact_numeric and self._keys == ["_everything"]:
            # Safe to collect: at most one row per block, so fewer rows than samples.
            collected = selected_blocks.toArrow()
            selected_blocks = blocks.sparkSession.createDataFrame(
                collected, selected_blocks.schema
            )
            if collected.num_rows <= MAX_FILTERED_BLOCKS:
                range_filters = [
                    F.col(leading_column).between(b["_low"], b["_high"])
                    for b in collected.to_pylist()
                ]
                blocks = blocks.filter(
                    reduce(operator.or_, range_filters, F.isnull(leading_column))
                )
        return (
            blocks.join(F.broadcast(selected_blocks), [*self._keys, "_block"], "left")
            .filter("_marks is null or _before is not null")
            .withColumn("_before", F.zeroifnull("_before"))
        )

    def _mark_large_keys(
        self, row_count: int, target_samples: int
    ) -> tuple[DataFrame | None, int]:
        """Return the samples of each key that fills two or more blocks, and the largest sample count."""
        if row_count < 2 * MARKS_PER_BLOCK * MIN_ROWS_PER_MARK:
            return None, 0
        spark = self._keyed.sparkSession
        rows_per_sample = max(row_count // target_samples, MIN_ROWS_PER_MARK)
        is_sampled = (
            F.xxhash64(*self._keys, *self._order)
            <= (2**64 - 1) // rows_per_sample - 2**63
        )
        samples = (
            self._keyed.filter(is_sampled)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_set(F.struct(*self._order))).alias("_marks"))
            .filter(f"size(_marks) >= {2 * self._spacing}")
        )
        collected = samples.toArrow()
        if not collected.num_rows:
            return None, 0
        return spark.createDataFrame(collected, samples.schema), max(
            map(len, collected["_marks"])
        )

    def _in_blocks(self, spacing: int) -> DataFrame:
        """Add the ``_block`` index, which increments every ``spacing`` samples and is 0 for unsplit keys."""
        rows = self._keyed.join(F.broadcast(self._marks), self._keys, "left").select(
            *self._keyed.columns,
            "_marks",
            F.struct(*self._order).alias("_position"),
            F.expr("0 as _block"),
        )
        # A binary search, unrolled so that it stays within whole-stage code generation.
        for power in reversed(range((self._most_marks // spacing).bit_length())):
            step = 2**power
            reached_boundary_sql = _at_or_after_boundary_sql(
                f"(_block + {step}) * {spacing}"
            )
            rows = rows.withColumn(
                "_block", F.expr(f"_block + if({reached_boundary_sql}, {step}, 0)")
            )
        return rows


def plan_boundary_samples(num_partitions: int) -> tuple[int, int]:
    """Return the target sample count and the samples per block for a shuffle partition count."""
    num_blocks = BLOCKS_PER_PARTITION * num_partitions
    spacing = min(MARKS_PER_BLOCK, max(MAX_MARKS // num_blocks, MIN_SAMPLES_PER_BLOCK))
    return min(num_blocks * spacing, MAX_MARKS), spacing


def _at_or_after_boundary_sql(sample_index: str) -> str:
    """Return a SQL predicate for rows at or after their key's sample ``sample_index`` (1-based)."""
    return f"coalesce(get(_marks, {sample_index} - 1) <= _position, false)"


def _null_safe_add(first: Column | str, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], exclusive: bool
) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
