"""Traversal of the cable plant hierarchy, which may be arbitrarily deep, broken or cyclic.

A device's *chain* is the device itself followed by its upstream ancestors. It ends at a null or
unknown next id, or just before a device would repeat.

All operations use pointer jumping. The first move table maps each device to the devices 0, 1,
2 or 3 steps upstream, the second 0, 4, 8 or 12, and so on, so every distance corresponds to
exactly one sequence of moves. The cost is therefore O(devices * log(depth)), and the transitive
closure is never built.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize, materialize_with_metrics

# Factor by which the jump distance grows from one move table to the next.
JUMP_FACTOR = 4


class Hierarchy:
    """Pointer-jumping move tables for ``devices``, which has one row per ``device_id``."""

    def __init__(self, devices: DataFrame):
        self.devices = devices
        self._moves: list[DataFrame] = []
        self._on_cycles: DataFrame | None = None
        # Each row holds a jump target and a summary of the chain segment that the jump spans.
        self._jumps = devices.selectExpr(
            "device_id",
            "next_device_id as jump",
            "device_id as lowest_id",
            "device_id as top_device_id",
            "0L as depth",
            "next_device_id is null as rooted",
        )
        while self._on_cycles is None:
            self._jumps, chain_counts = materialize_with_metrics(
                _compose_jumps(self._jumps),
                open=F.count("jump"),
                ended=F.count_if("just_ended"),
            )
            self._moves.append(
                _moves(self._jumps, "stops", JUMP_FACTOR ** len(self._moves))
            )
            if not chain_counts["open"]:
                break
            # Chain lengths are contiguous, so if no chain ended, all remaining ones are cyclic.
            if not chain_counts["ended"]:
                self._on_cycles = _find_cycles(self._jumps)

    def levels(self) -> DataFrame:
        """Return each device's chain status and, unless it is cyclic, its top device and depth."""
        return self._jumps.selectExpr(
            "device_id",
            "case when jump is not null then 'cyclic' when rooted then 'rooted'"
            " else 'dangling' end as status",
            "if(jump is null, top_device_id, null) as top_device_id",
            "int(if(jump is null, depth, null)) as depth",
        )

    def chains(self, start_devices: DataFrame, details: DataFrame) -> DataFrame:
        """Return the chain of each ``device_id`` in ``start_devices``, with distances in ``steps``.

        ``details`` must have a row for every device; its columns are joined onto the result.
        """
        return traverse_chains(start_devices, self.moves_along_chains(), details)

    def roll_up(
        self, values: DataFrame, aggregations: Mapping[str, Callable[[str], Column]]
    ) -> DataFrame:
        """Aggregate ``values`` over each device and all of its descendants.

        ``aggregations`` maps columns of ``values`` to ``F.sum``, ``F.min`` or ``F.max``. Returns
        ``devices`` with these columns added, null where there are no rows to aggregate.
        """
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregations.items()
        ]
        values = totals = materialize(values.select("device_id", *aggregations))
        for moves in self._moves:
            propagated = skew_join(totals, moves, "device_id")
            totals = propagated.groupBy(F.col("target").alias("device_id")).agg(
                *agg_exprs
            )

        if (on_cycles := self._on_cycles) is not None:
            # Moves wrap around a cycle repeatedly, which would double count. Instead, each device
            # on a cycle gets the aggregate of everything leading into that cycle, counted once.
            with_jumps = skew_join(
                values, self._jumps.select("device_id", "jump"), "device_id"
            )
            by_cycle = skew_join(
                with_jumps, on_cycles.toDF("jump", "cycle"), "jump"
            ).groupBy("cycle")
            cycle_totals = skew_join(on_cycles, by_cycle.agg(*agg_exprs), "cycle").drop(
                "cycle"
            )
            totals = totals.join(on_cycles, "device_id", "left_anti").unionByName(
                cycle_totals
            )
        return self.devices.join(totals, "device_id", "left")

    def highest(self, marked: DataFrame) -> DataFrame:
        """Return the rows of ``marked`` that have no other marked device upstream."""
        marked_id_range = marked.selectExpr(
            "device_id as target", "device_id as low", "device_id as high"
        )
        for moves in self.moves_along_chains():
            marked_id_range = (
                skew_join(moves, marked_id_range, "target")
                .groupBy(F.col("device_id").alias("target"))
                .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            )
        single_mark_ids = marked_id_range.filter("low = high").selectExpr(
            "target as device_id"
        )
        return marked.join(single_mark_ids, "device_id", "left_semi")

    def moves_along_chains(self) -> list[DataFrame]:
        """Return the move tables needed to reach every device in a chain.

        If there are cycles, the final jump is included, as a chain may need it to both reach a
        cycle and traverse it.
        """
        if self._on_cycles is None:
            return self._moves
        final_moves = _moves(
            self._jumps, "array(device_id, jump)", JUMP_FACTOR ** len(self._moves)
        )
        return [*self._moves, final_moves]


def traverse_chains(
    start_devices: DataFrame, move_tables: Sequence[DataFrame], details: DataFrame
) -> DataFrame:
    """Compute ``Hierarchy.chains`` from the given move tables, which may be loaded from storage."""
    paths = start_devices.selectExpr(
        "device_id as start_device_id", "device_id", "0L as steps"
    )
    for moves in move_tables:
        paths = (
            skew_join(paths, moves, "device_id")
            .groupBy("start_device_id", F.col("target").alias("device_id"))
            .agg(F.expr("min(steps + distance) as steps"))
        )
    return skew_join(paths, details, "device_id")


def _compose_jumps(jumps: DataFrame) -> DataFrame:
    """Compose ``JUMP_FACTOR`` consecutive jumps, recording each one's start device in ``stops``."""
    segment = F.struct("jump", "lowest_id", "top_device_id", "depth", "rooted")
    next_jumps = jumps.select(
        F.col("device_id").alias("landing"), segment.alias("onward")
    )
    composed = jumps.withColumn("stops", F.array("device_id"))
    for _ in range(JUMP_FACTOR - 1):
        # Finished rows join on their own id to avoid skew on a null join key.
        composed = composed.withColumn("landing", F.coalesce("jump", "device_id"))
        composed = (
            skew_join(composed, next_jumps, "landing", "left")
            .withColumn("onward", F.expr("if(jump is null, null, onward)"))
            .selectExpr(
                "device_id",
                "array_append(stops, jump) as stops",
                "onward.jump",
                "least(lowest_id, onward.lowest_id) as lowest_id",
                "coalesce(onward.top_device_id, top_device_id) as top_device_id",
                "depth + coalesce(onward.depth + 1, 0) as depth",
                "coalesce(onward.rooted, rooted) as rooted",
                "jump is not null and onward.jump is null as just_ended",
                "onward.lowest_id < lowest_id as found_lower",
            )
        )
    return composed


def _moves(jumps: DataFrame, stops_expr: str, step_size: int) -> DataFrame:
    """Explode an array of evenly spaced stops into ``(device_id, target, distance)`` rows."""
    return (
        jumps.selectExpr("device_id", f"posexplode({stops_expr}) as (stop, target)")
        .filter("target is not null")
        .selectExpr("device_id", "target", f"stop * {step_size}L as distance")
    )


def _find_cycles(jumps: DataFrame) -> DataFrame | None:
    """Return the devices on cycles with their cycle's lowest id, or None if jumps are too short.

    All jump targets lie on cycles once another jump only permutes the set of targets. The jumps
    span those cycles completely once their last segment finds no lower id.
    """
    target_ids = jumps.selectExpr("jump as device_id").distinct()
    candidates = materialize(
        jumps.join(target_ids, "device_id", "left_semi").drop("stops")
    )
    has_converged = F.expr(
        "count(distinct jump) = count(*) and count_if(found_lower) = 0"
    )
    if not candidates.agg(has_converged).first()[0]:
        return None
    return candidates.selectExpr("device_id", "lowest_id as cycle")
