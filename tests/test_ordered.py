"""Test that windows over split keys match standard windows and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from routehealth.operators import ordered
from routehealth.operators.ordered import OrderedRows, plan_boundary_samples
from tests.helpers import make_df, tuples

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm"] * 2 + ["", None]
    times = [None, *range(9)]
    records = [
        (
            rng.choice([*keys, f"rare {n}"]),
            rng.choice(times),
            n,
            rng.choice([None, -n, n]),
        )
        for n in range(400)
    ]
    return make_df(spark, records, "key string, time int, id int, value int")


@pytest.mark.parametrize("before, after", [(1, 0), (0, 1), (9, 7)])
def test_window_frames_span_block_boundaries(rows, tiny_blocks, before, after):
    def build_columns(window):
        return {"near": F.collect_list("id").over(window.rowsBetween(-before, after))}

    actual_df = OrderedRows(rows, ["key"], ORDER_COLUMNS).over_neighbours(
        build_columns, before, after
    )
    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert tuples(actual_df) == tuples(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_span_block_boundaries(rows, tiny_blocks, keys, exclusive):
    value = F.col("value")
    actual_df = OrderedRows(rows, keys, ORDER_COLUMNS).running(
        {"total": value}, {"most": value}, exclusive
    )
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    running_window = window.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else 0
    )
    expected_df = rows.withColumns(
        {
            "total": F.zeroifnull(F.sum(value).over(running_window)),
            "most": F.max(value).over(running_window),
        }
    )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert tuples(actual_df, *expected_df.columns) == tuples(expected_df)


def test_hot_key_is_split_into_small_window_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id < 100000, -1, id div 50) as key", "id * id as seq"
    )

    def count_window_rows(window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"window_rows": F.count("*").over(unbounded_window)}

    counts_df = OrderedRows(skewed_df, ["key"], ["seq"]).over_neighbours(
        count_window_rows, before=2
    )
    total_rows, max_window_rows = counts_df.agg(
        F.count("*"), F.max("window_rows")
    ).first()
    assert total_rows == 300_000
    assert max_window_rows < 20_000


@pytest.mark.parametrize("partitions", [1, 8, 2_000, 30_000, 100_000])
def test_unsplit_key_is_under_twice_the_average_partition_size(partitions):
    num_samples, stride = plan_boundary_samples(partitions)
    assert num_samples <= ordered.MAX_MARKS
    assert 2 * stride / num_samples < 2 / partitions


def test_low_sample_limit_still_splits_keys_and_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_MARKS", 128)
    df = spark.range(30_000).selectExpr("id div 10000 as key", "id % 10000 as seq")
    ordered_rows = OrderedRows(df, ["key"], ["seq"])

    def build_columns(window):
        return {
            "in_window": F.row_number().over(window),
            "previous": F.lag("seq").over(window),
        }

    result = ordered_rows.over_neighbours(build_columns, before=1).collect()
    assert len(result) == 30_000
    assert max(row.in_window for row in result) < 5_000
    assert all(row.previous == (row.seq - 1 if row.seq else None) for row in result)
    assert (
        ordered_rows.running({"earlier": F.lit(1)}, exclusive=True)
        .filter("earlier != seq")
        .isEmpty()
    )
