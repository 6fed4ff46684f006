"""Tests for splitting a backlog into full batches in arrival order."""

import pytest

from routehealth.streaming.backlog import _split_into_batches
from tests.helpers import make_df, rows_read, tuples


@pytest.mark.parametrize("seq", ["id * id", f"{10**30} + id"])
def test_small_batch_count_materialises_messages_once(
    spark, tiny_blocks, written_plans, seq
):
    backlog = spark.range(1003, numPartitions=3).selectExpr(
        f"{seq} as seq", "hex(id) as payload"
    )
    batches = _split_into_batches(backlog.repartition(3, "payload"), 201)
    rows = tuples(backlog)
    assert list(map(tuples, batches)) == [
        rows[n : n + 201] for n in range(0, 1003, 201)
    ]
    assert len(written_plans) == 1


@pytest.mark.parametrize(
    "seqs",
    [[None, 1, 2, 2, 3], [1, 2, 2, 2, 3], [None, None, None, 1], list(range(17))],
)
def test_respects_batch_size_with_null_or_duplicate_seqs_or_many_batches(spark, seqs):
    rows = [(seq,) for seq in seqs]
    batches = _split_into_batches(make_df(spark, rows[::-1], "seq long"), 2)
    assert list(map(tuples, batches)) == [
        rows[n : n + 2] for n in range(0, len(rows), 2)
    ]


@pytest.mark.parametrize(
    "seq", ["if(id < 50, null, id)", "if(id < 150, null, id)", "id div 3"]
)
def test_splits_null_and_duplicate_seqs_consistently_across_blocks(
    spark, tiny_blocks, seq
):
    backlog = spark.range(250, numPartitions=2).selectExpr(f"{seq} as seq")
    batches = _split_into_batches(backlog, 100)
    rows = tuples(backlog)
    assert list(map(tuples, batches)) == [rows[:100], rows[100:200], rows[200:]]


def test_empty_backlog_returns_no_batches(spark):
    assert _split_into_batches(make_df(spark, [], "seq long"), 2) == []


def test_splitting_and_reading_batches_avoid_a_full_scan_per_batch(spark):
    # Simulate eight log partitions stored back to back, with messages arriving round-robin.
    num_rows = 120_000
    backlog = spark.range(num_rows, numPartitions=1).selectExpr(
        "id % 15000 * 8 + id div 15000 as seq"
    )
    with rows_read(spark) as split_rows_read:
        batches = _split_into_batches(backlog, num_rows // 3)
    with rows_read(spark) as batch_rows_read:
        assert [batch.count() for batch in batches] == [num_rows // 3] * 3
    assert sum(split_rows_read) < 3.5 * num_rows
    assert num_rows <= sum(batch_rows_read) < 1.5 * num_rows
