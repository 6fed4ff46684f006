import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routehealth.llm.queries import shard_manifest
from routehealth.llm.sharding import ShardTree, assign_shards, write_shards
from tests.helpers import tuples
from tests.llm.corpus import make_documents

SHARD_TREE = ShardTree.even(2, 2, 2)
NUM_KEYS = 40_000


def count_keys_by_leaf(spark, *trees):
    """Count keys, grouped by the leaf they are assigned to in each tree."""
    leaf_cols = [tree.place(F.col("id")) for tree in trees]
    rows = spark.range(NUM_KEYS).groupBy(*leaf_cols).count().collect()
    return {tuple(map(tuple, row[:-1])): row["count"] for row in rows}


def assert_contiguous_slots(manifest):
    slots = tuples(manifest, "shard", "slot")
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_load_is_proportional_to_weight(spark):
    weights = {(0, 0, 0): 1, (0, 0, 1): 3, (0, 1, 2): 2, (1, 2, 3): 4}
    loads = count_keys_by_leaf(spark, ShardTree.of_shards(weights))
    expected = {(leaf,): NUM_KEYS * weight / 10 for leaf, weight in weights.items()}
    assert loads == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize(
    "region, rack, share", [(2, 4, 1 / 9), (1, 4, 1 / 10), (0, 0, 1 / 12)]
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, region, rack, share):
    counts = count_keys_by_leaf(spark, SHARD_TREE, SHARD_TREE.with_shard(region, rack))
    moves = {move: count for move, count in counts.items() if move[0] != move[1]}
    assert {new_leaf for _, new_leaf in moves} == {(region, rack, 8)}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS * share, rel=0.06)


def test_reweighting_rack_moves_rows_only_from_sibling_racks(spark):
    counts = count_keys_by_leaf(spark, SHARD_TREE, SHARD_TREE.reweighed((1, 3), 5))
    assert {(old[:2], new[:2]) for old, new in counts if old != new} == {
        ((1, 2), (1, 3))
    }


def test_balances_load_across_thousands_of_shards(spark):
    loads = count_keys_by_leaf(spark, ShardTree.even(8, 16, 16))
    assert len(loads) == 2048
    assert max(loads.values()) < 2.5 * NUM_KEYS / 2048


def test_rejects_malformed_trees():
    for shards in ({}, {(0, 0, 0): 0}, {(0, 0, 0): 1, (0, 1, 0): 1}):
        with pytest.raises(ValueError):
            ShardTree.of_shards(shards)


def test_edge_case_rows_get_contiguous_slots_in_split_shards(
    spark, tiny_blocks, tmp_path
):
    rows = (
        [(None, "é")] * 50
        + [(0, None), (1, ""), (2, "x" * 10**6)]
        + [(3, "same")] * 200
    )
    rows += [(doc_id, "same") for doc_id in range(4, 300)]
    manifest = assign_shards(make_documents(spark, rows), SHARD_TREE)
    assert_contiguous_slots(manifest)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert tuples(manifest, "doc_id", "size", "text_crc32") == expected
    assert assign_shards(make_documents(spark, []), SHARD_TREE).isEmpty()

    write_shards(make_documents(spark, rows), SHARD_TREE, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert tuples(written_df, "doc_id", "rack", "shard") == tuples(
        manifest, "doc_id", "rack", "shard"
    )


def test_query_assigns_each_document_once_and_moves_rows_only_to_new_shard(
    spark, sample_dir, sample_texts
):
    manifest = shard_manifest(spark, sample_dir)
    assert_contiguous_slots(manifest)
    rows = manifest.collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
