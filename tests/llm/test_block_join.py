import random
from itertools import combinations

import pyarrow as pa
import pytest

from routehealth.llm import block_join
from routehealth.llm.block_join import find_shared_blocks
from tests.helpers import make_df, tuples

NUM_BLOCKS = 5


def compute_shared_block_masks(spark, fingerprints, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = make_df(
        session, list(enumerate(fingerprints)), "serial long, fingerprint binary"
    )
    return dict(
        tuples(find_shared_blocks(df.coalesce(2), len(fingerprints), NUM_BLOCKS))
    )


@pytest.mark.parametrize("block_bytes", [3, 4, 6])
def test_masks_include_first_shared_block_of_every_pair(spark, block_bytes):
    rng = random.Random(block_bytes)
    pools = [
        [rng.randbytes(block_bytes) for _ in range(n)] for n in (900, 300, 3, 40, 900)
    ]
    block_lists = [[rng.choice(pool) for pool in pools] for _ in range(150)]
    block_lists += block_lists[:20] + [
        [rng.randbytes(block_bytes) for _ in pools] for _ in range(30)
    ]
    masks = compute_shared_block_masks(
        spark, [b"".join(blocks) for blocks in block_lists], batch_rows=8
    )

    assert sorted(masks) == list(range(170))
    for left, right in combinations(range(len(block_lists)), 2):
        if shared_blocks := [
            n
            for n in range(NUM_BLOCKS)
            if block_lists[left][n] == block_lists[right][n]
        ]:
            assert masks[left] & masks[right] & 1 << shared_blocks[0]


def test_skips_bucket_with_same_members_as_earlier_bucket(spark):
    masks = compute_shared_block_masks(
        spark, [b"abcde", b"Abcde", b"123d5", b"vwxyz"], batch_rows=1
    )
    assert masks == {0: 0b01010, 1: 0b01010, 2: 0b01000}


def test_distributes_skewed_bucket_across_all_groups():
    batch = pa.record_batch({"serial": range(8000), "fingerprint": [b"same"] * 8000})
    (partitioned,) = block_join._partition_blocks([batch], blocks=1, groups=8)
    assert max(partitioned["owners"].value_lengths().to_pylist()) < 1200
