"""Find fingerprints that match another fingerprint on at least one whole block.

Most blocks are unique, and one Spark row per block would cost far more than its four bytes.
Instead, each batch's blocks are hash-partitioned into groups and shuffled as one packed array per
group, which is then sorted to find duplicates. Keys are deduplicated within each batch before the
shuffle, so a hot bucket does not end up in a single task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routehealth.llm.batches import get_string_buffers, splitmix64
from routehealth.llm.rows import get_shuffle_partitions

# Approximate maximum number of keys per group, which bounds memory usage per task.
KEYS_PER_GROUP = 2**20


def find_shared_blocks(
    fingerprints: DataFrame,
    num_rows: int,
    blocks: int,
    fingerprint_fn: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Return the ``serial`` and a ``blocks`` bitmask for each fingerprint that shares a bucket.

    ``fingerprints`` has ``num_rows`` rows, each with a unique zero-based ``serial`` and a binary
    ``fingerprint`` that is split into ``blocks`` equal blocks (at most 64). If two fingerprints
    match on any block, both masks include the first matching block. A later bucket with identical
    members adds no new pairs and may be omitted. Blocks longer than four bytes are compared by
    hash, so a mask may contain false positives.

    If the input has no fingerprints yet, pass ``fingerprint_fn`` to compute them per batch. A
    separate step would start a second Python worker per task, and both workers would hold on to
    their memory afterwards.
    """
    groups = math.ceil(
        max(
            2 * get_shuffle_partitions(fingerprints) / blocks, num_rows / KEYS_PER_GROUP
        )
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if fingerprint_fn:
            batches = map(fingerprint_fn, filter(len, batches))
        return _partition_blocks(batches, blocks, groups)

    input_df = (
        fingerprints if fingerprint_fn else fingerprints.select("serial", "fingerprint")
    )
    return (
        input_df.mapInArrow(
            partition_batches,
            "block int, group long, keys array<int>, owners array<long>",
        )
        .groupBy("block", "group")
        .applyInArrow(_list_bucket_members, "serial long, block int, company long")
        .repartition("serial")
        .groupBy("serial", "company")
        .agg(F.min("block").alias("block"))
        .groupBy("serial")
        .agg(F.expr("bit_or(shiftleft(1L, block))").alias("blocks"))
    )


def _partition_blocks(
    batches: Iterator[pa.RecordBatch], blocks: int, groups: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        serials = batch["serial"].to_numpy()
        block_bytes = get_string_buffers(batch["fingerprint"])[0].reshape(
            len(batch), blocks, -1
        )
        keys = _blocks_to_keys(block_bytes)
        yield pa.concat_batches(
            [
                _pack_block_by_group(n, keys[:, n], serials, groups)
                for n in range(blocks)
            ]
        )


def _blocks_to_keys(block_bytes: np.ndarray) -> np.ndarray:
    """XOR-fold each block into a 32-bit key. This is lossless for blocks of up to four bytes."""
    padded = np.pad(block_bytes, [(0, 0), (0, 0), (0, -block_bytes.shape[2] % 4)])
    return np.bitwise_xor.reduce(padded.view(np.int32), axis=2)


def _pack_block_by_group(
    block: int, keys: np.ndarray, serials: np.ndarray, groups: int
) -> pa.RecordBatch:
    """Pack one block's keys and their serials (``owners``) into one row per group.

    A key duplicated within the batch is sent to its group once, with a null owner. Its owners are
    already known to share a bucket, so they get a null key and are partitioned by serial.
    """
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_duplicates = np.bincount(codes) > 1
    duplicate_keys = encoded.dictionary.filter(has_duplicates)
    is_duplicate = has_duplicates[codes]
    output_keys = pa.concat_arrays([pa.array(keys, mask=is_duplicate), duplicate_keys])
    owners = pa.concat_arrays(
        [pa.array(serials), pa.nulls(len(duplicate_keys), pa.int64())]
    )

    partition_keys = np.append(
        np.where(is_duplicate, serials, keys), duplicate_keys.to_numpy()
    )
    group_ids = splitmix64(partition_keys.view(np.uint64)) % groups
    order = np.argsort(group_ids.astype(np.min_scalar_type(groups)), kind="stable")
    offsets = _run_offsets(group_ids[order])
    return pa.record_batch(
        {
            "block": np.full(len(offsets) - 1, block, np.int32),
            "group": group_ids[order[offsets[:-1]]].view(np.int64),
            "keys": pa.ListArray.from_arrays(offsets, output_keys.take(order)),
            "owners": pa.ListArray.from_arrays(offsets, owners.take(order)),
        }
    )


def _list_bucket_members(group: pa.Table) -> pa.Table:
    """List the members of a group's shared buckets, with a hash of each member set as ``company``.

    If some of a bucket's members were partitioned by serial, the block index replaces the hash.
    """
    block = group["block"][0].as_py()
    keys, owners = (
        group[name].combine_chunks().flatten() for name in ("keys", "owners")
    )
    prematched_serials = owners.filter(keys.is_null()).to_numpy()
    owners = owners.filter(keys.is_valid()).fill_null(-1).to_numpy()
    keys = keys.drop_null().to_numpy()

    indexed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    owners = owners[indexed_keys & 0xFFFFFFFF]
    offsets = _run_offsets(indexed_keys >> 32)
    starts, sizes = offsets[:-1], np.diff(offsets)
    bucket_hashes = np.add.reduceat(
        splitmix64(owners.view(np.uint64) + 1), starts
    ).view(np.int64)
    bucket_hashes[np.minimum.reduceat(owners, starts) < 0] = block
    is_member = np.repeat(sizes > 1, sizes) & (owners >= 0)
    serials = np.append(owners[is_member], prematched_serials)
    return pa.table(
        {
            "serial": serials,
            "block": np.full(len(serials), block, np.int32),
            "company": np.append(
                bucket_hashes.repeat(sizes)[is_member],
                np.full(len(prematched_serials), block),
            ),
        }
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
