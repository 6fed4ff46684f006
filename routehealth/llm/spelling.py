"""Character-level similarity matching for lines with too few words for word-based matching."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.batches import counts_to_offsets, get_string_buffers, splitmix64
from routehealth.operators.joins import many_to_many_join

_NGRAM_CHARS = 8
# Block i combines the samples at these offsets from i, so two blocks share at most one sample.
_BLOCK_SAMPLE_OFFSETS = (0, 1, 3)


def find_short_line_edges(
    lines: DataFrame, percent: int, max_short_chars: int
) -> DataFrame:
    """Return similar line pairs (``node``, ``other``) where one is at most ``max_short_chars`` long.

    ``lines`` has columns ``node`` and ``normalised``. A line that allows k edits is split into
    k + 1 segments. Any similar line contains one of them unchanged, with no more edits on either
    side than there are segments on that side (Li, Deng, Wang and Feng, 2011). The shorter line
    emits every substring that could match that segment, so there are no false negatives.
    """
    length = F.length("normalised")
    longer_length = F.col("longer")
    segment_idx = F.col("part")
    max_edits = F.floor(longer_length * (100 - percent) / 100).cast("int")
    start, end = (
        F.floor(n * longer_length / (max_edits + 1)).cast("int")
        for n in (segment_idx, segment_idx + 1)
    )
    segment_indices = F.explode(F.sequence(F.lit(0), max_edits))

    def hash_segment(shift: Column) -> Column:
        substring = F.substring("normalised", start + shift + 1, end - start)
        return F.xxhash64(longer_length, segment_idx, substring).alias("segment")

    segments = (
        lines.filter(length * percent <= 100 * max_short_chars)
        .withColumn("longer", length)
        .withColumn("part", segment_indices)
        .select(hash_segment(F.lit(0)), "node", "normalised", "longer")
        .withColumnsRenamed({"node": "other", "normalised": "other_line"})
    )
    shift = F.col("shift")
    length_diff = length - longer_length
    segments_after = max_edits - segment_idx
    shifts = F.sequence(
        F.greatest(-segment_idx, length_diff - segments_after),
        F.least(segment_idx, length_diff + segments_after),
    )
    max_length = F.floor(length * 100 / max(percent, 1)).cast("int")
    substrings = (
        lines.filter(length <= max_short_chars)
        .withColumn("longer", F.explode(F.sequence(length, max_length)))
        .withColumn("part", segment_indices)
        .withColumn("shift", F.explode(shifts))
        .filter((start + shift >= 0) & (end + shift <= length))
        .select(hash_segment(shift), "node", "normalised")
    )
    is_ordered_pair = (length < longer_length) | (F.col("node") < F.col("other"))
    distance = F.call_function(
        "levenshtein", F.col("normalised"), F.col("other_line"), max_edits
    )
    return (
        many_to_many_join(substrings, segments, ["segment"])
        .filter(is_ordered_pair & (distance >= 0))
        .select("node", "other")
        .distinct()
    )


def ngram_fingerprints(lines: pa.Array, num_blocks: int, block_bytes: int) -> pa.Array:
    """Fingerprint non-empty lines, with each block hashing a few of the line's character n-grams.

    The n-grams are sampled with MinHash. They wrap around the end of the line, so an edit in the
    middle affects no more n-grams than an edit at the start.
    """
    lengths = pc.utf8_length(lines).to_numpy()
    offsets = counts_to_offsets(lengths)
    text = get_string_buffers(lines)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    next_indices = np.arange(1, len(code_points) + 1)
    next_indices[offsets[1:] - 1] = offsets[:-1]
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for _ in range(_NGRAM_CHARS):
        ngram_hashes = ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + code_points
        code_points = code_points[next_indices]

    ngram_hashes = splitmix64(ngram_hashes).astype(np.uint32)
    multipliers = (
        splitmix64(np.arange(1, num_blocks + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.stack(
        [np.minimum.reduceat(ngram_hashes * m, offsets[:-1]) for m in multipliers], 1
    )
    block_keys = np.zeros(minhashes.shape, np.uint64)
    for sample_offset in _BLOCK_SAMPLE_OFFSETS:
        block_keys = splitmix64(block_keys + np.roll(minhashes, -sample_offset, axis=1))
    block_hashes = np.stack(
        [splitmix64(block_keys + byte) for byte in range(0, block_bytes, 8)], axis=2
    )
    buffers = [
        None,
        pa.py_buffer(block_hashes.view(np.uint8)[:, :, :block_bytes].tobytes()),
    ]
    arrow_type = pa.binary(num_blocks * block_bytes)
    return pa.Array.from_buffers(arrow_type, len(lines), buffers).cast(pa.binary())
