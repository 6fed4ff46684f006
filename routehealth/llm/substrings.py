"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text's bytes, and the text is split at the local minima
of the hash. A boundary depends only on the surrounding bytes, so an insertion shifts later
boundaries along with the text, and a shared passage produces the same chunks in every document.
Chunks are compared by digest; only digests and offsets are shuffled to find duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehealth.llm.batches import (
    hash_values,
    slice_batches,
    positions_within_runs,
    get_string_buffers,
    splitmix64,
)
from routehealth.llm.rows import (
    ROW_KEY,
    corpus_position,
    select_keyed_texts,
    materialize_lookup,
)
from routehealth.llm.words import let
from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize

# Each byte shifts the 32-bit hash by two bits, so the hash depends only on the last 16 bytes.
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT
GEAR_TABLE = (splitmix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)

_MAX_HASH = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A boundary is the minimum hash within ``radius`` bytes, so chunks average about twice that.
    In periodic text, such as a single repeated word, the minimum recurs in every period, and the
    text is split after a fixed number of periods. A range with no local minimum is split about
    every ``max_bytes``.
    """

    radius: int = 20
    max_bytes: int = 256


def chunk_texts(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk: the row key, ``start`` and ``end`` byte offsets, and ``digest``."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=2**18):
            data, offsets = get_string_buffers(batch["text"])
            boundaries = find_chunk_boundaries(data, offsets, config)
            starts, ends = boundaries[:-1], boundaries[1:]
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            text_bytes = data.tobytes()
            chunks = [
                text_bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            columns = {name: batch[name].take(row_indices) for name in ROW_KEY}
            columns["start"] = (starts - offsets[row_indices]).astype(np.int32)
            columns["end"] = (ends - offsets[row_indices]).astype(np.int32)
            columns["digest"] = hash_values(chunks).view(np.int64)
            yield pa.record_batch(columns)

    schema = "doc_id long, text_key long, start int, end int, digest long"
    return select_keyed_texts(docs).mapInArrow(chunk_batches, schema)


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 120, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that occur earlier in the same text or in a document with a smaller id.

    A passage is a run of duplicate chunks totalling at least ``min_bytes``, so common phrases are
    kept. The edges of a duplicate that share a chunk with surrounding text are also kept. Returns
    ``doc_id``, the remaining ``text``, ``removed_bytes`` and ``removed_spans`` (``start`` and
    exclusive ``end``, as UTF-8 byte offsets into the original).

    Null and empty texts are returned unchanged. Null ids sort last. Rows with the same id and text
    share a corpus position, so they are not deduplicated against each other.
    """
    chunks = materialize(chunk_texts(docs, config))
    shared_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    shared_chunks = materialize(
        skew_join(chunks, shared_digests, "digest", "left_semi")
    )
    first_occurrences = shared_chunks.groupBy("digest").agg(
        F.min(corpus_position("start")).alias("first")
    )
    duplicates = skew_join(shared_chunks, first_occurrences, "digest").filter(
        corpus_position("start") != F.col("first")
    )

    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    is_run_start = F.coalesce(
        F.col("start") > F.lag("end").over(doc_window), F.lit(True)
    )
    removals = (
        duplicates.withColumn("run", F.sum(is_run_start.cast("int")).over(doc_window))
        .groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(F.col("end") - F.col("start") >= min_bytes)
        .groupBy(*ROW_KEY)
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("removed_bytes"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    removals = materialize_lookup(removals, 32 * F.size("spans"))
    deduped_text = _remove_spans(F.col("text"), F.col("spans"))
    return skew_join(select_keyed_texts(docs), removals, ROW_KEY, "left").select(
        "doc_id",
        F.when(F.isnull("spans"), F.col("text")).otherwise(deduped_text).alias("text"),
        F.zeroifnull("removed_bytes").alias("removed_bytes"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` at every byte.

    The recurrence is vectorized by doubling: each pass combines the sums of two adjacent windows.
    """
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << (GEAR_SHIFT * window_size)
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, config: ChunkingConfig
) -> np.ndarray:
    """Return the sorted chunk boundaries of concatenated texts delimited by ``offsets``.

    Word starts are preferred over mid-word positions, and UTF-8 characters are never split.
    """
    # Pad with spaces so that a text's boundaries do not depend on its neighbours in the batch.
    padding = max(config.radius, GEAR_WINDOW)
    radius = config.radius
    lengths = np.diff(offsets)
    run_lengths = np.append(
        np.column_stack([np.full(len(lengths), padding), lengths]), padding
    )
    is_text = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    padded = np.full(len(is_text), ord(" "), np.uint8)
    padded[is_text] = data

    mid_word_penalty = (padded > ord(" ")).astype(np.uint32) << 31
    scores = np.roll((gear_hashes(padded) >> 1) | mid_word_penalty, 1)
    scores[~is_text | _is_continuation_byte(padded)] = _MAX_HASH
    window_min = _sliding_minimum(scores, radius)
    center = scores[radius:-radius]
    is_boundary = (
        (center <= window_min[: -radius - 1])
        & (center <= window_min[radius + 1 :])
        & (center != _MAX_HASH)
    )
    is_boundary[_find_redundant_ties(np.flatnonzero(is_boundary), radius)] = False
    boundaries = np.union1d(
        np.flatnonzero(is_boundary[is_text[radius:-radius]]), offsets
    )

    split_counts = -(-np.diff(boundaries) // config.max_bytes)
    starts = (
        np.repeat(boundaries[:-1], split_counts)
        + positions_within_runs(split_counts) * config.max_bytes
    )
    while (is_mid_char := _is_continuation_byte(data[starts])).any():
        starts -= is_mid_char
    return np.append(starts, len(data))


def _find_redundant_ties(positions: np.ndarray, radius: int) -> np.ndarray:
    """Return the tied positions to skip, so that chunks of periodic text exceed ``radius``."""
    periods = np.diff(positions, prepend=-radius - 1)
    run_lengths = np.diff(np.flatnonzero(periods > radius), append=len(positions))
    return positions[positions_within_runs(run_lengths) % (radius // periods + 1) > 0]


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each ``values[i : i + width]``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    return let(text.cast("binary"), concat_remaining)
