"""Vectorised helpers for processing Arrow batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_SLICE_BYTES = 2**21


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word.
    owners: np.ndarray  # Index of the text that each word belongs to.
    counts: np.ndarray  # Word count of each text.


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``limit`` bytes plus one row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from slice_batch_by_size(batch, row_sizes, limit)


def slice_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a single batch like :func:`slice_batches`, using the given ``row_sizes``."""
    if batch.num_rows:
        slice_ids = np.cumsum(row_sizes + 1, dtype=np.int64) // limit
        boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def normalize_texts(texts: pa.Array, translation_table: bytes) -> pa.Array:
    """Lowercase texts and translate their ASCII characters with a ``bytes.maketrans`` table."""
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        text_indices,
        word_counts,
    )


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
