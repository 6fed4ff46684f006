"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Each task splits its texts into pre-tokens and encodes each distinct pre-token in two stages. A
minimal perfect hash looks up those that are already in the vocabulary. The rest are merged from
a linked list of their bytes, using a min-heap of adjacent pairs ordered by rank. No shuffle is
required.

A document's ``ids`` are stored as one binary value of little-endian unsigned 32-bit integers,
the format that training data loaders memory-map.
"""

import base64
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from routehealth.llm.batches import (
    to_bytes_list,
    hash_values,
    slice_batches,
    get_string_buffers,
    splitmix64,
)
from routehealth.llm.rows import select_keyed_texts

# Pre-tokenization pattern for the 50,256-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Letters and digits added after Unicode 16. tiktoken treats them as unassigned and splits them
# like symbols, whereas the regex package recognizes them as letters and digits.
NEWER_UNICODE_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    "\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

ID_BYTES = 4
# Approximate per-task memory limit for the cache of merged pre-tokens.
MAX_CACHE_BYTES = 2**26
_CACHE_ENTRY_BYTES = 120


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with ``tokens`` ordered by rank. A token's rank is also its id."""

    tokens: Sequence[bytes]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(
    path: str | Path | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file with one Base64 token and its rank per line, by default from ``TOKENIZER_DIR``."""
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) < 256:
        raise ValueError(f"{path} lacks a token for some byte")
    return Vocabulary(
        [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text without special tokens, returning ``doc_id``, ``n_tokens`` and ``ids``.

    Null or empty texts produce no tokens. Rows are encoded independently, so null and duplicate
    document ids are passed through.
    """

    def encode(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts)]

    return _with_token_count(
        _apply_codec(select_keyed_texts(docs), "text", ["ids"], vocabulary, encode)
    )


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes, returning ``doc_id`` and ``decoded``.

    Null or empty ids decode to empty bytes. An out-of-vocabulary id raises an error.
    """

    def decode(codec: BpeCodec, ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(ids)]

    return _apply_codec(encoded_df, "ids", ["decoded"], vocabulary, decode)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the columns of both ``encode_texts`` and ``decode_ids`` in a single pass."""

    def round_trip(codec: BpeCodec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _with_token_count(
        _apply_codec(
            select_keyed_texts(docs), "text", ["ids", "decoded"], vocabulary, round_trip
        )
    )


class PerfectHash:
    """Minimal perfect hash from n distinct 64-bit keys to slots 0 to n - 1, using hash-and-displace.

    Keys are hashed into n buckets. A bucket with several keys stores the first seed that maps them
    all to free slots. A bucket with one key directly stores a remaining free slot, negated.
    """

    def __init__(self, keys: np.ndarray):
        self._size = size = len(keys)
        if len(np.unique(keys)) < size:
            raise ValueError("the keys of a perfect hash must be distinct")
        buckets = (keys % size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=size)
        self._seeds = np.zeros(size, np.int64)
        is_occupied = np.zeros(size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes[buckets] == bucket_size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(
                -1, bucket_size
            )
            while len(pending):
                self._seeds[buckets[pending[:, 0]]] += 1
                slots = self.slots(keys[pending])
                slot_counts = np.bincount(slots.ravel(), minlength=size) + is_occupied
                is_collision_free = (slot_counts[slots] == 1).all(axis=1)
                is_occupied[slots[is_collision_free]] = True
                pending = pending[~is_collision_free]
        self._seeds[bucket_sizes == 1] = -np.flatnonzero(~is_occupied)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to arbitrary slots."""
        seeds = self._seeds[keys % self._size]
        displaced = splitmix64(keys + seeds.astype(np.uint64)) % self._size
        return np.where(seeds > 0, displaced.astype(np.int64), -seeds)


class BpeCodec:
    """Per-task BPE encoder and decoder for Arrow columns."""

    def __init__(self, tokens: Sequence[bytes], pattern: str):
        self._split = regex.compile(pattern).findall
        self._tokens = pa.array(tokens, pa.binary())
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._packed = [struct.pack("<I", rank) for rank in range(len(tokens))]
        keys = hash_values(tokens)
        self._perfect = PerfectHash(keys)
        self._rank_in_slot = np.argsort(self._perfect.slots(keys))
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        matches = [
            self._split(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        has_newer_unicode = pc.match_substring_regex(texts, NEWER_UNICODE_CHARACTERS)
        for row in pc.indices_nonzero(has_newer_unicode).to_pylist():
            matches[row] = self._split_late_as_symbols(texts[row].as_py())
        pretokens = pa.array(matches, pa.list_(pa.binary()))
        encoded = pretokens.flatten().dictionary_encode()
        ids = self._resolve(encoded.dictionary).take(encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(pretokens.offsets, ids), b"")

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(ids)
        tokens = self._tokens.take(data.view("<u4"))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets // ID_BYTES, tokens), b""
        )

    def _split_late_as_symbols(self, text: str) -> list[str]:
        masked_text = regex.sub(
            NEWER_UNICODE_CHARACTERS, "\N{REPLACEMENT CHARACTER}", text
        )
        offsets = accumulate(map(len, self._split(masked_text)), initial=0)
        return [text[start:end] for start, end in pairwise(offsets)]

    def _resolve(self, distinct_pretokens: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-token."""
        pretokens = to_bytes_list(distinct_pretokens)
        ranks = self._rank_in_slot[self._perfect.slots(hash_values(pretokens))]
        in_vocabulary = pc.equal(self._tokens.take(ranks), distinct_pretokens).to_numpy(
            zero_copy_only=False
        )
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        get_cached = self._cache.get
        packed_ids = self._packed
        resolved = [
            (
                packed_ids[rank]
                if is_token
                else get_cached(pretoken) or self._merge(pretoken)
            )
            for pretoken, rank, is_token in zip(
                pretokens, ranks.tolist(), in_vocabulary.tolist()
            )
        ]
        return pa.array(resolved, pa.binary())

    def _merge(self, pretoken: bytes) -> bytes:
        """Merge adjacent parts until no pair is a token, lowest rank first and leftmost on ties.

        Each part is identified by its start offset. ``next_start`` and ``prev_start`` form a doubly
        linked list, in which a part merged into its left neighbour points to a past-the-end sentinel.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        sentinel = size + 1
        next_start = [*range(1, sentinel), sentinel, sentinel]
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = (
                end,
                sentinel,
                start,
            )
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))

        parts, start = [], 0
        while start < size:
            parts.append(self._packed[get_rank(pretoken[start : next_start[start]])])
            start = next_start[start]
        ids = self._cache[pretoken] = b"".join(parts)
        self._cache_bytes += _CACHE_ENTRY_BYTES + size + len(ids)
        return ids


def _apply_codec(
    rows: DataFrame,
    source: str,
    output_cols: Sequence[str],
    vocabulary: Vocabulary,
    convert: Callable[[BpeCodec, pa.Array], list[pa.Array]],
) -> DataFrame:
    """Apply ``convert`` to the ``source`` column, returning ``doc_id`` and the binary ``output_cols``."""
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(list(vocabulary.tokens))
    pattern = vocabulary.pattern

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in slice_batches(batches, source):
            codec = codec or BpeCodec(broadcast_tokens.value, pattern)
            columns = [batch["doc_id"], *convert(codec, batch[source])]
            yield pa.record_batch(columns, names=["doc_id", *output_cols])

    schema = ", ".join(["doc_id long", *(f"{name} binary" for name in output_cols)])
    return rows.selectExpr("cast(doc_id as long) as doc_id", source).mapInArrow(
        convert_batches, schema
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    count_expr = f"length(ids) div {ID_BYTES} as n_tokens"
    return encoded_df.selectExpr("doc_id", count_expr, *encoded_df.columns[1:])
