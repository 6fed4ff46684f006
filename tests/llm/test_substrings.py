from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routehealth.llm.batches import get_string_buffers
from routehealth.llm.queries import texts_without_repeats
from routehealth.llm.substrings import (
    GEAR_TABLE,
    GEAR_SHIFT,
    ChunkingConfig,
    dedup_substrings,
    find_chunk_boundaries,
    gear_hashes,
)
from tests.helpers import tuples
from tests.llm.corpus import make_documents, generate_text


def split_into_chunks(*texts, chunking=ChunkingConfig()):
    data, offsets = get_string_buffers(pa.array(texts, pa.string()))
    boundaries = find_chunk_boundaries(data, offsets, chunking)
    return [data[start:end].tobytes().decode() for start, end in pairwise(boundaries)]


def sequential_dedup(texts, min_bytes=120):
    seen = set()
    for text in texts:
        deduped, duplicate_run = "", ""
        for chunk in [*split_into_chunks(text), ""]:
            if chunk and chunk in seen:
                duplicate_run += chunk
            else:
                deduped = (
                    deduped
                    + (duplicate_run if len(duplicate_run.encode()) < min_bytes else "")
                    + chunk
                )
                duplicate_run = ""
            seen.add(chunk)
        yield deduped


def test_unrolled_gear_hash_matches_rolling_hash():
    data = generate_text(0).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab 😀é\n", max_size=120) | st.just("😀" * 40), min_size=1, max_size=4
    )
)
def test_chunking_is_lossless_and_independent_of_adjacent_texts(texts):
    config = ChunkingConfig(radius=3, max_bytes=9)
    chunks_per_text = [split_into_chunks(text, chunking=config) for text in texts]
    assert ["".join(chunks) for chunks in chunks_per_text] == texts
    assert split_into_chunks(*texts, chunking=config) == sum(chunks_per_text, [])


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"x{text[:5000]}inserted{text[5000:]}")
    assert len(before) > 200
    assert len(set(before) - set(after)) <= 5


@pytest.mark.parametrize("period", ["z", "a ", "der ", "😀", "again and "])
def test_periodic_text_yields_same_chunks_at_any_offset(period):
    texts = [
        f"{generate_text(n, n)} {(period * (200 + n))[n:]} {generate_text(n, 3)}"
        for n in range(12)
    ]
    top_chunks = [Counter(split_into_chunks(text)).most_common(1)[0] for text in texts]
    (chunk,) = {chunk for chunk, _ in top_chunks}
    assert ChunkingConfig.radius < len(chunk.encode()) <= 2 * ChunkingConfig.radius
    assert all(count * len(chunk) > 120 * len(period) for _, count in top_chunks)


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_phrases(
    without_broadcasts,
):
    passages = [generate_text(n, 51) for n in range(100)]
    phrase = generate_text(999, 10)
    texts = [
        f"{generate_text(200 + n, n % 17)} {passages[n % 100]} {generate_text(500 + n)}"
        for n in range(200)
    ]
    texts = [f"{text} {phrase}" for text in texts]
    actual = tuples(
        dedup_substrings(make_documents(without_broadcasts, enumerate(texts)))
    )
    assert [row[1] for row in actual] == list(sequential_dedup(texts))
    assert [row[2] > 0 for row in actual] == [False] * 100 + [True] * 100


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    multibyte_text = generate_text(2).replace("a", "ä")
    rows = [
        (None, multibyte_text),
        (1, None),
        (2, ""),
        (3, multibyte_text),
        (3, multibyte_text),
        (4, long_text),
        (5, long_text),
    ]
    actual = tuples(
        dedup_substrings(make_documents(spark, [*rows, (6, "z" * 100_000)]))
    )
    num_bytes = len(multibyte_text.encode())
    assert actual[:-1] == [
        *[
            (None, "", num_bytes, [(0, num_bytes)]),
            (1, None, 0, []),
            (2, "", 0, []),
            (3, multibyte_text, 0, []),
        ],
        *[
            (3, multibyte_text, 0, []),
            (4, long_text, 0, []),
            (5, "", len(long_text), [(0, len(long_text))]),
        ],
    ]
    assert actual[-1][2] > 99_000
    assert dedup_substrings(make_documents(spark, [])).isEmpty()


def test_query_matches_sequential_dedup(spark, sample_dir, sample_texts):
    doc_ids = sorted(sample_texts)
    expected = zip(
        doc_ids, sequential_dedup(sample_texts[doc_id] for doc_id in doc_ids)
    )
    assert tuples(texts_without_repeats(spark, sample_dir), "doc_id", "text") == list(
        expected
    )
