import hashlib
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from routehealth.llm import bpe
from routehealth.llm.batches import splitmix64
from routehealth.llm.bpe import (
    BpeCodec,
    PerfectHash,
    decode_ids,
    encode_texts,
    read_vocabulary,
)
from routehealth.llm.queries import token_round_trip
from tests.helpers import make_df, tuples
from tests.llm.corpus import make_documents, generate_text

EDGE_CASE_CHARS = "aaab  \n\t\r'sltm1.é中😀\u00a0\u0085\x1c\x1f\u2028\u0301\u00b2\x00"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary.tokens, vocabulary.pattern)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("size", [1, 2, 3, 17, 50_000])
def test_hash_is_perfect_and_minimal(size):
    keys = splitmix64(np.arange(size, dtype=np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text(st.characters(max_codepoint=0x7FF)),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    codec, expected_ids
):
    # The apostrophe is grouped with a preceding symbol, but with the "s" after a letter or digit.
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    probes = [
        f"{character}'s" for character in regex.findall(r"[\p{L}\p{N}\s]", all_chars)
    ]
    texts = ["".join(probes[start::300]) for start in range(300)]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_full_cache_does_not_affect_encoding(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHE_BYTES", 0)
    for text in (generate_text(1), generate_text(1), generate_text(2)):
        assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_handles_edge_case_rows(spark, vocabulary, expected_ids):
    rows = [(None, "<|endoftext|>"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    rows += [(4, generate_text(1, 500_000)), (5, "a" * 20_000)]
    encoded_df = encode_texts(make_documents(spark, rows), vocabulary)
    expected = [(doc_id, expected_ids(text)) for doc_id, text in rows]
    assert tuples(encoded_df) == [
        (doc_id, len(ids) // 4, ids) for doc_id, ids in expected
    ]
    assert tuples(decode_ids(encoded_df, vocabulary)) == [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ]
    assert encode_texts(make_documents(spark, []), vocabulary).isEmpty()
    null_ids_df = make_df(spark, [(1, None)], "doc_id long, ids binary")
    assert tuples(decode_ids(null_ids_df, vocabulary)) == [(1, b"")]


def test_rejects_out_of_vocabulary_ids_and_incomplete_vocabularies(codec, tmp_path):
    with pytest.raises(IndexError):
        codec.decode(pa.array([struct.pack("<I", 60_000)]))
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        read_vocabulary(tmp_path / "ranks")


def test_query_hashes_token_ids_and_decoded_bytes(
    spark, sample_dir, sample_texts, expected_ids
):
    def summarize(text):
        ids = expected_ids(text)
        return len(ids) // 4, *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    expected = [
        (doc_id, *summarize(text)) for doc_id, text in sorted(sample_texts.items())
    ]
    assert tuples(token_round_trip(spark, sample_dir)) == expected
