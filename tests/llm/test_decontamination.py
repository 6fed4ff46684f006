import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routehealth.llm.decontamination import (
    ContaminationConfig,
    find_contaminated_windows,
    flag_contaminated,
    simhash,
)
from routehealth.llm.queries import benchmark_leaks, read_corpus_table
from routehealth.llm.words import let, extend_ngram_hashes, hash_words
from tests.helpers import make_df, tuples
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)


def make_benchmark(spark, rows):
    return with_colliding_columns(
        make_df(spark, list(rows), "item_id long, text string")
    )


def make_shingles(words):
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_matching_windows(texts, items, percent):
    """Compare each item with every window of the same length and yield the matches."""
    item_frequency = Counter(
        shingle for item in items for shingle in set(make_shingles(item.split()))
    )
    for item_id, item in enumerate(items):
        weights = {
            shingle: 1 / (1 + math.log(item_frequency[shingle]))
            for shingle in make_shingles(item.split())
        }
        for doc_id, words in enumerate(map(str.split, texts)):
            for start in range(len(words) - len(item.split()) + 1):
                window = words[start : start + len(item.split())]
                shared_weight = sum(
                    weights.get(shingle, 0) for shingle in set(make_shingles(window))
                )
                num_unmatched = sum(
                    shingle not in weights for shingle in make_shingles(window)
                )
                if (
                    similarity := shared_weight
                    / (sum(weights.values()) + num_unmatched)
                ) >= percent / 100:
                    yield doc_id, item_id, start, similarity, " ".join(window), item


@pytest.mark.parametrize("radius, blocks", [(15, 8), (7, 4)])
def test_finds_all_similar_windows_within_hamming_radius(
    without_broadcasts, radius, blocks
):
    rng, spark = random.Random(0), without_broadcasts
    items = [
        f"{generate_text(0, 8)} {generate_text(n, 20 + 15 * n)}" for n in range(1, 7)
    ]
    leaks = [
        replace_words(item, *rng.sample(range(40), n % 3))
        for item in items
        for n in range(6)
    ]
    texts = [
        f"{generate_text(50 + n, n)} {leak} {generate_text(99, n % 7)}"
        for n, leak in enumerate(leaks)
    ]

    def fingerprint(column):
        return let(extend_ngram_hashes(hash_words(F.split(column, " ")), 1, 5), simhash)

    schema = "doc_id long, item_id long, start int, similarity double, window string, item string"
    similar_df = make_df(
        spark, list(brute_force_matching_windows(texts, items, 80)), schema
    )
    hamming_distance = F.bit_count(
        fingerprint("window").bitwiseXOR(fingerprint("item"))
    )
    result_df = find_contaminated_windows(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(items)),
        ContaminationConfig(radius=radius, blocks=blocks),
    )
    columns = ["doc_id", "item_id", "start", F.round("similarity", 9)]
    expected = tuples(similar_df.filter(hamming_distance <= radius), *columns)
    assert len(expected) > 100
    assert tuples(result_df, *columns) == expected


def test_default_radius_finds_items_just_above_similarity_threshold(spark):
    items = [generate_text(n, 50) for n in range(300)]
    docs_df = make_documents(
        spark, enumerate(replace_words(item, 25) for item in items)
    )
    flagged_df = flag_contaminated(docs_df, make_benchmark(spark, enumerate(items)))
    assert tuples(flagged_df) == [
        (n, True, [n], pytest.approx(41 / 51)) for n in range(300)
    ]


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 40)
    null_id_item = generate_text(2, 30)
    items = [
        (1, item),
        (2, item),
        (2, item),
        (3, None),
        (4, "?"),
        (5, "Tiny one"),
        (None, null_id_item),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, item.upper().replace(" ", "!!\n")),
            (4, "a tiny, one here"),
        ],
        *[
            (5, null_id_item),
            (5, null_id_item),
            (5, generate_text(3)),
            (None, f"{generate_text(4, 60_000)} {item}"),
        ],
        *[(6, " ".join(item.split()[:20])), (7, " ".join(item.split()[:38]))],
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert tuples(flagged_df, "doc_id", "contaminated", "item_ids") == [
        *[
            (None, True, [1, 2]),
            (1, False, []),
            (2, False, []),
            (3, True, [1, 2]),
            (4, True, [5]),
        ],
        *[
            (5, False, []),
            (5, True, []),
            (5, True, []),
            (6, False, []),
            (7, True, [1, 2]),
        ],
    ]


def test_handles_very_long_items(spark):
    item = generate_text(1, 3000)
    docs_df = make_documents(
        spark,
        [
            (
                1,
                f"{generate_text(2, 1000)} {replace_words(item, 5, 2000)} {generate_text(3, 1000)}",
            )
        ],
    )
    flagged_df = flag_contaminated(
        docs_df, make_benchmark(spark, [(7, item), (8, generate_text(4, 60_000))])
    )
    assert tuples(flagged_df) == [(1, True, [7], pytest.approx(2986 / 3006))]


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1))]
    assert flag_contaminated(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    result_df = flag_contaminated(
        make_documents(spark, rows), make_benchmark(spark, [])
    )
    assert tuples(result_df) == [(1, False, [], 0.0)]


def test_query_uses_native_plan_and_finds_all_verbatim_items(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    verbatim_doc_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    result_df = benchmark_leaks(spark, sample_dir)
    assert_native_plan(result_df)
    assert verbatim_doc_ids
    assert {
        row.doc_id for row in result_df.filter("similarity = 1").collect()
    } == verbatim_doc_ids
