import math
import re
from collections import Counter

import pytest

from routehealth.llm.quality import QualityRule, assess_quality
from routehealth.llm.queries import read_corpus_table, document_quality
from routehealth.llm.words import WORD_PATTERN
from tests.helpers import tuples
from tests.llm.corpus import assert_native_plan, make_documents, generate_text

BASELINE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_baseline_statistics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference_on_edge_case_texts(spark):
    repeated_phrase = generate_text(1, 15)
    texts = [
        *[
            None,
            "",
            " \n \n ",
            "a\u00a0b 😀\x0bc<>\x1c",
            "x\nx\nx\r\n\n\n",
            "x " * 8,
            "x " * 9,
        ],
        *[
            generate_text(2, 19),
            generate_text(2, 20),
            generate_text(3, 40_000) + " " + generate_text(3, 20_000),
        ],
        *[
            f"{repeated_phrase} {generate_text(4, num_words)} {repeated_phrase}"
            for num_words in (69, 70)
        ],
    ]
    rows = [
        (None, generate_text(5)),
        *enumerate(texts),
        (99, generate_text(6)),
        (99, generate_text(6)),
    ]
    docs = make_documents(spark, rows)
    result = assess_quality(docs, docs)
    assert tuples(result, "doc_id", *BASELINE_COLUMNS) == [
        (doc_id, *compute_baseline_statistics(text)) for doc_id, text in rows
    ]
    assert result.filter("kept = base_failed or score != 0").isEmpty()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    docs = make_documents(spark, [(1, "good good"), (2, "bad")])
    rule = QualityRule(min_words=1, standard_errors=0, pseudo_count=1)
    result = assess_quality(docs, docs.filter("doc_id = 1"), rule)
    good_score = (2 * math.log(3 / 2.5) + math.log(2 / 1.75)) / 3
    assert tuples(result, "doc_id", "score", "kept") == [
        (1, pytest.approx(good_score, abs=1e-4), True),
        (2, pytest.approx(math.log(1 / 1.75), abs=1e-4), False),
    ]


def test_handles_empty_input_and_empty_trusted_set(spark):
    empty_df = make_documents(spark, [])
    assert assess_quality(empty_df, empty_df).isEmpty()
    assert tuples(
        assess_quality(make_documents(spark, [(1, generate_text(1))]), empty_df), "kept"
    ) == [(True,)]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_df = docs.join(labels.filter("quality = 1 and doc_id % 2 = 0"), "doc_id")
    held_out_df = assess_quality(docs, trusted_df).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        tuples(held_out_df.filter("not base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_query_has_native_plan_and_matches_reference_statistics(
    spark, sample_dir, sample_texts
):
    result = document_quality(spark, sample_dir)
    assert_native_plan(result)
    expected = [
        (doc_id, *compute_baseline_statistics(text))
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert tuples(result, "doc_id", *BASELINE_COLUMNS) == expected
