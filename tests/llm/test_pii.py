"""All addresses, numbers, names and keys in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from routehealth.llm.pii import find_personal_data, redact_personal_data
from routehealth.llm.queries import personal_data_spans
from routehealth.llm.weak_supervision import (
    fit_classifier,
    fit_labeler_accuracies,
    sigmoid,
)
from tests.helpers import tuples
from tests.llm.corpus import assert_native_plan, make_documents, generate_text


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        14 <= len(extract_digits(text)) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


BASELINE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_baseline_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_em_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.65, 0.95, 0.8])
    classes = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 3)) < true_accuracies, classes, -classes)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    accuracies, _ = fit_labeler_accuracies(
        patterns, counts, counts < 0, np.array([0.9, 0.7, 0.7])
    )
    assert accuracies == pytest.approx(true_accuracies, abs=0.02)


def test_classifier_recovers_weights_from_soft_labels():
    features = np.array([[1.0, 0], [1, 1], [1, 3]])
    weights = fit_classifier(features, sigmoid(features @ [-1, 2]), np.full(3, 10_000))
    assert weights == pytest.approx([-1, 2], abs=0.01)


def test_baseline_spans_match_reference_regexes_on_random_fragments(spark):
    fragments = [
        *[
            "a@b.co",
            "@",
            "_x",
            ".",
            "-",
            " ",
            " ",
            "+",
            "é😀",
            "\n",
            "0",
            "1.2.3.4",
            "256.1.1.1",
        ],
        *[
            "00001.2.3.255",
            "4111 1111 1111 1111",
            "4111111111111112",
            "+1 (555) 555-0100",
            "+12",
        ],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(500)]
    for row in find_personal_data(make_documents(spark, enumerate(texts))).collect():
        actual = [(span.kind, span.start, span.end) for span in row.spans if span.base]
        assert actual == find_baseline_spans(texts[row.doc_id]), texts[row.doc_id]


def test_classifier_detects_additional_pii_and_ignores_lookalikes(spark):
    key = "0123456789abcdef" * 2
    redactions = {
        "write to jo [at] example [dot] org now": "write to [email] now",
        "call (555) 555-0100 or +1 (555) 555-0199": "call [phone] or [phone]",
        "ssn: 123-45-6789": "ssn: [national_id]",
        f'token = "{key}"': 'token = "[secret]"',
        "Then Maria Example met Dr. Xan Yul": "Then [name] met Dr. [name]",
        "😀 10.0.0.1, a@b.co": "😀 [ip], [email]",
    }
    non_pii_texts = [
        f"commit {key}",
        "version 1.2.3.400",
        "order 1234567890123456",
        "Apache License 2.0",
    ]
    expected = redactions | {
        text: text for text in [*non_pii_texts, "Kalo Mine", generate_text(1)]
    }
    redacted_df = redact_personal_data(make_documents(spark, enumerate(expected)))
    assert tuples(redacted_df) == list(enumerate(expected.values()))


def test_handles_edge_case_rows(spark):
    long_runs = "7" * 100_000 + " " + "x" * 100_000 + " "
    rows = [(1, None), (2, ""), (None, "a@b.co"), (3, "a@b.co"), (3, "a@b.co")]
    rows += [(4, long_runs + "a@b" + ".c" * 50_000), (5, "1.2.3.4, " * 3000)]
    spans_df = find_personal_data(make_documents(spark, rows))
    assert tuples(
        spans_df.selectExpr("doc_id", "size(spans)", "try_element_at(spans.end, -1)")
    ) == [
        *[(None, 1, 6), (1, 0, None), (2, 0, None), (3, 1, 6), (3, 1, 6)],
        *[(4, 1, 300_005), (5, 3000, 26_998)],
    ]
    assert tuples(redact_personal_data(make_documents(spark, rows[:5]))) == [
        *[(None, "[email]"), (1, None), (2, ""), (3, "[email]"), (3, "[email]")]
    ]
    assert find_personal_data(make_documents(spark, [])).isEmpty()


def test_query_has_native_plan_and_hashes_baseline_spans(
    spark, sample_dir, sample_texts
):
    result = personal_data_spans(spark, sample_dir)
    assert_native_plan(result)
    rows = result.collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        spans = find_baseline_spans(sample_texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in BASELINE_PII_RULES
        )
        assert not row.spans or extract_digits(sample_texts[row.doc_id])
