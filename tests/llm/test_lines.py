import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from routehealth.llm import edit_bands
from routehealth.llm.edit_distance import are_similar, edit_distance
from routehealth.llm.lines import (
    LineDedupConfig,
    _merge_labels,
    dedup_lines,
    fingerprint_lines,
)
from tests.helpers import tuples
from tests.llm.corpus import make_documents, replace_words, generate_text

SHORT_LINES = st.text("ab é", max_size=14) | st.lists(st.sampled_from(["a", "bc"])).map(
    " ".join
)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for first_char in first:
        prev_row, row = row, [row[0] + 1]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def brute_force_dedup(lines, matching):
    """Deduplicate lines by all-pairs comparison and return the indices of the retained lines."""
    fingerprinted = fingerprint_lines(pa.array(lines), matching).to_pylist()
    cluster_ids = list(range(len(lines)))
    for left, right in combinations(fingerprinted, 2):
        fingerprints = (
            np.frombuffer(line["fingerprint"], np.uint8) for line in (left, right)
        )
        diff_bits = np.unpackbits(np.bitwise_xor(*fingerprints)).reshape(
            matching.blocks, -1
        )
        is_candidate = diff_bits.mean() <= 1 / 4 and not diff_bits.any(axis=1).all()
        if is_candidate and are_similar(
            left["normalised"], right["normalised"], matching.percent
        ):
            low, high = sorted(
                (cluster_ids[left["index"]], cluster_ids[right["index"]])
            )
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return set(cluster_ids)


def dedup_by_edit_distance(lines):
    """Compare all pairs of normalised lines without fingerprints and return the retained indices."""
    cluster_ids = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        if are_similar(lines[i], lines[j], 80):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return set(cluster_ids)


def get_retained_line_ids(spark, lines):
    result = dedup_lines(make_documents(spark, enumerate(lines)))
    return {row.doc_id for row in result.filter("n_removed = 0").collect()}


def inject_typos(rng, line, num_edits, letters):
    """Add synthetic typos by randomly inserting, replacing or deleting characters."""
    for _ in range(num_edits):
        pos, (inserted, deleted) = rng.randrange(len(line)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        line = line[:pos] + rng.choice(letters) * inserted + line[pos + deleted :]
    return " ".join(line.split())


@given(SHORT_LINES, SHORT_LINES, st.integers(0, 100))
def test_edit_distance_and_similarity_match_reference(first, second, percent):
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second) == distance
    expected = 100 * distance <= (100 - percent) * max(len(first), len(second))
    assert are_similar(first, second, percent) == expected


@pytest.mark.parametrize("percent", [50, 80, 95])
@pytest.mark.parametrize("alphabet", [2, 20, 300])
def test_vectorised_similarity_matches_edit_distance(monkeypatch, alphabet, percent):
    rng, lines = random.Random(alphabet), []
    letters = ["a", "𐐨", *(chr(0x4E00 + n) for n in range(alphabet - 2))]
    for length in [*range(8, 400, 5), *range(400, 3000, 130)]:
        line = "".join(rng.choices(letters, k=length))
        max_edits = length * (100 - percent) // 100
        shift = max_edits // 2 + rng.randint(0, 1)
        lines += [
            line,
            inject_typos(
                rng, line, rng.randint(max_edits, max_edits * 3 // 2), letters
            ),
        ]
        lines += [
            line,
            line[shift:] + "x" * shift,
            "x" * shift + line[: length - shift],
            line,
        ]
        lines += [line[max_edits + rng.randint(0, 1) :], line]
    expected = [
        100 * edit_distance(*pair) <= (100 - percent) * max(map(len, pair))
        for pair in zip(lines[::2], lines[1::2])
    ]
    assert 100 < sum(expected) < 350
    packed = edit_bands.PackedLines(pa.array(lines), percent)
    left = np.arange(0, len(lines), 2)
    for min_pairs in (edit_bands.FEWEST_PAIRS, 1, len(lines)):
        monkeypatch.setattr(edit_bands, "FEWEST_PAIRS", min_pairs)
        assert packed.are_similar(left, left + 1).tolist() == expected


def test_bucket_of_unrelated_lines_avoids_pairwise_comparison(monkeypatch):
    compared_pairs = []

    def spy_are_similar(*pair):
        compared_pairs.append(pair)
        return are_similar(*pair)

    monkeypatch.setattr(edit_bands, "are_similar", spy_are_similar)
    lines = [f"{generate_text(n, 12)} one common phrase" for n in range(600)]
    lines += [replace_words(line, 3) for line in lines[:5]]
    bucket = [
        {"probes": True, "label": label, "fingerprint": b"same", "normalised": line}
        for label, line in enumerate(lines)
    ]
    edges = _merge_labels(
        pa.record_batch({"block": [0], "lines": [bucket]}), False, LineDedupConfig()
    )
    assert edges.to_pylist() == [{"node": 600 + n, "other": n} for n in range(5)]
    assert len(compared_pairs) < len(lines)


def test_fingerprint_hamming_distance_reflects_line_similarity():
    line = generate_text(0, 2000)
    fingerprinted = fingerprint_lines(
        pa.array([line, replace_words(line, 7), generate_text(1, 50)]),
        LineDedupConfig(),
    )
    original, similar, unrelated = map(
        int.from_bytes, fingerprinted["fingerprint"].to_pylist()
    )
    assert (original ^ similar).bit_count() < 8
    assert (original ^ unrelated).bit_count() > 144


def test_recall_is_at_least_90_percent_with_one_word_in_twenty_changed():
    lines = [
        line
        for n in range(100)
        for line in (generate_text(n, 20), replace_words(generate_text(n, 20), n % 20))
    ]
    assert 100 <= len(brute_force_dedup(lines, LineDedupConfig())) <= 110


def test_large_buckets_match_brute_force_dedup(without_broadcasts):
    rng, base = random.Random(2), generate_text(0, 50)
    lines = [
        replace_words(base, *rng.sample(range(50), rng.randint(0, 9)))
        for _ in range(120)
    ]
    # Shuffling words preserves the base line's fingerprint but gives a large edit distance.
    shuffled = [" ".join(rng.sample(base.split(), 50)) for _ in range(12)]
    lines += [f"{line} {word}" for line in shuffled for word in base.split()[:2]]
    lines += [generate_text(n, 12) for n in range(1, 37)]
    rng.shuffle(lines)
    matching = LineDedupConfig(cell_lines=8)
    retained_ids = brute_force_dedup(lines, matching)
    assert 48 < len(retained_ids) < 150

    line_ids_by_doc = {
        doc_id: range(3 * doc_id, 3 * doc_id + 3) for doc_id in range(60)
    }
    rows = [
        (doc_id, "\n".join(lines[n] for n in line_ids))
        for doc_id, line_ids in line_ids_by_doc.items()
    ]
    assert tuples(
        dedup_lines(make_documents(without_broadcasts, rows), matching),
        "doc_id",
        "text",
    ) == [
        (doc_id, "\n".join(lines[n] for n in line_ids if n in retained_ids))
        for doc_id, line_ids in line_ids_by_doc.items()
    ]


def test_short_lines_match_edit_distance_dedup(without_broadcasts):
    rng = random.Random(3)
    letters = "abcdeéñ語文𐐨"
    lines = []
    for length in [*range(3, 33)] * 8:
        line = " ".join(
            ("a" + "".join(rng.choices(letters + "  ", k=length - 2)) + "b").split()
        )
        lines += [
            line,
            inject_typos(rng, line, length // 5 + rng.randint(0, 1), letters),
        ]
    lines += ["w" * 16 + "x" * 16, "wwwwy" * 4 + "xxxxz" * 4]
    retained_ids = dedup_by_edit_distance(lines)
    assert 200 < len(retained_ids) < 400
    assert get_retained_line_ids(without_broadcasts, lines) == retained_ids


def test_removes_near_duplicates_of_longer_lines_with_few_words_or_no_spaces(spark):
    rng = random.Random(4)
    ideographs = [chr(0x4E00 + n) for n in range(500)]
    lines = [generate_text(n, 7 + n % 6) for n in range(36)]
    lines += [
        "".join(rng.choices(ideographs, k=length)) for length in range(33, 700, 29)
    ]
    near_duplicates = [
        inject_typos(rng, line, 1 + len(line) // 40, "xyz") for line in lines
    ]
    assert dedup_by_edit_distance(lines + near_duplicates) == set(range(len(lines)))
    assert get_retained_line_ids(spark, lines + near_duplicates) == set(
        range(len(lines))
    )


def test_no_task_needs_two_python_workers(spark, written_plans):
    assert get_retained_line_ids(
        spark, [generate_text(0, 12), generate_text(1, 12)]
    ) == {0, 1}
    operators = re.findall(r"^[ :+-]*(\w+)", "".join(written_plans), re.MULTILINE)
    operator_chain = " ".join(op for op in operators if op not in ("Project", "Filter"))
    assert "MapInArrow" in operator_chain
    assert "MapInArrow MapInArrow" not in operator_chain


def test_normalisation_ordering_and_edge_case_rows(spark):
    long_text = generate_text(5, 40_000)
    rows = [
        *[
            (1, "Page 12, of 30!\n\nfirst\n---\nFIRST"),
            (2, "page 47 of  99\r\n\n---\nsecond"),
        ],
        *[
            (None, "second\nnameless"),
            (3, None),
            (4, ""),
            (5, "same\nsame"),
            (5, "same\nsame"),
        ],
        *[(6, long_text), (7, replace_words(long_text, 10, 30_000) + "\nlast")],
    ]
    assert tuples(dedup_lines(make_documents(spark, rows))) == [
        *[(None, "nameless", 2, 1), (1, "Page 12, of 30!\n\nfirst\n---", 5, 1)],
        *[(2, "\n---\nsecond", 4, 1), (3, None, 0, 0), (4, "", 1, 0)],
        *[
            (5, "same", 2, 1),
            (5, "same", 2, 1),
            (6, long_text, 1, 0),
            (7, "last", 2, 1),
        ],
    ]


def test_handles_empty_input_and_null_or_empty_text(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
    assert tuples(
        dedup_lines(make_documents(spark, [(1, None), (2, "")])), "n_removed"
    ) == [(0,), (0,)]
