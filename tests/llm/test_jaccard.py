import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pytest

from routehealth.llm import signature_tree
from routehealth.llm.components import connected_components, local_connected_components
from routehealth.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from routehealth.llm.jaccard import JaccardConfig, jaccard_join
from routehealth.llm.queries import near_duplicate_groups
from routehealth.llm.signature_tree import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from tests.compare import assert_same_rows
from tests.helpers import make_df, tuples
from tests.llm.corpus import make_documents, replace_words, generate_text


def make_shingles(text, width):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(texts, width, percent):
    shingle_sets = [make_shingles(text, width) for text in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j], percent)
    ]
    components = list(range(len(shingle_sets)))
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = [
            low if component == high else component for component in components
        ]
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component,
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, component in enumerate(components)
    ]


def build_tree_input(token_sets):
    sizes = np.array([len(tokens) for tokens in token_sets])
    return (
        build_token_bitmaps(
            np.concatenate([sorted(tokens) for tokens in token_sets]), sizes
        ),
        sizes,
    )


@pytest.mark.parametrize("seed", range(10))
def test_dual_traversal_matches_brute_force(seed):
    rng = random.Random(seed)
    token_sets = sorted(
        (set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(70)), key=len
    )
    expected = {
        pair
        for pair in combinations(range(70), 2)
        if meets_jaccard_threshold(token_sets[pair[0]], token_sets[pair[1]], 70)
    }
    bitmaps, sizes = build_tree_input(token_sets)
    tree = build_tree(bitmaps, sizes)
    assert sorted(zip(*find_similar_leaves(tree, tree, 70))) == sorted(expected)

    split = rng.randint(1, 69)
    trees = build_tree(bitmaps[:split], sizes[:split]), build_tree(
        bitmaps[split:], sizes[split:]
    )
    left, right = find_similar_leaves(*trees, 70)
    assert set(zip(left, right + split)) == {
        pair for pair in expected if pair[0] < split <= pair[1]
    }


def test_prunes_dissimilar_subtrees_before_reaching_leaves(monkeypatch):
    def spy_may_match(left_signatures, right_signatures, left, right, percent):
        comparison_counts.append(len(left))
        return original_may_match(
            left_signatures, right_signatures, left, right, percent
        )

    comparison_counts = []
    original_may_match = signature_tree._may_match
    monkeypatch.setattr(signature_tree, "_may_match", spy_may_match)
    tree = build_tree(
        *build_tree_input([set(range(n // 2 * 9, n // 2 * 9 + 9)) for n in range(256)])
    )
    assert len(find_similar_leaves(tree, tree, 80)[0]) == 128
    assert sum(comparison_counts) < 256 * 255 / 2 / 20


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(50, 100)]
        + [(200, 200)]
    )
    assignments = tuples(
        connected_components(make_df(spark, edges, "node long, other long"))
    )
    components = {
        label: {node for node, node_label in assignments if node_label == label}
        for _, label in assignments
    }
    assert sorted(components.values(), key=min) == [set(range(41)), set(range(50, 101))]
    labels = local_connected_components(201, *np.array(edges).T)
    assert labels[[40, 100, 45, 200]].tolist() == [0, 50, 45, 200]


@pytest.mark.parametrize(
    "width, percent, counted", [(5, 80, True), (5, 80, False), (2, 45, True)]
)
def test_join_matches_brute_force_across_many_blocks(
    without_broadcasts, width, percent, counted
):
    rng = random.Random(1)
    base_text = generate_text(0, 120)
    shared_prefix = generate_text(1, 40)
    texts = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(0, 3)))
        for _ in range(70)
    ]
    texts += [
        f"{shared_prefix} {generate_text(n, rng.randint(1, 12))}" for n in range(10, 50)
    ]
    texts += [
        " ".join(generate_text(2, 200).split()[n : n + 60]) for n in range(0, 60, 5)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(40)]
    texts += [generate_text(n) for n in range(100, 120)]
    rng.shuffle(texts)
    docs_df = make_documents(without_broadcasts, enumerate(texts))
    joined_df = jaccard_join(
        docs_df, JaccardConfig(width, percent, block_sets=6), count_links=counted
    )
    assert tuples(joined_df) == [
        row[: 3 + counted] for row in brute_force_clusters(texts, width, percent)
    ]


def test_handles_edge_case_rows_and_exact_threshold(spark):
    nine_words = "a b c d e f g h i"
    long_text = generate_text(3, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (4, nine_words),
            (5, "A b c d\ne f  g H"),
            (6, nine_words[:11]),
        ],
        *[
            (7, "Été"),
            (8, "été"),
            (9, "twice"),
            (9, "twice"),
            (9, generate_text(4)),
            (None, generate_text(4)),
        ],
        *[(None, "no id"), (10, long_text), (11, replace_words(long_text, -1))],
    ]
    assert tuples(jaccard_join(make_documents(spark, rows))) == [
        *[
            (None, 1, None, 0),
            (None, 56, 9, 1),
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
        ],
        *[(4, 5, 4, 1), (5, 4, 4, 1), (6, 2, 6, 0), (7, 1, 7, 0), (8, 1, 8, 0)],
        *[(9, 1, 9, 1), (9, 1, 9, 1), (9, 56, 9, 1)],
        *[(doc_id, len(make_shingles(long_text, 5)), 10, 1) for doc_id in (10, 11)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_rows(near_duplicate_groups(spark, sample_dir).toArrow(), expected)
