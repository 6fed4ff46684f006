"""All hosts and pages in this module are synthetic test data."""

import random

import numpy as np
import pytest

from routehealth.llm.queries import CRAWL_RULES, read_corpus_table, url_verdicts
from routehealth.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    filter_urls,
    host_reputation,
)
from tests.helpers import make_df, tuples
from tests.llm.corpus import assert_native_plan, with_colliding_columns


def create_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/x?q=/1": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "http://bare.org?to=/": ("bare.org", "", None, ALLOW),
        "http://É.com:80/de/\n1": ("É.com:80", "/de/\n1", None, ALLOW),
        "http://long.net/"
        + "p" * 100_000: ("long.net", "/" + "p" * 100_000, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [
        (None, "", None),
        *[(n, url, None) for n, url in enumerate(expected) for _ in "ab"],
    ]
    result = filter_urls(
        create_pages_df(spark, rows), CRAWL_RULES, PropagationConfig(tolerance=0.3)
    )
    actual = tuples(result, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(page_id, *expected[url]) for page_id, url, _ in rows]
    assert filter_urls(create_pages_df(spark, []), []).isEmpty()


def test_trust_propagates_to_link_targets_and_distrust_to_link_sources(spark):
    html_by_host = {
        "good.test": '<a href="https://vouched.test/">',
        "vouched.test": "<a href=//spam.test> <a href='/relative'>",
        "spam.test": '<a href="http://victim.test/">',
        "victim.test": "",
        "farm.test": "<A HREF = 'HTTP://Spam.Test?x'>",
        "far.test": '<a href="http://farm.test/">',
        "tied.test": "",
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "spam.test")]
    rules += [UrlRule(ALLOW, "tied.test"), UrlRule(BLOCK, "tied.test")]
    blocked = (
        filter_urls(create_pages_df(spark, rows), rules)
        .filter(f"verdict = '{BLOCK}'")
        .collect()
    )
    assert {row.host for row in blocked} == {
        "spam.test",
        "farm.test",
        "far.test",
        "tied.test",
    }


def test_unrelated_seeds_do_not_stop_propagation_early(spark):
    html_by_host = {"spam.test": "", "farm.test": "<a href=//spam.test>"}
    html_by_host |= {"far.test": "<a href=//farm.test>"} | {
        f"a{n}.org": "" for n in range(500)
    }
    rows = [
        (n, f"http://{host}/", html)
        for n, (host, html) in enumerate(html_by_host.items())
    ]
    result = filter_urls(
        create_pages_df(spark, rows),
        [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "spam.test")],
    )
    assert tuples(result.filter("host = 'far.test'"), "verdict", "distrust") == [
        (BLOCK, 0.125)
    ]


def test_host_reputation_matches_exact_pagerank_solution(spark):
    rng = random.Random(0)
    adjacency = np.zeros((12, 12))
    seeds = np.zeros((12, 2))
    edges = {tuple(rng.sample(range(12), 2)) for _ in range(20)}
    adjacency[tuple(zip(*edges))], seeds[:2, 0], seeds[10:, 1] = 1, 1, 0.5
    seed_rows = [(host, *seeds[host]) for host in range(12)]
    reputation_df = host_reputation(
        make_df(spark, list(edges), "source int, target int"),
        make_df(spark, seed_rows, "host int, trust double, distrust double"),
    )
    scores = np.zeros((12, 2))
    for host, *host_scores in reputation_df.collect():
        scores[host] = host_scores
    for column, graph in enumerate([adjacency, adjacency.T]):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.5 * transition_matrix.T, 0.5 * seeds[:, column]
        )
        assert scores[:, column] == pytest.approx(expected, abs=1e-3)


def test_query_has_native_plan_and_classifies_every_page(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_native_plan(result)
    assert result.count() == read_corpus_table(spark, sample_dir, "pages").count()
    rule_verdicts = set(tuples(result.filter("rule is not null"), "rule", "verdict"))
    assert rule_verdicts == {
        (rule.host + rule.path, rule.verdict) for rule in CRAWL_RULES
    }
