"""URL filtering by explicit rules, with host reputation as the fallback.

Reputation is computed with two personalised PageRanks over the host graph. Trust propagates along
links from trusted hosts, since good sites rarely link to bad ones (Gyöngyi, Garcia-Molina and
Pedersen, 2004). Distrust propagates backwards from blocked hosts to the sites that link to them
(Krishnan and Raj, 2006). Everything runs as Spark expressions and joins.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.words import extract_words
from routehealth.operators.joins import skew_join
from routehealth.scratch import keeps_only_result, materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HREF_HOST_PATTERN = r"""(?i)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
_DOMAIN_PATTERN = r"(?<=\.)[^.]++\.[^.]++\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for reputation propagation and the threshold for blocking a host.

    Each host propagates the fraction ``damping`` of the mass it receives. Iteration stops when the
    total residual mass is at most ``tolerance``, which bounds the error of every score regardless
    of the number of seeds. A host is blocked if its distrust exceeds its trust and is at least
    ``min_distrust``, on a scale where a seed's initial mass is at most 1.
    """

    damping: float = 0.5
    tolerance: float = 1e-3
    min_distrust: float = 0.05


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Allow or block each page based on its ``url`` and the links extracted from ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and
    ``distrust``. The longest matching rule applies, and block rules win ties. The rules also seed
    each host's reputation with the fractions of its pages that they allow and block. A page with
    no matching rule is allowed unless its host is blocked by reputation.

    A null URL or one without ``://`` has an empty host and path and is allowed. Null HTML has no
    links. Duplicate rows each get a verdict, null ids are passed through, other columns are
    ignored, and empty input gives an empty result.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_HREF_HOST_PATTERN), 1
    )
    parsed_pages = materialize(
        pages.select(
            "page_id",
            _ascii_lower(host).alias("host"),
            path.alias("path"),
            F.array_distinct(F.transform(linked_hosts, _ascii_lower)).alias("linked"),
        ).withColumn("fitting", _longest_matching_rule(rules))
    )
    rule_verdict = F.col("fitting.verdict")
    seeds = parsed_pages.groupBy("host").agg(
        F.avg(rule_verdict.eqNullSafe(ALLOW).cast("int")).alias("trust"),
        F.avg(rule_verdict.eqNullSafe(BLOCK).cast("int")).alias("distrust"),
    )
    reputations = host_reputation(_build_host_edges(parsed_pages), seeds, propagation)

    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_distrusted = (distrust > trust) & (distrust >= propagation.min_distrust)
    return skew_join(parsed_pages, reputations, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fitting.rule").alias("rule"),
        F.coalesce(rule_verdict, F.when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


@keeps_only_result
def host_reputation(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for every host reachable from a seed.

    ``edges`` holds distinct ``source`` and ``target`` pairs, and ``seeds`` holds the initial
    ``trust`` and ``distrust`` per ``host``. Mass that reaches a dangling node is not redistributed.
    Scores are rounded to nine decimal places so that summation order cannot break a tie.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) as (trusted, host, receiver)"
    )
    degrees = bidirectional_edges.groupBy("trusted", "host").count()
    transitions = materialize(
        skew_join(bidirectional_edges, degrees, ["trusted", "host"])
    )

    seed_mass = seeds.selectExpr(
        "host", "stack(2, true, trust, false, distrust) as (trusted, mass)"
    )
    frontier, metrics = materialize_with_metrics(
        seed_mass.filter("mass > 0"), mass=F.sum("mass")
    )
    frontiers = [frontier]
    while (metrics["mass"] or 0) > propagation.tolerance:
        propagated = (
            skew_join(transitions, frontier, ["trusted", "host"])
            .groupBy(F.col("receiver").alias("host"), "trusted")
            .agg(
                F.sum(propagation.damping * F.col("mass") / F.col("count")).alias(
                    "mass"
                )
            )
        )
        frontier, metrics = materialize_with_metrics(propagated, mass=F.sum("mass"))
        frontiers.append(frontier)

    def aggregate_score(trusted: bool) -> Column:
        total_mass = F.sum(
            F.when(F.col("trusted") == trusted, F.col("mass")).otherwise(0.0)
        )
        return F.round((1 - propagation.damping) * total_mass, 9)

    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(
            aggregate_score(True).alias("trust"),
            aggregate_score(False).alias("distrust"),
        )
    )


def _build_host_edges(parsed_pages: DataFrame) -> DataFrame:
    """Return the hyperlinks between hosts, plus bidirectional edges from each host to its domain.

    The domain is the host's last two labels. These edges let a site's subdomains share reputation.
    """
    sources = parsed_pages.filter("host != ''").withColumnRenamed("host", "source")
    hyperlinks = sources.select("source", F.explode("linked").alias("target"))
    domain_edges = sources.select(
        "source",
        F.explode(extract_words(F.col("source"), _DOMAIN_PATTERN)).alias("target"),
    )
    domain_edges = domain_edges.filter(F.col("target").rlike("[a-z]"))
    edges = hyperlinks.union(domain_edges).union(
        domain_edges.select("target", "source")
    )
    return edges.filter("source != target").distinct()


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` struct of the longest match, or null if none matches."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
