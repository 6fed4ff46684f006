"""Quality filtering based on text statistics and a likelihood ratio against trusted text.

Word unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fitted on
trusted documents and one on the whole raw corpus, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). A document's score is the mean log ratio of trusted to
raw probability over its n-grams. Everything runs as Spark expressions, and only bucket counts
are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.rows import select_keyed_texts, materialize_lookup, pack_row
from routehealth.llm.words import (
    WORD_PATTERN,
    let,
    extend_ngram_hashes,
    hash_words,
    extract_words,
)
from routehealth.operators.columns import with_pushdown_barrier

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """Thresholds that a document must meet to pass the quality filter.

    Text that is equally likely under both models scores 0. ``min_score`` is slightly below that,
    so that noise does not cause documents in a clean corpus to be dropped.

    The trusted model is smoothed towards the raw one: a bucket uses the raw probability if its
    trusted count is within ``standard_errors`` of the expected count. Otherwise, a small trusted
    set would penalise every n-gram it happens not to contain. ``pseudo_count`` keeps ratios finite.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.1
    buckets: int = 2**16
    standard_errors: float = 2.0
    pseudo_count: float = 0.5


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with at least one ``labels`` row that is high quality and not toxic."""
    trusted_ids_df = labels.filter("quality = 1 and toxic is distinct from 1").select(
        "doc_id"
    )
    return select_keyed_texts(docs).join(
        materialize_lookup(trusted_ids_df), "doc_id", "left_semi"
    )


def fit_log_ratios(
    raw_docs: DataFrame, trusted_docs: DataFrame, rule: QualityRule
) -> list[float]:
    """Return each bucket's log-likelihood ratio. All are 0 if either corpus has no words."""
    raw_counts, trusted_counts = (
        _count_ngrams_by_bucket(docs, rule.buckets) for docs in (raw_docs, trusted_docs)
    )
    if not any(raw_counts):
        return [0.0] * rule.buckets
    scale = sum(trusted_counts) / sum(raw_counts)

    def log_ratio(observed: int, expected: float) -> float:
        if abs(observed - expected) <= rule.standard_errors * math.sqrt(expected):
            return 0.0
        return math.log((observed + rule.pseudo_count) / (expected + rule.pseudo_count))

    return [
        log_ratio(observed, raw_count * scale)
        for observed, raw_count in zip(trusted_counts, raw_counts)
    ]


def assess_quality(
    docs: DataFrame, trusted_docs: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Compute quality metrics for each document and score it against ``trusted_docs``.

    Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: the number of lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by 8-grams that occur more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``kept``: whether ``base_failed`` is false and ``score`` is at least ``rule.min_score``.

    Null and empty texts have zero counts and a score of 0, and are not kept. Duplicate rows are
    each counted and get the same result, and null ids are preserved. If the trusted documents
    contain no words, every score is 0.
    """
    scored_df = _apply_quality_rule(
        select_keyed_texts(docs), fit_log_ratios(docs, trusted_docs, rule), rule
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "score")


def drop_low_quality(
    docs: DataFrame, trusted_docs: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their original columns."""
    scored_df = _apply_quality_rule(
        select_keyed_texts(docs, pack_row()),
        fit_log_ratios(docs, trusted_docs, rule),
        rule,
    )
    return scored_df.filter("kept").select("row.*")


def _hash_bucket(ngram: Column, num_buckets: int) -> Column:
    return F.pmod(ngram, F.lit(num_buckets)).cast("int")


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> list[int]:
    word_hashes = hash_words(extract_words(F.col("text")))
    ngrams = let(
        word_hashes,
        lambda unigrams: F.concat(unigrams, extend_ngram_hashes(unigrams, 1, 2)),
    )
    counts_df = (
        select_keyed_texts(docs)
        .select(F.explode(ngrams).alias("ngram"))
        .groupBy(_hash_bucket(F.col("ngram"), num_buckets))
        .count()
    )
    counts = dict(counts_df.collect())
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _apply_quality_rule(
    texts_df: DataFrame, log_ratios: Sequence[float], rule: QualityRule
) -> DataFrame:
    # A single string constant-folded into an array is far cheaper to plan than a literal per bucket.
    ratios_csv = ",".join(f"{ratio:.4f}" for ratio in log_ratios)
    weights = F.split(F.lit(ratios_csv), ",").cast("array<double>")

    def sum_weights(ngrams_col: str) -> Column:
        return F.aggregate(
            ngrams_col,
            F.lit(0.0),
            lambda acc, ngram: acc + weights[_hash_bucket(ngram, rule.buckets)],
        )

    ngram_count = F.size("singles") + F.size("pairs")
    word_lines = F.filter(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.size(extract_words(F.col("text"), SYMBOL_PATTERN)),
        "n_dup_lines": let(
            word_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
    }
    df = with_pushdown_barrier(texts_df, words=extract_words(F.col("text")))
    df = with_pushdown_barrier(
        df,
        singles=hash_words(F.col("words")),
        **{name: expr.cast("long") for name, expr in count_exprs.items()},
    )
    df = with_pushdown_barrier(df, pairs=extend_ngram_hashes(F.col("singles"), 1, 2))
    df = with_pushdown_barrier(
        df,
        windows=extend_ngram_hashes(F.col("pairs"), 2, REPEAT_WINDOW),
        score=(sum_weights("singles") + sum_weights("pairs"))
        / F.greatest(ngram_count, F.lit(1)),
    )
    df = df.withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows")).cast("long")
    )
    fails_base_checks = (F.col("n_words") < rule.min_words) | (
        100 * F.col("n_repeat_words") > rule.max_repeat_percent * F.col("n_words")
    )
    passes_filter = ~fails_base_checks & (F.col("score") >= rule.min_score)
    return df.withColumns({"base_failed": fails_base_checks, "kept": passes_filter})


def _count_repeated_words(ngram_hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    indexed_ngrams = F.transform(
        ngram_hashes,
        lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
    )
    count = let(
        let(F.sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes), count
    ).otherwise(0)
