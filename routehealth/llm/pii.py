"""PII detection using weak supervision, without hand-labelled spans.

High-recall patterns propose candidate spans, and three labelers vote on each: strict format
checks, gazetteers and the preceding context. Expectation-maximisation estimates each labeler's
accuracy from their agreement and converts the votes into probabilistic labels (Ratner et al.,
"Data Programming", 2016). A logistic regression classifier, trained on those labels with the
votes and the span's shape as features, makes the final prediction. Texts are scanned once using
only Spark expressions, and only the proposed spans are shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routehealth.llm.pii_labelers import FINDERS, KINDS, LABELERS, SpanFinder
from routehealth.llm.rows import ROW_KEY, select_keyed_texts, materialize_lookup
from routehealth.llm.weak_supervision import fit_classifier, fit_labeler_accuracies
from routehealth.llm.words import let, extract_words
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize

CONTEXT_CHARS = 40
PRIOR_ACCURACIES = {"regex": 0.9, "gazetteer": 0.75, "context": 0.85}

# Cardinality of each span shape feature. Together with the votes they allow about 50,000
# combinations, which bounds the number of rows collected to the driver for fitting.
_FEATURE_CARDINALITIES = {
    "finder": len(FINDERS),
    "length_class": 5,
    "digit_class": 5,
    "glued": 2,
    "quoted": 2,
}


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the classifier's weight for each feature value."""

    accuracies: dict[str, float]
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        terms = [
            F.get(F.lit(values), _encode_feature(name))
            for name, values in self.weights.items()
        ]
        return 1 / (1 + F.exp(-sum(terms)))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans``, sorted by start and then by kind.

    A span has ``kind``, ``start`` and exclusive ``end`` in code points, ``base`` and
    ``probability``. Base spans (well-formed emails, IP addresses, card numbers and international
    phone numbers) are always included. Other spans are included if their probability exceeds
    ``threshold`` and they are not contained in another span.

    Null and empty texts have no spans. Each row is searched independently, so null and duplicate
    ids are preserved.
    """
    return _classify_spans(docs, threshold).select("doc_id", "spans")


def redact_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by its kind, such as ``[email]``.

    Texts without spans, including null and empty texts, are returned unchanged.
    """
    spans_df = _classify_spans(docs, threshold).filter("size(spans) > 0").distinct()
    joined_df = skew_join(
        select_keyed_texts(docs),
        materialize_lookup(spans_df, 64 * F.size("spans")),
        ROW_KEY,
        "left",
    )
    text, spans = F.col("text"), F.col("spans")

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        redacted_prefix = F.concat(
            acc["text"], gap, F.lit("["), span["kind"], F.lit("]")
        )
        return F.struct(
            redacted_prefix.alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    redacted = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )
    return joined_df.select("doc_id", F.coalesce(redacted, text).alias("text"))


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return one row per proposed span, with its votes and features.

    A text with no proposals yields one row with null span fields. ``row`` uniquely identifies the
    input row. ``advance`` is the offset of a proposal's end from the end of the previous proposal
    from the same ``finder``.
    """
    texts_df = with_pushdown_barrier(
        select_keyed_texts(docs).withColumn("row", F.monotonically_increasing_id()),
        content=F.coalesce("text", F.lit("")),
    )
    proposals = [
        _extract_proposals(F.col("content"), *indexed_finder)
        for indexed_finder in enumerate(FINDERS)
    ]
    return materialize(
        texts_df.select("row", *ROW_KEY, F.inline_outer(F.concat(*proposals)))
    )


def fit_span_model(proposals_df: DataFrame) -> SpanModel:
    """Fit the labeler accuracies and then the classifier on all proposals.

    Proposals with no positive vote are treated as negative examples.
    """
    cardinalities = dict.fromkeys(LABELERS, 3) | _FEATURE_CARDINALITIES
    counts_df = (
        proposals_df.filter("finder is not null")
        .groupBy(*map(_encode_feature, cardinalities), F.col("base").cast("int"))
        .count()
    )
    table = np.array(sorted(counts_df.collect()), np.int64).reshape(
        -1, len(cardinalities) + 2
    )
    votes = table[:, : len(LABELERS)] - 1
    is_base = table[:, -2] == 1
    counts = table[:, -1]

    priors = np.array([PRIOR_ACCURACIES[name] for name in LABELERS])
    accuracies, labels = fit_labeler_accuracies(votes, counts, is_base, priors)
    one_hot = [
        np.eye(size)[values] for size, values in zip(cardinalities.values(), table.T)
    ]
    weights = fit_classifier(
        np.hstack(one_hot), labels * (votes > 0).any(axis=1), counts
    )
    weights_by_feature = np.split(weights, np.cumsum(list(cardinalities.values()))[:-1])
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        {
            name: values.tolist()
            for name, values in zip(cardinalities, weights_by_feature)
        },
    )


def _encode_feature(name: str) -> Column:
    """Encode a feature's value as a zero-based index."""
    return F.col("votes")[name] + 1 if name in LABELERS else F.col(name)


def _extract_proposals(text: Column, finder_index: int, finder: SpanFinder) -> Column:
    """Return a proposal for each match, deriving context and offsets from the gaps between them."""

    def build_proposal(value: Column, index: Column, gaps: Column) -> Column:
        left_context = F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS)
        adjacent_chars = F.concat(
            F.substring(left_context, -1, 1), F.substring(gaps[index + 1], 1, 1)
        )
        length = F.length(value)
        shape_features = {
            "finder": F.lit(finder_index),
            "length_class": F.least(F.floor(length / 8), F.lit(4)),
            "digit_class": F.floor(4 * F.regexp_count(value, F.lit("[0-9]")) / length),
            "glued": adjacent_chars.rlike(r"[\p{L}\p{N}]"),
            "quoted": adjacent_chars.isin('""', "''"),
        }
        return let(
            finder.votes(value, left_context),
            lambda votes: F.struct(
                index.alias("index"),
                (F.length(gaps[index]) + length).alias("advance"),
                length.alias("length"),
                votes.alias("votes"),
                (F.lit(finder.base) & (votes["regex"] == 1)).alias("base"),
                *[
                    feature.cast("int").alias(name)
                    for name, feature in shape_features.items()
                ],
            ),
        )

    def build_proposals(matches: Column) -> Column:
        proposals = let(
            F.split(text, finder.pattern),
            lambda gaps: F.transform(
                matches, lambda value, index: build_proposal(value, index, gaps)
            ),
        )
        return F.when(F.size(matches) > 0, proposals).otherwise(F.array())

    return let(extract_words(text, finder.pattern), build_proposals)


def _classify_spans(docs: DataFrame, threshold: float) -> DataFrame:
    proposals_df = propose_spans(docs)
    probability = fit_span_model(proposals_df).probability()

    finder_window = Window.partitionBy("row", "finder").orderBy("index")
    doc_window = Window.partitionBy("row").orderBy(
        "start", F.desc("end"), F.desc("base"), "finder"
    )
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_accepted = F.col("base") | (F.col("probability") > threshold)
    max_preceding_end = F.zeroifnull(
        F.max(F.when(is_accepted, F.col("end"))).over(preceding_window)
    )
    kind_rank = F.get(F.lit([KINDS.index(finder.kind) for finder in FINDERS]), "finder")
    span = F.struct("start", kind_rank.alias("rank"), "end", "base", "probability")

    def decode_kind(ranked_span: Column) -> Column:
        other_fields = [
            ranked_span[name].alias(name)
            for name in ("start", "end", "base", "probability")
        ]
        return F.struct(
            F.lit(list(KINDS))[ranked_span["rank"]].alias("kind"), *other_fields
        )

    return (
        proposals_df.withColumn("probability", F.round(probability, 6))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(finder_window).cast("int"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "counts", F.col("base") | (is_accepted & (F.col("end") > max_preceding_end))
        )
        .groupBy("row", *ROW_KEY)
        .agg(F.sort_array(F.collect_list(F.when(F.col("counts"), span))).alias("spans"))
        .select(*ROW_KEY, F.transform("spans", decode_kind).alias("spans"))
    )
