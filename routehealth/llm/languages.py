"""Language identification for documents that may contain multiple languages.

Each language is modelled as a multinomial over the hashed byte n-grams of words. A document is a
mixture: every word comes from one language, in proportions estimated by expectation-maximisation
(EM). Languages are selected greedily, largest share first, and kept if they raise the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.batches import (
    TokenizedTexts,
    normalize_texts,
    counts_to_offsets,
    slice_batches,
    get_string_buffers,
    split_words,
)
from routehealth.llm.rows import select_keyed_texts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Limits the model to 64 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over the buckets.
SMOOTHING = 0.01
# Maximum log-likelihood penalty, in nats, that one word can impose on a language. This keeps an
# isolated foreign name from adding a language to the mixture.
MAX_WORD_EVIDENCE = 8.0
TOLERANCE = 1e-3

_NON_LETTERS = (string.punctuation + string.digits).encode()
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Limit on text bytes per chunk times the number of languages. Bounds the word likelihood matrix.
_MAX_SLICE_CELLS = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and a (language, bucket) matrix of log-probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text``, grouped by ``lang``.

    Rows with a null in either column are skipped. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    training_df = labelled_df.select(
        F.col("lang").cast("string"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    ).filter("lang is not null")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    totals = (
        training_df.mapInArrow(_count_ngrams, "lang string, bucket long, ngrams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - SMOOTHING) * frequencies + SMOOTHING / 2**BUCKET_BITS
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 12.0
) -> DataFrame:
    """Return each document's language ``mixture``, primary language and confidence score.

    ``mixture`` lists each ``lang`` and its ``share`` of the words in descending order of share,
    with ties broken by name. ``lang_pred`` is the first entry. ``score`` is its share multiplied
    by the probability that it fits better than the unselected languages. An additional language
    must improve the log-likelihood by more than ``penalty`` nats plus half the log of the word
    count.

    Texts that are null or contain no letters get ``und``, a score of 0 and an empty mixture, as do
    all texts if the model has no languages. Null and duplicate ids are passed through.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    n_languages = max(len(model.languages), 1)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(
            batches, limit=_MAX_SLICE_CELLS // max(n_languages, 4)
        ):
            words = _tokenize(chunk["text"])
            shares = np.zeros((chunk.num_rows, n_languages))
            scores = np.zeros(chunk.num_rows)
            if (has_words := words.counts > 0).any():
                log_likelihoods = _word_log_likelihoods(
                    words.vocabulary, broadcast_log_probs.value
                ).take(words.codes, axis=1)
                predictions = infer_mixtures(
                    log_likelihoods, words.counts[has_words], penalty
                )
                shares[has_words], scores[has_words] = predictions
            share_lists = pa.ListArray.from_arrays(
                np.arange(len(shares) + 1) * n_languages, shares.ravel()
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": scores, "shares": share_lists}
            )

    def to_sortable_entry(lang: Column, share: Column) -> Column:
        return F.struct(
            (-share).alias("order"), lang.alias("lang"), share.alias("share")
        )

    is_classifiable = F.col("text").rlike(r"\p{L}") & F.lit(bool(model.languages))
    texts_df = select_keyed_texts(docs).select(
        "doc_id", F.when(is_classifiable, F.col("text")).alias("text")
    )
    entries = F.zip_with(
        F.lit(model.languages).cast("array<string>"), "shares", to_sortable_entry
    )
    sorted_entries = F.sort_array(F.filter(entries, lambda entry: entry["share"] > 0))
    mixture = F.transform(sorted_entries, lambda entry: entry.dropFields("order"))
    primary_lang = F.coalesce(F.get("mixture", 0)["lang"], F.lit(UNDETERMINED))
    return (
        texts_df.mapInArrow(
            predict_batches, "doc_id long, score double, shares array<double>"
        )
        .withColumn("mixture", mixture)
        .select("doc_id", primary_lang.alias("lang_pred"), "score", "mixture")
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages and estimate their shares.

    ``log_likelihoods`` is a (language, word) matrix, and ``word_counts`` holds the number of words
    in each document. Returns a (document, language) matrix of shares and a score per document.
    """
    doc_indices = np.arange(len(word_counts))
    n_languages = len(log_likelihoods)
    likelihoods = np.exp(log_likelihoods)
    monolingual_loglik = np.add.reduceat(
        log_likelihoods, counts_to_offsets(word_counts)[:-1], axis=1, dtype=np.float64
    ).T
    shares = np.eye(n_languages)[monolingual_loglik.argmax(axis=1)]
    loglik = monolingual_loglik.max(axis=1)

    # No subset of languages fits better than the full set, so most searches stop immediately.
    candidate_shares, upper_bound = _run_em(
        likelihoods, word_counts, np.ones(shares.shape, bool)
    )
    candidate_shares[shares > 0] = -1
    min_gain = penalty + np.log(word_counts) / 2
    for _ in range(n_languages - 1):
        if not (can_improve := upper_bound - loglik > min_gain).any():
            break
        candidates = candidate_shares.argmax(axis=1)
        candidate_shares[doc_indices, candidates] = -1
        allowed = shares > 0
        allowed[doc_indices, candidates] = True
        new_shares, new_loglik = _run_em(
            likelihoods, word_counts, allowed & can_improve[:, None]
        )
        improved = new_loglik - loglik > min_gain
        shares[improved], loglik[improved] = new_shares[improved], new_loglik[improved]

    primary_lang = shares.argmax(axis=1)
    primary_loglik = monolingual_loglik[doc_indices, primary_lang]
    unselected_loglik = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, monolingual_loglik), axis=1
    )
    scores = shares[doc_indices, primary_lang] * np.exp(
        primary_loglik - np.logaddexp(primary_loglik, unselected_loglik)
    )
    return shares, np.clip(scores, 0, 1)


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's ``allowed`` languages; return shares and log-likelihoods.

    Each document stops iterating as soon as its own shares converge, so its result does not
    depend on the other documents in the batch.
    """
    shares = allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)
    loglik = np.full(len(word_counts), -np.inf)
    active = np.arange(len(word_counts))
    unconverged = allowed.any(axis=1)
    while unconverged.any():
        if not unconverged.all():
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
        starts = counts_to_offsets(word_counts)[:-1]
        joint = likelihoods * np.repeat(
            shares[active].T.astype(np.float32), word_counts, axis=1
        )
        marginal = joint.sum(axis=0)
        joint /= marginal
        expected_counts = np.add.reduceat(joint, starts, axis=1).T.astype(np.float64)
        new_shares = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        unconverged = np.abs(new_shares - shares[active]).max(axis=1) > TOLERANCE
        shares[active], loglik[active] = new_shares, np.add.reduceat(
            np.log(marginal), starts
        )
    return shares, loglik


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(normalize_texts(texts, _LETTERS_ONLY_TABLE))


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets and word indices of the space-padded words' n-grams, for each n."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    data, offsets = get_string_buffers(padded)
    word_indices = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    packed = np.zeros(len(data) + 1, np.uint64)
    for shift in range(MAX_NGRAM_LENGTH):
        packed = (packed[:-1] << 8) | data[shift:]
        within_word = word_indices[: len(packed)] == word_indices[shift:]
        hashes = packed[within_word] * np.uint64(0x9E3779B97F4A7C15)
        yield (hashes >> (64 - BUCKET_BITS)).view(np.int64), word_indices[shift:][
            within_word
        ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for chunk in slice_batches(batches, limit=2**22):
        for lang in pc.unique(chunk["lang"]).to_pylist():
            words = _tokenize(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
            word_frequencies = np.bincount(
                words.codes, minlength=len(words.vocabulary)
            ).astype(np.float64)
            counts = counts_by_lang.setdefault(lang, np.zeros(2**BUCKET_BITS))
            for buckets, word_indices in _hash_ngrams(words.vocabulary):
                counts += np.bincount(
                    buckets, word_frequencies[word_indices], len(counts)
                )
    for lang, counts in counts_by_lang.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(lang, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "ngrams"])


def _word_log_likelihoods(
    vocabulary: pa.Array, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood in each language, relative to its most likely language."""
    sums = np.zeros((len(log_probabilities), len(vocabulary)))
    for buckets, word_indices in _hash_ngrams(vocabulary):
        for lang_sums, lang_log_probs in zip(sums, log_probabilities):
            lang_sums += np.bincount(
                word_indices, lang_log_probs[buckets], len(vocabulary)
            )
    # N-grams of every length cover the same bytes, so average their log-likelihoods over lengths.
    relative_loglik = (sums - sums.max(axis=0)) / MAX_NGRAM_LENGTH
    return np.maximum(relative_loglik, -MAX_WORD_EVIDENCE).astype(np.float32)
