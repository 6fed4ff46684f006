"""Column expressions for word tokenization and n-gram hashing."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``body`` references it repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern``, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def extend_ngram_hashes(hashes: Column, width: int, target_width: int) -> Column:
    """Extend the hashes of ``width``-word n-grams to hashes of ``target_width``-word n-grams.

    Each step combines two n-gram hashes, so the cost is logarithmic in the width.
    """
    if width == target_width:
        return hashes
    step = min(width, target_width - width)

    def hash_pairs(ngrams: Column) -> Column:
        shifted = F.slice(ngrams, step + 1, F.size(ngrams))
        return F.transform(
            shifted, lambda suffix_hash, i: F.xxhash64(ngrams[i], suffix_hash)
        )

    return extend_ngram_hashes(let(hashes, hash_pairs), width + step, target_width)
