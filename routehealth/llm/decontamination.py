"""Detect benchmark items that have leaked into documents.

Each document window with the same length as some item is fingerprinted with a 64-bit SimHash of
its word shingles. Multi-index hashing (Norouzi, Punjani and Fleet, 2012) then finds every item
within a Hamming radius: if two fingerprints differ in at most r bits, one of their b blocks
differs in at most r // b bits, so items are indexed under all such variants of their blocks. Each
candidate is verified with an exact weighted Jaccard similarity.

Windows that share too few shingles with the benchmark cannot pass verification, so they are pruned
before fingerprinting. This does not affect recall, and it makes it affordable to check every item
length at every position. Everything runs as Spark expressions and joins.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.rows import (
    ROW_KEY,
    select_keyed_texts,
    materialize_lookup,
    pack_row,
)
from routehealth.llm.words import let, extend_ngram_hashes, hash_words, extract_words
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import skew_join
from routehealth.scratch import materialize_with_metrics

# Applied to lowercased text, so that matching ignores both case and punctuation.
LETTERS_OR_DIGITS = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching parameters for contamination detection.

    A window matches an item if their ``width``-word shingles are at least ``percent`` percent
    similar. The search is exhaustive for fingerprints within ``radius`` bits. At 80% similarity
    they differ in about 10 bits, so in theory the defaults miss about 1 in 100,000 such windows,
    assuming distinct and equally weighted shingles. Verbatim matches are never missed.
    ``blocks`` must divide 64.
    """

    width: int = 5
    percent: int = 80
    radius: int = 23
    blocks: int = 8

    def block(self, fingerprint: Column, index: int) -> Column:
        block_bits = 64 // self.blocks
        return F.shiftrightunsigned(
            F.shiftleft(fingerprint, index * block_bits), 64 - block_bits
        )

    def with_blocks(self, df: DataFrame, fingerprint_col: str) -> DataFrame:
        values = [
            self.block(F.col(fingerprint_col), index) for index in range(self.blocks)
        ]
        return df.select("*", F.posexplode(F.array(*values)).alias("block", "value"))


def find_contaminated_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the row key, ``item_id``, ``start`` word and ``similarity`` of each matching window.

    ``benchmark`` has the columns ``item_id`` and ``text``. A shingle found in k distinct items has
    weight ``1 / (1 + ln k)``, which downweights shared templates. Shingles not in the item have
    weight 1. An item shorter than a shingle must appear in full, and an item with no words never
    matches. A text shorter than an item is treated as a single window, provided it is at least
    ``percent`` percent of the item's length.
    """
    hashes = hash_words(extract_words(F.lower("text"), LETTERS_OR_DIGITS))
    hashed_items = with_pushdown_barrier(
        benchmark.select("item_id", "text"), hashes=hashes
    )
    items, metrics = materialize_with_metrics(
        _with_shingles(hashed_items, range(1, config.width + 1))
        .filter(F.col("width") == F.least(F.size("hashes"), F.lit(config.width)))
        .select(
            "item_id",
            "width",
            "shingles",
            F.xxhash64("shingles").alias("content"),
            F.size("shingles").alias("length"),
            simhash(F.col("shingles")).alias("item_print"),
        ),
        widths=F.collect_set("width"),
    )
    widths = sorted(metrics["widths"]) or [config.width]

    texts = select_keyed_texts(docs)
    window_positions = _find_candidate_windows(
        _with_shingles(with_pushdown_barrier(texts, hashes=hashes), widths),
        items,
        config,
    )
    candidate_docs = with_pushdown_barrier(
        skew_join(texts, window_positions, ROW_KEY), hashes=hashes
    )
    windows = _fingerprint_windows(_with_shingles(candidate_docs, widths))
    candidates = skew_join(
        _join_within_radius(windows, items, config),
        _group_shingles_by_weight(items),
        "content",
    )
    return (
        with_pushdown_barrier(
            candidates, similarity=_weighted_jaccard(F.col("window"), F.col("weighted"))
        )
        .filter(F.col("similarity") >= config.percent / 100)
        .select(*ROW_KEY, "item_id", "start", "similarity")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the sorted ``item_ids`` and the maximum ``similarity``.

    Null and empty texts are clean, with no items and similarity 0, as are all texts when the
    benchmark is empty. Each row is evaluated on its own text, regardless of its id. Duplicate items
    all match. An item with a null id still flags the document but is omitted from ``item_ids``.
    """
    matches = (
        find_contaminated_windows(docs, benchmark, config)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.max("similarity").alias("best"),
        )
    )
    row_keys = select_keyed_texts(docs).select(*ROW_KEY)
    return skew_join(row_keys, matches, ROW_KEY, "left").select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.zeroifnull("best").alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    flagged_keys = materialize_lookup(
        find_contaminated_windows(docs, benchmark, config).select(*ROW_KEY).distinct()
    )
    keyed_rows = select_keyed_texts(docs, pack_row()).drop("text")
    return skew_join(keyed_rows, flagged_keys, ROW_KEY, "left_anti").select("row.*")


def simhash(hashes: Column) -> Column:
    """Return the 64-bit SimHash, in which a bit is set if more than half of ``hashes`` have it set."""
    return _simhash_from_counts(_count_set_bits(hashes), F.size(hashes))


def _count_set_bits(hashes: Column) -> Column:
    def count_bit(bit: Column) -> Column:
        return F.size(F.filter(hashes, lambda value: F.getbit(value, bit) == 1))

    return F.transform(F.sequence(F.lit(0), F.lit(63)), count_bit)


def _simhash_from_counts(bit_counts: Column, num_hashes: Column) -> Column:
    def append_bit(fingerprint: Column, bit_count: Column) -> Column:
        return F.shiftleft(fingerprint, 1).bitwiseOR(
            (2 * bit_count > num_hashes).cast("long")
        )

    return F.aggregate(F.reverse(bit_counts), F.lit(0).cast("long"), append_bit)


def _with_shingles(df: DataFrame, widths: range | list[int]) -> DataFrame:
    """Explode each row into one row per ``width``, with the ``shingles`` of its word ``hashes``."""
    shingle_structs = [
        F.struct(
            F.lit(width).alias("width"),
            extend_ngram_hashes(F.col("hashes"), 1, width).alias("shingles"),
        )
        for width in widths
    ]
    return df.select("*", F.inline(F.array(*shingle_structs)))


def _find_candidate_windows(
    shingled_docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each row's window positions (``places``) that have enough benchmark shingles to match."""
    item_shingles = materialize_lookup(
        items.select("length", F.explode("shingles").alias("shingle")).distinct()
    )
    doc_shingles = shingled_docs.select(
        *ROW_KEY, "width", F.posexplode("shingles").alias("at", "shingle")
    )
    hits, length = F.col("hits"), F.col("length")
    min_hits = F.floor((length * config.percent + 99) / 100).cast("int")

    def get_starts_for_first_hit(hit: Column, index: Column) -> Column:
        last_required_hit = F.get(hits, index + min_hits - 1)
        min_start = F.greatest(
            last_required_hit - length + 1, F.get(hits, index - 1) + 1, F.lit(0)
        )
        return F.when(
            last_required_hit - hit < length, F.sequence(min_start, hit)
        ).otherwise(F.array())

    starts = F.flatten(F.transform(hits, get_starts_for_first_hit))
    hits_by_length = (
        skew_join(doc_shingles, item_shingles, "shingle")
        .groupBy(*ROW_KEY, "width", "length")
        .agg(F.sort_array(F.collect_set("at")).alias("hits"))
    )
    window_positions = (
        with_pushdown_barrier(hits_by_length, starts=starts)
        .filter("size(starts) > 0")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("width", "length", "starts")).alias("places"))
    )
    return materialize_lookup(
        window_positions, 64 * F.size("places") + 4 * F.size(F.flatten("places.starts"))
    )


def _fingerprint_windows(candidate_docs: DataFrame) -> DataFrame:
    """Return the ``window`` and its ``fingerprint`` for each candidate position in ``places``.

    For consecutive windows, the bit counts are updated incrementally by removing the outgoing
    shingle and adding the incoming one.
    """
    shingles = F.col("shingles")
    length = F.col("length")
    starts = F.filter(
        "starts", lambda start: (start + length <= F.size(shingles)) | (start == 0)
    )

    def make_state(start: Column, counts: Column, fingerprints: Column) -> Column:
        return F.struct(
            start.alias("start"), counts.alias("ones"), fingerprints.alias("found")
        )

    def slide_window(acc: Column, start: Column) -> Column:
        incoming = shingles[start + length - 1]
        outgoing = shingles[start - 1]
        updated_counts = F.transform(
            acc["ones"],
            lambda count, bit: count
            + F.getbit(incoming, bit)
            - F.getbit(outgoing, bit),
        )
        recomputed_counts = let(F.slice(shingles, start + 1, length), _count_set_bits)
        num_hashes = F.least(length, F.size(shingles))
        return let(
            F.when(start == acc["start"] + 1, updated_counts).otherwise(
                recomputed_counts
            ),
            lambda counts: make_state(
                start,
                counts,
                F.array_append(acc["found"], _simhash_from_counts(counts, num_hashes)),
            ),
        )

    initial_state = make_state(
        F.lit(-2), F.array().cast("array<int>"), F.array().cast("array<long>")
    )
    fingerprints = F.aggregate(starts, initial_state, slide_window)["found"]
    windows = F.inline(F.arrays_zip(starts, fingerprints)).alias("start", "fingerprint")
    return (
        candidate_docs.select(
            *ROW_KEY, "width", "shingles", F.explode("places").alias("place")
        )
        .filter("place.width = width")
        .select(*ROW_KEY, "shingles", "place.*")
        .select(*ROW_KEY, "shingles", "width", "length", windows)
        .withColumn("window", F.slice(shingles, F.col("start") + 1, length))
        .drop("shingles")
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join each window once to the ``content`` of each same-size item within the Hamming radius."""
    block_radius = config.radius // config.blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(block_radius + 1)
        for bits in combinations(range(64 // config.blocks), num_flips)
    ]
    variants = F.transform(
        F.lit(flip_masks), lambda mask: F.col("value").bitwiseXOR(mask)
    )
    item_fingerprints = items.select(
        "content", "width", "length", "item_print"
    ).distinct()
    index = config.with_blocks(item_fingerprints, "item_print").withColumn(
        "value", F.explode(variants)
    )

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_print"))
    block_matches = [
        F.bit_count(config.block(diff_bits, n)) <= block_radius
        for n in range(config.blocks)
    ]
    is_first_match = (
        F.array_position(F.array(*block_matches), True) == F.col("block") + 1
    )
    probes = config.with_blocks(windows, "fingerprint")
    joined = skew_join(
        probes, materialize_lookup(index), ["width", "length", "block", "value"]
    )
    return joined.filter(is_first_match & (F.bit_count(diff_bits) <= config.radius))


def _group_shingles_by_weight(items: DataFrame) -> DataFrame:
    """Return ``item_id``, ``content`` and the item's shingles grouped by weight as ``weighted``."""
    item_shingles = items.select(
        "content", F.explode("shingles").alias("shingle")
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg(
        (1 / (1 + F.ln(F.count("*")))).alias("weight")
    )
    weighted_contents = (
        skew_join(item_shingles, weights, "shingle")
        .groupBy("content", "weight")
        .agg(F.collect_list("shingle").alias("shingles"))
        .groupBy("content")
        .agg(
            F.sort_array(F.collect_list(F.struct("weight", "shingles"))).alias(
                "weighted"
            )
        )
    )
    weighted_items = skew_join(
        items.select("content", "item_id").distinct(), weighted_contents, "content"
    )
    payload_bytes = 48 * F.size("weighted") + 8 * F.size(F.flatten("weighted.shingles"))
    return materialize_lookup(weighted_items, payload_bytes)


def _weighted_jaccard(window: Column, weight_groups: Column) -> Column:
    def sum_weights(select_shingles: Callable[[Column], Column]) -> Column:
        def add_group(acc: Column, group: Column) -> Column:
            return acc + group["weight"] * F.size(select_shingles(group["shingles"]))

        return F.aggregate(weight_groups, F.lit(0.0), add_group)

    def count_occurrences(unmatched: Column) -> Column:
        duplicates = let(
            F.sort_array(window),
            lambda sorted_window: F.filter(
                sorted_window, lambda x, i: x == F.get(sorted_window, i - 1)
            ),
        )
        unmatched_duplicates = F.filter(
            duplicates, lambda x: F.array_contains(unmatched, x)
        )
        return F.size(unmatched) + F.size(unmatched_duplicates)

    num_unmatched = let(
        F.array_except(window, F.flatten(weight_groups["shingles"])), count_occurrences
    )
    return sum_weights(lambda x: F.array_intersect(window, x)) / (
        sum_weights(lambda x: x) + num_unmatched
    )
