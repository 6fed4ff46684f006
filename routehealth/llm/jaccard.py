"""Exact Jaccard similarity self-join over word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because a bitmap that combines thousands
of unrelated documents has every bit set. The join therefore builds many small trees:

1. A *prefilter* counts the shingles unique to each document. Enough of them prove that a
   document has no match, which rules out most of a corpus using only short, packed hashes.
2. The remaining shingle sets are deduplicated, so exact duplicates add no further cost.
3. Similar sets are grouped into *blocks* of bounded size. The root of a block is a sparse bitmap
   of its sets' rarest shingles (their *prefixes*), with a range of set sizes. Similar sets share
   a prefix shingle, so Spark finds candidate block pairs by joining the roots on their bits.
4. Each task takes a pair of blocks and traverses their two trees together. It returns a match
   count and one edge per set, never the full list of matching pairs.

Counting the links among n distinct near-duplicates takes (n / block size)^2 block pairs. If only
the components are needed, blocks already known to be connected are not paired, and the work is
linear. Shingles are compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.batches import (
    to_bytes_list,
    hash_values,
    counts_to_offsets,
    slice_batches,
    splitmix64,
    sorted_distinct,
    split_words,
)
from routehealth.llm.components import connected_components, local_connected_components
from routehealth.llm.rows import (
    ROW_KEY,
    corpus_position,
    select_keyed_texts,
    materialize_lookup,
    get_shuffle_partitions,
    pack_row,
)
from routehealth.llm.signature_tree import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from routehealth.operators.joins import many_to_many_join, skew_join
from routehealth.scratch import keeps_only_result, materialize, materialize_with_metrics


@dataclass(frozen=True)
class JaccardConfig:
    """Shingle size, similarity threshold and block limits for the Jaccard join.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.

    A block holds at most roughly ``block_sets`` sets or ``block_shingles`` shingles. These limits
    bound task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_sets: int = 512
    block_shingles: int = 2**18

    def least_overlap(self, size: Column) -> Column:
        return F.floor((size * self.percent + 99) / 100)

    def blocks_filled(self) -> Column:
        """Return an aggregate expression for the fractional number of blocks the sets need."""
        return F.sum(
            F.greatest(F.col("size") / self.block_shingles, F.lit(1 / self.block_sets))
        )


# Target number of input text bytes per prefilter group.
_PREFILTER_GROUP_BYTES = 2**25
_SHINGLE_COUNTS_SCHEMA = "doc_id long, text_key long, n_shingles long, private long"


def jaccard_join(
    docs: DataFrame,
    similarity: JaccardConfig = JaccardConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Link all similar documents; return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the
    shingle width becomes a single shingle. ``component_id`` is the smallest id in the document's
    connected component, including its own. ``n_links`` is the number of other rows it is similar
    to, and is omitted if ``count_links`` is false.

    Null or blank texts have no shingles and no links. Repeated rows count as duplicates of each
    other. Rows are linked by text only, regardless of id, and ``component_id`` is null only if
    every id in the component is null.
    """
    result_df = _find_linked_rows(docs, similarity, count_links).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component.

    Ties between rows with the same id and text are broken arbitrarily. Rows whose text has no
    words are always kept.
    """
    duplicate_keys_df = (
        _find_linked_rows(docs, similarity, count_links=False)
        .filter("n_links > 0")
        .groupBy(*ROW_KEY, (F.col("first") == corpus_position()).alias("is_first"))
        .count()
        .filter("not is_first or count > 1")
    )
    rows_df = select_keyed_texts(docs, pack_row()).drop("text")
    flagged_df = skew_join(
        rows_df, materialize_lookup(duplicate_keys_df), ROW_KEY, "left"
    )
    deduplicated_df = flagged_df.filter("is_first").dropDuplicates(list(ROW_KEY))
    return (
        flagged_df.filter("is_first is null")
        .unionByName(deduplicated_df)
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text to separate it from the next and to fill out texts shorter than a shingle.
    starts = counts_to_offsets(words.counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(len(words.codes)) + words.owners * width
    padded_hashes[positions] = hash_values(to_bytes_list(words.vocabulary))[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded_hashes[offset : offset + len(rolling_hashes)]
        )
    shingles = splitmix64(rolling_hashes)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        sorted_distinct(shingles[start : start + n]) for start, n in zip(starts, counts)
    ]


@keeps_only_result
def _find_linked_rows(
    docs: DataFrame, similarity: JaccardConfig, count_links: bool
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``n_links`` and the component's ``first`` position.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    texts_df = select_keyed_texts(docs)
    prefilter_df = materialize(_prefilter_unique_docs(texts_df, similarity))
    candidate_ids_df = materialize_lookup(
        prefilter_df.filter("not alone").select("doc_id")
    )
    shingled_df = materialize(
        skew_join(texts_df, candidate_ids_df, "doc_id", "left_semi").mapInArrow(
            partial(_list_shingles, width=similarity.width),
            "doc_id long, text_key long, n_shingles long, digest binary, shingles array<long>",
        )
    )
    sets_df = materialize(
        shingled_df.filter("n_shingles > 0")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(
            F.count("*").alias("copies"),
            F.min(corpus_position()).alias("earliest"),
            F.any_value("shingles").alias("shingles"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidate_sets_df = materialize(_with_prefixes(sets_df, similarity))
    links_df = materialize(_find_links(candidate_sets_df, similarity, count_links))

    degrees_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked_nodes_df = connected_components(links_df).join(degrees_df, "node")
    components_df = sets_df.join(linked_nodes_df, "node", "left").select(
        "digest",
        "earliest",
        F.coalesce("component", "node").alias("component"),
        (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
    )
    first_positions_df = components_df.groupBy("component").agg(
        F.min("earliest").alias("first")
    )
    joined_df = skew_join(
        shingled_df,
        skew_join(components_df, first_positions_df, "component"),
        "digest",
        "left",
    )
    return joined_df.unionByName(
        prefilter_df.filter("alone"), allowMissingColumns=True
    ).select(
        *ROW_KEY,
        "n_shingles",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("first", corpus_position()).alias("first"),
    )


def _prefilter_unique_docs(texts_df: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Flag each id as ``alone`` if it has exactly one row and provably no match.

    The proof needs only a minimum number of unique (``private``) shingles, so the prefilter
    samples a hash range twice as wide as required. If sampling or a collision between truncated
    hashes leaves too few, the document simply falls through to the signature tree join.
    """
    text_bytes = texts_df.select(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(
        2 * get_shuffle_partitions(texts_df),
        math.ceil(text_bytes / _PREFILTER_GROUP_BYTES),
    )
    counts_df = (
        texts_df.mapInArrow(
            partial(_partition_shingles, similarity=similarity, groups=groups),
            f"group long, keys array<int>, owners array<long>, rows array<struct<{_SHINGLE_COUNTS_SCHEMA}>>",
        )
        .groupBy("group")
        .applyInArrow(_subtract_shared_shingles, _SHINGLE_COUNTS_SCHEMA)
        .groupBy("doc_id")
        .agg(
            F.count("n_shingles").alias("rows"),
            F.max("text_key").alias("text_key"),
            F.max("n_shingles").alias("n_shingles"),
            F.sum("private").alias("private"),
        )
    )
    size = F.col("n_shingles")
    cannot_match = (size == 0) | (
        size - F.col("private") < similarity.least_overlap(size)
    )
    is_unique = F.isnotnull("doc_id") & (F.col("rows") == 1) & cannot_match
    return counts_df.select(*ROW_KEY, "n_shingles", is_unique.alias("alone"))


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardConfig, groups: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct sampled shingles of each chunk into groups.

    A shingle that occurs in only one row of the chunk carries that row's ``doc_id``.

    Per-row counts are emitted alongside the shingles to avoid a second pass over the texts.
    ``private`` initially counts the shingles unique to the row within its chunk, and is corrected
    later by ``_subtract_shared_shingles``.
    """
    hash_cutoff = np.uint64(
        (2**64 - 1) * min(2 * (100 - similarity.percent), 100) // 100
    )

    def split_by_group(values: pa.Array, group_ids: np.ndarray) -> pa.Array:
        offsets = counts_to_offsets(np.bincount(group_ids, minlength=groups))
        return pa.ListArray.from_arrays(
            offsets, values.take(pc.sort_indices(group_ids))
        )

    for chunk in slice_batches(batches, limit=2**22):
        sets = shingle_sets(chunk["text"], similarity.width)
        sampled_sets = [
            shingles[: shingles.searchsorted(hash_cutoff)] for shingles in sets
        ]
        row_indices = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in sampled_sets]
        )
        encoded = pa.array(np.concatenate(sampled_sets)).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        row_by_hash = np.zeros(len(hashes), np.int64)
        row_by_hash[codes] = row_indices
        is_shared = np.bincount(codes) > 1
        doc_id_by_hash = chunk["doc_id"].take(pa.array(row_by_hash, mask=is_shared))
        hash_group_ids = ((hashes >> 32) % groups).astype(np.int64)
        sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
        unique_counts = pa.array(
            np.bincount(row_by_hash[~is_shared], minlength=len(sets))
        )
        rows = chunk.select(ROW_KEY).append_column("n_shingles", sizes)
        rows = rows.append_column("private", unique_counts).to_struct_array()
        row_group_ids = (
            chunk["text_key"].to_numpy() % groups + np.arange(len(sets))
        ) % groups
        batch = pa.record_batch(
            {
                "group": np.arange(groups),
                "keys": split_by_group(
                    pa.array(hashes.astype(np.int32)), hash_group_ids
                ),
                "owners": split_by_group(doc_id_by_hash, hash_group_ids),
                "rows": split_by_group(rows, row_group_ids),
            }
        )
        yield batch.filter(
            np.bincount(np.append(hash_group_ids, row_group_ids), minlength=groups) > 0
        )


def _subtract_shared_shingles(group: pa.Table) -> pa.Table:
    """Return the per-row counts, plus a -1 correction for each repeated shingle of a document."""
    keys, doc_ids, rows = (
        group[name].combine_chunks().flatten() for name in ("keys", "owners", "rows")
    )
    codes = keys.dictionary_encode().indices.to_numpy()
    overcounted_ids = doc_ids.filter(np.bincount(codes)[codes] > 1).drop_null()
    corrections = pa.table(
        {"doc_id": overcounted_ids, "private": np.full(len(overcounted_ids), -1)}
    )
    return pa.concat_tables(
        [pa.Table.from_struct_array(rows), corrections], promote_options="default"
    )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches):
        sets = shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        flat_shingles = np.concatenate(sets).view(np.int64)
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ROW_KEY},
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "shingles": pa.ListArray.from_arrays(
                    counts_to_offsets(sizes), flat_shingles
                ),
            }
        )


def _with_prefixes(sets_df: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return the shared ``shingles``, ``prefix`` and ``anchor`` of each set that may have a match.

    Shingles are ordered by ``magnitude`` (the floor of log2 of their frequency), then by hash, so
    near-duplicates have nearly identical prefixes. The anchor is the first shingle with the
    prefix's highest magnitude. Most near-duplicates share it, so it serves as the blocking key.
    """
    postings_df = sets_df.select(
        "node", "size", "copies", F.explode("shingles").alias("shingle")
    )
    frequencies_df = (
        postings_df.groupBy("shingle")
        .agg(F.floor(F.log2(F.count("*"))).alias("magnitude"))
        .filter("magnitude > 0")
    )
    prefix_length = (
        F.size("ranked") - similarity.least_overlap(F.col("size")).cast("int") + 1
    )
    last_magnitude = F.get("ranked", prefix_length - 1)["magnitude"]
    return (
        skew_join(postings_df, frequencies_df, "shingle")
        .groupBy("node", "size", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("magnitude", "shingle"))).alias(
                "ranked"
            )
        )
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "copies",
            F.col("ranked.shingle").alias("shingles"),
            F.slice(F.col("ranked.shingle"), 1, prefix_length).alias("prefix"),
            F.filter("ranked", lambda x: x["magnitude"] == last_magnitude)[0][
                "shingle"
            ].alias("anchor"),
        )
    )


def _find_links(
    sets_df: DataFrame, similarity: JaccardConfig, count_links: bool
) -> DataFrame:
    """Return edges from ``node`` to ``other``, each with a partial match count in ``partners``."""
    unlabelled_df = sets_df.withColumn("label", F.lit(None).cast("long"))
    blocks_df, metrics = materialize_with_metrics(
        _in_blocks(unlabelled_df, similarity), crowded=F.count("parts")
    )
    if count_links or not metrics["crowded"]:
        roots_df = _explode_root_bits(blocks_df)
        return _join_block_pairs(
            _find_candidate_block_pairs(roots_df, roots_df, similarity),
            blocks_df,
            similarity,
        )

    # When an anchor spans several blocks, join each to the first, which connects most of their
    # sets. Large components then get their own labelled blocks, and pairs of blocks with the same
    # label can be skipped.
    split_blocks_df = blocks_df.filter("parts > 1")
    initial_pairs_df = split_blocks_df.select(
        "block", _block_key(F.lit(0)).alias("other_block")
    )
    initial_links_df = materialize(
        _join_block_pairs(initial_pairs_df, split_blocks_df, similarity)
    )
    components_df = sets_df.join(connected_components(initial_links_df), "node", "left")
    component_sizes_df = components_df.groupBy("component").agg(
        similarity.blocks_filled().alias("filled")
    )
    labels_df = component_sizes_df.filter("filled >= 1").selectExpr(
        "component", "component as label"
    )
    blocks_df = materialize(
        _in_blocks(skew_join(components_df, labels_df, "component", "left"), similarity)
    )

    roots_df = materialize(_explode_root_bits(blocks_df))
    dominant_labels_df = roots_df.groupBy("bit").agg(
        F.mode("label", deterministic=True).alias("main")
    )
    non_dominant_df = skew_join(roots_df, dominant_labels_df, "bit").filter(
        "label is null or label != main"
    )
    return initial_links_df.union(
        _join_block_pairs(
            _find_candidate_block_pairs(non_dominant_df, roots_df, similarity),
            blocks_df,
            similarity,
        )
    )


def _block_key(part: Column) -> Column:
    return F.xxhash64("anchor", part.cast("long"), F.isnull("label"), "label")


def _in_blocks(sets_df: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Hash-partition the sets of each anchor and label into as many blocks (``parts``) as needed."""
    group_cols = ["anchor", "label"]
    block_counts_df = sets_df.groupBy(*group_cols).agg(
        F.ceil(similarity.blocks_filled()).alias("parts")
    )
    joined_df = skew_join(
        sets_df, block_counts_df.filter("parts > 1"), group_cols, "left"
    )
    return joined_df.withColumn(
        "block", _block_key(F.pmod(F.xxhash64("node"), "parts"))
    )


def _explode_root_bits(blocks_df: DataFrame) -> DataFrame:
    """Return one row per block and root ``bit``, with the count and size range of its sets."""
    return (
        blocks_df.select("block", "label", "size", F.explode("prefix").alias("bit"))
        .groupBy("bit", "block", "label")
        .agg(
            F.min("size").alias("low"),
            F.max("size").alias("high"),
            F.count("*").alias("sets"),
        )
    )


def _find_candidate_block_pairs(
    left_df: DataFrame, right_df: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    right_df = right_df.toDF("bit", *[f"other_{name}" for name in right_df.columns[1:]])
    max_intersection = F.least("high", "other_high")
    min_union = F.greatest("low", "other_low")
    return (
        many_to_many_join(left_df, right_df, ["bit"])
        .filter(
            "(block != other_block or sets > 1) and (label = other_label) is not true"
        )
        .filter(100 * max_intersection >= similarity.percent * min_union)
    )


def _join_block_pairs(
    pairs_df: DataFrame, blocks_df: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Join the sets of each distinct (``block``, ``other_block``) pair within a single task."""
    pair_key = F.array_distinct(F.sort_array(F.array("block", "other_block"))).alias(
        "pair"
    )
    block_sets_df = blocks_df.groupBy("block").agg(
        F.sort_array(
            F.collect_list(F.struct("size", "node", "copies", "shingles"))
        ).alias("sets")
    )
    pair_blocks_df = (
        pairs_df.select(pair_key).distinct().withColumn("block", F.explode("pair"))
    )
    pair_sets_df = skew_join(pair_blocks_df, block_sets_df, "block")
    return (
        # Set an explicit partition count so that Spark does not coalesce these partitions, whose
        # size in bytes understates their compute cost.
        pair_sets_df.repartition(get_shuffle_partitions(blocks_df), "pair")
        .groupBy("pair")
        .agg(F.collect_list("sets").alias("blocks"))
        .select("blocks")
        .mapInArrow(
            partial(_link_blocks, percent=similarity.percent),
            "node long, other long, partners long",
        )
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [_link_block_pair(blocks.values, percent) for blocks in batch["blocks"]]
        if links:
            yield pa.record_batch(
                list(np.hstack(links)), names=["node", "other", "partners"]
            )


def _link_block_pair(blocks: pa.ListArray, percent: int) -> np.ndarray:
    """Join two blocks, or self-join one. Match counts include each matched set's duplicates."""
    *numeric_columns, shingles = blocks.flatten().flatten()
    sizes, nodes, copies = (column.to_numpy() for column in numeric_columns)
    bitmaps = build_token_bitmaps(
        shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy()
    )
    split = len(blocks[0])
    left_tree = build_tree(bitmaps[:split], sizes[:split])
    if len(blocks) == 1:
        left, right = find_similar_leaves(left_tree, left_tree, percent)
    else:
        left, right = find_similar_leaves(
            left_tree, build_tree(bitmaps[split:], sizes[split:]), percent
        )
        right = right + split

    src = np.append(left, right)
    dst = np.append(right, left)
    match_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
    component_ids = sorted_nodes[
        local_connected_components(len(nodes), ranks[left], ranks[right])[ranks]
    ]
    return np.stack([nodes, component_ids, match_counts])[:, match_counts > 0]
