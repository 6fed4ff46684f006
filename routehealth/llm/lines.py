"""Exact and near-duplicate line removal across a corpus.

Lines are normalised: lowercased, digits mapped to 0, ASCII punctuation removed and whitespace
collapsed. Each distinct line gets a SimHash fingerprint, computed by a bitwise majority vote over
its distinct words and split into blocks. By the pigeonhole principle, fingerprints that differ in
fewer bits than there are blocks match exactly on at least one block. Lines with the same block
value share a *bucket* and are linked if their edit similarity is high enough. Only the first
occurrence in each connected component is kept.

If every word contributes to every bit, a few edits flip a bit in nearly every block that is wide
enough to separate unrelated lines. Most blocks are therefore *sparse*: they are computed from a
few words sampled by hash. This concentrates the flipped bits in some blocks and leaves the others
unchanged.

In a line with few words or no spaces, a single edit still affects nearly every block. Such lines
are also matched at the character level: short ones with an exact join, and longer ones with a
second fingerprint over character n-grams.

For all other lines, only hashes are shuffled; the text is fetched only if the line shares a bucket.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.batches import (
    to_bytes_list,
    normalize_texts,
    hash_values,
    counts_to_offsets,
    slice_batches,
    slice_batch_by_size,
    positions_within_runs,
    get_string_buffers,
    splitmix64,
    sorted_distinct,
    split_words,
)
from routehealth.llm.block_join import find_shared_blocks
from routehealth.llm.components import connected_components, local_connected_components
from routehealth.llm.edit_bands import PackedLines
from routehealth.llm.rows import (
    ROW_KEY,
    corpus_position,
    select_keyed_texts,
    materialize_lookup,
    get_shuffle_partitions,
    pack_row,
)
from routehealth.llm.spelling import ngram_fingerprints, find_short_line_edges
from routehealth.llm.words import let
from routehealth.operators.columns import with_pushdown_barrier
from routehealth.operators.joins import skew_join
from routehealth.scratch import keeps_only_result, materialize, materialize_with_metrics

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.punctuation + string.digits).encode(),
    b" " * len(string.punctuation) + b"0" * 10,
)
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_SLICE_BYTES = 2**20
_NGRAM_SLICE_BYTES = 2**17
_CELL_SLICE_BYTES = 3 * 2**20
_PAIRS_PER_STEP = 2**16
_LINE_FIELDS = ("probes", "label", "fingerprint", "normalised")


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for near-duplicate line matching.

    Two lines are a candidate pair if their fingerprints match on one block and on three quarters
    of all bits. Candidates are linked if their edit similarity is at least ``percent``. The
    ``dense_blocks`` use all words, and each of the ``sparse_blocks`` samples ``voters`` words.
    Unrelated lines start to collide at about ``256 ** block_bytes`` lines, so increase
    ``block_bytes`` and ``voters`` beyond a billion distinct lines. A task compares about
    ``cell_lines`` lines or ``cell_bytes`` of text at a time; neither affects the result.

    A line of at most ``short_chars`` characters is linked to every similar line, regardless of
    fingerprints. Longer lines with at most ``few_words`` distinct words are also candidates if
    they match on one of the ``gram_blocks`` character n-gram blocks (64 at most).
    """

    percent: int = 80
    dense_blocks: int = 4
    sparse_blocks: int = 8
    voters: int = 7
    block_bytes: int = 4
    cell_lines: int = 1024
    cell_bytes: int = 2**21
    short_chars: int = 32
    few_words: int = 24
    gram_blocks: int = 48

    @property
    def blocks(self) -> int:
        return self.dense_blocks + self.sparse_blocks


def dedup_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` with duplicate lines removed, ``n_lines`` and ``n_removed``.

    Texts are split on line feeds. For each cluster of duplicates, the first line in the document
    with the smallest id is kept verbatim. Lines without letters or digits, such as blank lines,
    are always kept.

    Null and empty texts are returned unchanged, and a null text has zero lines. Null ids sort
    last. Rows with the same id and text share a corpus position, so they are not treated as
    duplicates of each other and get the same result.
    """
    deduped_df = _with_deduplicated_text(select_keyed_texts(docs), matching)
    return deduped_df.selectExpr("doc_id", "remainder as text", "n_lines", "n_removed")


def drop_repeated_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Apply ``dedup_lines`` to ``text``, keeping all columns and dropping rows that become blank."""
    return (
        _with_deduplicated_text(select_keyed_texts(docs, pack_row()), matching)
        .filter((F.col("n_removed") == 0) | F.col("remainder").rlike(r"\S"))
        .select(F.col("row").withField("text", F.col("remainder")).alias("row"))
        .select("row.*")
    )


def fingerprint_lines(
    lines: pa.Array, matching: LineDedupConfig, spelled: bool = True
) -> pa.RecordBatch:
    """Fingerprint each line that contains at least one word.

    Returns the line's ``index``, its hash as ``node``, its ``fingerprint`` and its ``normalised``
    text. If ``spelled`` is false, the text is null unless it is needed for character-level matching.
    """
    words = split_words(normalize_texts(lines, _NORMALIZATION_TABLE))
    nonempty_indices = np.flatnonzero(words.counts)
    word_counts = words.counts[nonempty_indices]
    offsets = counts_to_offsets(word_counts)
    word_hashes = hash_values(to_bytes_list(words.vocabulary))[words.codes]
    positional_hashes = splitmix64(
        word_hashes + positions_within_runs(words.counts).astype(np.uint64)
    )
    fingerprints, distinct_counts = _compute_simhashes(
        word_hashes, word_counts, matching
    )

    lengths_with_space = pc.utf8_length(words.vocabulary).to_numpy() + 1
    line_lengths = np.add.reduceat(lengths_with_space[words.codes], offsets[:-1]) - 1
    can_match_short = line_lengths * matching.percent <= 100 * matching.short_chars
    needs_text = spelled | can_match_short | (distinct_counts <= matching.few_words)
    tokens = words.vocabulary.cast(pa.string()).take(
        words.codes[needs_text.repeat(word_counts)]
    )
    token_lists = pa.ListArray.from_arrays(
        counts_to_offsets(word_counts * needs_text), tokens, mask=pa.array(~needs_text)
    )
    return pa.record_batch(
        {
            "index": nonempty_indices,
            "node": np.add.reduceat(positional_hashes, offsets[:-1]).view(np.int64),
            "fingerprint": fingerprints,
            "normalised": pc.binary_join(token_lists, " "),
        }
    )


def _compute_simhashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, matching: LineDedupConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return each line's SimHash and distinct word count, given the flattened ``word_hashes``."""
    line_keys = np.arange(len(word_counts), dtype=np.uint64) << 32
    keys = sorted_distinct(np.repeat(line_keys, word_counts) | word_hashes >> 32)
    line_starts = keys.searchsorted(line_keys)
    distinct_hashes = keys << 32
    distinct_counts = np.diff(line_starts, append=len(keys))
    blocks = [
        _majority_bits(
            distinct_hashes,
            distinct_counts,
            matching.dense_blocks * matching.block_bytes,
        )
    ]

    # Each sparse block samples the words that follow its fixed position on the hash ring.
    sample_sizes = np.minimum(distinct_counts, matching.voters)
    ring_starts = line_starts.repeat(sample_sizes)
    ring_sizes = distinct_counts.repeat(sample_sizes)
    sample_offsets = positions_within_runs(sample_sizes)
    for block in range(matching.sparse_blocks):
        anchors = (
            keys.searchsorted(line_keys + block * 2**32 // matching.sparse_blocks)
            - line_starts
        )
        sampled_hashes = distinct_hashes[
            ring_starts + (anchors.repeat(sample_sizes) + sample_offsets) % ring_sizes
        ]
        blocks.append(
            _majority_bits(
                sampled_hashes + ((block + 1) << 16), sample_sizes, matching.block_bytes
            )
        )

    arrow_type = pa.binary(matching.blocks * matching.block_bytes)
    buffers = [None, pa.py_buffer(np.hstack(blocks).tobytes())]
    return (
        pa.Array.from_buffers(arrow_type, len(word_counts), buffers).cast(pa.binary()),
        distinct_counts,
    )


def _majority_bits(
    seeds: np.ndarray, run_lengths: np.ndarray, width: int
) -> np.ndarray:
    """Hash each seed to ``width`` bytes and return the bitwise majority of each run of seeds."""
    # Each uint64 packs eight one-byte counters, so sum in chunks of 255 seeds to avoid overflow.
    positions = positions_within_runs(run_lengths)
    chunk_starts = np.flatnonzero(positions % 255 == 0)
    packed_counts = np.empty((len(chunk_starts), width), np.uint64)
    for byte in range(width):
        if byte % 8 == 0:
            random_bits = splitmix64(seeds + byte)
        packed_counts[:, byte] = np.add.reduceat(
            random_bits >> byte % 8 & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
    first_chunks = np.flatnonzero(positions[chunk_starts] == 0)
    bit_counts = packed_counts.view(np.uint8)
    if len(first_chunks) < len(chunk_starts):
        bit_counts = np.add.reduceat(bit_counts, first_chunks, dtype=np.int32)
    return np.packbits(
        bit_counts > (run_lengths // 2).astype(bit_counts.dtype)[:, None], axis=1
    )


def _with_deduplicated_text(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Add the deduplicated text as ``remainder``, along with ``n_lines`` and ``n_removed``."""
    duplicates_df = _find_duplicate_lines(texts.select(*ROW_KEY, "text"), matching)
    joined_df = skew_join(
        texts, materialize_lookup(duplicates_df, 4 * F.size("numbers")), ROW_KEY, "left"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "numbers"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(joined_df, lines=F.split("text", "\n")),
        remainder=F.coalesce(deduped_text, "text"),
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_removed=F.zeroifnull(F.array_size("numbers")).cast("long"),
    )


@keeps_only_result
def _find_duplicate_lines(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return the row key and the line ``numbers`` to remove for each row with duplicate lines."""
    occurrences_df = materialize(
        texts.mapInArrow(
            partial(_explode_lines, matching=matching),
            "doc_id long, text_key long, number int, node long, fingerprint binary, "
            "normalised string",
        )
    )
    distinct_df, metrics = materialize_with_metrics(
        occurrences_df.groupBy("node", "fingerprint", "normalised")
        .agg(
            F.min(corpus_position("number")).alias("earliest"),
            F.count("*").alias("uses"),
        )
        .withColumn("serial", F.monotonically_increasing_id()),
        lines=F.count("*"),
        spelled=F.count("normalised"),
    )
    candidates_df = distinct_df.join(
        find_shared_blocks(distinct_df, metrics["lines"], matching.blocks), "serial"
    )
    members_df = _word_bucket_members(candidates_df, texts, matching).unionByName(
        _ngram_bucket_members(distinct_df, metrics["spelled"], matching)
    )
    short_edges_df = find_short_line_edges(
        distinct_df, matching.percent, matching.short_chars
    )
    components_df = _cluster_similar_lines(members_df, short_edges_df, matching)
    duplicates_df = (
        skew_join(distinct_df, materialize_lookup(components_df), "node", "left")
        .filter("uses > 1 or component is not null")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first_by_component_df = duplicates_df.groupBy("component").agg(
        F.min("earliest").alias("first")
    )
    first_by_node_df = skew_join(
        duplicates_df, first_by_component_df, "component"
    ).select("node", "first")
    return (
        skew_join(
            occurrences_df,
            materialize_lookup(first_by_node_df, payload_bytes=F.lit(40)),
            "node",
        )
        .filter(corpus_position("number") != F.col("first"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("number").alias("numbers"))
    )


def _explode_lines(
    batches: Iterator[pa.RecordBatch], matching: LineDedupConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_batches(batches, limit=_SLICE_BYTES):
        line_lists = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines = fingerprint_lines(line_lists.flatten(), matching, spelled=False)
        row_indices = pc.list_parent_indices(line_lists).take(lines["index"])
        line_numbers = positions_within_runs(line_lists.value_lengths().to_numpy())[
            lines["index"].to_numpy()
        ]
        columns = {name: chunk[name].take(row_indices) for name in ROW_KEY}
        columns["number"] = line_numbers.astype(np.int32)
        columns |= {name: lines[name] for name in ("node", "fingerprint", "normalised")}
        yield pa.record_batch(columns)


def _word_bucket_members(
    candidates_df: DataFrame, texts: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return one row per candidate line and shared word block, with the ``normalised`` text."""
    locations_df = (
        candidates_df.select("earliest.*", "blocks")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("number", "blocks")).alias("places"))
    )

    def select_candidate_lines(lines: Column) -> Column:
        def lookup_line(location: Column) -> Column:
            return F.struct(
                lines[location["number"]].alias("line"),
                location["blocks"].alias("blocks"),
            )

        return F.transform("places", lookup_line)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, "line", _SLICE_BYTES):
            fingerprinted = fingerprint_lines(chunk["line"], matching)
            yield fingerprinted.drop_columns("index").append_column(
                "blocks", chunk["blocks"]
            )

    lines_df = materialize(
        skew_join(
            texts, materialize_lookup(locations_df, 32 * F.size("places")), ROW_KEY
        )
        .select(F.inline(let(F.split("text", "\n"), select_candidate_lines)))
        .mapInArrow(
            fingerprint_batches,
            "node long, fingerprint binary, normalised string, blocks long",
        )
        .withColumn("serial", F.monotonically_increasing_id())
    )
    return _explode_buckets(lines_df, matching, by_words=True)


def _ngram_bucket_members(
    distinct_df: DataFrame, line_count: int, matching: LineDedupConfig
) -> DataFrame:
    """Return one row per line and shared n-gram block, for longer lines with few words."""

    def add_fingerprints(batch: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints = [
            ngram_fingerprints(
                chunk["normalised"], matching.gram_blocks, matching.block_bytes
            )
            for chunk in slice_batches([batch], "normalised", _NGRAM_SLICE_BYTES)
        ]
        return batch.append_column("fingerprint", pa.concat_arrays(fingerprints))

    lines_df = distinct_df.filter(F.length("normalised") > matching.short_chars)
    texts = lines_df.select("serial", "normalised")
    candidates_df = lines_df.join(
        find_shared_blocks(texts, line_count, matching.gram_blocks, add_fingerprints),
        "serial",
    )
    members_df = materialize(
        candidates_df.select("serial", "node", "normalised", "blocks").mapInArrow(
            lambda batches: map(add_fingerprints, filter(len, batches)),
            "serial long, node long, normalised string, blocks long, fingerprint binary",
        )
    )
    return _explode_buckets(members_df, matching, by_words=False)


def _explode_buckets(
    lines_df: DataFrame, matching: LineDedupConfig, by_words: bool
) -> DataFrame:
    """Explode the ``blocks`` bitmask into one row per ``block`` and add its ``bucket`` key."""
    block = F.col("block")
    block_bytes = matching.block_bytes
    block_indices = list(range(matching.blocks if by_words else matching.gram_blocks))
    block_value = F.substring("fingerprint", block * block_bytes + 1, block_bytes)
    return (
        lines_df.withColumn("block", F.explode(F.lit(block_indices)))
        .filter(F.getbit("blocks", block) == 1)
        .withColumn("by_words", F.lit(by_words))
        .withColumn("bucket", F.xxhash64("by_words", block, block_value))
        .drop("blocks")
    )


def _cluster_similar_lines(
    members_df: DataFrame, edges_df: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for all lines linked within a bucket or by ``edges_df``.

    Large buckets are hash-partitioned into cells, which are first linked independently. This puts
    nearly all of a bucket's lines in one component, within which no more comparisons are needed.
    Only the outliers outside that component are then compared with every cell, so a bucket of
    near-duplicates takes linear time.
    """
    cell_fraction = F.octet_length("normalised") / matching.cell_bytes
    cells_needed = F.ceil(
        F.sum(F.greatest(cell_fraction, F.lit(1 / matching.cell_lines)))
    )

    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("serial", "bucket"), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    large_buckets_df, metrics = materialize_with_metrics(
        members_df.groupBy("bucket")
        .agg(cells_needed.alias("cells"))
        .filter("cells > 1"),
        buckets=F.count("*"),
    )
    salted_df = skew_join(members_df, large_buckets_df, "bucket", "left").withColumns(
        {
            "cell": assign_salt("cells"),
            "visit": F.lit(0),
            "probes": F.lit(True),
            "label": F.col("node"),
        }
    )
    components_df = connected_components(
        _link_cells(salted_df, matching).union(edges_df)
    )
    if not metrics["buckets"]:
        return components_df

    large_members_df = materialize(
        skew_join(salted_df.filter("cells > 1"), components_df, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )
    largest_components_df = (
        large_members_df.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "label"))["label"].alias("label"))
    )
    outliers_df = skew_join(
        large_members_df, largest_components_df, ["bucket", "label"], "left_anti"
    )
    salt_counts_df = outliers_df.groupBy("bucket").agg(cells_needed.alias("visits"))
    probe_df = skew_join(outliers_df, salt_counts_df, "bucket").withColumn(
        "visit", assign_salt("visits")
    )
    build_df = skew_join(large_members_df, salt_counts_df, "bucket").withColumn(
        "probes", F.lit(False)
    )
    cells_df = probe_df.withColumn("cell", explode_salts("cells")).unionByName(
        build_df.withColumn("visit", explode_salts("visits"))
    )
    new_edges_df, metrics = materialize_with_metrics(
        _link_cells(cells_df, matching), edges=F.count("*")
    )
    return (
        connected_components(new_edges_df.union(components_df))
        if metrics["edges"]
        else components_df
    )


def _link_cells(cells_df: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return edges that connect the labels of similar lines in each cell."""
    line_struct = F.struct(*_LINE_FIELDS)
    line_bytes = F.octet_length("fingerprint") + F.octet_length("normalised")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Comparisons are vectorised, so batch cells with a similar mean line length together.
            order = pc.sort_indices(
                pc.divide(batch["bytes"], batch["lines"].value_lengths())
            )
            for by_words in (True, False):
                cells = batch.take(
                    order.filter(pc.equal(batch["by_words"].take(order), by_words))
                )
                for chunk in slice_batch_by_size(
                    cells, cells["bytes"].to_numpy(), _CELL_SLICE_BYTES
                ):
                    yield _merge_labels(chunk, by_words, matching)

    return (
        # Hash the keys into one column. As a separate key, a constant "visit" would be optimised
        # out of the grouping and force a second shuffle of the lines.
        cells_df.withColumn("meeting", F.xxhash64("bucket", "cell", "visit"))
        .repartition(get_shuffle_partitions(cells_df), "meeting")
        .groupBy("meeting", "bucket", "block", "by_words")
        .agg(
            F.sort_array(F.collect_list(line_struct)).alias("lines"),
            F.sum(line_bytes).alias("bytes"),
        )
        .select("block", "by_words", "lines", "bytes")
        .mapInArrow(find_edges, "node long, other long")
    )


def _merge_labels(
    cells: pa.RecordBatch, by_words: bool, matching: LineDedupConfig
) -> pa.RecordBatch:
    """Return edges from each label to the smallest label connected to it by similar lines.

    Each probe line is compared with the preceding lines in its cell. Pairs that are already
    connected, or that share an earlier block, are skipped. All cells are processed together,
    starting with adjacent lines and increasing the lag on each iteration.
    """
    is_probe, labels, fingerprints, texts = map(
        cells["lines"].flatten().field, _LINE_FIELDS
    )
    cell_sizes = cells["lines"].value_lengths().to_numpy()
    lines = PackedLines(texts, matching.percent)
    positions = positions_within_runs(cell_sizes)
    fingerprint_bytes = get_string_buffers(fingerprints)[0].reshape(len(texts), -1)
    blocks = fingerprint_bytes.view(
        np.uint32 if matching.block_bytes == 4 else f"S{matching.block_bytes}"
    )
    bucket_blocks = cells["block"].to_numpy().repeat(cell_sizes)
    bits = np.pad(
        fingerprint_bytes, [(0, 0), (0, -fingerprint_bytes.shape[1] % 8)]
    ).view(np.uint64)
    max_distance = 8 * fingerprint_bytes.shape[1] // (4 if by_words else 1)
    unique_labels, nodes = np.unique(labels.to_numpy(), return_inverse=True)

    roots = np.arange(len(unique_labels))
    pending_pairs = []
    pending_count = 0
    probe_indices = np.flatnonzero(is_probe.to_numpy(zero_copy_only=False))
    for lag in range(1, max_cell_size := cell_sizes.max()):
        probe_indices = probe_indices[positions[probe_indices] >= lag]
        candidates = probe_indices[
            roots[nodes[probe_indices]] != roots[nodes[probe_indices - lag]]
        ]
        candidates = candidates[lines.have_near_lengths(candidates, candidates - lag)]
        first_shared_block = (
            blocks.take(candidates, 0) == blocks.take(candidates - lag, 0)
        ).argmax(axis=1)
        candidates = candidates[first_shared_block >= bucket_blocks[candidates]]
        diff_counts = np.bitwise_count(
            bits.take(candidates, 0) ^ bits.take(candidates - lag, 0)
        )
        distances = diff_counts.sum(axis=1, dtype=np.int64)
        pending_pairs.append(
            np.stack([candidates, candidates - lag, distances])[
                :, distances <= max_distance
            ]
        )
        pending_count += pending_pairs[-1].shape[1]
        if pending_count >= _PAIRS_PER_STEP or lag == max_cell_size - 1:
            roots = _link_similar_pairs(lines, nodes, roots, *np.hstack(pending_pairs))
            pending_pairs, pending_count = [], 0
    edges = pa.record_batch({"node": unique_labels, "other": unique_labels[roots]})
    return edges.filter(pc.not_equal(*edges.columns))


def _link_similar_pairs(
    lines: PackedLines,
    nodes: np.ndarray,
    roots: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    distances: np.ndarray,
) -> np.ndarray:
    """Merge the components of similar line pairs and return each node's root (smallest node).

    Each line is checked against its nearest candidate by Hamming distance first, which lets
    near-duplicates skip the remaining comparisons.
    """
    order = np.argsort(left << 32 | distances)
    left, right, ranks = (
        left[order],
        right[order],
        positions_within_runs(np.bincount(left)),
    )
    for pass_mask in (ranks == 0, ranks > 0):
        left_roots = roots[nodes[left]]
        right_roots = roots[nodes[right]]
        pairs = np.flatnonzero(pass_mask & (left_roots != right_roots))
        pairs = pairs[lines.are_similar(left[pairs], right[pairs])]
        roots = local_connected_components(
            len(roots), left_roots[pairs], right_roots[pairs]
        )[roots]
    return roots
