"""Signature trees for comparing two blocks of sets by dual-tree traversal within one task."""

from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# Maximum number of bitmap words compared per batch.
_WORDS_PER_STEP = 2**20


class TreeLevel(NamedTuple):
    """One tree level: for each node, the OR of its leaf bitmaps and their min and max set size."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def build_token_bitmaps(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one bitmap per set, given the concatenated ``tokens`` and per-set ``counts``.

    Each token that occurs in at least two sets gets its own bit, so the number of common bits is
    the exact intersection size.
    """
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    bits = (np.cumsum(is_shared) - 1)[token_ids][is_shared[token_ids]]
    set_indices = np.repeat(np.arange(len(counts)), counts)[is_shared[token_ids]]
    bitmaps = np.zeros((len(counts), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_indices, bits // 64),
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the levels from leaves to root. Pruning works best when sets are sorted by size."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len((children := levels[-1]).bitmaps) > 1:
        starts = np.arange(0, len(children.bitmaps), FAN_OUT)
        levels.append(
            TreeLevel(
                np.bitwise_or.reduceat(children.bitmaps, starts),
                np.minimum.reduceat(children.smallest, starts),
                np.maximum.reduceat(children.largest, starts),
            )
        )
    return levels


def find_similar_leaves(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of leaves whose Jaccard similarity is at least ``percent``.

    Both trees are traversed together, and a node pair is pruned if the upper bound on its overlap
    cannot meet the threshold. The bound is exact at the leaves. Passing the same tree twice
    performs a self-join, returning each pair of distinct leaves once.
    """
    left = right = np.zeros(1, np.int64)
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    for height in reversed(range(max(len(left_tree), len(right_tree)))):
        left_level, right_level = (
            tree[min(height, len(tree) - 1)] for tree in (left_tree, right_tree)
        )
        is_valid = (left < len(left_level.bitmaps)) & (right < len(right_level.bitmaps))
        if left_tree is right_tree:
            is_valid &= left <= right if height else left < right
        left, right = left[is_valid], right[is_valid]
        is_candidate = _may_match(left_level, right_level, left, right, percent)
        left = left[is_candidate]
        right = right[is_candidate]
        if height:
            left = (left[:, None] * FAN_OUT + left_offsets).ravel()
            right = (right[:, None] * FAN_OUT + right_offsets).ravel()
    return left, right


def _may_match(
    ours: TreeLevel,
    theirs: TreeLevel,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> np.ndarray:
    max_overlap = np.minimum(ours.largest[left], theirs.largest[right])
    batch_size = _WORDS_PER_STEP // ours.bitmaps.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        common_bits = np.bitwise_count(
            ours.bitmaps[left[batch]] & theirs.bitmaps[right[batch]]
        )
        max_overlap[batch] = np.minimum(
            max_overlap[batch], common_bits.sum(axis=1, dtype=np.int64)
        )
    min_union = ours.smallest[left] + theirs.smallest[right] - max_overlap
    return 100 * max_overlap >= percent * min_union
