"""Vectorized edit similarity for many pairs of lines, using banded edit distance.

An alignment with at most k edits stays within k + 1 diagonals of the distance matrix. This *band* is
stored in a few 64-bit words (Hyyrö, 2003), and NumPy advances the bands of all pairs one column at a time.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from routehealth.llm.batches import (
    counts_to_offsets,
    positions_within_runs,
    get_string_buffers,
)
from routehealth.llm.edit_distance import are_similar

# Pair-by-pair comparison is faster below FEWEST_PAIRS pairs, or above _MAX_EDITS allowed edits.
FEWEST_PAIRS = 24
_MAX_EDITS = 1000
_WORDS_PER_STEP = 2**13
_COLUMNS_PER_STEP = 16
_ALPHABET_SIZE = 64
# Exceeds the furthest a band can extend past either end of its line.
_PADDING = 64 * (_MAX_EDITS // 64 + 4)
_ONE = np.uint64(1)


class PackedLines:
    """Lines concatenated into one symbol array, with a position bitmap for each symbol.

    Rare characters map to the same symbols as frequent ones. These collisions can only reduce the
    distance, so matches involving a line with rare characters are rechecked on the original text.
    """

    def __init__(self, lines: pa.Array, percent: int):
        self._lines, self._percent = lines, percent
        self._lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self._allowed = self._lengths * (100 - percent) // 100
        offsets = counts_to_offsets(self._lengths)
        self._starts = offsets[:-1] + _PADDING

        text = get_string_buffers(lines)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ranks = np.argsort(np.argsort(-np.bincount(code_points)))
        symbols = np.minimum(ranks, _ALPHABET_SIZE + ranks % _ALPHABET_SIZE).astype(
            np.uint8
        )[code_points]
        self._has_rare = (
            np.diff(np.flatnonzero(symbols >= _ALPHABET_SIZE).searchsorted(offsets)) > 0
        )
        self._symbols = np.pad(
            symbols & (_ALPHABET_SIZE - 1), (_PADDING, _PADDING + -len(symbols) % 64)
        )
        self._places = _build_symbol_bitmaps(self._symbols)

    def have_near_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left_lengths = self._lengths[left]
        right_lengths = self._lengths[right]
        return 100 * np.minimum(
            left_lengths, right_lengths
        ) >= self._percent * np.maximum(left_lengths, right_lengths)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the result of ``edit_distance.are_similar`` for each pair of line indices."""
        swapped = self._lengths[left] < self._lengths[right]
        longer = np.where(swapped, right, left)
        shorter = np.where(swapped, left, right)
        length_diff = self._lengths[longer] - self._lengths[shorter]
        max_edits = self._allowed[longer]
        is_similar, is_pending = np.zeros(len(left), bool), length_diff <= max_edits
        banded_pairs = np.flatnonzero(is_pending & (max_edits <= _MAX_EDITS))
        banded_pairs = banded_pairs[np.argsort(max_edits[banded_pairs], kind="stable")]
        chunk_ids = (
            np.cumsum(_band_word_count(max_edits[banded_pairs])) // _WORDS_PER_STEP
        )
        for pairs in np.split(banded_pairs, np.flatnonzero(np.diff(chunk_ids)) + 1):
            edits, is_pending[pairs] = self._edits_in_band(
                longer[pairs], shorter[pairs]
            )
            is_similar[pairs] = edits <= max_edits[pairs]

        is_pending |= is_similar & (self._has_rare[left] | self._has_rare[right])
        texts = (
            self._lines.take(side[is_pending]).to_pylist() for side in (longer, shorter)
        )
        is_similar[is_pending] = [
            are_similar(*pair, self._percent) for pair in zip(*texts)
        ]
        return is_similar

    def _edits_in_band(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's edit count and a mask of the pairs that are still undecided.

        Counting stops early once a pair is known to be within or over its limit. Edits are counted
        along the diagonal that ends in the last matrix cell, where values never decrease. The bands
        are stored contiguously, and the unused top bit of each acts as a guard bit between them.
        """
        lengths = self._lengths[shorter]
        max_edits = self._allowed[longer]
        edits = self._lengths[longer] - lengths
        word_counts = _band_word_count(max_edits)
        row_starts, col_starts = self._starts[longer], self._starts[shorter]
        reversed_symbols = self._symbols[::-1]
        reverse_base = len(self._symbols) - lengths
        lengths -= _common_prefix_lengths(
            reversed_symbols,
            reverse_base - row_starts - edits,
            reverse_base - col_starts,
            lengths,
        )
        prefix_lengths = _common_prefix_lengths(
            self._symbols, row_starts, col_starts, lengths
        )
        row_starts, col_starts, lengths = (
            row_starts + prefix_lengths,
            col_starts + prefix_lengths,
            lengths - prefix_lengths,
        )

        pair_ids, word_indices = np.arange(len(word_counts)).repeat(
            word_counts
        ), positions_within_runs(word_counts)
        main_diag = ((max_edits - edits) // 2)[pair_ids] - 64 * word_indices
        band_mask, vert_neg = _low_bit_mask(
            64 * (word_counts[pair_ids] - word_indices) - 1
        ), _low_bit_mask(main_diag)
        vert_pos, score_mask = band_mask & ~vert_neg, _ONE << (
            main_diag + edits[pair_ids]
        ).astype(np.uint64)
        row_starts = row_starts[pair_ids] - main_diag
        for first_column in count(0, _COLUMNS_PER_STEP):
            is_pending = (edits <= max_edits) & (
                edits + lengths - first_column > max_edits
            )
            if np.count_nonzero(is_pending) < FEWEST_PAIRS:
                return edits, is_pending
            active_words = np.flatnonzero(is_pending[pair_ids])
            pair_ids, row_starts, band_mask, score_mask, vert_pos, vert_neg = (
                values[active_words]
                for values in (
                    pair_ids,
                    row_starts,
                    band_mask,
                    score_mask,
                    vert_pos,
                    vert_neg,
                )
            )
            columns = np.arange(first_column, first_column + _COLUMNS_PER_STEP)[:, None]
            diag_zeros = self._matches(
                col_starts[pair_ids] + columns, row_starts + columns
            )
            for diag_zero in diag_zeros:
                diag_zero |= (
                    _multiword_add(diag_zero & vert_pos, vert_pos) ^ vert_pos
                ) | vert_neg
                diag_zero &= band_mask
                horiz_pos = vert_neg | ~(diag_zero | vert_pos)
                shifted_diag = diag_zero >> _ONE
                shifted_diag[:-1] |= diag_zero[1:] << 63
                vert_pos, vert_neg = (
                    (diag_zero & vert_pos) | ~(shifted_diag | horiz_pos)
                ) & band_mask, shifted_diag & horiz_pos
            is_edit = (diag_zeros & score_mask == 0) & (columns < lengths[pair_ids])
            np.add.at(edits, pair_ids, is_edit.sum(axis=0) * (score_mask > 0))

    def _matches(self, positions: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
        """Return match bitmasks for the symbols at ``positions`` over the 64 symbols from ``row_starts``."""
        word_indices = self._symbols.take(positions) * np.int64(
            self._places.shape[1]
        ) + (row_starts >> 6)
        shifts = (row_starts & 63).view(np.uint64)
        return self._places.take(word_indices) >> shifts | self._places.take(
            word_indices + 1
        ) << (64 - shifts)


def _common_prefix_lengths(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets, capped at its limit."""
    windows = sliding_window_view(symbols, 32)
    lengths = np.zeros_like(limits)
    pairs = np.flatnonzero(symbols[left_starts] == symbols[right_starts])
    while len(pairs):
        mismatches = (
            windows[left_starts[pairs] + lengths[pairs]]
            != windows[right_starts[pairs] + lengths[pairs]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), mismatches.shape[1]
        )
        pairs = pairs[~has_mismatch & (lengths[pairs] < limits[pairs])]
    return np.minimum(lengths, limits)


def _build_symbol_bitmaps(symbols: np.ndarray) -> np.ndarray:
    """Build a position bitmap for each symbol by partitioning positions on one symbol bit at a time."""
    bitmaps = np.empty((_ALPHABET_SIZE, len(symbols) // 64), np.uint64)
    bitmaps[0], bit = ~np.uint64(0), 1
    while bit < _ALPHABET_SIZE:
        has_bit = np.packbits(symbols & bit, bitorder="little").view("<u8")
        np.bitwise_and(bitmaps[:bit], has_bit, out=bitmaps[bit : 2 * bit])
        bitmaps[:bit] &= ~has_bit
        bit *= 2
    return bitmaps


def _band_word_count(max_edits: np.ndarray) -> np.ndarray:
    return (max_edits + 1) // 64 + 1


def _low_bit_mask(num_bits: np.ndarray) -> np.ndarray:
    return (_ONE << num_bits.clip(0, 64).astype(np.uint64)) - _ONE


def _multiword_add(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Add two little-endian multiword integers, resolving all carries with one addition of bitmasks."""
    total = first + second
    carry_generate, carry_propagate = (
        int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
        for flags in (total < first, ~total == 0)
    )
    carries = (((carry_generate << 1) + carry_propagate) ^ carry_propagate).to_bytes(
        len(total) // 8 + 1, "little"
    )
    total += np.unpackbits(
        np.frombuffer(carries, np.uint8), count=len(total), bitorder="little"
    )
    return total
