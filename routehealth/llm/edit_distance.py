"""Edit distance and edit similarity for a pair of lines."""

from os.path import commonprefix

# Number of consecutive matching words needed to realign two lines after a mismatch.
_ANCHOR_WORDS = 4
_COLUMNS_PER_STEP = 32


def are_similar(first: str, second: str, percent: int) -> bool:
    """Return whether the edit distance is at most ``100 - percent`` percent of the longer length.

    Two upper bounds let most similar pairs exit early: the cost of replacing the differing
    segments entirely, and the sum of the edit distances of just those segments.
    """
    max_edits = max(len(first), len(second)) * (100 - percent) // 100
    if abs(len(first) - len(second)) > max_edits:
        return False
    first, second = _strip_common_affixes(first, second)
    if max(len(first), len(second)) <= max_edits:
        return True
    diffs = _find_differing_segments(first.split(" "), second.split(" "))
    return (
        sum(max(len(left), len(right)) for left, right in diffs) <= max_edits
        or (
            len(diffs) > 1
            and sum(edit_distance(*diff, max_edits) for diff in diffs) <= max_edits
        )
        or edit_distance(first, second, max_edits) <= max_edits
    )


def edit_distance(first: str, second: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance using Myers's bit-parallel algorithm (1999).

    Each column of the distance matrix is stored as two bit vectors that mark vertical deltas of
    +1 and -1. If the distance exceeds ``limit``, any value above ``limit`` may be returned. This
    early exit is safe because values never decrease along the diagonal that ends in the last cell.
    """
    if not second:
        return len(first)
    char_masks: dict[str, int] = {}
    for index, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << index
    if limit is None:
        limit = len(first) + len(second)
    row_mask = vert_pos = vert_neg = 0
    for column, character in enumerate(second):
        if column % _COLUMNS_PER_STEP == 0:
            # Rows beyond this mask are too far from the main diagonal to affect the result yet.
            new_row_mask = (
                1 << min(column + _COLUMNS_PER_STEP + limit, len(first))
            ) - 1
            row_mask, vert_pos = new_row_mask, vert_pos | (new_row_mask ^ row_mask)
            above_diag = (1 << max(column + len(first) - len(second), 0)) - 1
            lower_bound = (
                column
                + (vert_pos & above_diag).bit_count()
                - (vert_neg & above_diag).bit_count()
            )
            if lower_bound > limit:
                return lower_bound
        matches = (char_masks.get(character, 0) & row_mask) | vert_neg
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches
        ) & row_mask
        horiz_pos = (vert_neg | (row_mask ^ (diag_zero | vert_pos))) << 1 | 1
        horiz_neg = (diag_zero & vert_pos) << 1
        vert_pos = (horiz_neg | (row_mask ^ (diag_zero | horiz_pos))) & row_mask
        vert_neg = horiz_pos & diag_zero
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def _find_differing_segments(
    left_words: list[str], right_words: list[str]
) -> list[tuple[str, str]]:
    """Greedily align two word lists and return the pairs of segments that differ."""
    anchors = zip(*[right_words[offset:] for offset in range(_ANCHOR_WORDS)])
    anchor_positions = {anchor: pos for pos, anchor in enumerate(anchors)}
    diffs, left_pos, right_pos = [], 0, 0
    for index, word in enumerate(left_words):
        if (
            index == left_pos
            and right_pos < len(right_words)
            and right_words[right_pos] == word
        ):
            left_pos, right_pos = index + 1, right_pos + 1
        elif (
            anchor_pos := anchor_positions.get(
                tuple(left_words[index : index + _ANCHOR_WORDS]), -1
            )
        ) >= right_pos:
            diffs.append(
                (left_words[left_pos:index], right_words[right_pos:anchor_pos])
            )
            left_pos, right_pos = index + 1, anchor_pos + 1
    diffs.append((left_words[left_pos:], right_words[right_pos:]))
    return [(" ".join([*left, ""]), " ".join([*right, ""])) for left, right in diffs]
