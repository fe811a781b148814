"""Bounded edit distance checks and candidate filtering for pairs of lines within a task."""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np

from plinth.kernels.ragged import counts_to_offsets, reduce_lists
from plinth.llm.arrays import to_code_points, mix64

# One edit changes the counts of at most two characters and at most four bigrams.
_PARITY_FLIPS_PER_EDIT = (2, 4, 4)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Only a diagonal band of the edit matrix is computed, one column at a time, with the deltas
    between cells stored as bit vectors (Myers, 1999; Hyyrö, 2003).
    """
    left, right = _strip_common_prefix(left, right)
    left, right = _strip_common_prefix(left[::-1], right[::-1])
    distance = abs(len(left) - len(right))
    if distance > max_edits:
        return False
    band_mask = (2 << 2 * max_edits) - 1
    final_diagonal = 1 << (max_edits + len(left) - len(right))
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, character in enumerate(right):
        band_start, matches = column - max_edits, 0
        row = max(band_start, 0) - 1
        while (row := left.find(character, row + 1, column + max_edits + 1)) >= 0:
            matches |= 1 << (row - band_start)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if (
            not diagonal_zero & final_diagonal
            and (distance := distance + 1) > max_edits
        ):
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_neg = (diagonal_zero >> 1) & horizontal_pos
        vertical_pos = (
            horizontal_neg | ~((diagonal_zero >> 1) | horizontal_pos)
        ) & band_mask
    return True


def _strip_common_prefix(left: str, right: str) -> tuple[str, str]:
    prefix_len = bisect_left(
        range(min(len(left), len(right))),
        True,
        key=lambda n: left[: n + 1] != right[: n + 1],
    )
    return left[prefix_len:], right[prefix_len:]


class ContentFilter:
    """Prunes candidate line pairs by length and by the parities of their character and bigram counts."""

    def __init__(self, lines: Sequence[str], max_edits: int):
        self.max_edits = max_edits
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        starts = counts_to_offsets(self.lengths)[:-1]
        code_points = to_code_points(lines).astype(np.uint64)
        previous = np.roll(code_points, 1)
        previous[starts[self.lengths > 0]] = 0
        bigrams = mix64(previous << 32 | code_points)
        self.parities = [
            reduce_lists(np.bitwise_xor, 1 << (bit & 63), self.lengths)
            for bit in (code_points, bigrams, bigrams >> 6)
        ]

    def passing(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of line indices that may be within ``max_edits``, with no false negatives."""
        is_candidate = (
            np.abs(self.lengths[left] - self.lengths[right]) <= self.max_edits
        )
        for parity, flips in zip(self.parities, _PARITY_FLIPS_PER_EDIT):
            left = left[is_candidate]
            right = right[is_candidate]
            is_candidate = (
                np.bitwise_count(parity[left] ^ parity[right]) <= flips * self.max_edits
            )
        return left[is_candidate], right[is_candidate]
