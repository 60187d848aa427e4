"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Per-word scoring for matches, substitutions and gaps (insertions or deletions).
MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1

# Sentinel word id in the text that no alignment may include or cross.
BARRIER = -1


class Alignment(NamedTuple):
    """An alignment score and the ascending positions of the matched words in the template and the text."""

    score: int
    in_template: list[int]
    in_text: list[int]


def align(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> Alignment:
    """Return the best local alignment, restricting template word i to text words i + min_offset to i + max_offset.

    Words are non-negative integer ids. Time and memory are O(template length * band width).
    """
    start = max(min_offset, 0)
    stop = min(max(len(template) + max_offset, 0), len(text))
    boundaries = [
        start - 1,
        *(start + np.flatnonzero(text[start:stop] == BARRIER)).tolist(),
        stop,
    ]
    segments = [
        range(left + 1, right)
        for left, right in pairwise(boundaries)
        if right > left + 1
    ]
    alignments = (
        _align_banded(template, text, min_offset, max_offset, segment)
        for segment in segments
    )
    return max(
        alignments, key=lambda alignment: alignment.score, default=Alignment(0, [], [])
    )


def _align_banded(
    template: np.ndarray,
    text: np.ndarray,
    min_offset: int,
    max_offset: int,
    segment: range,
) -> Alignment:
    width = max_offset - min_offset + 1
    positions = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= segment.start)
        & (positions < segment.stop)
    )
    pair_scores = np.where(is_match, MATCH_SCORE, -MISMATCH_PENALTY)
    # Row i + 1 corresponds to template word i. The extra column is outside the band and stays 0.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_costs = GAP_PENALTY * np.arange(width)
    for row, row_scores in enumerate(pair_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_scores, scores[row, 1:] - GAP_PENALTY), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row + gap_costs) - gap_costs
        )

    row, column = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, column])
    in_template = []
    in_text = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + pair_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                in_template.append(row)
                in_text.append(row + min_offset + column)
        elif scores[row, column] == scores[row - 1, column + 1] - GAP_PENALTY:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, in_template[::-1], in_text[::-1])
