"""Smith-Waterman local alignment of two sequences of word hashes."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def align_local(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last word index in ``passage``."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    # Align the reversed prefixes to find the start position without a traceback.
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return score, passage_end - length, passage_end - 1


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the first maximum's score, row and column, keeping only one matrix row in memory."""
    gap_offsets = GAP_SCORE * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH_SCORE, MISMATCH_SCORE
        )
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP_SCORE), 0)
        # With a linear gap penalty, horizontal gaps reduce to a cumulative maximum.
        row = np.maximum.accumulate(row - gap_offsets) + gap_offsets
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = (int(row[col_idx]), row_idx, col_idx)
    return best_cell
