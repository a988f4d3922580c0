"""Banded edit distance between two sequences of hashed words."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The initial band margin is the lower bound on the edit distance, clipped to this range.
_INITIAL_BAND_MARGINS = 16, 128
_CELLS_PER_BATCH = 1 << 22


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The result is exact. A banded alignment gives an upper bound on the distance, so the band is widened only after
    a failure, up to the width beyond which no alignment can stay within ``max_edits``.
    """
    longer, shorter = sorted((left, right), key=len, reverse=True)
    min_edits = len(longer) - _count_shared_words(longer, shorter)
    if min_edits > max_edits:
        return False
    margin = int(np.clip(min_edits, *_INITIAL_BAND_MARGINS))
    max_margin = (max_edits - (len(longer) - len(shorter))) // 2
    while banded_edit_distance(longer, shorter, min(margin, max_margin)) > max_edits:
        if margin >= max_margin:
            return False
        margin *= 8
    return True


def banded_edit_distance(longer: np.ndarray, shorter: np.ndarray, margin: int) -> int:
    """Compute the edit distance within a band extending ``margin`` diagonals beyond the start and end diagonals.

    Uses the bit-parallel algorithm (Myers, 1999; Hyyrö, 2003). Each column of the band is stored as two bit vectors,
    ``vp`` and ``vn``, marking vertical deltas of +1 and -1. ``hp`` and ``hn`` mark the horizontal deltas, and ``d0``
    marks diagonal deltas of zero. The band shifts down one row per column.
    """
    distance = len(longer) - len(shorter)
    if not len(shorter):
        return distance
    width = distance + 2 * margin + 1
    end_diagonal_bit = 1 << (distance + margin)
    band_mask = (1 << width) - 1
    windows = sliding_window_view(np.pad(longer, margin), width)
    is_valid = sliding_window_view(np.pad(np.ones(len(longer), bool), margin), width)
    vp, vn = band_mask >> margin << margin, 0
    batch_size = max(1, _CELLS_PER_BATCH // width)
    column_bytes = (width + 7) // 8
    for start in range(0, len(shorter), batch_size):
        batch = slice(start, start + batch_size)
        matches = np.packbits(
            (windows[batch] == shorter[batch, None]) & is_valid[batch],
            axis=1,
            bitorder="little",
        ).tobytes()
        for offset in range(0, len(matches), column_bytes):
            eq = int.from_bytes(matches[offset : offset + column_bytes], "little")
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
            hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
            vp = hn | band_mask ^ (d0 >> 1 | hp)
            vn = d0 >> 1 & hp
            distance += not d0 & end_diagonal_bit
    return distance


def _count_shared_words(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the multiset intersection, an upper bound on the words that any alignment can match."""
    words, counts = np.unique(left, return_counts=True)
    right = np.sort(right)
    return int(
        np.minimum(
            counts,
            np.searchsorted(right, words, "right") - np.searchsorted(right, words),
        ).sum()
    )
