"""Bounded-depth suffix arrays and longest previous factor (LPF) computation."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 2**11


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least that long.

    Returns the suffix array, as indices into `starts`, and the longest common prefix (LCP) length
    of each entry with its predecessor, capped at `depth`.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    lcp = np.zeros(len(suffix_array), np.int64)
    for batch_start in range(1, len(suffix_array), _COMPARISON_BATCH_SIZE):
        batch = prefixes[
            suffix_array[batch_start - 1 : batch_start + _COMPARISON_BATCH_SIZE]
        ]
        mismatches = batch[1:] != batch[:-1]
        lengths = mismatches.argmax(axis=1)
        lengths[(lengths == 0) & ~mismatches[:, 0]] = depth
        lcp[batch_start : batch_start + _COMPARISON_BATCH_SIZE] = lengths
    return suffix_array, lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, for each suffix array entry, the length of its longest match at an earlier position.

    That match is with the nearest smaller position before or after it in suffix order (Crochemore
    and Ilie, 2008). `lcp` holds the longest common prefix lengths of adjacent entries.
    """
    prev_lengths = _match_with_previous_smaller(positions, lcp)
    next_lengths = _match_with_previous_smaller(positions[::-1], np.roll(lcp, -1)[::-1])
    return np.maximum(prev_lengths, next_lengths[::-1])


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each entry's LCP length with its previous smaller position by pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths)
    while len(active):
        active = active[positions[pointers[active]] > positions[active]]
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] > 0]
    return lengths
