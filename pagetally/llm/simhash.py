"""Sliding-window SimHash fingerprints and an index for Hamming radius search."""

from collections.abc import Iterator, Sequence

import numpy as np

from pagetally.llm.arrays import concat_ranges, counts_to_offsets

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_WINDOWS_PER_BATCH = 2**14


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (window size, index of the first window, fingerprints) for each batch and window size.

    Each bit of a fingerprint is the majority vote of the window's word hashes. Votes are summed in
    narrow lanes of 64-bit integers: prefix sums overflow their lanes, but differences are exact.
    """
    lane_dtype = np.min_scalar_type(max(window_sizes))
    for batch_start in range(0, len(hashes), _WINDOWS_PER_BATCH):
        batch = hashes[
            batch_start : batch_start + _WINDOWS_PER_BATCH + max(window_sizes) - 1
        ]
        bits = np.unpackbits(np.insert(batch, 0, 0).view(np.uint8)).astype(
            lane_dtype, copy=False
        )
        prefix_sums = bits.view(np.uint64).reshape(len(batch) + 1, -1).cumsum(axis=0)
        for size in window_sizes:
            end_sums = prefix_sums[size : size + _WINDOWS_PER_BATCH]
            votes = (end_sums - prefix_sums[: len(end_sums)]).view(lane_dtype)
            yield size, batch_start, np.packbits(votes > size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within `radius` differ by at most `radius // 4` bits in at least one block, so each
    block's table indexes a fingerprint under every block value within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _NUM_BLOCKS
        )
        self._tables = []
        for block in _split_blocks(fingerprints):
            buckets = (block[:, None] ^ masks).ravel()
            counts = np.bincount(buckets, minlength=_BLOCK_VALUES)
            entries = (np.argsort(buckets) // len(masks)).astype(np.int32)
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for block, (occupied, offsets, entries) in zip(
            _split_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            buckets = block[hits].astype(np.int64)
            starts = offsets[buckets]
            counts = offsets[buckets + 1] - starts
            query_idx = np.repeat(hits, counts)
            candidate_idx = entries[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidate_idx])
                <= self._radius
            )
            matches.update(
                zip(query_idx[is_match].tolist(), candidate_idx[is_match].tolist())
            )
        return matches


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
