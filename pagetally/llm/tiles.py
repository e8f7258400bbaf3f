"""Compute one tile of the incidence matrix times its transpose and aggregate its similar pairs."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetally.llm.arrays import (
    batch_slices,
    run_start_mask,
    concat_ranges,
    counts_to_offsets,
)

# Dense multiplication is cheaper for columns contributing to over 1 / _DENSE_SHARE of the cells.
_DENSE_SHARE = 512
_CELLS_PER_BATCH = 2**20


class _CscMatrix(NamedTuple):
    """A binary CSC matrix: column `i` has ones in `rows[starts[i]:starts[i] + counts[i]]`."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    height: int

    def entries(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.entries(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets in `left` and `right`."""
    left_csc, right_csc = _common_columns(left, right)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    is_dense = pair_counts * _DENSE_SHARE > overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    sparse_cols = np.flatnonzero(~is_dense)
    batch_size = max(_CELLS_PER_BATCH // max(overlaps.shape), 1)
    for start in range(0, len(dense_cols), batch_size):
        columns = dense_cols[start : start + batch_size]
        overlaps += (left_csc.dense(columns) @ right_csc.dense(columns).T).astype(
            np.int64
        )
    for batch in batch_slices(
        counts_to_offsets(pair_counts[sparse_cols]), _CELLS_PER_BATCH
    ):
        columns = np.repeat(sparse_cols[batch], left_csc.counts[sparse_cols[batch]])
        rows = np.repeat(
            left_csc.entries(sparse_cols[batch]), right_csc.counts[columns]
        )
        np.add.at(overlaps.ravel(), rows * len(right) + right_csc.entries(columns), 1)
    return overlaps


def aggregate_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Aggregate the links between blocks `low` and `high` without emitting individual pairs.

    Two rows are linked if their Jaccard similarity is at least `threshold`. For each linked `key`,
    returns `links`, its degree weighted by each neighbor's `documents`, and `root`, the smallest
    key in its connected component within this tile.
    """
    tile = tile.sort_by("key")
    keys = tile["key"].to_numpy()
    doc_counts = tile["documents"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    degrees = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    if len(left) and len(right):
        overlaps = overlap_counts(shingle_sets.take(left), shingle_sets.take(right))
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        adjacency = (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )
        adjacency &= left[:, None] != right
        degrees[left], degrees[right] = (
            adjacency @ doc_counts[right],
            doc_counts[left] @ adjacency,
        )
        rows, columns = np.nonzero(adjacency)
        roots = _component_roots(len(keys), left[rows], right[columns])
    return pa.table({"key": keys, "root": keys[roots], "links": degrees}).filter(
        degrees > 0
    )


def _common_columns(left: pa.ListArray, right: pa.ListArray) -> list[_CscMatrix]:
    sides = []
    for sets in (left, right):
        values = sets.flatten().to_numpy()
        order = np.argsort(values)
        sides.append(
            (values[order], sets.value_parent_indices().to_numpy()[order], len(sets))
        )
    common = np.intersect1d(
        *(values[run_start_mask(values)] for values, *_ in sides), assume_unique=True
    )
    matrices = []
    for values, rows, num_rows in sides:
        starts, ends = (
            np.searchsorted(values, common, side) for side in ("left", "right")
        )
        matrices.append(_CscMatrix(rows, starts, ends - starts, num_rows))
    return matrices


def _component_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
