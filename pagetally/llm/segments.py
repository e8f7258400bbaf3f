"""Split texts into segments so that identical byte or word windows always get the same anchor.

A window's anchor is its minimizer: the minimum hash of its n-grams, which depends only on the
window's content. A segment is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pagetally.llm.arrays import (
    Texts,
    run_start_mask,
    hash_spans,
    concat_ranges,
    counts_to_offsets,
    splitmix64,
    split,
    text_slices,
)

_WINDOWS_PER_BATCH = 2**15


class Alphabet(NamedTuple):
    """An encoding of text as symbols of `width` bytes.

    `spell` encodes texts as one flat symbol array and returns it with each text's offset.
    """

    width: int
    spell: Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def _encode_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(texts.data, np.uint8), texts.offsets


def _encode_word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split(texts)
    return hash_spans(texts, words), counts_to_offsets(words.counts)


BYTE_ALPHABET = Alphabet(1, _encode_bytes)
WORD_ALPHABET = Alphabet(8, _encode_word_hashes)


def split_into_segments(
    texts: DataFrame, window_size: int, alphabet: Alphabet = BYTE_ALPHABET
) -> DataFrame:
    """Return one row of metadata per segment of each (`key`, `text`) row, without the symbols.

    A segment covers `windows` windows from symbol offset `start`. `digest` is a hash of its
    symbols, and `occurrences` exceeds 1 if the anchor repeats within it, as in periodic text.
    """

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in text_slices(batch["text"]):
                symbols, offsets = alphabet.spell(text_slice)
                if np.diff(offsets).max() >= window_size:
                    yield _build_segment_batch(
                        batch["key"][row_slice].to_numpy(),
                        symbols,
                        offsets,
                        window_size,
                    )

    return texts.mapInArrow(
        segment_partition,
        "key bigint, start int, windows int, anchor bigint, occurrences int, digest binary",
    )


def _build_segment_batch(
    keys: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, window_size: int
) -> pa.RecordBatch:
    change_points, anchors = _find_anchor_changes(symbols, window_size)

    # Clip the runs between anchor changes so that no window crosses a document boundary.
    eligible_docs = np.flatnonzero(np.diff(offsets) >= window_size)
    doc_starts = offsets[:-1]
    window_stops = offsets[1:] - window_size + 1
    first_runs = np.searchsorted(change_points, doc_starts[eligible_docs], "right") - 1
    run_counts = (
        np.searchsorted(change_points, window_stops[eligible_docs]) - first_runs
    )
    runs = concat_ranges(first_runs, run_counts)
    doc_indices = np.repeat(eligible_docs, run_counts)
    starts = np.maximum(change_points[runs], doc_starts[doc_indices])
    ends = np.minimum(
        np.append(change_points, len(symbols))[runs + 1], window_stops[doc_indices]
    )

    # The anchor position keeps changing in periodic text, so merge such runs up to a bounded length.
    relative_starts = starts - doc_starts[doc_indices]
    boundaries = np.flatnonzero(
        run_start_mask(doc_indices)
        | run_start_mask(anchors[runs])
        | run_start_mask(relative_starts // window_size)
    )
    window_counts = np.add.reduceat(ends - starts, boundaries)
    digests = [
        xxhash.xxh3_128_digest(symbols[start : start + count + window_size - 1])
        for start, count in zip(starts[boundaries].tolist(), window_counts.tolist())
    ]
    return pa.record_batch(
        {
            "key": keys[doc_indices[boundaries]],
            "start": relative_starts[boundaries].astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "anchor": anchors[runs[boundaries]].view(np.int64),
            "occurrences": np.diff(boundaries, append=len(runs)).astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    # N-grams of about a third of a window rarely match by chance, but still yield long segments.
    log2_gram_size = max(window_size // 3, 1).bit_length() - 1
    grams_per_window = window_size - 2**log2_gram_size + 1
    byte_hashes = splitmix64(np.arange(256))
    multipliers = splitmix64(byte_hashes[:log2_gram_size]) | 1
    change_points, anchors, last_position = [], [], -1
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        symbols = data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1]
        hashes = byte_hashes.take(symbols) if symbols.itemsize == 1 else symbols
        for level, multiplier in enumerate(multipliers):
            hashes = hashes[: -(2**level)] * multiplier + hashes[2**level :]
        positions = _sliding_argmin(hashes, grams_per_window)
        changed = run_start_mask(positions)
        changed[0] = batch_start + positions[0] != last_position
        last_position = batch_start + positions[-1]
        change_points.append(batch_start + np.flatnonzero(changed))
        anchors.append(hashes[positions[changed]])
    return np.concatenate(change_points), np.concatenate(anchors)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes.

    Only the high bits of each hash are compared, because the low bits store its index.
    """
    index_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + width).bit_length() - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)
