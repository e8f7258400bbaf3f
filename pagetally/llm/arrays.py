"""Vectorized NumPy operations on Arrow text batches, avoiding Python loops over words or bytes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pagetally.llm.text import WHITE_SPACE

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

# Lookup table for `bytes.translate` that flags non-whitespace bytes.
WORD_BYTES = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)


class ByteSpans(NamedTuple):
    """Byte ranges in `Texts.data`, with each span's text index and each text's span count."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Batch items by their offsets, up to `max_size` per slice. Oversized items get their own."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1
        )
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield row slices and their whole texts, about `max_bytes` at a time. Nulls become empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = memoryview(data or b"")
    for rows in batch_slices(offsets, max_bytes):
        bounds = offsets[rows.start : rows.stop + 1]
        yield rows, Texts(bytes(data[bounds[0] : bounds[-1]]), bounds - bounds[0])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, from 0 to their total."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking all duplicated values, including their first occurrences."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[repeat_indices]] = mask[order[repeat_indices - 1]] = True
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers one-to-one to uniformly distributed unsigned 64-bit values."""
    values = values.astype(np.uint64) + _GAMMA
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def split(texts: Texts, token_table: bytes = WORD_BYTES) -> ByteSpans:
    """Tokenize each text into maximal runs of the bytes flagged in `token_table`."""
    in_token = np.frombuffer(texts.data.translate(token_table), bool)
    continues_token = np.zeros(len(in_token) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[texts.offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    ends = np.flatnonzero(in_token & ~continues_token[1:]) + 1
    counts = np.diff(np.searchsorted(starts, texts.offsets))
    return ByteSpans(starts, ends, np.repeat(np.arange(len(counts)), counts), counts)


def hash_spans(texts: Texts, spans: ByteSpans) -> np.ndarray:
    """Compute a 64-bit hash of each entire span, reading eight bytes at a time."""
    blocks = np.ndarray(len(texts.data), "<u8", texts.data + bytes(8), strides=(1,))

    def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return blocks[starts] << (8 * np.maximum(8 - (ends - starts), 0)).astype(
            np.uint64
        )

    lengths = spans.ends - spans.starts
    hashes = read_blocks(spans.starts, spans.ends) + lengths.astype(np.uint64) * _GAMMA
    long_span_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_span_ids] - 1) // 8
    block_ids = concat_ranges(1, tail_counts)
    span_ids = np.repeat(long_span_ids, tail_counts)
    tails = read_blocks(
        spans.starts[span_ids] + 8 * block_ids, spans.ends[span_ids]
    ) ^ splitmix64(block_ids)
    hashes[long_span_ids] += np.add.reduceat(
        splitmix64(tails), counts_to_offsets(tail_counts)[:-1]
    )
    return splitmix64(hashes)


def hash_ngrams(word_hashes: np.ndarray, words: ByteSpans, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating at the end of its text."""
    positions = np.arange(len(word_hashes)) + (n - 1) * words.owners
    length = len(word_hashes) + (n - 1) * len(words.counts)
    padded = np.zeros(length + n, np.uint64)
    padded[positions] = word_hashes
    ngram_hashes = np.zeros(length, np.uint64)
    for shift, factor in enumerate(splitmix64(np.arange(n)) | 1):
        ngram_hashes += padded[shift : shift + length] * factor
    return ngram_hashes[positions]
