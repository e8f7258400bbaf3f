"""Search texts for a block of benchmark items using a shingle index and weighted Jaccard scores."""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from pagetally.llm.arrays import (
    ByteSpans,
    Texts,
    batch_slices,
    run_start_mask,
    hash_ngrams,
    hash_spans,
    concat_ranges,
    counts_to_offsets,
    split,
)

# Words are ASCII alphanumerics and non-ASCII characters, so ASCII punctuation cannot mask a match.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_WORD_BYTES = bytes(
    b > 127 or chr(b) in string.digits + string.ascii_lowercase for b in range(256)
)
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_BYTES[byte] else ord(" ") for byte in range(256)
)

_HITS_PER_BATCH = 2**18
# Weights are summed in fixed point: rounded conservatively for pruning, and exact for scoring.
_BOUND_SCALE = 2**20
_EXACT_SCALE = 2**64


class BenchmarkItem(NamedTuple):
    """An item's lowercase, single-spaced words and any shingle weights below the default of 1."""

    item_id: int | None
    words: bytes
    weights: dict[bytes, float]


class Match(NamedTuple):
    """An item match spanning bytes `start` to `end` of the text at index `owner`."""

    owner: int
    item_id: int | None
    start: int
    end: int
    similarity: float


class ShingleIndex:
    """An inverted shingle index that finds every item-length window meeting the threshold.

    A matching window overlaps at least `threshold` of the item's weight. The lowest-weight
    shingles, up to half of that overlap, are not indexed, so boilerplate does not retrieve every
    item containing it. The remaining overlap must come from indexed shingles, which allows
    spurious hits to be pruned without scoring them.
    """

    def __init__(
        self, items: Sequence[BenchmarkItem], ngram: int, threshold: float
    ) -> None:
        self._items, self._threshold = items, threshold
        contents = [item.words for item in items]
        texts = Texts(
            b"".join(contents),
            counts_to_offsets(np.array([len(text) for text in contents])),
        )
        words = split(texts)
        # Words per shingle and shingles per window, for each item.
        self._sizes = np.minimum(words.counts, ngram)
        self._widths = words.counts - self._sizes + 1
        self._sizes_in_use = np.unique(self._sizes).tolist()
        shingles = hash_ngrams(hash_spans(texts, words), words, ngram)
        hashes_by_item = np.split(shingles, counts_to_offsets(words.counts)[1:-1])
        hashes, weights, min_overlaps = zip(
            *(self._entries(*item) for item in enumerate(hashes_by_item))
        )

        item_indices = np.repeat(
            np.arange(len(items), dtype=np.int32), [len(h) for h in hashes]
        )
        hashes, weights = np.concatenate(hashes), np.concatenate(weights)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._numbers = item_indices[order]
        self._weights = np.ceil(weights[order] * _BOUND_SCALE).astype(np.int32)
        self._needed = np.floor(np.array(min_overlaps) * _BOUND_SCALE).astype(np.int64)
        bits = (16 * len(hashes)).bit_length()
        self._shift = 64 - bits
        self._used = np.zeros(2**bits, bool)
        self._used[hashes >> self._shift] = True

    def matches(self, texts: Texts) -> list[Match]:
        """Return the best window for each matching (text, item) pair, taking the first on ties."""
        texts = texts.lower()
        words = split(texts, _WORD_BYTES)
        offsets = counts_to_offsets(words.counts).tolist()
        best_matches = {}
        for text_idx, item_idx, first_hit, last_hit in self._candidates(texts, words):
            size = int(self._sizes[item_idx])
            width = int(self._widths[item_idx])
            item_length = width + size - 1
            first_word = max(first_hit - width + 1, offsets[text_idx])
            end_word = min(last_hit + item_length, offsets[text_idx + 1])
            span = texts.data[
                words.starts[first_word] : words.ends[end_word - 1]
            ].translate(_NON_WORD_TO_SPACE)
            window_starts = range(
                first_hit - width + 1 - first_word, last_hit + 1 - first_word
            )
            similarities = self._similarities(
                item_idx, _shingles(span, size), window_starts
            )
            window_start, similarity = max(similarities, key=itemgetter(1))
            previous = best_matches.get((text_idx, item_idx))
            if similarity >= self._threshold and (
                previous is None or similarity > previous.similarity
            ):
                base = int(texts.offsets[text_idx])
                item_id = self._items[item_idx].item_id
                start = int(words.starts[first_word + max(window_start, 0)])
                end = int(
                    words.ends[
                        min(first_word + window_start + item_length, end_word) - 1
                    ]
                )
                best_matches[text_idx, item_idx] = Match(
                    text_idx, item_id, start - base, end - base, similarity
                )
        return list(best_matches.values())

    def _entries(
        self, item_idx: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return an item's hashes to index, their weights, and the minimum overlap with them."""
        item = self._items[item_idx]
        shingles = _shingles(item.words, int(self._sizes[item_idx]))
        weights = np.array([item.weights.get(shingle, 1.0) for shingle in shingles])
        min_overlap = self._threshold * weights.sum()
        order = np.argsort(weights, kind="stable")
        is_pruned = np.cumsum(weights[order]) <= min_overlap / 2
        indexed = order[~is_pruned][::-1]
        unique_hashes, first_indices = np.unique(hashes[indexed], return_index=True)
        return (
            unique_hashes,
            weights[indexed[first_indices]],
            min_overlap - weights[order[is_pruned]].sum(),
        )

    def _hits(
        self, hashes: np.ndarray, words: ByteSpans
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching index entries and their word positions, in batches of whole items."""
        shingles = np.concatenate(
            [hash_ngrams(hashes, words, n) for n in self._sizes_in_use]
        )
        positions = np.flatnonzero(self._used[shingles >> self._shift])
        positions = positions[np.argsort(shingles[positions])]
        run_starts = np.flatnonzero(run_start_mask(shingles[positions]))
        unique_hashes = shingles[positions[run_starts]]
        counts = np.diff(run_starts, append=len(positions))

        entry_starts = np.searchsorted(self._hashes, unique_hashes)
        entry_counts = (
            np.searchsorted(self._hashes, unique_hashes, "right") - entry_starts
        )
        entries = concat_ranges(entry_starts, entry_counts)
        order = np.argsort(self._numbers[entries])
        entries = entries[order]
        run_starts = np.repeat(run_starts, entry_counts)[order]
        counts = np.repeat(counts, entry_counts)[order]

        bounds = np.append(
            np.flatnonzero(run_start_mask(self._numbers[entries])), len(entries)
        )
        for item_slice in batch_slices(
            counts_to_offsets(counts)[bounds], _HITS_PER_BATCH
        ):
            batch = slice(bounds[item_slice.start], bounds[item_slice.stop])
            hit_positions = positions[
                concat_ranges(run_starts[batch], counts[batch])
            ] % len(hashes)
            yield np.repeat(entries[batch], counts[batch]), hit_positions

    def _candidates(self, texts: Texts, words: ByteSpans) -> Iterator[list[int]]:
        """Yield the text index, item index, and first and last hit position per candidate span."""
        for entries, positions in self._hits(hash_spans(texts, words), words):
            keys = (self._numbers[entries].astype(np.int64) << 32) + positions
            order = np.argsort(keys)
            keys = keys[order]
            entries = entries[order]
            positions = positions[order]
            item_indices = self._numbers[entries]
            prefix_sums = counts_to_offsets(self._weights[entries])
            max_overlaps = (
                prefix_sums[np.searchsorted(keys, keys + self._widths[item_indices])]
                - prefix_sums[:-1]
            )
            is_candidate = max_overlaps >= self._needed[item_indices]

            item_indices = item_indices[is_candidate]
            positions = positions[is_candidate]
            text_indices = words.owners[positions]
            has_gap = np.diff(positions, prepend=0) > self._widths[item_indices]
            is_start = (
                run_start_mask(item_indices) | run_start_mask(text_indices) | has_gap
            )
            is_end = np.roll(is_start, -1)
            spans = (
                text_indices[is_start],
                item_indices[is_start],
                positions[is_start],
                positions[is_end],
            )
            yield from np.column_stack(spans).tolist()

    def _similarities(
        self, item_idx: int, shingles: list[bytes], window_starts: range
    ) -> Iterator[tuple[int, float]]:
        """Yield each window's start and its weighted Jaccard similarity to the item.

        Both are compared as shingle multisets. The sliding window is truncated at the list bounds.
        """
        item = self._items[item_idx]
        width = int(self._widths[item_idx])
        weights = {
            shingle: int(weight * _EXACT_SCALE)
            for shingle, weight in item.weights.items()
        }
        missing_counts = Counter(_shingles(item.words, int(self._sizes[item_idx])))
        intersection = 0
        union = sum(
            weights.get(shingle, _EXACT_SCALE) for shingle in missing_counts.elements()
        )
        for start in range(1 - width, window_starts.stop):
            if start + width <= len(shingles):
                entering = shingles[start + width - 1]
                missing_counts[entering] -= 1
                if missing_counts[entering] >= 0:
                    intersection += weights.get(entering, _EXACT_SCALE)
                else:
                    union += weights.get(entering, _EXACT_SCALE)
            if 0 < start <= len(shingles):
                leaving = shingles[start - 1]
                missing_counts[leaving] += 1
                if missing_counts[leaving] > 0:
                    intersection -= weights.get(leaving, _EXACT_SCALE)
                else:
                    union -= weights.get(leaving, _EXACT_SCALE)
            if start in window_starts:
                yield start, intersection / union


def _shingles(text: bytes, size: int) -> list[bytes]:
    words = text.split()
    return [
        b" ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
