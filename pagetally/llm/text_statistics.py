"""Per-text word, symbol and repetition counts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pagetally.llm.arrays import (
    WORD_BYTES,
    ByteSpans,
    Texts,
    run_start_mask,
    hash_ngrams,
    hash_spans,
    concat_ranges,
    duplicate_mask,
    counts_to_offsets,
    splitmix64,
    split,
    text_slices,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))
# Every UTF-8 character has exactly one byte that is not a continuation byte.
_WORD_CHARACTERS = bytes(
    byte for byte in range(256) if WORD_BYTES[byte] and byte >> 6 != 0b10
)


class TextStatistics:
    """Statistics for a batch of texts. Each method returns one count per text."""

    def __init__(self, texts: Texts) -> None:
        self.texts = texts
        self.words = split(texts)
        self.word_hashes = hash_spans(texts, self.words)
        data = np.frombuffer(texts.data, np.uint8)
        self._byte_counts = np.stack(
            [
                np.bincount(data[start:end], minlength=256)
                for start, end in pairwise(texts.offsets)
            ]
        )

    def bytes_among(self, byte_values: bytes) -> np.ndarray:
        return self._byte_counts[:, list(byte_values)].sum(axis=1)

    def duplicate_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line."""
        lines = split(self.texts, _LINE_BYTES)
        dup_idx = _duplicate_indices(hash_spans(self.texts, lines), lines)
        start_word, end_word = np.searchsorted(
            self.words.starts, [lines.starts[dup_idx], lines.ends[dup_idx]]
        )
        return self._tally(lines.owners[dup_idx[end_word > start_word]])

    def doubled_words(self) -> np.ndarray:
        """Count words that repeat the immediately preceding word."""
        text_idx = self.words.owners
        return self._tally(
            text_idx[~(run_start_mask(self.word_hashes) | run_start_mask(text_idx))]
        )

    def words_in_repeats(self, n: int = REPEAT_WORDS) -> np.ndarray:
        """Count words covered by any occurrence of a word n-gram repeated within the text."""
        words = self.words
        starts = concat_ranges(
            counts_to_offsets(words.counts)[:-1], np.maximum(words.counts - n + 1, 0)
        )
        ngram_hashes = hash_ngrams(self.word_hashes, words, n) + splitmix64(
            words.owners
        )
        starts = starts[duplicate_mask(ngram_hashes[starts])]
        is_covered = np.zeros(len(ngram_hashes), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        return self._tally(words.owners[is_covered])

    def _tally(self, text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(self.words.counts))


def text_counts(text: Column | str) -> Column:
    """Return a struct of the metrics in `COUNTS`, all 0 for null text."""

    @arrow_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def text_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _counts_to_struct(TextStatistics(batch))
                for _, batch in text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so a filter on the counts does not evaluate it a second time.
    return text_counts_udf.asNondeterministic()(text)


def _counts_to_struct(statistics: TextStatistics) -> pa.StructArray:
    columns = [
        statistics.words.counts,
        statistics.bytes_among(_WORD_CHARACTERS),
        statistics.bytes_among(SYMBOLS),
        statistics.duplicate_lines(),
        statistics.words_in_repeats(),
    ]
    return pa.StructArray.from_arrays(columns, COUNTS)


def _duplicate_indices(hashes: np.ndarray, spans: ByteSpans) -> np.ndarray:
    """Return the indices of duplicate spans within each text, excluding one occurrence of each."""
    dedup_keys = hashes + splitmix64(spans.owners)
    order = np.argsort(dedup_keys)
    return order[~run_start_mask(dedup_keys[order])]
