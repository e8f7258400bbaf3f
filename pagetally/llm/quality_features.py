"""Text features for the quality ranker: character composition, repetition and vocabulary."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pagetally.llm.arrays import Texts, text_slices
from pagetally.llm.text_statistics import SYMBOLS, TextStatistics

_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.punctuation.encode(),
    SYMBOLS,
    b".,",
    b"!?",
    b"\n",
)
_RAMPS = 8
_VOCABULARY_BUCKETS = 128
_MAX_WORD_LENGTH = 32
_MAX_LOG_TEXT_LENGTH = 12


def feature_matrix(texts: Texts) -> np.ndarray:
    """Return one row of features in [0, 1] per text.

    Metrics use a piecewise linear encoding so that a linear model can fit nonlinear effects.
    """
    statistics = TextStatistics(texts)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(statistics.words.counts, 1)
    ratios = [
        *(statistics.bytes_among(byte_class) / n_bytes for byte_class in _BYTE_CLASSES),
        statistics.doubled_words() / n_words,
        statistics.words_in_repeats() / n_words,
        statistics.duplicate_lines() / (statistics.bytes_among(b"\n") + 1),
    ]
    metrics = np.column_stack(
        [
            *np.sqrt(ratios),
            n_bytes / n_words / _MAX_WORD_LENGTH,
            np.log(n_words) / _MAX_LOG_TEXT_LENGTH,
        ]
    )
    ramps = np.clip(metrics[:, :, None] * _RAMPS - np.arange(_RAMPS), 0, 1)

    buckets = (statistics.word_hashes % _VOCABULARY_BUCKETS).view(np.int64)
    flat_indices = statistics.words.owners * _VOCABULARY_BUCKETS + buckets
    term_counts = np.bincount(
        flat_indices, minlength=len(n_bytes) * _VOCABULARY_BUCKETS
    ).reshape(len(n_bytes), -1)
    return np.hstack(
        [ramps.reshape(len(n_bytes), -1), np.sqrt(term_counts / n_words[:, None])]
    )


def extract_features(text: Column | str) -> Column:
    """Extract text features as packed 32-bit floats. Null is treated as empty text."""

    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        matrices = (
            feature_matrix(chunk).astype(np.float32) for _, chunk in text_slices(texts)
        )
        return pa.array(
            [row.tobytes() for matrix in matrices for row in matrix], pa.binary()
        )

    return pack_features(text)


def linear_score(text: Column | str, weights: np.ndarray) -> Column:
    """Return the weighted sum of a text's features. Null is treated as empty text."""

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            (feature_matrix(chunk) * weights).sum(axis=1)
            for _, chunk in text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    # Mark the UDF as nondeterministic so a filter on its result does not evaluate it twice.
    return score_batch.asNondeterministic()(text)
