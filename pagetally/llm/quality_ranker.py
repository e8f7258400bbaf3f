"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's raw score is a weighted sum of its features. The probability that it is preferred to
another is the logistic function of their raw score difference, so the weights are fitted by
logistic loss on feature differences. Training uses a bounded sample; the quantile is computed over
all documents.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, exp, explode, struct, xxhash64

from pagetally.llm.arrays import counts_to_offsets
from pagetally.llm.corpus import (
    prepare_join_side,
    configure_arrow_batch_size,
    with_struct_fields,
)
from pagetally.llm.quality_features import extract_features, linear_score
from pagetally.llm.tables import read_table
from pagetally.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_PAIRS = 20_000
PASS_SCORE = 0.3
FOLDS = 5

_L2_PENALTY = 1.0
_CALIBRATION_PENALTY = 0.01
_TOLERANCE = 1e-9
_PAIRS_PER_BATCH = 1000
_BINS_PER_UNIT = 1000


@dataclass(frozen=True, eq=False)
class Ranker:
    """A fitted ranking model: feature weights and optional calibration.

    For a model fitted to labels, `odds` is the slope and intercept that map a raw score to the
    log-odds of good quality. With no training pairs, `weights` is a single 0 and all documents tie.
    """

    weights: np.ndarray
    odds: tuple[float, float] | None = None


def fit_to_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker to a deterministic sample of `max_pairs` (`better`, `worse`) document id pairs.

    Pairs with a null or unknown id are ignored. Duplicate and conflicting pairs each count.
    """
    pairs = preferences.select("better", "worse").dropna()
    pairs = materialize(
        pairs.orderBy(xxhash64("better", "worse")).limit(max_pairs), "pairs"
    )
    row_by_id, features = _collect_features(
        documents, pairs.select(explode(array("better", "worse")))
    )
    index_pairs = [
        [row_by_id[a], row_by_id[b]]
        for a, b in pairs.collect()
        if a in row_by_id and b in row_by_id
    ]
    return Ranker(
        _fit_bradley_terry(
            features, *np.array(sorted(index_pairs), int).reshape(-1, 2).T
        )
    )


def fit_to_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
) -> Ranker:
    """Fit a ranker to `max_pairs` pairs of positive (`quality` 1) and negative (0) documents.

    Pairs are drawn from a deterministic sample of `max_examples` labels. Labels that are null or
    have no matching document are ignored, duplicates count once, and conflicting labels both count.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(col("quality").isin(0, 1))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(max_examples)
    sample = materialize(sample, "label-sample")
    row_by_id, features = _collect_features(documents, sample.select("doc_id"))
    labeled = sorted(
        (row_by_id[doc_id], quality) for doc_id, quality in sample.collect()
    )
    examples, quality = np.array(labeled, int).reshape(-1, 2).T
    positives = examples[quality == 1]
    negatives = examples[quality == 0]

    n_pairs = min(max_pairs, len(positives) * len(negatives))
    sampled_negatives = np.random.default_rng(0).permutation(
        np.resize(negatives, n_pairs)
    )
    weights = _fit_bradley_terry(
        features, np.resize(positives, n_pairs), sampled_negatives
    )
    if not n_pairs:
        return Ranker(weights)
    design_matrix = np.column_stack(
        [features[examples] @ weights, np.ones(len(examples))]
    )
    slope, intercept = _minimize_loss(
        [design_matrix * (2 * quality - 1)[:, None]], _CALIBRATION_PENALTY
    )
    return Ranker(weights, (slope, intercept))


def score_quality(
    documents: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Add a `score` from 0 to 1, and `predicted`: 0 for the bottom `reject_share`, otherwise 1.

    The score is the logistic of the raw score, shifted so that this quantile scores `pass_score`.
    `reject_share` defaults to the ranker's expected fraction of low-quality documents in the input,
    or 0 if it was not trained on both classes. Tied documents get the same prediction, using the
    threshold closest to the target quantile.

    Only `text` is used, and null is scored as an empty string. See `pagetally.llm.corpus` for how
    duplicate rows, extra columns and empty tables are handled.
    """
    configure_arrow_batch_size(documents.sparkSession)
    scored = documents.withColumn("score", linear_score("text", ranker.weights))
    shift = _raw_score_quantile(scored, ranker, reject_share) - math.log(
        pass_score / (1 - pass_score)
    )
    score = 1 / (1 + exp(shift - col("score")))
    passed = (score >= pass_score).cast("int")
    return with_struct_fields(
        scored, struct(score.alias("score"), passed.alias("predicted"))
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def fit_to_training_folds(documents: DataFrame, data_dir: str) -> Ranker:
    """Fit a ranker to the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_to_labels(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and prediction, and whether it was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(documents, fit_to_training_folds(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _collect_features(
    documents: DataFrame, ids: DataFrame
) -> tuple[dict[int, int], np.ndarray]:
    """Collect features for a bounded set of ids; return an id-to-row mapping and the matrix."""
    configure_arrow_batch_size(documents.sparkSession)
    example_ids = prepare_join_side(ids.toDF("doc_id"), "example-ids")
    examples = sorted(
        documents.join(example_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min(extract_features("text")))
        .collect()
    )
    row_by_id = {doc_id: row for row, (doc_id, _) in enumerate(examples)}
    return row_by_id, np.array(
        [np.frombuffer(packed, np.float32) for _, packed in examples]
    )


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    if not len(winners):
        return np.zeros(1)
    batches = np.array_split(
        np.arange(len(winners)), math.ceil(len(winners) / _PAIRS_PER_BATCH)
    )
    return _minimize_loss(
        [features[winners[b]] - features[losers[b]] for b in batches], _L2_PENALTY
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_loss(batches: list[np.ndarray], penalty: float) -> np.ndarray:
    """Minimize L2-regularized logistic loss by damped Newton; every row is a positive example."""

    def loss(weights: np.ndarray) -> float:
        losses = (np.logaddexp(0, -(batch @ weights)).sum() for batch in batches)
        return sum(losses) + penalty * (weights @ weights) / 2

    weights = np.zeros(batches[0].shape[1])
    while True:
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for batch in batches:
            error_probs = _logistic(-(batch @ weights))
            scaled = batch * np.sqrt(error_probs * (1 - error_probs))[:, None]
            gradient -= error_probs @ batch
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if gradient @ step <= _TOLERANCE * current_loss:
            return weights


def _raw_score_quantile(
    scored: DataFrame, ranker: Ranker, quantile: float | None
) -> float:
    """Return the raw score threshold closest to `quantile` over all documents.

    Features are bounded, so the collected histogram of raw scores has a bounded number of bins.
    """
    score_bin = F.round(col("score") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    histogram = sorted(scored.groupBy(score_bin).count().collect())
    if not histogram:
        return 0.0
    bins, counts = np.array(histogram).T
    if quantile is None and ranker.odds:
        slope, intercept = ranker.odds
        quantile = np.average(_logistic(-slope * bins - intercept), weights=counts)
    thresholds = np.concatenate(
        ([bins[0] - 1], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 1])
    )
    return float(
        thresholds[
            np.abs(counts_to_offsets(counts) - (quantile or 0) * counts.sum()).argmin()
        ]
    )
