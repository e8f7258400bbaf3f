"""Test the quality ranker on held-out labels and synthetic pairwise preferences."""

import zlib
from itertools import pairwise

import numpy as np

from pagetally.llm.quality_ranker import (
    fit_to_labels,
    fit_to_preferences,
    quality_scores,
    score_quality,
)
from pagetally.llm.tables import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_stored_rows,
)


def corrupted_text(seed, noise_level):
    """Generate noisy text by appending symbols to `noise_level` out of every ten words."""
    words = random_text(seed, 200).split()
    return " ".join(
        word + "$$$" * (i % 10 < noise_level) for i, word in enumerate(words)
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert len(scores) == len(read_stored_rows(sample_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in read_stored_rows(sample_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions)


def test_preferences_between_adjacent_noise_levels_generalize_to_unseen_documents(
    spark,
):
    docs = make_documents(
        spark, [corrupted_text(seed, seed % 4 * 2) for seed in range(400)]
    )
    pairs = [(doc_id, doc_id + 1) for doc_id in range(200) if doc_id % 4 < 3]
    pairs += [(1, 0), (None, 3), (5, 9999)]
    ranker = fit_to_preferences(
        docs, spark.createDataFrame(pairs, "better long, worse long"), 120
    )
    scored = np.array(
        collect_by_id(
            score_quality(docs, ranker, reject_share=0.25), "score", "predicted"
        )
    )

    held_out_scores = scored[200:, 0].reshape(-1, 4).T
    assert all(
        (better > worse).mean() > 0.9 for better, worse in pairwise(held_out_scores)
    )
    assert abs((scored[:, 1] == 0).sum() - 100) <= 1


def test_single_class_training_data_rejects_no_documents(spark):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 100_000)])
    label_rows = [(0, 1, 0), (0, 1, 0), (1, None, 0), (None, 0, 0), (777, 0, 0)]
    ranker = fit_to_labels(docs, spark.createDataFrame(label_rows, SCHEMAS["labels"]))
    (prediction,) = set(
        collect_by_id(score_quality(docs, ranker), "score", "predicted")
    )
    assert prediction[1] == 1


def test_sampling_is_deterministic_and_scores_depend_only_on_text(spark):
    texts = [corrupted_text(seed, seed % 2 * 5) for seed in range(60)] + [None, ""]
    docs = make_documents(spark, texts)
    labels = spark.createDataFrame(
        [(n, 1 - n % 2, 0) for n in range(60)], SCHEMAS["labels"]
    )
    ranker = fit_to_labels(docs, labels, max_examples=20)
    refit_ranker = fit_to_labels(
        docs.repartition(3), labels.repartition(5), max_examples=20
    )
    assert np.array_equal(ranker.weights, refit_ranker.weights)

    scores = collect_by_id(score_quality(docs, ranker), "score")
    docs_with_new_metadata = make_documents(
        spark, texts, ["other"] * 62, range(1000, 1062)
    )
    assert (
        collect_by_id(score_quality(docs_with_new_metadata, ranker), "score") == scores
    )
    assert scores[-1] == scores[-2]
