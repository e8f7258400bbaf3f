"""Test mix targets against iterative redistribution and positions against the schedule integral."""

from collections import Counter

import numpy as np
import pytest

from pagetally.llm.curriculum import plan_mix, ramp_schedule, ramped_mix, training_order
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_stored_rows,
    split_words,
)


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, texts, sources):
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    rows = collect_by_id(plan, "size", "source_size", "target", "taken")
    for (size, source_size, target, words), text, source in zip(
        rows, texts, sources, strict=True
    ):
        assert (size, source_size) == (len(split_words(text)), sizes[source])
        assert target == pytest.approx(targets[source])
        assert words in (0, size, 2 * size, 3 * size)
        sampled_words[source] += words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def make_schedule(spark, points):
    return spark.createDataFrame(
        points, "source string, progress double, weight double"
    )


def test_sample_corpus_meets_targets(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    texts = [row["text"] for row in rows]
    sources = [row["source"] for row in rows]
    assert_meets_targets(ramped_mix(spark, sample_dir), texts, sources)


def test_mix_handles_capped_empty_and_null_sources_deterministically(
    spark, no_broadcasts
):
    texts = [random_text(seed, 5 + seed % 40) for seed in range(300)] + EDGE_CASE_TEXTS
    sources = (
        ["big"] * 240
        + ["Mid"] * 35
        + [None] * 20
        + ["é"] * 5
        + ["blank"] * 3
        + [""] * 5
    )
    docs = make_documents(spark, texts, sources)
    plan = plan_mix(docs, ramp_schedule(docs), documents_per_shard=16)
    assert_meets_targets(plan, texts, sources)
    repartitioned_plan = plan_mix(
        docs.repartition(5), ramp_schedule(docs), documents_per_shard=16
    )
    assert collect_by_id(repartitioned_plan, "positions") == collect_by_id(
        plan, "positions"
    )


def test_training_order_matches_schedule_integrals(spark):
    curves = {
        "early": ([0.2, 0.6], [4.0, 0.0]),
        "peak": ([0.0, 0.5, 1.0], [0.0, 3.0, 1.0]),
    }
    points = [
        (source, *point) for source, curve in curves.items() for point in zip(*curve)
    ]
    points += [
        points[0],
        ("peak", None, 9.0),
        ("peak", 0.7, -1.0),
        ("absent", 0.0, 5.0),
    ]
    docs = make_documents(
        spark, ["two words"] * 900, ["early", "peak", "unlisted"] * 300
    )
    rows = training_order(plan_mix(docs, make_schedule(spark, points))).collect()

    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert len(rows) == 900 and {row.source for row in rows} == set(curves)
    grid = (np.arange(10_000) + 0.5) / 10_000
    integrals = {
        source: np.interp(grid, *curve).cumsum() for source, curve in curves.items()
    }
    total = sum(curve[-1] for curve in integrals.values())
    for source, curve in integrals.items():
        cumulative_counts = np.searchsorted(
            [row.position for row in rows if row.source == source], grid
        )
        assert np.abs(cumulative_counts - 900 * curve / total).max() < 1
