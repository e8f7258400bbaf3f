"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import format_string

from pagetally.llm import jaccard
from pagetally.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_components,
)
from pagetally.llm.tiles import overlap_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    replace_words,
    read_stored_rows,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def reference_jaccard_join(texts, ngram=5, threshold=Fraction(3, 4)):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - ngram + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + ngram]) for start in starts}
        )
    components, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((components[i], components[j]))
            components = [low if label == high else label for label in components]
    return list(zip(map(len, shingle_sets), components, link_counts))


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    assert collect_by_id(
        near_duplicate_components(spark, sample_dir), *RESULT_COLUMNS
    ) == reference_jaccard_join(texts)


def test_finds_all_links_in_large_cluster_spanning_blocks(spark, no_broadcasts):
    base = random_text(1, 120)
    footer = random_text(2, 30)
    long_text = random_text(3, 60_000)
    texts = [replace_words(base, seed, seed % 5) for seed in range(90)]
    texts += [f"{random_text(seed, seed % 12)} {footer}" for seed in range(100, 140)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base.upper(),
        long_text,
        replace_words(long_text, 4, 900),
    ]
    random.Random(5).shuffle(texts)
    assert collect_by_id(
        jaccard_join(make_documents(spark, texts), block_rows=8), *RESULT_COLUMNS
    ) == reference_jaccard_join(texts)


def test_documents_with_same_shared_shingles_link_only_if_threshold_is_met(spark):
    similar, bridged, dissimilar = (random_text(seed, 100) for seed in range(3))
    texts = [f"{similar} number{n}" for n in (1, 2, 3, 3)] + [bridged]
    texts += [
        f"{base} {random_text(seed, 25)}"
        for seed, base in enumerate([bridged, dissimilar] * 3, 10)
    ]
    assert collect_by_id(
        jaccard_join(make_documents(spark, texts)), *RESULT_COLUMNS
    ) == reference_jaccard_join(texts)


def test_templated_documents_collapse_into_one_block(spark, monkeypatch):
    block_counts = []
    original_routes = jaccard._routes

    def spy_routes(blocks, ratio):
        block_counts.append(blocks.count())
        return original_routes(blocks, ratio)

    monkeypatch.setattr(jaccard, "_routes", spy_routes)
    text = format_string(
        f"{random_text(1, 40)} order %d {random_text(2, 40)}", "doc_id"
    )
    joined_df = jaccard_join(
        spark.range(30_000).toDF("doc_id").withColumn("text", text)
    )
    assert joined_df.groupBy(*RESULT_COLUMNS).count().collect() == [
        (78, 0, 29_999, 30_000)
    ]
    assert block_counts == [1]


@pytest.mark.parametrize("ngram, threshold", [(1, Fraction(3, 4)), (2, Fraction(2, 5))])
def test_dense_overlaps_with_ties_at_threshold(spark, ngram, threshold):
    rng = random.Random(ngram)
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 9))) for _ in range(150)
    ]
    joined_df = jaccard_join(
        make_documents(spark, texts), ngram, float(threshold), block_rows=16
    )
    assert collect_by_id(joined_df, *RESULT_COLUMNS) == reference_jaccard_join(
        texts, ngram, threshold
    )


def test_keeps_one_document_per_connected_component(spark):
    words = random_text(6, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    deduped_df = drop_near_duplicates(
        make_documents(spark, [None, *chain, "", random_text(7, 50)])
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 31, 32]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    text_a, text_b, text_c = (random_text(seed, 80) for seed in range(3))
    texts = [text_a, text_a, replace_words(text_a, 0, 1), text_b, text_c]
    rows = jaccard_join(
        make_documents(spark, texts, ids=[7, 7, None, 7, None])
    ).collect()
    actual = [(row.text, row.component_id, row.n_links, row.is_first) for row in rows]
    expected = zip(
        texts, [7, 7, 7, 7, None], [2, 2, 2, 0, 0], [True, False, False, True, True]
    )
    assert sorted(actual) == sorted(expected)


def test_supports_string_ids(spark):
    rows = [
        ("urn:b", random_text(1, 9)),
        ("urn:a", random_text(1, 9)),
        ("urn:c", random_text(2, 9)),
    ]
    joined_df = jaccard_join(spark.createDataFrame(rows, "doc_id string, text string"))
    assert collect_by_id(joined_df, "component_id") == [
        ("urn:a",),
        ("urn:a",),
        ("urn:c",),
    ]


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(8)
    left, right = (
        [
            {*rng.sample(range(2000), 30), *rng.sample(range(8), 4)}
            for _ in range(n_rows)
        ]
        for n_rows in (70, 90)
    )
    overlaps = overlap_counts(pa.array(map(list, left)), pa.array(map(list, right)))
    assert overlaps.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]
