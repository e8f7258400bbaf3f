"""Test decontamination against substring search, and the Hamming index against brute force."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from pagetally.llm.decontamination import benchmark_leaks, find_benchmark_items
from pagetally.llm.simhash import HammingIndex, window_fingerprints
from pagetally.llm.tables import SCHEMAS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    replace_words,
    read_stored_rows,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, SCHEMAS["benchmark"])


def matched_item_ids(result_df):
    return [
        [match.item_id for match in matches]
        for (matches,) in collect_by_id(result_df, "matches")
    ]


def count_shingles(words, ngram):
    return Counter(
        tuple(words[n : n + ngram]) for n in range(max(len(words) - ngram + 1, 1))
    )


def reference_best_windows(text, items, ngram, threshold):
    """Yield each matching item's ID, byte range and similarity by scoring every window of the text."""
    words = text.split()
    shingles_by_item = [count_shingles(item.split(), ngram) for item in items]
    doc_freq = Counter(
        shingle
        for item in set(items)
        for shingle in count_shingles(item.split(), ngram)
    )
    for item_id, item_shingles in enumerate(shingles_by_item):
        weights = {
            shingle: 1 / (1 + math.log(doc_freq[shingle])) for shingle in item_shingles
        }
        length, windows = len(items[item_id].split()), []
        for offset in range(1 - length, len(words)):
            window = words[max(offset, 0) : offset + length]
            window_shingles = count_shingles(window, ngram)
            intersection, union = (
                math.fsum(weights.get(shingle, 1) for shingle in multiset.elements())
                for multiset in (
                    item_shingles & window_shingles,
                    item_shingles | window_shingles,
                )
            )
            end = len(" ".join(words[: offset + length]))
            windows.append(
                (-round(intersection / union, 12), end - len(" ".join(window)), end)
            )
        neg_similarity, start, end = min(windows)
        if -neg_similarity >= threshold:
            yield item_id, start, end, pytest.approx(-neg_similarity)


def test_sample_corpus_matches_substring_search(spark, sample_dir):
    items = {
        row["item_id"]: row["text"] for row in read_stored_rows(sample_dir, "benchmark")
    }
    item_ids_by_doc = matched_item_ids(benchmark_leaks(spark, sample_dir))
    assert any(item_ids_by_doc)
    for row, ids in zip(
        read_stored_rows(sample_dir, "documents"), item_ids_by_doc, strict=True
    ):
        text = row["text"] or ""
        assert {item_id for item_id, item in items.items() if item in text} <= set(ids)
        for item_id in ids:
            assert (
                np.mean(
                    [word in text.lower() for word in items[item_id].lower().split()]
                )
                > 0.8
            )


def test_finds_items_of_varying_length_across_blocks(spark, no_broadcasts):
    lengths = [*range(1, 70), 300, 700]
    items = [
        f"q{length} {random_text(length, length - 1)}".strip() for length in lengths
    ]
    texts = [
        f"{random_text(1000 + n, n % 3 * 20)} {item} {random_text(2000, n % 2)}"
        for n, item in enumerate(items)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{random_text(3000, 60_000)} {items[40]}"]
    benchmark = make_benchmark(
        spark, [*enumerate(items), (0, items[0]), (900, None), (901, " ?! ")]
    )
    result_df = find_benchmark_items(
        make_documents(spark, texts), benchmark, block_bytes=8000
    )
    assert matched_item_ids(result_df) == [
        *([n] for n in range(len(items))),
        *[[]] * len(EDGE_CASE_TEXTS),
        [40],
    ]


def test_matching_tolerates_formatting_and_small_edits_but_not_reordering(spark):
    item = " ".join(f"word{number}" for number in range(100))
    words = item.split()
    texts = [
        "See: " + ",\n".join(words).upper(),
        f"some words glued{item}glued and more",
        " ".join(reversed(words)),
        " ".join(words[:50]),
        " ".join(words[50:]),
        *(replace_words(item, seed, 1) for seed in range(100)),
    ]
    result_df = find_benchmark_items(
        make_documents(spark, texts), make_benchmark(spark, [(None, item)])
    )
    matches = [matches for (matches,) in collect_by_id(result_df, "matches")]
    assert matches[0] == [(None, 5, len(texts[0]), 1.0)]
    assert matches[1][0].similarity == pytest.approx(94 / 98)
    assert matches[2:5] == [[], [], []]
    assert sum(map(bool, matches[5:])) >= 90


def test_finds_items_with_adjacent_words_replaced_at_threshold(spark):
    # Synthetic items, deliberately corrupted. At 53 words the similarity falls to exactly 0.75.
    items = [[f"w{length}x{n}" for n in range(length)] for length in (53, 56, 59)]
    texts, expected = [], []
    for item_id, words in enumerate(items):
        for pos in range(len(words) - 2):
            edited = [
                *words[:pos],
                *(f"other{pos}x{n}" for n in range(3)),
                *words[pos + 3 :],
            ]
            texts.append(
                " ".join([random_text(pos, 20), *edited, random_text(item_id, 20)])
            )
            expected.append([item_id])
    benchmark = make_benchmark(spark, list(enumerate(map(" ".join, items))))
    assert (
        matched_item_ids(find_benchmark_items(make_documents(spark, texts), benchmark))
        == expected
    )


@pytest.mark.parametrize("ngram, threshold", [(5, 0.75), (2, 0.6), (3, 1.0)])
def test_reports_best_matching_window(spark, ngram, threshold):
    # Synthetic items use a tiny vocabulary so that shingles repeat. The texts contain corrupted copies.
    rng = random.Random(ngram)
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in (1, 3, 5, 9, 20, 35, 50, 70)
    ]
    items += [items[-1], " ".join("a" * 30)]
    texts = []
    for item in items * 8:
        words = item.split() * rng.randint(1, 2)
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 4)] = rng.choices("abcd", k=rng.randint(0, 3))
        prefix, suffix = (
            rng.choices("abcd", k=rng.choice([0, 2, 30])) for _ in range(2)
        )
        texts.append(" ".join(prefix + words[rng.randint(0, 4) :] + suffix) or "d")
    benchmark = make_benchmark(spark, list(enumerate(items)))
    docs = make_documents(spark, texts)
    result_df = find_benchmark_items(docs, benchmark, ngram=ngram, threshold=threshold)
    expected = [
        (list(reference_best_windows(text, items, ngram, threshold)),) for text in texts
    ]
    assert collect_by_id(result_df, "matches") == expected


def test_downweights_shingles_shared_across_items(spark):
    shared_prefix = random_text(1, 10)
    questions = [random_text(seed, 190) for seed in (2, 3, 4)]
    rows = [
        (n, f"{shared_prefix} q{n} {question}") for n, question in enumerate(questions)
    ]
    text = "it was changed " + rows[0][1].split(" ", 1)[1] + " and so on" * 9
    result_row = find_benchmark_items(
        make_documents(spark, [text]), make_benchmark(spark, rows)
    ).first()
    shared_weight = 1 / (1 + math.log(3))
    assert result_row.matches[0].similarity == pytest.approx(
        (191 + 5 * shared_weight) / (192 + 6 * shared_weight)
    )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_benchmark_items(
        make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
    )
    assert collect_by_id(result_df, "contaminated", "matches") == [(False, [])] * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_finds_all_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = rng.random((4000, 64)) < rng.random((4000, 1)) / 4
    queries = np.resize(fingerprints, 4000) ^ np.packbits(noise).view(np.uint64)
    expected_pairs = np.argwhere(
        np.bitwise_count(queries[:, None] ^ fingerprints) <= radius
    )
    assert HammingIndex(fingerprints, radius).search(queries) == set(
        map(tuple, expected_pairs.tolist())
    )


@pytest.mark.parametrize("sizes", [[1, 12, 255], [600]])
def test_fingerprints_match_bitwise_majority_vote(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    hashes[5000:6000] = hashes[0]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, offset, fingerprints in window_fingerprints(hashes, sizes):
        for window in range(0, len(fingerprints), 97):
            majority = 2 * bits[offset + window :][:size].sum(axis=0) > size
            assert fingerprints[window] == np.packbits(majority).view(np.uint64)[0]
