"""Test passage deduplication against a brute-force reference that counts every sliding window."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pagetally.llm.repeated_passages import remove_repeated_passages, unrepeated_bytes
from pagetally.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    replace_words,
    read_stored_rows,
    split_words,
)


def reference_deduplicate_passages(texts, size, keep_first):
    """Yield the removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    seen = set()
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            window = data[start : start + size]
            if window_counts[window] > 1:
                if window in seen or not keep_first:
                    removal_mask[start : start + size] = b"\1" * size
                seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def reference_repeated_word_spans(texts, size, keep_first):
    """Yield the word spans covered by repeated n-grams in each text."""
    tokenized = [tuple(split_words(text)) for text in texts]
    ngram_counts = Counter(
        words[i : i + size] for words in tokenized for i in range(len(words) - size + 1)
    )
    seen = set()
    for words in tokenized:
        duplicate_mask = bytearray(len(words))
        for start in range(len(words) - size + 1):
            ngram = words[start : start + size]
            if ngram_counts[ngram] > 1 and (ngram in seen or not keep_first):
                duplicate_mask[start : start + size] = b"\1" * size
            seen.add(ngram)
        yield [match.span() for match in re.finditer(b"\1+", duplicate_mask)]


def collect_spans_and_kept_bytes(df):
    rows = collect_by_id(df, "removed_spans", "kept_bytes")
    return [
        ([tuple(span) for span in spans], bytes(kept_bytes))
        for spans, kept_bytes in rows
    ]


def test_small_corpus_matches_reference(spark, small_dir):
    texts = [row["text"] for row in read_stored_rows(small_dir, "documents")]
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            sizes, reference_deduplicate_passages(texts, 400, keep_first=False)
        )
    ]
    result_df = unrepeated_bytes(spark, small_dir)
    assert (
        collect_by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_shared_periodic_and_long_texts_with_skewed_buckets(
    spark, no_broadcasts, keep_first
):
    passage = random_text(1, 20)
    long_text = random_text(2, 50_000)
    texts = [
        f"{random_text(seed, seed % 9)} {passage} {random_text(-seed, 7)}"
        for seed in range(10, 70)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 20,
        "cd" * 21,
        "xyz" * 900,
        long_text,
        replace_words(long_text[-9000:], 3, 90),
    ]
    texts += [
        long_text[500:539],
        long_text[700:740],
        long_text[900:920],
        long_text[920:945],
    ]
    result_df = remove_repeated_passages(
        make_documents(spark, texts), 40, keep_first, 40 * 300
    )
    assert collect_spans_and_kept_bytes(result_df) == list(
        reference_deduplicate_passages(texts, 40, keep_first)
    )


def test_reports_passages_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    # The numbered words are synthetic test data.
    over_limit, at_limit = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in [("a", 51), ("b", 50)]
    )
    long_text = random_text(1, 80)
    texts = [
        f"one {over_limit} two",
        f"three {over_limit}",
        f"four {at_limit} five",
        f"six {at_limit} seven",
    ]
    texts += [
        over_limit.replace(" ", "\n"),
        long_text,
        long_text,
        random_text(2, 200),
        None,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = unrepeated_bytes(spark, str(tmp_path))
    removed_byte_counts, repeated_word_counts = zip(
        *collect_by_id(result_df, "n_removed", "n_repeated_words")
    )
    assert repeated_word_counts == (51, 51, 0, 0, 51, 80, 80, 0, 0)
    assert removed_byte_counts == (
        0,
        0,
        0,
        0,
        0,
        len(long_text.encode()),
        len(long_text.encode()),
        0,
        0,
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_reported_word_spans_match_reference_without_affecting_removal(
    spark, no_broadcasts, keep_first
):
    passage = random_text(1, 20)
    long_text = random_text(2, 40_000)
    texts = [
        f"{random_text(seed, seed % 9)} {passage} {random_text(-seed, 7)}"
        for seed in range(10, 70)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b " * 6, "c d " * 7, "x y z " * 300]
    texts += [long_text, replace_words(long_text[-9000:], 3, 90).replace(" ", " \t")]
    result_df = remove_repeated_passages(
        make_documents(spark, texts), 40, keep_first, 4000, report_words=12
    )
    reported_spans = [
        [tuple(span) for span in spans]
        for (spans,) in collect_by_id(result_df, "repeated_word_spans")
    ]
    assert reported_spans == list(reference_repeated_word_spans(texts, 12, keep_first))
    assert collect_spans_and_kept_bytes(result_df) == list(
        reference_deduplicate_passages(texts, 40, keep_first)
    )


@pytest.mark.parametrize("size", [1, 13])
def test_two_letter_alphabet_matches_reference(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    result_df = remove_repeated_passages(make_documents(spark, texts), size)
    assert collect_spans_and_kept_bytes(result_df) == list(
        reference_deduplicate_passages(texts, size, keep_first=True)
    )


def test_drops_partially_removed_multibyte_character_from_text(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, ["shared é", "<shared è>", None]), 8
    )
    assert collect_by_id(result_df, "text", "kept_bytes") == [
        ("shared é", "shared é".encode()),
        ("<>", b"<\xa8>"),
        (None, b""),
    ]


@given(st.text("ab\0", min_size=6, max_size=60), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    starts = np.arange(len(text) - depth + 1)
    suffix_array, lcp = sort_suffixes(text.encode(), starts, depth)
    expected = [
        max(
            (len(commonprefix([text[i : i + depth], text[j:]])) for j in range(i)),
            default=0,
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected
