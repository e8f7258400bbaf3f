"""Test line deduplication against a brute-force reference that tracks every run of lines."""

import random
from itertools import product

import pytest

from pagetally.llm.repeated_lines import (
    documents_without_repeated_lines,
    remove_repeated_lines,
)
from pagetally.llm.text import WHITE_SPACE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_stored_rows,
    split_words,
)


def reference_deduplicate_lines(texts, min_lines, min_words=50):
    """Yield each text with previously seen runs of lines removed, and the number of lines removed."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [
            i for i, line in enumerate(lines) if line.strip(WHITE_SPACE)
        ]
        removed_indices = set()
        for start, width in product(
            range(len(nonblank_indices)), range(1, min_lines + 1)
        ):
            indices = nonblank_indices[start : start + width]
            run = tuple(lines[i].strip(WHITE_SPACE) for i in indices)
            if len(run) < width or (
                width < min_lines and len(split_words(" ".join(run))) < min_words
            ):
                continue
            if run in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield text and deduped_text, len(removed_indices)


def test_sample_corpus_matches_reference(spark, sample_dir):
    texts = [row["text"] for row in read_stored_rows(sample_dir, "documents")]
    result_df = documents_without_repeated_lines(spark, sample_dir)
    assert collect_by_id(result_df, "text", "n_removed_lines") == list(
        reference_deduplicate_lines(texts, 3)
    )


@pytest.mark.parametrize("min_lines, gram_lines", [(1, 1), (4, 1), (6, 3)])
def test_fingerprinting_finds_all_duplicate_runs(
    spark, no_broadcasts, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "d", "", " "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(
        make_documents(spark, texts), min_lines, gram_lines
    )
    assert collect_by_id(result_df, "text", "n_removed_lines") == list(
        reference_deduplicate_lines(texts, min_lines)
    )


def test_removes_one_or_two_line_duplicates_that_meet_min_words(spark):
    long_line = random_text(1, 50)
    short_line = random_text(2, 49)
    line_pair = f"{random_text(3, 25)}\n{random_text(4, 25)}"
    repeated_line = random_text(5, 60)
    cases = [
        (f"{long_line}\ntail", f"{long_line}\ntail", []),
        (long_line, "", [(0, 1)]),
        (f"head\n {long_line}\r\nfoot", "head\nfoot", [(1, 2)]),
        (f"own\n{long_line}\ntail", "own", [(1, 3)]),
        (short_line, short_line, []),
        (short_line, short_line, []),
        (line_pair, line_pair, []),
        (line_pair.replace("\n", "\n\n") + "\nend", "end", [(0, 3)]),
        (random_text(3, 25), random_text(3, 25), []),
        (
            f"{repeated_line}\nbetween\n{repeated_line}",
            f"{repeated_line}\nbetween",
            [(2, 3)],
        ),
    ]
    result_df = remove_repeated_lines(
        make_documents(spark, [text for text, *_ in cases])
    )
    assert collect_by_id(result_df, "text", "removed_runs") == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize("min_lines, min_words", [(2, 1), (5, 7)])
def test_removes_duplicate_runs_that_meet_min_lines_or_min_words(
    spark, no_broadcasts, min_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c d", " c d\r", "e\tf  g", random_text(1, 7), "", " "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    result_df = remove_repeated_lines(
        make_documents(spark, texts), min_lines, min_words=min_words
    )
    assert collect_by_id(result_df, "text", "n_removed_lines") == list(
        reference_deduplicate_lines(texts, min_lines, min_words)
    )


def test_extends_match_to_full_run_in_long_text(spark):
    lines = [f"line {i}" for i in range(100_000)]
    texts = ["\n".join(lines), "\n".join(["head", *lines[7:90_007], "foot"])]
    actual = collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "text", "removed_runs"
    )
    assert actual == [(texts[0], []), ("head\nfoot", [(1, 90_001)])]
