"""Test token counts and incremental edits against full-text tokenization."""

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, struct

from pagetally.llm.token_counts import apply_edits, count_tokens, read_vocabulary
from pagetally.llm.token_trees import (
    LEAF_CHARS,
    PRE_TOKEN_PATTERN,
    TokenTree,
    edit_text,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_stored_rows,
)

EDITS_TYPE = "array<struct<start: int, length: int, replacement: string>>"
FRAGMENTS = [
    *"ab1 \n\t'.,é一。\x1c\x85",
    "  ",
    "'s",
    "'ll",
    "the",
    "😀",
    random_text(0, 45),
    "語。" * 90,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def count(vocabulary):
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=vocabulary,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


def make_edits_column(*edits):
    return array(*(struct(*map(lit, edit)) for edit in edits)).cast(EDITS_TYPE)


def test_counts_match_full_text_tokenization(spark, small_dir, vocabulary, count):
    texts = [row["text"] for row in read_stored_rows(small_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        random_text(1, 100_000),
        "a" + " \n\n" * 9000 + "\x1c\n b",
    ]
    result_df = count_tokens(make_documents(spark, texts), vocabulary)
    assert collect_by_id(result_df, "n_tokens") == [(count(text),) for text in texts]


def test_counts_two_million_consecutive_spaces(spark, vocabulary, count):
    assert count(" " * 1000 + "x") == 1000
    result_df = count_tokens(make_documents(spark, [" " * 2_000_000 + "x"]), vocabulary)
    assert collect_by_id(result_df, "n_tokens") == [(2_000_000,)]


@settings(max_examples=300, deadline=None)
@given(text=TEXTS, data=st.data())
def test_count_stays_exact_after_arbitrary_edits(count, text, data):
    tree = TokenTree.of_text(text, count)
    for _ in range(4):
        _, boundary = tree.leaf_at(data.draw(st.integers(0, len(text))))
        start = min(max(boundary + data.draw(st.integers(-3, 3)), 0), len(text))
        length = data.draw(st.sampled_from([0, 1, 2, 3, 600]))
        replacement = data.draw(TEXTS)
        expected = text[:start] + replacement + text[start + length :]
        edit = {"start": start, "length": length, "replacement": replacement}
        text, tree, _ = edit_text(text, tree, [edit], count)
        assert (text, tree.chars[1], tree.total) == (
            expected,
            len(expected),
            count(expected),
        )


def test_persisted_trees_update_incrementally_for_long_text(
    spark, output, vocabulary, count
):
    text = random_text(2, 50_000)
    count_tokens(make_documents(spark, [text]), vocabulary).write.parquet(output)
    edited_df = apply_edits(
        spark.read.parquet(output), make_edits_column((100_000, 7, " It's")), vocabulary
    )
    row = apply_edits(edited_df, make_edits_column((5, 0, "\n\n")), vocabulary).first()
    assert row.text == f"{text[:5]}\n\n{text[5:100_000]} It's{text[100_007:]}"
    assert row.n_tokens == count(row.text)
    assert row.reencoded_chars < 2 * LEAF_CHARS


def test_out_of_range_and_null_edits_are_clamped_or_skipped(spark, vocabulary, count):
    cases = [
        (None, None, None),
        (None, [(3, 1, "new")], "new"),
        ("abc", [None, (None, 1, "x")], "abc"),
        ("abc", [(-5, None, "<"), (99, 99, ">"), (2, -1, None)], "<abc>"),
        ("abc def", [(0, 99, None)], ""),
    ]
    rows = [(n, text, edits) for n, (text, edits, _) in enumerate(cases)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS_TYPE}")
    result_df = apply_edits(count_tokens(docs, vocabulary), col("edits"), vocabulary)
    assert collect_by_id(result_df, "text", "n_tokens") == [
        (text, count(text)) for *_, text in cases
    ]


def test_apply_edits_raises_on_stale_token_tree(spark, vocabulary):
    stale_df = count_tokens(make_documents(spark, ["abc"]), vocabulary).withColumn(
        "text", lit("abcd")
    )
    with pytest.raises(PythonException, match="count it again"):
        apply_edits(stale_df, make_edits_column((0, 1, "x")), vocabulary).collect()
