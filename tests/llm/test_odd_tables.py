"""Test all document operators on edge-case tables, and check which run entirely in the JVM."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from pagetally.llm.chat import chat_digests, format_chats
from pagetally.llm.corpus import Corpus
from pagetally.llm.curriculum import plan_mix, ramp_schedule, ramped_mix
from pagetally.llm.decontamination import find_benchmark_items
from pagetally.llm.jaccard import jaccard_join
from pagetally.llm.quality_ranker import fit_to_labels, score_quality
from pagetally.llm.quality_rules import apply_quality_rules
from pagetally.llm.repeated_lines import (
    documents_without_repeated_lines,
    remove_repeated_lines,
)
from pagetally.llm.repeated_passages import remove_repeated_passages
from pagetally.llm.tables import read_table
from pagetally.llm.token_counts import count_tokens, read_vocabulary
from tests.comparing import physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
)


def ranked(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    return score_quality(docs, fit_to_labels(docs, labels))


def searched(docs):
    return find_benchmark_items(
        docs, docs.select(col("doc_id").alias("item_id"), "text")
    )


OPERATORS = {
    "n_links": jaccard_join,
    "taken": lambda docs: plan_mix(docs, ramp_schedule(docs)),
    "n_tokens": lambda docs: count_tokens(docs, read_vocabulary()),
    "n_words": apply_quality_rules,
    "n_bytes": remove_repeated_passages,
    "n_removed_lines": remove_repeated_lines,
    "contaminated": searched,
    "predicted": ranked,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_edge_case_rows_and_extra_columns(spark, result):
    texts = [*EDGE_CASE_TEXTS, *[random_text(1, 200).replace("a ", "\n")] * 3]
    ids = [None, 1, 2, 2, -5, 2**63 - 1, 6, 7, 8, 8, None]
    docs = make_documents(spark, texts, [None] * len(texts), ids)
    docs = docs.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, result))
    )
    rows = OPERATORS[result](docs).collect()
    assert sorted(repr(row.doc_id) for row in rows) == sorted(map(repr, ids))
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    assert all(isinstance(row[result], int) for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_table_with_result_column(spark, result):
    result_df = OPERATORS[result](make_documents(spark, []))
    assert result_df.collect() == [] and result in result_df.columns


def test_keys_are_unique_and_ordered_by_doc_id(spark, many_tasks):
    ids = [None, 9, *[3] * 300, -1]
    rows = (
        Corpus(make_documents(spark, ["same"] * len(ids), ids=ids))
        .rows.orderBy("key")
        .collect()
    )
    assert [row.doc_id for row in rows] == [-1, *[3] * 300, 9, None]
    assert len({row.key for row in rows}) == len(ids)


def test_mixing_line_dedup_and_chat_formatting_run_in_jvm(
    spark, small_dir, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    result_dfs = [
        ramped_mix(spark, small_dir),
        documents_without_repeated_lines(spark, small_dir),
        chat_digests(format_chats(read_table(spark, small_dir, "conversations"))),
    ]
    assert written_dfs
    for df in (*written_dfs, *result_dfs):
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", physical_plan(df)
        )
