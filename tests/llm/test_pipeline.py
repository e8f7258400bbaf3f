"""Test each corpus pipeline stage on stored documents and synthetic cases."""

from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from pagetally.llm.tables import read_table
from pagetally.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    replace_words,
    read_stored_rows,
)

STAGES_BY_NAME = dict(STAGES)


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_output_is_sorted_deduplicated_and_decontaminated(spark, small_dir):
    output_rows = run(spark, small_dir).collect()
    assert [row.position for row in output_rows] == sorted(
        row.position for row in output_rows
    )
    texts = {row.doc_id: row.text for row in output_rows}
    assert len(set(texts.values())) == len(texts) > 50
    items = [row["text"] for row in read_stored_rows(small_dir, "benchmark")]
    assert not any(item in text for item in items for text in texts.values())


def test_classifier_keeps_high_quality_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    retained_ids = set(
        collect_doc_ids(STAGES_BY_NAME["quality_classifier"](spark, docs, sample_dir))
    )
    is_correct = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in read_stored_rows(sample_dir, "labels")
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_line_dedup_drops_only_documents_it_empties(spark, small_dir):
    docs = make_documents(spark, ["a\nb\nc", "a\nb\nc\n", "own\na\nb\nc", None, " "])
    deduped_rows = (
        STAGES_BY_NAME["line_dedup"](spark, docs, small_dir).orderBy("doc_id").collect()
    )
    actual = [(row.doc_id, row.text, row.n_chars) for row in deduped_rows]
    assert actual == [
        (0, "a\nb\nc", None),
        (2, "own", 3),
        (3, None, None),
        (4, " ", None),
    ]


def test_line_dedup_removes_repeated_paragraph(spark, small_dir):
    paragraph = random_text(1, 57)
    docs = make_documents(spark, [paragraph, paragraph, f"own\n{paragraph}"])
    deduped_rows = (
        STAGES_BY_NAME["line_dedup"](spark, docs, small_dir).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.text) for row in deduped_rows] == [
        (0, paragraph),
        (2, "own"),
    ]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dir):
    text = random_text(1, 300)
    item = read_stored_rows(small_dir, "benchmark")[0]["text"]
    texts = [
        text,
        text,
        replace_words(text, 1, 2),
        f"{random_text(2, 90)} {item}",
        random_text(3, 90),
    ]
    texts += EDGE_CASE_TEXTS[:3]
    docs = make_documents(spark, texts, [None] * 8, [-9, -9, -8, -7, None, -3, -2, -1])
    extra_columns = (
        *CONFLICTING_COLUMN_NAMES,
        "score",
        "predicted",
        "n_removed_lines",
        "is_first",
        "contaminated",
    )
    docs = docs.select("*", *(lit(name).alias(name) for name in extra_columns))
    expected_dtypes = docs.dtypes
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir), name)
        assert docs.dtypes == expected_dtypes
    assert sorted(row.doc_id or 0 for row in docs.collect()) == [-9, -3, -2, -1, 0]

    output_rows = STAGES_BY_NAME["source_mixing"](spark, docs, small_dir).collect()
    assert sorted(row.doc_id or 0 for row in output_rows) == [-9, 0]
    assert all(row[name] == name for row in output_rows for name in extra_columns)


def test_all_stages_handle_empty_input(spark, small_dir):
    for _, stage in STAGES:
        assert stage(spark, make_documents(spark, []), small_dir).collect() == []
