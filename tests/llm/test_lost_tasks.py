"""Test that task failures and retries do not affect results."""

import pytest
from pyspark import TaskContext

from pagetally.llm.jaccard import jaccard_join
from pagetally.llm.repeated_passages import remove_repeated_passages
from pagetally.llm.warc_files import read_warc, write_warc
from tests.llm.corpora import make_documents, random_text, replace_words


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has read its input."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.coalesce(2).mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize("operator", [jaccard_join, remove_repeated_passages])
def test_retries_do_not_change_results_with_duplicate_ids(spark, operator):
    texts = [
        replace_words(random_text(seed % 4, 150), seed, seed % 3) for seed in range(24)
    ]
    docs = make_documents(spark, texts, ids=[seed // 3 for seed in range(24)])
    assert sorted(operator(fail_first_attempt(docs)).collect()) == sorted(
        operator(docs).collect()
    )


def test_warc_records_are_written_exactly_once(spark, output):
    blocks = [random_text(seed, 50).encode() for seed in range(100)]
    records = [("warc", None, block) for block in blocks]
    records_df = spark.createDataFrame(
        records, "kind string, headers string, block binary"
    )
    write_warc(fail_first_attempt(records_df), output)
    assert sorted(row.block for row in read_warc(spark, output).collect()) == sorted(
        blocks
    )
