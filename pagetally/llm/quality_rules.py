"""Remove per-host boilerplate lines, and reject documents with too little text remaining."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    trim,
    xxhash64,
)

from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.tables import read_table
from pagetally.llm.text import split_lines, remove_lines
from pagetally.llm.text_statistics import COUNTS, text_counts
from pagetally.sources.scratch import materialize


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection."""

    # A line is boilerplate if its document frequency within a host exceeds either limit.
    max_line_documents: int = 20
    max_line_share: float = 0.1
    # Up to this many documents may share a line, regardless of host size.
    tolerated_line_documents: int = 2
    # A document is flagged `depleted` if boilerplate removal leaves it below either word limit.
    min_words_left: int = 25
    min_share_left: float = 0.3
    # A document is flagged `base_failed` if its original text is too short or too repetitive.
    min_words: int = 50
    max_repeat_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text`, and flag documents that pass the rules as `kept`.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. They
    are counted once per distinct text within each `host` value, so exact copies and duplicate rows
    do not inflate line frequencies. Null hosts form their own group, and blank lines are preserved.

    Adds the counts from `pagetally.llm.text_statistics` and `base_failed`, both computed on the
    original text, plus `n_removed_lines`, `n_words_left` and `depleted`. Null text stays null, has
    zero counts and is rejected. See `pagetally.llm.corpus` for how ids, extra columns and empty
    tables are handled.
    """
    corpus = Corpus(documents)
    lines = materialize(_hash_lines(corpus, host), "line-hashes")
    removals = (
        lines.join(
            prepare_join_side(_find_boilerplate(lines, limits), "boilerplate"),
            ["host", "line"],
            "semi",
        )
        .groupBy("key")
        .agg(collect_list("number").alias("numbers"), F.sum("words").alias("lost"))
    )
    joined = corpus.joined(removals).withColumn("counts", text_counts("text"))

    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    n_words_left = n_words - coalesce("lost", lit(0))
    base_failed = (n_words < limits.min_words) | (
        n_repeat_words > limits.max_repeat_share * n_words
    )
    too_few_words = (n_words_left < limits.min_words_left) | (
        n_words_left < limits.min_share_left * n_words
    )
    depleted = (n_words_left < n_words) & too_few_words
    return corpus.output(
        remove_lines(joined, col("numbers")),
        **{name: col("counts")[name] for name in COUNTS},
        base_failed=base_failed,
        n_removed_lines=coalesce(array_size("numbers"), lit(0)).cast("bigint"),
        n_words_left=n_words_left,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality rule results, using `source` as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *COUNTS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
        "depleted",
    )


def _normalize_text(text_col: str) -> Column:
    """Lowercase, replace numbers with 0, and collapse whitespace other than line feeds."""
    collapsed = regexp_replace(text_col, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return lower(regexp_replace(collapsed, "[0-9]+", "0"))


def _hash_lines(corpus: Corpus, host: str) -> DataFrame:
    line = trim("content")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return (
        corpus.rows.select(
            "key",
            xxhash64(corpus.column(host)).alias("host"),
            xxhash64("text").alias("document"),
            "text",
        )
        .select(
            "*",
            posexplode(split_lines(_normalize_text("text"))).alias("number", "content"),
        )
        .filter(line != "")
        .withColumns({"line": xxhash64(line), "words": n_spaces + 1})
        .drop("text", "content")
    )


def _find_boilerplate(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    doc_frequency = col("documents")
    host_sizes = lines.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    relative_limit = limits.max_line_share * col("host_documents")
    return (
        lines.groupBy("host", "line")
        .agg(count_distinct("document").alias("documents"))
        .filter(doc_frequency > limits.tolerated_line_documents)
        .join(prepare_join_side(host_sizes, "host-sizes"), "host")
        .filter(
            (doc_frequency > relative_limit)
            | (doc_frequency > limits.max_line_documents)
        )
        .select("host", "line")
    )
