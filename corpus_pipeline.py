"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing
the auxiliary tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pagetally.llm.corpus import protect_extra_columns
from pagetally.llm.curriculum import plan_mix, ramp_schedule, training_order
from pagetally.llm.decontamination import find_benchmark_items
from pagetally.llm.jaccard import drop_near_duplicates
from pagetally.llm.quality_ranker import fit_to_training_folds, score_quality
from pagetally.llm.repeated_lines import remove_repeated_lines
from pagetally.llm.tables import read_table
from pagetally.llm.text import WORD_PATTERN
from pagetally.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Null text is scored as empty text.

    All documents are kept unless the training labels include both classes.
    """
    docs, restore_columns = protect_extra_columns(docs)
    scored = score_quality(docs, fit_to_training_folds(docs, sf_dir))
    return restore_columns(scored.filter(col("predicted") == 1))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences and drop documents that lose all their words as a result.

    `n_chars` is recomputed for shortened texts. Null and blank texts are unchanged.
    """
    docs, restore_columns = protect_extra_columns(docs)
    is_shortened = col("n_removed_lines") > 0
    deduped = remove_repeated_lines(docs).filter(
        ~is_shortened | col("text").rlike(WORD_PATTERN)
    )
    n_chars = when(is_shortened, length("text")).otherwise(col("n_chars"))
    return restore_columns(deduped.withColumn("n_chars", n_chars))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first per group and all texts without words."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and blank texts are kept."""
    docs, restore_columns = protect_extra_columns(docs)
    checked = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return restore_columns(checked.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training copy, sorted by `position`. Texts without words are excluded."""
    return training_order(plan_mix(docs, ramp_schedule(docs)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
