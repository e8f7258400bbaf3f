"""Deduplicate runs of lines across a corpus by winnowing over line hashes.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in every window of line
n-grams as a fingerprint, so any two identical window-length runs share one. Positions with the same
fingerprint are extended in both directions to that length, and each is joined to the earliest
position with the same extension. Overlapping matches are then merged into maximal runs. Each
position is compared with at most one other, so even a footer in a third of all documents has a cost
linear in its total line count.

A line can be a whole paragraph, so a run shorter than a window also counts if it has enough words.
Each such run is fingerprinted as a whole and joined to its earliest occurrence in the same way.

Everything here runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.spans import total_span_length, merge_spans
from pagetally.llm.tables import read_table
from pagetally.llm.text import WHITE_SPACE, split_lines, remove_lines, word_count
from pagetally.sources.scratch import materialize

MIN_LINES = 3
GRAM_LINES = 2
MIN_WORDS = 50


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = GRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove every long run of lines that has an earlier occurrence in the corpus.

    A run is long if it has at least `min_lines` lines or at least `min_words` words.

    Lines are trimmed before comparison. Blank lines neither count toward nor break a run, and are
    removed with a run that surrounds them. The earlier occurrence may be in the same document and
    may overlap; all matching uses the original input. `gram_lines` affects only performance.

    Updates `text`, and adds `removed_runs` (zero-based line ranges) and `n_removed_lines`. Null and
    blank texts are unchanged. See `pagetally.llm.corpus` for how ids, duplicate rows, extra columns
    and empty tables are handled.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    corpus = Corpus(documents)
    line_hashes = materialize(_hash_lines(corpus.texts), "line-hashes")
    fingerprints = materialize(
        _winnow(line_hashes, min_lines, gram_lines), "line-fingerprints"
    )
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    repeated_fingerprints = prepare_join_side(
        repeated_fingerprints.drop("count"), "recurring-fingerprints"
    )
    positions = fingerprints.join(repeated_fingerprints, "fingerprint", "semi")
    candidates = _extend_candidates(positions, min_lines)
    for run_length in range(1, min_lines):
        candidates = candidates.unionByName(
            _runs_with_min_words(line_hashes, run_length, min_words)
        )
    joined = corpus.joined(merge_spans(_find_duplicate_spans(candidates)))

    line_numbers = flatten(
        transform("spans", lambda run: sequence(run["start"], run["end"] - 1))
    )
    runs = coalesce("spans", array())
    return corpus.output(
        remove_lines(joined, line_numbers),
        removed_runs=runs,
        n_removed_lines=total_span_length(runs),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, and the removed ranges."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_runs", "n_removed_lines")


def _sliding_windows(values: Column, width: int) -> Column:
    starts = sequence(lit(1), size(values) - width + 1)
    return when(
        size(values) >= width, transform(starts, lambda i: F.slice(values, i, width))
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return each text's non-blank `lines` as structs of `number`, `hash` and `words` (a count)."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            xxhash64(line).alias("hash"),
            word_count(line).alias("words"),
        )

    trimmed = transform(split_lines("text"), lambda line: btrim(line, lit(WHITE_SPACE)))
    non_blank = F.filter(transform(trimmed, hash_line), lambda line: line["words"] > 0)
    return texts.select("key", non_blank.alias("lines"))


def _winnow(line_hashes: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Return one row per selected `fingerprint`, with the context needed to extend a match.

    `around` holds the context lines, and `before` is how many of them precede the fingerprint.
    """
    max_extension = min_lines - gram_lines
    lines, grams = col("lines"), col("grams")

    def window_argmin(window: Column, start: Column) -> Column:
        return start + array_position(window, array_min(window)).cast("int") - 1

    def with_context(position: Column) -> Column:
        n_before = least(position, lit(max_extension))
        return struct(
            grams[position].alias("fingerprint"),
            n_before.alias("before"),
            F.slice(lines, position - n_before + 1, n_before + min_lines).alias(
                "around"
            ),
        )

    gram_hashes = transform(
        _sliding_windows(lines, gram_lines), lambda gram: xxhash64(gram["hash"])
    )
    min_positions = array_distinct(
        transform(_sliding_windows(grams, max_extension + 1), window_argmin)
    )
    with_grams = line_hashes.withColumn("grams", gram_hashes)
    return with_grams.select("key", inline(transform(min_positions, with_context)))


def _extend_candidates(positions: DataFrame, min_lines: int) -> DataFrame:
    """Extend each position to `min_lines` lines, using every backward/forward combination."""
    backward = explode(sequence(lit(0), "before"))
    run = F.slice("around", col("before") - col("backward") + 1, min_lines)
    return (
        positions.withColumn("backward", backward)
        .filter(size(run) == min_lines)
        .select(
            "fingerprint",
            xxhash64("backward", run["hash"]).alias("extension"),
            "key",
            array_min(run["number"]).alias("start"),
            (array_max(run["number"]) + 1).alias("end"),
        )
    )


def _runs_with_min_words(
    line_hashes: DataFrame, run_length: int, min_words: int
) -> DataFrame:
    """Return every run of `run_length` lines with at least `min_words` words.

    The output schema matches `_extend_candidates`.
    """
    run = col("run")
    n_words = aggregate(
        run["words"], lit(0).cast("bigint"), lambda total, count: total + count
    )
    return (
        line_hashes.select(
            "key", explode(_sliding_windows(col("lines"), run_length)).alias("run")
        )
        .filter(n_words >= min_words)
        .select(
            xxhash64(run["hash"]).alias("fingerprint"),
            lit(0).cast("bigint").alias("extension"),
            "key",
            array_min(run["number"]).alias("start"),
            (array_max(run["number"]) + 1).alias("end"),
        )
    )


def _find_duplicate_spans(candidates: DataFrame) -> DataFrame:
    join_keys = ["fingerprint", "extension"]
    position = struct("key", "start")
    earliest = (
        candidates.groupBy(join_keys)
        .agg(F.min(position).alias("earliest"), F.count("*").alias("positions"))
        .filter(col("positions") > 1)
    )
    matches = candidates.join(materialize(earliest, "earliest-runs"), join_keys)
    return matches.filter(position > col("earliest")).select("key", "start", "end")
