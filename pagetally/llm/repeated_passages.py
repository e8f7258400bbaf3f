"""Remove long duplicate substrings across a corpus using longest previous factors (LPF).

A suffix with an LPF of at least `min_bytes` starts a duplicate. The underlying suffix array is
built in independent buckets, one per anchor (see `pagetally.llm.segments`), since suffixes with a
common prefix of `min_bytes` have the same anchor. Most of the array is never built: an anchor that
occurs once has no duplicates, and identical segments are deduplicated before sorting.

The same search over word hashes finds passages by word count, regardless of their length in bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    length,
    lit,
    md5,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
)

from pagetally.llm.arrays import (
    batch_slices,
    run_start_mask,
    concat_ranges,
    counts_to_offsets,
    text_slices,
)
from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.segments import (
    BYTE_ALPHABET,
    WORD_ALPHABET,
    Alphabet,
    split_into_segments,
)
from pagetally.llm.spans import total_span_length, merge_spans
from pagetally.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from pagetally.llm.tables import read_table
from pagetally.sources.scratch import materialize

MIN_BYTES = 400
MIN_WORDS = 51
MAX_BUCKET_BYTES = 2**26

_SUFFIXES_PER_BATCH = 2**13


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs earlier in the corpus.

    If `keep_first` is false, the first occurrence is removed too. Matches may overlap or occur in
    the same document, but never cross document boundaries. All matching uses the original input.

    Adds `n_bytes` (the original length), `removed_spans` (maximal byte ranges) and `kept_bytes`.
    `text` becomes the remaining text, dropping any character split by a span boundary. Null text
    stays null and counts as empty. See `pagetally.llm.corpus` for how ids, duplicate rows, extra
    columns and empty tables are handled.

    If `report_words` is set, also adds `repeated_word_spans`: the maximal ranges of input words
    covered by a repeated run of that many words, ignoring whitespace differences. `keep_first`
    applies to these too. They are only reported and do not affect what is removed.

    A bucket too large to sort within `max_bucket_bytes` falls back to matching its windows with a
    shuffle, which gives the same result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    corpus = Corpus(documents)

    def find_spans(alphabet: Alphabet, window_size: int) -> DataFrame:
        max_suffixes = max_bucket_bytes // (window_size * alphabet.width)
        repeats = _find_repeated_windows(
            corpus.texts, alphabet, window_size, keep_first, max_suffixes
        )
        end = col("start") + col("windows") + (window_size - 1)
        return merge_spans(repeats.withColumn("end", end))

    spans = find_spans(BYTE_ALPHABET, min_bytes)
    report_columns = {}
    if report_words is not None:
        word_spans = find_spans(WORD_ALPHABET, report_words).withColumnRenamed(
            "spans", "word_spans"
        )
        spans = spans.join(word_spans, "key", "full")
        report_columns = {"repeated_word_spans": coalesce("word_spans", array())}
    joined = corpus.joined(spans)
    return corpus.output(
        joined.withColumn(
            "rest", _remove_spans(when(isnotnull("spans"), _to_binary("text")))
        ),
        text=coalesce("rest.text", "text"),
        n_bytes=length(_to_binary("text")).cast("bigint"),
        removed_spans=coalesce("spans", array()),
        kept_bytes=coalesce("rest.bytes", _to_binary("text")),
        **report_columns,
    )


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removal counts and a digest of its remaining bytes.

    All occurrences of a repeated passage are removed, including the first. `n_repeated_words`
    counts the words in repeated passages of over 50 words, whether or not they were removed.
    """
    documents = read_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_passages(
        documents, keep_first=False, report_words=MIN_WORDS
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total_span_length(col("repeated_word_spans")).alias("n_repeated_words"),
    )


def _to_binary(text_col: str) -> Column:
    return coalesce(text_col, lit("")).cast("binary")


def _remove_spans(data: Column) -> Column:
    """Return the `bytes` outside the sorted `spans`, and their complete characters as `text`."""

    def remove_from_bytes(
        content: bytes | None, spans: list[dict]
    ) -> tuple[bytes, str] | None:
        if content is None:
            return None
        bounds = [
            0,
            *(bound for span in spans for bound in span.values()),
            len(content),
        ]
        chunks = [content[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(chunks), "".join(
            chunk.decode(errors="ignore") for chunk in chunks
        )

    @arrow_udf("bytes binary, text string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            remove_from_bytes(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(results, pa.struct({"bytes": pa.binary(), "text": pa.string()}))

    return remove_spans_udf(data, "spans")


def _find_repeated_windows(
    texts: DataFrame,
    alphabet: Alphabet,
    window_size: int,
    keep_first: bool,
    max_suffixes: int,
) -> DataFrame:
    """Return runs of repeated windows: document `key`, symbol offset `start`, count `windows`."""
    segments = materialize(
        split_into_segments(texts, window_size, alphabet), "segments"
    )
    repeated_anchors = materialize(
        _find_repeated_anchors(segments).select("anchor"), "recurring-anchors"
    )
    distinct_segments, duplicates = _deduplicate_segments(
        segments.join(repeated_anchors, "anchor", "semi"), keep_first
    )
    buckets = materialize(_find_repeated_anchors(distinct_segments), "suffix-buckets")

    def load_segments(bucket_filter: Column) -> DataFrame:
        selected = distinct_segments.join(
            buckets.filter(bucket_filter), "anchor", "semi"
        )
        return _with_segment_bytes(selected, texts, alphabet, window_size)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            yield _match_windows(batch, alphabet.width, window_size, keep_first)

    fits_in_memory = col("suffixes") <= max_suffixes
    repeats = duplicates.unionByName(
        load_segments(fits_in_memory)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key", "start")
        .mapInArrow(match_partition, "key bigint, start int, windows int")
    )
    if buckets.filter(~fits_in_memory).isEmpty():
        return repeats
    _, fallback_repeats = _deduplicate_segments(
        _explode_windows(load_segments(~fits_in_memory), alphabet.width, window_size),
        keep_first,
    )
    return repeats.unionByName(fallback_repeats)


def _find_repeated_anchors(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .agg(F.sum("occurrences").alias("seen"), F.sum("windows").alias("suffixes"))
        .filter(col("seen") > 1)
        .drop("seen")
    )


def _deduplicate_segments(
    segments: DataFrame, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the first segment for each digest, and the duplicate segments to remove."""
    segments = materialize(segments, "candidate-segments")
    other_columns = [
        name for name in segments.columns if name not in ("digest", "key", "start")
    ]
    distinct_segments = segments.groupBy("digest").agg(
        F.min(struct("key", "start", *other_columns)).alias("first"),
        count("*").alias("copies"),
    )
    distinct_segments = materialize(distinct_segments, "distinct-segments")
    duplicates = segments.join(distinct_segments.filter(col("copies") > 1), "digest")
    if keep_first:
        duplicates = duplicates.filter(
            struct("key", "start") != struct("first.key", "first.start")
        )
    return distinct_segments.select("first.*"), duplicates.select(
        "key", "start", "windows"
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, alphabet: Alphabet, window_size: int
) -> DataFrame:
    """Add each segment's symbols as `bytes`, shuffling each text at most once."""
    segments_by_key = collect_list(struct("start", "windows", "anchor"))
    segments_by_key = materialize(
        segments.groupBy("key").agg(segments_by_key.alias("wanted")), "wanted-segments"
    )

    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in text_slices(batch["text"]):
                doc_indices = batch["wanted"][row_slice].value_parent_indices()
                segment_batch = pa.RecordBatch.from_struct_array(
                    batch["wanted"][row_slice].flatten()
                )
                symbols, offsets = alphabet.spell(text_slice)
                starts = offsets[doc_indices] + segment_batch["start"].to_numpy()
                ends = starts + segment_batch["windows"].to_numpy() + window_size - 1
                segment_bytes = pa.array(
                    symbols[start:end].tobytes() for start, end in zip(starts, ends)
                )
                segment_batch = segment_batch.append_column(
                    "key", batch["key"][row_slice].take(doc_indices)
                )
                yield segment_batch.append_column("bytes", segment_bytes)

    return (
        texts.join(
            prepare_join_side(segments_by_key.select("key"), "wanted-texts"),
            "key",
            "semi",
        )
        .join(segments_by_key, "key")
        .mapInArrow(
            extract_bytes,
            "start int, windows int, anchor bigint, key bigint, bytes binary",
        )
    )


def _explode_windows(
    segments: DataFrame, symbol_width: int, window_size: int
) -> DataFrame:
    window_offsets = explode(sequence(lit(0), col("windows") - 1))
    window = substring(
        "bytes", col("shift") * symbol_width + 1, window_size * symbol_width
    )
    return segments.withColumn("shift", window_offsets).select(
        "key",
        (col("start") + col("shift")).alias("start"),
        lit(1).alias("windows"),
        unhex(md5(window)).alias("digest"),
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
        suffix_offsets = counts_to_offsets(batch["windows"].to_numpy())[bucket_starts]
        for bucket_slice in batch_slices(suffix_offsets, _SUFFIXES_PER_BATCH):
            yield batch[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        pending = [batch[bucket_starts[-1] :]]
    yield from pending


def _match_windows(
    segments: pa.RecordBatch, symbol_width: int, window_size: int, keep_first: bool
) -> pa.RecordBatch:
    """Find runs of repeated windows in a batch of segments using a suffix array.

    Segments must be in corpus order within each bucket, so suffix indices follow corpus position.
    """
    window_counts = segments["windows"].to_numpy()
    starts = concat_ranges(
        counts_to_offsets(window_counts + window_size - 1)[:-1], window_counts
    )
    data = b"".join(segments["bytes"].to_pylist())
    suffix_array, lcp = sort_suffixes(
        data, starts * symbol_width, window_size * symbol_width
    )
    lpf = longest_previous_factors(suffix_array, lcp)
    if not keep_first:
        # Reverse the corpus order so that first occurrences are also flagged as duplicates.
        lpf = np.maximum(lpf, longest_previous_factors(-suffix_array, lcp))

    matched = np.sort(suffix_array[lpf == window_size * symbol_width])
    segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)[matched]
    run_starts = np.flatnonzero(
        run_start_mask(matched - np.arange(len(matched)))
        | run_start_mask(segment_indices)
    )
    segment_indices = segment_indices[run_starts]
    window_offsets = (
        matched[run_starts] - counts_to_offsets(window_counts)[segment_indices]
    )
    return pa.record_batch(
        {
            "key": segments["key"].take(segment_indices),
            "start": (
                segments["start"].to_numpy()[segment_indices] + window_offsets
            ).astype(np.int32),
            "windows": np.diff(run_starts, append=len(matched)).astype(np.int32),
        }
    )
