"""Detect documents contaminated with benchmark items.

A match is an item-length window of words, truncated at document boundaries, whose weighted shingle
similarity to the item meets the threshold. Punctuation and ASCII case are ignored. A shingle index
prunes only windows whose overlap is too small to meet the threshold. The rest are scored exactly,
so there are no false negatives, regardless of where the text was edited.

The search does not shuffle document text. The benchmark is sent to tasks in blocks of bounded
size, and the corpus is scanned once per block.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    ln,
    map_from_entries,
    md5,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetally.llm.arrays import text_slices
from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.item_search import WORD_PATTERN, BenchmarkItem, ShingleIndex
from pagetally.llm.tables import read_table
from pagetally.sources.scratch import materialize

NGRAM = 5
THRESHOLD = 0.75
BLOCK_BYTES = 2**23

_MATCHES_SCHEMA = pa.schema(
    {
        "key": "int64",
        "item_id": "int64",
        "start": "int32",
        "end": "int32",
        "similarity": "float64",
    }
)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated` and `matches` (each matched item's id, best byte range and similarity).

    Each `ngram`-word shingle has weight 1, reduced as more distinct items contain it, so benchmark
    boilerplate contributes little. Items shorter than `ngram` form a single shingle. Texts and
    items that are null or have no words never match, duplicate items count once, and a null
    `item_id` is reported as null. See `pagetally.llm.corpus` for the handling of document ids,
    duplicate rows, extra columns and empty tables.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    corpus = Corpus(documents)
    spark = documents.sparkSession
    match_dfs = [spark.createDataFrame(_MATCHES_SCHEMA.empty_table())]
    for items in _iter_item_blocks(_weighted_items(benchmark, ngram), block_bytes):
        match_dfs.append(
            _find_matches(corpus.texts, ShingleIndex(items, ngram, threshold))
        )
    sorted_matches = sort_array(collect_list(struct(*_MATCHES_SCHEMA.names[1:])))
    matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(sorted_matches.alias("matches"))
    )
    return corpus.output(
        corpus.joined(matches),
        contaminated=col("matches").isNotNull(),
        matches=coalesce("matches", array()),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and benchmark matches."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(documents, benchmark).select(
        "doc_id", "contaminated", "matches"
    )


def _weighted_items(benchmark: DataFrame, ngram: int) -> DataFrame:
    """Return each item's normalized `words` and `weights` for shingles shared with other items."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    normalized = array_join(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0), " ")
    items = benchmark.select("item_id", normalized.alias("words")).where(
        col("words") != ""
    )

    starts = sequence(lit(1), greatest(size("list") - ngram + 1, lit(1)))
    shingles = transform(
        starts, lambda start: array_join(F.slice("list", start, ngram), " ")
    )
    item_shingles = (
        items.select(md5("words").alias("digest"), split("words", " ").alias("list"))
        .select("digest", explode(shingles).alias("shingle"))
        .distinct()
    )
    shared_shingles = item_shingles.groupBy("shingle").count().where(col("count") > 1)
    weights = (
        item_shingles.join(
            prepare_join_side(shared_shingles, "stock-shingles"), "shingle"
        )
        .groupBy("digest")
        .agg(collect_list(struct("shingle", 1 / (1 + ln("count")))).alias("weights"))
    )
    weighted = items.distinct().join(weights, md5("words") == col("digest"), "left")
    return weighted.select(
        "item_id", "words", map_from_entries("weights").alias("weights")
    )


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    items = materialize(items, "benchmark-items")
    (total_bytes,) = items.agg(F.sum(octet_length("words"))).first()
    n_blocks = math.ceil((total_bytes or 0) / block_bytes)
    for block in range(n_blocks):
        if rows := items.where(
            pmod(xxhash64("item_id", "words"), n_blocks) == block
        ).collect():
            yield [
                BenchmarkItem(
                    item_id,
                    words.encode(),
                    {s.encode(): w for s, w in (weights or {}).items()},
                )
                for item_id, words, weights in rows
            ]


def _find_matches(texts: DataFrame, index: ShingleIndex) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_pylist()
            matches = [
                {"key": keys[row_slice.start + match.owner], **match._asdict()}
                for row_slice, chunk in text_slices(batch["text"])
                for match in index.matches(chunk)
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCHES_SCHEMA)

    return materialize(
        texts.mapInArrow(scan_batches, from_arrow_schema(_MATCHES_SCHEMA)),
        "benchmark-matches",
    )
