"""Build the rows of the document-shingle incidence matrix, and count shared word shingles."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagetally.llm.arrays import (
    Texts,
    run_start_mask,
    hash_ngrams,
    hash_spans,
    concat_ranges,
    duplicate_mask,
    counts_to_offsets,
    splitmix64,
    split,
    text_slices,
)

_ENTRIES_PER_BUCKET = 2**21
_MIN_BUCKETS = 256
_PACKED_TEXT_BYTES = 2**22


def shingle_set(text: Column | str, ngram: int) -> Column:
    """Return the sorted, distinct 64-bit hashes of a text's shingles, after ASCII lowercasing.

    A text with fewer than `ngram` words has one shingle, and a text with no words has none.
    """

    @arrow_udf("array<bigint>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        hashes, sizes = _shingle_sets(texts, ngram)
        return pa.ListArray.from_arrays(counts_to_offsets(sizes), hashes.view(np.int64))

    return shingle_set_udf(text)


def shingle_summary(text: Column | str, ngram: int) -> Column:
    """Return the `size` of a text's shingle set and its 128-bit `digest` (null if empty)."""

    @arrow_udf("size bigint, digest binary")
    def shingle_summary_udf(texts: pa.Array) -> pa.Array:
        hashes, sizes = _shingle_sets(texts, ngram)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
            for start, end in pairwise(counts_to_offsets(sizes))
        ]
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(digests, pa.binary())], ["size", "digest"]
        )

    return shingle_summary_udf(text)


def count_shared_shingles(texts: DataFrame, ngram: int, n_entries: int) -> DataFrame:
    """Return `shared` per `key`: a tight upper bound on how many of its shingles other keys have.

    Keys with no shared shingles are omitted. `n_entries`, the total size of all shingle sets,
    determines the number of buckets.

    This is the only step that shuffles the whole matrix, so entries are packed by bucket and keep
    only 32 bits of their hash alongside the bucket id. Hash collisions can only raise the bound.
    """
    n_buckets = max(_MIN_BUCKETS, n_entries // _ENTRIES_PER_BUCKET)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, _ in text_slices(batch["text"], _PACKED_TEXT_BYTES):
                hashes, sizes = _shingle_sets(batch["text"][row_slice], ngram)
                yield _pack_buckets(
                    hashes,
                    np.repeat(batch["key"][row_slice].to_numpy(), sizes),
                    n_buckets,
                )

    return (
        texts.mapInArrow(pack_partition, "bucket int, marks binary, owners binary")
        .repartitionById(min(n_buckets, shuffle_partitions), "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared, "key bigint, shared bigint")
        .groupBy("key")
        .agg(F.sum("shared").alias("shared"))
    )


def _shingle_sets(column: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of all texts, and the size of each set."""
    hashes, sizes = zip(
        *(
            _shingle_sets_for_slice(texts.lower(), ngram)
            for _, texts in text_slices(column)
        )
    )
    return np.concatenate(hashes), np.concatenate(sizes)


def _shingle_sets_for_slice(texts: Texts, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    words = split(texts)
    counts = np.maximum(words.counts - ngram + 1, words.counts > 0)
    hashes = hash_ngrams(hash_spans(texts, words), words, ngram)
    hashes = hashes[concat_ranges(counts_to_offsets(words.counts)[:-1], counts)]
    for start, end in pairwise(counts_to_offsets(counts)):
        hashes[start:end].sort()
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    distinct_mask = run_start_mask(hashes) | run_start_mask(doc_indices)
    return hashes[distinct_mask], np.bincount(
        doc_indices[distinct_mask], minlength=len(counts)
    )


def _pack_buckets(
    hashes: np.ndarray, doc_keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack 32-bit hashes (`marks`) and their document keys (`owners`) into one row per bucket.

    Two entries are enough to show that a shingle is shared. Further entries get the sentinel hash
    0, which always counts as shared, and are bucketed by document key to avoid skew from very
    common shingles.
    """
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    excess_indices = order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
    hashes[excess_indices] = splitmix64(doc_keys[excess_indices]) << 32

    bucket_ids = ((hashes >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    bounds = np.append(starts, len(order))

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        offsets = (bounds * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "marks": pack_by_bucket(hashes.astype(np.uint32)),
            "owners": pack_by_bucket(doc_keys),
        }
    )


def _count_shared(bucket: pa.Table) -> pa.Table:
    hashes = np.frombuffer(b"".join(bucket["marks"].to_pylist()), np.uint32)
    doc_keys = np.frombuffer(b"".join(bucket["owners"].to_pylist()), np.int64)
    keys, shared_counts = np.unique(
        doc_keys[duplicate_mask(hashes) | (hashes == 0)], return_counts=True
    )
    return pa.table({"key": keys, "shared": shared_counts})
