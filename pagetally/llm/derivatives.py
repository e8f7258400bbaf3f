"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its response by id and carries its target URI, date and payload
digest. Metadata records also preserve all WARC and HTTP headers. No shuffle is required.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    lower,
    split,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from pagetally.llm.arrays import text_slices
from pagetally.llm.responses import read_response
from pagetally.llm.warc_files import read_warc, write_warc
from pagetally.llm.warc_records import (
    get_header,
    format_headers,
    record_id,
    sha1_digest,
)

_RESPONSE_TYPE = pa.struct(
    {
        "http_head": pa.string(),
        "payload_digest": pa.string(),
        "digest_matches": pa.bool_(),
        "title": pa.string(),
        "text": pa.string(),
        "links": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


def derive_records(records: DataFrame) -> DataFrame:
    """Build a `metadata` record for each response, plus a `conversion` record if it has text.

    Returns `kind` (`wat` or `wet`), `headers` and `block`. Non-response and unreadable records are
    skipped, extra columns are ignored, and empty input produces empty output. A null block is
    treated as empty. Decoding errors and digest mismatches are reported in the metadata. Missing
    fields stay missing. Ids are derived deterministically from the source, so duplicate responses
    produce duplicate records. Pages are never truncated; one that decompresses to more than
    256 MiB is treated as undecodable.
    """

    @arrow_udf(from_arrow_type(_RESPONSE_TYPE))
    def parse_batch(blocks: pa.Array, digests: pa.Array) -> pa.Array:
        slices = (
            (blocks[row_slice], digests[row_slice])
            for row_slice, _ in text_slices(blocks)
        )
        return pa.concat_arrays([_parse_responses(*columns) for columns in slices])

    responses = (
        records.select("headers", "block")
        .where(lower(get_header("WARC-Type")) == "response")
        .select(
            "headers",
            get_header("WARC-Record-ID").alias("source_id"),
            get_header("WARC-Target-URI").alias("uri"),
            get_header("WARC-Date").alias("date"),
            get_header("WARC-Payload-Digest").alias("digest"),
            coalesce("block", lit(b"")).alias("block"),
        )
        .withColumn("response", parse_batch("block", "digest"))
    )
    contents = create_map(
        lit("wat"), _metadata_json(), lit("wet"), col("response.text")
    )
    return (
        responses.select("*", explode(contents).alias("kind", "content"))
        .where(col("content").isNotNull())
        .withColumns(
            {"headers": _derived_headers(), "block": col("content").cast("binary")}
        )
        .select("kind", "headers", "block")
    )


def build_derivatives(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Convert the WARC files under `input_dir` and write `kind=wat` and `kind=wet` partitions."""
    write_warc(derive_records(read_warc(spark, input_dir)), output_dir)


def flatten_records(records: DataFrame) -> DataFrame:
    """Extract the provenance headers of derived records into columns, with `content` as text."""
    return records.select(
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Target-URI").alias("target_uri"),
        get_header("WARC-Source-Payload-Digest").alias("source_digest"),
        get_header("WARC-Block-Digest").alias("block_digest"),
        col("block").cast("string").alias("content"),
        "error",
    )


def _parse_responses(blocks: pa.Array, digests: pa.Array) -> pa.StructArray:
    return pa.array(
        list(map(read_response, blocks.to_pylist(), digests.to_pylist())),
        _RESPONSE_TYPE,
    )


def _metadata_json() -> Column:
    """Serialize headers and parsed page metadata as JSON, keeping header order and duplicates."""

    def split_headers(column_name: str) -> Column:
        return array_remove(split(column_name, r"\r?\n(?![ \t])"), "")

    response_fields = ("payload_digest", "digest_matches", "title", "links", "error")
    return to_json(
        struct(
            split_headers("headers").alias("warc_headers"),
            split_headers("response.http_head").alias("http_headers"),
            *(col("response")[name].alias(name) for name in response_fields),
        )
    )


def _derived_headers() -> Column:
    def select_by_kind(wat_value: str, wet_value: str) -> Column:
        return when(col("kind") == "wat", wat_value).otherwise(wet_value)

    record_key = concat_ws(
        "\n", "kind", coalesce("source_id", "headers"), "response.payload_digest"
    )
    return format_headers(
        {
            "WARC-Type": select_by_kind("metadata", "conversion"),
            "WARC-Record-ID": record_id(record_key),
            "WARC-Date": col("date"),
            "WARC-Target-URI": col("uri"),
            "WARC-Refers-To": col("source_id"),
            "WARC-Source-Payload-Digest": coalesce("digest", "response.payload_digest"),
            "WARC-Block-Digest": sha1_digest("content"),
            "Content-Type": select_by_kind(
                "application/json", "text/plain; charset=utf-8"
            ),
        }
    )
