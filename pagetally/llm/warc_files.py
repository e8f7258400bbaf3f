"""Read and write WARC files through Spark's text source, on any file system Spark supports."""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetally.llm.corpus import configure_arrow_batch_size
from pagetally.sources.filesystem import FileSystem, escape_glob

COMPRESSION_LEVEL = 1

_RECORDS_SCHEMA = pa.schema(
    {
        "file": "string",
        "offset": "int64",
        "headers": "string",
        "block": "binary",
        "error": "string",
    }
)
_MAGIC = b"WARC/1."
_RECORD_TERMINATOR = b"\r\n\r\n"
_WARC_HEADER = re.compile(rb"WARC/1\.[0-9]\r\n((?:[^\r\n]++\r\n)*+)\r\n")
_CONTENT_LENGTH = re.compile(rb"\n(?i:content-length):[ \t]*([0-9]{1,18})[ \t]*\r\n")
_BATCH_BYTES = 2**22
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files recursively into one row per record: `file`, `offset`, `headers`, `block`.

    `*.gz` files are streamed. Uncompressed `*.warc`, `*.wat` and `*.wet` files are read whole, so
    they must fit in task memory. Offsets are in uncompressed bytes. Malformed data between valid
    records becomes a row with an `error` and a null block. Corrupt gzip data fails the job unless
    `spark.sql.files.ignoreCorruptFiles` is set.
    """

    def read_chunks(glob_pattern: str, **options: object) -> DataFrame:
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )
        df = reader.text(escape_glob(path), **options)
        return df.select("_metadata.file_path", col("value").cast("binary"))

    configure_arrow_batch_size(spark)
    # Gzip files are not splittable, so one task receives all of a file's chunks in order.
    gzip_chunks = read_chunks("*.gz", lineSep=_MAGIC.decode())
    plain_files = read_chunks("*.{warc,wat,wet}", wholetext=True)
    return gzip_chunks.union(plain_files).mapInArrow(
        _parse_files, from_arrow_schema(_RECORDS_SCHEMA)
    )


def write_warc(
    records: DataFrame, output_dir: str, level: int = COMPRESSION_LEVEL
) -> None:
    """Write `headers` and `block` to `<output_dir>/kind=<kind>/part-*.<kind>.gz`.

    Output is partitioned by `kind`. Each record gets a computed Content-Length and is a separate
    gzip member, as the standard recommends. Null headers or blocks are written as empty, and a null
    kind defaults to `warc`. `output_dir` must not already exist.
    """

    @arrow_udf("binary")
    def gzip_udf(serialized: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip_without_last_byte(record.as_py(), level) for record in serialized),
            pa.binary(),
        )

    configure_arrow_batch_size(records.sparkSession)
    block = coalesce("block", lit(b""))
    raw_header = concat_ws("", lit("WARC/1.1\r\n"), "headers")
    header_without_length = regexp_replace(
        raw_header, r"\r\n(?i:content-length):[^\r\n]*", ""
    )
    length_field = concat(lit("Content-Length: "), length(block).cast("string"))
    header = concat(header_without_length, length_field).cast("binary")
    member = gzip_udf(
        concat(header, lit(_RECORD_TERMINATOR), block, lit(_RECORD_TERMINATOR))
    ).cast("string")
    lines = records.select(
        coalesce("kind", lit("warc")).alias("kind"), member.alias("value")
    )
    lines.write.partitionBy("kind").text(output_dir, compression="none", lineSep="\0")

    fs = FileSystem(records.sparkSession, output_dir)
    for rel_path in fs.descendants(output_dir, 2):
        kind = rel_path.partition("/")[0].removeprefix("kind=")
        fs.move(
            f"{output_dir}/{rel_path}",
            f"{output_dir}/{rel_path.removesuffix('.txt')}.{kind}.gz",
        )


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as `lineSep`.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty gzip member is appended to supply the zero.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    if member[-1]:
        member += zlib.compress(b"", level, _GZIP_WBITS)
    return member[:-1]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_rows = chain.from_iterable(
        zip(batch[0].to_pylist(), batch[1]) for batch in batches
    )
    rows, buffered_bytes = [], 0
    for path, file_rows in groupby(input_rows, key=lambda row: row[0]):
        chunks = (
            _MAGIC * bool(i) + value.as_py() for i, (_, value) in enumerate(file_rows)
        )
        for offset, headers, block, error in _split_records(chunks):
            rows.append((path, offset, headers, block, error))
            buffered_bytes += len(path) + len(headers or "") + len(block or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


def _split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, str | None, bytes | None, str | None]]:
    """Split a byte stream into records by Content-Length, regardless of block contents."""
    buffer, offset, search_pos = bytearray(), 0, 0
    for chunk in chain(chunks, [None]):
        buffer += chunk or b""
        while header := _WARC_HEADER.search(buffer, search_pos):
            length_match = _CONTENT_LENGTH.search(header[0])
            end = header.end() + (int(length_match[1]) if length_match else 0)
            if chunk is not None and len(buffer) < end + len(_RECORD_TERMINATOR):
                search_pos = header.start()
                break
            if (
                not length_match
                or buffer[end : end + len(_RECORD_TERMINATOR)] != _RECORD_TERMINATOR
            ):
                search_pos = header.start() + 1
                continue
            if buffer[: header.start()].strip():
                yield offset, None, None, f"{header.start()} bytes are no sound record"
            block = bytes(buffer[header.end() : end])
            yield offset + header.start(), header[1].decode(
                errors="replace"
            ), block, None
            del buffer[: end + len(_RECORD_TERMINATOR)]
            offset = offset + end + len(_RECORD_TERMINATOR)
            search_pos = 0
    if buffer.strip():
        yield offset, None, None, f"{len(buffer)} bytes are no sound record"
