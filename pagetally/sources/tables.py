"""Read a data directory: a store snapshot and its auxiliary tables, each as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pagetally.schema import STORE_SCHEMA
from pagetally.sources.filesystem import escape_glob

SCHEMAS = {
    # Rows from the page-view store.
    "page_views": STORE_SCHEMA,
    # Raw lines and file listing from the landing directory.
    "dump_lines": "line_id bigint, file_path string, raw_line string",
    "dump_files": "file_path string, arrived_at timestamp_ntz",
    # Title prefixes that mark non-articles in each language.
    "namespace_prefixes": "lang string, prefix string, kind string",
    # Redirects from one title to another in the same language.
    "page_redirects": "lang string, name string, target_name string",
    # Interlanguage links asserting that two pages cover the same topic.
    "language_links": "lang string, name string, to_lang string, to_name string",
    # Manual labels indicating whether a page's traffic is automated.
    "page_reviews": "review_id bigint, lang string, name string, automated boolean",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return read_as(spark, f"{data_dir}/{name}.parquet", name)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any path with the schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(escape_glob(path))
