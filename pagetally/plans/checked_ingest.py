"""Ingestion with per-line validation: reject a malformed dump or quarantine its invalid lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, least, when

from pagetally.functions.dump_format import has_text
from pagetally.functions.stamps import has_valid_dump_name
from pagetally.functions.titles import has_no_colon
from pagetally.operators.parsing import (
    parse_and_repartition,
    line_id,
    filter_lines_by_path,
    parse_lines,
    with_parsed_fields,
)
from pagetally.plans.ingest import append_dumps, iter_pending_batches
from pagetally.schema import DUMP_COLUMNS
from pagetally.sources.partitioned import PartitionedTable
from pagetally.sources.scratch import materialize, new_scratch_path
from pagetally.sources.store import open_store
from pagetally.sources.tables import read_table
from pagetally.sql_terms import IS_VALID_DUMP_PATH, COMMON_CTES

QUARANTINE_SCHEMA = "line_id bigint, file_path string, raw_line string, reason string"


def load_strict(lines: DataFrame, store_dir: str) -> DataFrame:
    """Append only the dumps in which every line has exactly four fields and none of them is null.

    Returns one row per file: its `status` (`loaded`, `bad_name` or `bad_lines`), its `line_count`,
    the number of `bad_lines` and the `loaded_rows` that it added to the store.
    """
    store = open_store(lines.sparkSession, store_dir).for_writing()
    validation_df = materialize(_validate_files(lines), "file-verdicts")
    valid_paths = [
        row.file_path
        for row in validation_df.filter(col("status") == "loaded").collect()
    ]
    append_dumps(
        store,
        parse_and_repartition(lines, valid_paths).filter(has_no_colon()),
        valid_paths,
    )
    return validation_df


def _validate_files(lines: DataFrame) -> DataFrame:
    status = (
        when(~has_valid_dump_name(), "bad_name")
        .when(col("bad_lines") > 0, "bad_lines")
        .otherwise("loaded")
    )
    # Keep blank lines but exclude them from the counts, so an all-blank file still gets a status.
    is_non_blank = has_text(col("raw_line"))
    return (
        with_parsed_fields(lines)
        .groupBy("file_path")
        .agg(
            count_if(is_non_blank).alias("line_count"),
            count_if(is_non_blank & _schema_violation().isNotNull()).alias("bad_lines"),
            count_if(is_non_blank & has_no_colon()).alias("articles"),
        )
        .select(
            "file_path",
            status.alias("status"),
            "line_count",
            "bad_lines",
            when(status == "loaded", col("articles")).otherwise(0).alias("loaded_rows"),
        )
    )


def _schema_violation() -> Column:
    """Return a parsed line's first violation of the four-column schema, or null if it is valid."""
    return (
        when(col("field_count") != len(DUMP_COLUMNS), "field_count")
        .when(isnull("lang"), "no_lang")
        .when(isnull("name"), "no_name")
        .when(isnull("views") | isnull("bytes"), "bad_count")
    )


def open_quarantine(spark: SparkSession, root: str) -> PartitionedTable:
    """Open the quarantine table, which holds rejected raw lines partitioned by `reason`."""
    return PartitionedTable(spark, root, QUARANTINE_SCHEMA, ["reason"])


def load_with_quarantine(
    lines: DataFrame, store_dir: str, quarantine_dir: str
) -> DataFrame:
    """Append valid lines to the store and invalid lines to the quarantine table.

    Lines with an invalid file name or a negative count are also quarantined. If `line_id` is
    missing, one is generated that is unique within the file. Returns per-file counts of lines
    `stored`, `dropped` for a colon in the title, and `quarantined`.

    Both tables skip files they have already recorded, so an interrupted load is safe to retry.
    """
    spark = lines.sparkSession
    store = open_store(spark, store_dir).for_writing()
    quarantine = open_quarantine(spark, quarantine_dir).for_writing()

    reason = coalesce(
        when(~has_valid_dump_name(), "bad_file_name"),
        _schema_violation(),
        when(least("views", "bytes") < 0, "negative_count"),
    )
    validated_df = parse_lines(lines.withColumn("line_id", line_id(lines))).withColumn(
        "reason", reason
    )
    is_valid = isnull("reason")
    # Valid lines keep only their file path and a flag, which compress to almost nothing, so one
    # scan of the dumps serves both the quarantine and the counts.
    line_results = materialize(
        validated_df.select(
            when(~is_valid, col("line_id")).alias("line_id"),
            "file_path",
            when(~is_valid, col("raw_line")).alias("raw_line"),
            "reason",
            when(is_valid, has_no_colon()).alias("is_article"),
        ),
        "line-outcomes",
    )
    counts = line_results.groupBy("file_path").agg(
        count_if("is_article").alias("stored"),
        count_if(~col("is_article")).alias("dropped"),
        count("reason").alias("quarantined"),
    )
    pending_files = counts.select("file_path").subtract(quarantine.updates.sources())
    if paths := [row.file_path for row in pending_files.collect()]:
        quarantine.append(
            filter_lines_by_path(line_results, paths).filter(~is_valid), sources=paths
        )
    for batch in iter_pending_batches(counts, store.updates):
        append_dumps(
            store,
            parse_and_repartition(lines, batch).filter(
                reason.isNull() & has_no_colon()
            ),
            batch,
        )
    return counts


def ingest_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of `data_dir` into a scratch store and return each file's result."""
    return load_strict(
        read_table(spark, data_dir, "dump_lines"), new_scratch_path(spark, "store")
    )


FILE_VALIDATION_SQL = f"""{COMMON_CTES},
files AS (
    SELECT file_path, {IS_VALID_DUMP_PATH} AS well_named, count(line_id) AS line_count,
        count(line_id) FILTER (len(fields) <> 4 OR lang IS NULL OR name IS NULL
                               OR views IS NULL OR bytes IS NULL) AS bad_lines,
        count(line_id) FILTER (NOT contains(name, ':')) AS articles
    FROM (SELECT DISTINCT file_path FROM dump_lines) LEFT JOIN dump_rows USING (file_path)
    GROUP BY file_path)
SELECT file_path,
    CASE WHEN NOT well_named THEN 'bad_name' WHEN bad_lines > 0 THEN 'bad_lines'
         ELSE 'loaded' END AS status,
    line_count, bad_lines, CASE WHEN status = 'loaded' THEN articles ELSE 0 END AS loaded_rows
FROM files
"""


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dumps in `data_dir` into a scratch store and return the quarantined lines."""
    quarantine_dir = new_scratch_path(spark, "quarantine")
    lines = read_table(spark, data_dir, "dump_lines")
    load_with_quarantine(lines, new_scratch_path(spark, "store"), quarantine_dir)
    return open_quarantine(spark, quarantine_dir).read()


QUARANTINED_LINES_SQL = f"""{COMMON_CTES}
SELECT line_id, file_path, raw_line,
    CASE WHEN NOT {IS_VALID_DUMP_PATH} THEN 'bad_file_name'
         WHEN len(fields) <> 4 THEN 'field_count'
         WHEN lang IS NULL THEN 'no_lang'
         WHEN name IS NULL THEN 'no_name'
         WHEN views IS NULL OR bytes IS NULL THEN 'bad_count'
         WHEN views < 0 OR bytes < 0 THEN 'negative_count' END AS reason
FROM dump_rows WHERE reason IS NOT NULL
"""
