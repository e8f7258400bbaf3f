"""Pre-load dump audits: file names, quote handling, title filters and redelivered hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat,
    count,
    lit,
    struct,
    when,
)

from pagetally.functions.dump_format import split_fields, typed_fields
from pagetally.functions.evaluation import evaluated_once
from pagetally.functions.stamps import (
    clock_hour,
    file_name,
    is_valid_hour,
    stamp_columns,
    has_valid_dump_name,
)
from pagetally.functions.titles import has_no_colon, lacks_prefixes, misses_pattern
from pagetally.operators.parsing import (
    parse_and_filter,
    get_latest_deliveries,
    filter_lines_by_path,
    parse_lines,
)
from pagetally.operators.totals import page_totals
from pagetally.schema import DUMP_COLUMNS, PAGE_KEY, STAMP_COLUMNS
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import (
    HAS_LINE_BREAK,
    HAS_LISTED_PREFIX,
    COMMON_CTES,
    typed_fields_sql,
)


def check_names(listing: DataFrame) -> DataFrame:
    """Validate each file name for loading and extract its timestamp parts and clock hour."""
    parts = stamp_columns(file_name())
    stamp_cols = [
        when(has_valid_dump_name(), digits).alias(part)
        for part, digits in parts.items()
    ]
    return listing.select(
        "file_path",
        file_name().alias("file_name"),
        has_valid_dump_name().alias("well_named"),
        *stamp_cols,
    ).withColumn("clock_hour", when(is_valid_hour(), clock_hour()))


def validate_dump_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every dump file name listed in `data_dir`."""
    return check_names(read_table(spark, data_dir, "dump_files"))


CHECKED_NAMES_SQL = f"""{COMMON_CTES}
SELECT file_path, split_part(file_path, '/', -1) AS file_name, year IS NOT NULL AS well_named,
    year, month, day, hour, clock_hour
FROM dump_files LEFT JOIN stamped_files USING (file_path)
"""


def quoting_differences(lines: DataFrame) -> DataFrame:
    """Return lines that parse differently with quoting disabled, with that parse in `literal_*`."""
    line = col("raw_line")
    literal_cols = {
        f"literal_{name}": value for name, value in typed_fields(col("fields")).items()
    }
    return (
        parse_lines(lines.filter(line.contains('"')))
        .withColumn("fields", evaluated_once(split_fields(line, quoting=False)))
        .withColumns(literal_cols)
        .filter(struct(*DUMP_COLUMNS) != struct(*literal_cols))
        .drop("field_count", "fields")
    )


def quote_handling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump lines in `data_dir` where quote handling drops quotes or counts."""
    lines = read_table(spark, data_dir, "dump_lines")
    return quoting_differences(lines).drop("file_path", "raw_line")


QUOTING_DIFFERENCES_SQL = f"""{COMMON_CTES}
SELECT line_id, lang, name, views, bytes, {typed_fields_sql("split(raw_line, ' ')", "literal_")}
FROM dump_rows
WHERE (lang, name, views, bytes)
    IS DISTINCT FROM (literal_lang, literal_name, literal_views, literal_bytes)
"""


def title_rule_verdicts(rows: DataFrame) -> DataFrame:
    """Count rows, titles and views per language and combination of the three filter results."""
    return (
        rows.filter(col("name").isNotNull())
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("row_count"), F.sum("views").alias("views"))
        .groupBy(
            "lang",
            has_no_colon().alias("colon_keeps"),
            misses_pattern().alias("pattern_keeps"),
            lacks_prefixes().alias("prefix_keeps"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("titles"),
            F.sum("views").alias("views"),
        )
    )


def compare_title_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the colon, pattern and prefix filters on the dumps in `data_dir`."""
    return title_rule_verdicts(parse_lines(read_table(spark, data_dir, "dump_lines")))


TITLE_RULE_VERDICTS_SQL = f"""{COMMON_CTES}
SELECT lang, NOT contains(name, ':') AS colon_keeps,
    NOT contains(name, ':') OR {HAS_LINE_BREAK} AS pattern_keeps,
    NOT {HAS_LISTED_PREFIX} AS prefix_keeps,
    count(*) AS row_count, count(DISTINCT name) AS titles, sum(views)::BIGINT AS views
FROM dump_rows WHERE name IS NOT NULL GROUP BY ALL
"""


def redelivery_differences(
    stored: DataFrame, lines: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return the pages that would be `added`, `removed` or `changed` by reloading stored hours.

    Only the store partitions matching the delivered timestamps are read.
    """
    latest_paths = [row.file_path for row in get_latest_deliveries(listing).collect()]
    delivered = materialize(
        page_totals(
            parse_and_filter(filter_lines_by_path(lines, latest_paths)), *STAMP_COLUMNS
        ),
        "deliveries",
    )
    stored = _filter_by_stamps(delivered, stored)
    delivered = _filter_by_stamps(stored, delivered)

    def tag_source(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(
            *STAMP_COLUMNS, *PAGE_KEY, "views", lit(is_new).alias("is_new")
        )

    is_new, views = col("is_new"), col("views")
    stored_views = F.sum(when(~is_new, views))
    new_views = F.sum(when(is_new, views))
    change_type = (
        when(bool_and(is_new), "added")
        .when(~bool_or(is_new), "removed")
        .when(~stored_views.eqNullSafe(new_views), "changed")
    )
    return (
        tag_source(stored, False)
        .unionByName(tag_source(delivered, True))
        .groupBy(*STAMP_COLUMNS, *PAGE_KEY)
        .agg(
            stored_views.alias("stored_views"),
            new_views.alias("new_views"),
            change_type.alias("difference"),
        )
        .filter(col("difference").isNotNull())
    )


def _filter_by_stamps(reference: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep rows whose timestamp is in `reference`, which has at most one timestamp per dump file."""
    stamp = concat(*STAMP_COLUMNS)
    reference_stamps = [
        value for (value,) in reference.select(stamp).distinct().collect()
    ]
    return rows.filter(stamp.isin(reference_stamps))


def diff_redelivered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the redelivered dumps in `data_dir` against the stored hours, page by page."""
    table_names = ("page_views", "dump_lines", "dump_files")
    return redelivery_differences(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


REDELIVERY_DIFFERENCES_SQL = f"""{COMMON_CTES},
delivered AS (
    SELECT {{year: year, month: month, day: day, hour: hour}} AS stamp, lang, name,
        sum(views)::BIGINT AS views
    FROM kept_rows SEMI JOIN latest_files USING (file_path) GROUP BY ALL),
stored AS (
    SELECT {{year: year, month: month, day: day, hour: hour}} AS stamp, lang, name,
        sum(views)::BIGINT AS views
    FROM page_views GROUP BY ALL)
SELECT unnest(coalesce(s.stamp, d.stamp)), coalesce(s.lang, d.lang) AS lang,
    coalesce(s.name, d.name) AS name, s.views AS stored_views, d.views AS new_views,
    CASE WHEN s.name IS NULL THEN 'added' WHEN d.name IS NULL THEN 'removed'
        WHEN s.views IS DISTINCT FROM d.views THEN 'changed' END AS difference
FROM (FROM stored SEMI JOIN delivered USING (stamp)) s
FULL JOIN (FROM delivered SEMI JOIN stored USING (stamp)) d
    ON s.stamp = d.stamp AND s.lang IS NOT DISTINCT FROM d.lang AND s.name = d.name
WHERE difference IS NOT NULL
"""
