"""Identify non-article pages by their language-specific namespace prefixes.

`prefixes` is a manually maintained lookup table of `lang`, `prefix` and `kind`. It is aggregated
into one small array per language, so the join does not fan out when several prefixes match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    exists,
    get,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from pagetally.functions.titles import has_no_colon, lacks_prefixes
from pagetally.operators.joins import join_lookup
from pagetally.operators.parsing import parse_lines
from pagetally.operators.ranking import top_k
from pagetally.operators.totals import page_totals
from pagetally.schema import REPORT_COLUMNS, TOP_K
from pagetally.sources.tables import read_table
from pagetally.sql_terms import HAS_LISTED_PREFIX, COMMON_CTES, rank_sql


def _with_namespace_prefixes(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add `listed`: the prefixes of the row's language, longest first; null if it has none."""
    entry = struct(
        (-length("prefix")).alias("shortness"),
        coalesce("kind", lit("other")).alias("kind"),
        "prefix",
    )
    prefix_lookup = prefixes.groupBy("lang").agg(
        sort_array(collect_set(entry)).alias("listed")
    )
    return join_lookup(
        rows.filter(col("name").isNotNull()), prefix_lookup, ["lang"], "left"
    )


def _matches_prefix(entry: Column) -> Column:
    return col("name").startswith(entry["prefix"])


def filter_articles(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Drop titles with a namespace prefix of their language, using English ones if it has none.

    Unlike the colon filter, this keeps real articles such as `Alien:_Saga`.
    """
    is_article = coalesce(~exists("listed", _matches_prefix), lacks_prefixes())
    return (
        _with_namespace_prefixes(rows, prefixes)
        .filter(is_article)
        .select(*rows.columns)
    )


def top_articles(rows: DataFrame, prefixes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` articles per language, checking prefixes once per aggregated page."""
    return top_k(filter_articles(page_totals(rows), prefixes), k).select(
        *REPORT_COLUMNS
    )


def top_pages_local_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top ten pages in the dumps, excluding its non-article namespaces."""
    rows = parse_lines(read_table(spark, data_dir, "dump_lines"))
    return top_articles(rows, read_table(spark, data_dir, "namespace_prefixes"))


TOP_ARTICLES_SQL = f"""{COMMON_CTES},
totals AS (
    SELECT lang, name, sum(views)::BIGINT AS views
    FROM dump_rows WHERE name IS NOT NULL GROUP BY ALL)
SELECT * FROM totals t
WHERE NOT EXISTS (FROM namespace_prefixes p WHERE p.lang = t.lang AND starts_with(name, prefix))
    AND (EXISTS (FROM namespace_prefixes p WHERE p.lang = t.lang) OR NOT {HAS_LISTED_PREFIX})
QUALIFY {rank_sql("lang")} <= 10
"""


def traffic_by_kind(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Count rows and views per language and page `kind`, determined by longest prefix match.

    An unmatched title is classified as `article`, or `unlisted` if it contains a colon.
    """
    kind = coalesce(
        get(F.filter("listed", _matches_prefix), 0)["kind"],
        when(has_no_colon(), "article").otherwise("unlisted"),
    )
    return (
        _with_namespace_prefixes(rows, prefixes)
        .groupBy("lang", kind.alias("kind"))
        .agg(count("*").alias("row_count"), F.sum("views").alias("views"))
    )


def namespace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unfiltered dump traffic by page kind to show what the title filters discard."""
    rows = parse_lines(read_table(spark, data_dir, "dump_lines"))
    return traffic_by_kind(rows, read_table(spark, data_dir, "namespace_prefixes"))


TRAFFIC_BY_KIND_SQL = f"""{COMMON_CTES},
kinds AS (
    SELECT r.lang, views, CASE WHEN prefix IS NOT NULL THEN coalesce(p.kind, 'other')
        WHEN contains(name, ':') THEN 'unlisted' ELSE 'article' END AS kind
    FROM dump_rows r LEFT JOIN namespace_prefixes p ON p.lang = r.lang AND starts_with(name, prefix)
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY length(prefix) DESC, coalesce(p.kind, 'other')) = 1)
SELECT lang, kind, count(*) AS row_count, sum(views)::BIGINT AS views FROM kinds GROUP BY ALL
"""
