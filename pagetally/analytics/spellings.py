"""Aggregate article views across title variants and redirects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, replace, struct

from pagetally.functions.evaluation import evaluated_once
from pagetally.functions.titles import has_no_colon, normalize_nfc, percent_decode
from pagetally.operators.graphs import resolve_redirects
from pagetally.operators.ranking import top_k
from pagetally.operators.totals import page_totals
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS, TOP_K
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql


def merged_spellings(rows: DataFrame) -> DataFrame:
    """Sum each article's views across the raw, percent-encoded and Unicode variants of its title.

    Each title is percent-decoded once, has spaces replaced with underscores and is normalized to
    NFC. Titles that then contain a colon are dropped. Normalization runs once per page, after
    aggregation. `spellings` is the number of variants.
    """
    return (
        _with_canonical_title(page_totals(rows), "name", "title")
        .filter(~col("title").contains(":"))
        .groupBy("lang", "title")
        .agg(count("*").alias("spellings"), F.sum("views").alias("views"))
    )


def _with_canonical_title(
    rows: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    decoded = replace(percent_decode(col(input_col)), lit(" "), lit("_"))
    return rows.withColumn(output_col, evaluated_once(decoded)).withColumn(
        output_col, evaluated_once(normalize_nfc(col(output_col)))
    )


def decoded_title_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time views per decoded title in `data_dir`."""
    return merged_spellings(read_table(spark, data_dir, "page_views"))


def _canonical_title_sql(input_col: str) -> str:
    decoded = f"""CASE WHEN regexp_full_match({input_col}, '([^%]|%[0-9A-Fa-f]{{2}})*')
        THEN try(url_decode(replace({input_col}, '+', '%2B'))) END"""
    return f"nfc_normalize(replace(coalesce({decoded}, {input_col}), ' ', '_'))"


MERGED_SPELLINGS_SQL = f"""{COMMON_CTES}
SELECT lang, title, count(*) AS spellings, sum(views)::BIGINT AS views
FROM (SELECT *, {_canonical_title_sql("name")} AS title FROM page_totals)
WHERE NOT contains(title, ':') GROUP BY lang, title
"""


def merged_redirects(rows: DataFrame, redirects: DataFrame) -> DataFrame:
    """Attribute each page's views to the final target of its redirect chain.

    `source_pages` counts the viewed pages that resolve to the target, and `max_steps` is the length
    of their longest chain. A page whose chain enters a cycle keeps its own views and is flagged as
    `looped`.
    """
    return (
        page_totals(rows)
        .join(resolve_redirects(redirects), list(PAGE_KEY), "left")
        .groupBy("lang", coalesce("destination", "name").alias("name"))
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("source_pages"),
            coalesce(F.max("steps"), lit(0)).alias("max_steps"),
            coalesce(bool_or("looped"), lit(False)).alias("looped"),
        )
    )


def redirect_resolved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time views per article in `data_dir`, with redirects resolved."""
    redirects = read_table(spark, data_dir, "page_redirects")
    return merged_redirects(read_table(spark, data_dir, "page_views"), redirects)


MERGED_REDIRECTS_SQL = f"""{COMMON_CTES},
forwards AS (SELECT * FROM page_redirects WHERE target_name IS NOT NULL),
ending AS (
    SELECT lang, name, target_name AS destination, 1::BIGINT AS steps FROM forwards f
    WHERE NOT EXISTS (FROM forwards n WHERE n.lang = f.lang AND n.name = f.target_name)
    UNION ALL
    SELECT f.lang, f.name, e.destination, e.steps + 1
    FROM forwards f JOIN ending e ON e.lang = f.lang AND e.name = f.target_name)
SELECT t.lang, coalesce(e.destination, t.name) AS name, sum(views)::BIGINT AS views,
    count(*) AS source_pages, max(coalesce(steps, 0)) AS max_steps,
    bool_or(f.name IS NOT NULL AND e.name IS NULL) AS looped
FROM page_totals t
LEFT JOIN forwards f ON f.lang = t.lang AND f.name = t.name
LEFT JOIN ending e ON e.lang = t.lang AND e.name = t.name
GROUP BY 1, 2
"""


def article_leaders(rows: DataFrame, redirects: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top `k` articles per language after merging title variants and redirects.

    An article whose views are split across titles can rank here but not in the standard report.
    Page titles and redirect sources and targets are canonicalized first, so a redirect applies to
    every variant. Articles whose resolved title contains a colon are excluded.
    """
    normalized = _with_canonical_title(page_totals(rows), "name", "name")
    articles = merged_redirects(normalized, _canonicalize_redirects(redirects)).filter(
        has_no_colon()
    )
    return top_k(articles.select(*REPORT_COLUMNS), k)


def _canonicalize_redirects(redirects: DataFrame) -> DataFrame:
    """Deduplicate redirects by canonical title, dropping those between variants of the same title.

    If variants have conflicting targets, prefer the redirect whose source is already canonical,
    then the first target in code point order.
    """
    normalized = _with_canonical_title(
        _with_canonical_title(redirects, "name", "title"), "target_name", "target"
    )
    preferred = F.min(struct(col("name") != col("title"), "target"))["target"]
    by_source = normalized.filter(col("title") != col("target")).groupBy(
        "lang", "title"
    )
    return materialize(
        by_source.agg(preferred).toDF(*PAGE_KEY, "target_name"), "canonical-redirects"
    )


def top_articles_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per language in `data_dir`, merging variants and redirects."""
    redirects = read_table(spark, data_dir, "page_redirects")
    return article_leaders(read_table(spark, data_dir, "page_views"), redirects)


ARTICLE_LEADERS_SQL = f"""{COMMON_CTES},
forwards AS (
    SELECT lang, title, first(target ORDER BY name <> title, target) AS target
    FROM (
        SELECT *, {_canonical_title_sql("name")} AS title, {_canonical_title_sql("target_name")} AS target
        FROM page_redirects)
    WHERE title <> target GROUP BY lang, title),
ending AS (
    SELECT lang, title, target AS destination FROM forwards f
    WHERE NOT EXISTS (FROM forwards n WHERE n.lang = f.lang AND n.title = f.target)
    UNION ALL
    SELECT f.lang, f.title, e.destination
    FROM forwards f JOIN ending e ON e.lang = f.lang AND e.title = f.target),
articles AS (
    SELECT t.lang, coalesce(destination, t.title) AS name, sum(views)::BIGINT AS views
    FROM (SELECT lang, {_canonical_title_sql("name")} AS title, views FROM page_totals) t
    LEFT JOIN ending e ON e.lang = t.lang AND e.title = t.title GROUP BY 1, 2)
SELECT *, {rank_sql("lang")} AS place FROM articles
WHERE NOT contains(name, ':') QUALIFY place <= 10
"""
