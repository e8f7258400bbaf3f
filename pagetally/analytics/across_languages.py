"""Cross-language analytics. The main page is excluded because nearly every language has it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from pagetally.functions.numbers import desc_nulls_last_key
from pagetally.operators.graphs import connected_components
from pagetally.operators.ranking import top_k
from pagetally.operators.totals import page_totals, filter_positive_views
from pagetally.schema import MAIN_PAGE, PAGE_KEY, TOP_K
from pagetally.sources.scratch import materialize
from pagetally.sources.tables import read_table
from pagetally.sql_terms import COMMON_CTES, rank_sql


def _filter_comparable_pages(rows: DataFrame) -> DataFrame:
    return rows.filter(col("lang").isNotNull() & (col("name") != MAIN_PAGE))


def shared_titles(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return total views, top language and top-`k` appearances for each multi-language title."""
    totals = page_totals(_filter_comparable_pages(rows))
    top_k_counts = (
        top_k(totals, k).groupBy("name").agg(count("*").alias("top_ten_languages"))
    )
    return (
        totals.groupBy("name")
        .agg(
            count("*").alias("languages"),
            F.sum("views").alias("views"),
            min_by("lang", struct(desc_nulls_last_key("views"), "lang")).alias(
                "leading_lang"
            ),
        )
        .filter(col("languages") > 1)
        .join(top_k_counts, "name", "left")
        .fillna({"top_ten_languages": 0})
    )


def cross_language_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles in `data_dir` that appear in at least two languages."""
    return shared_titles(read_table(spark, data_dir, "page_views"))


SHARED_TITLES_SQL = f"""{COMMON_CTES},
placed AS (
    SELECT *, {rank_sql("lang")} AS place
    FROM page_totals WHERE lang IS NOT NULL AND name <> 'Main_Page')
SELECT name, count(*) AS languages, sum(views)::BIGINT AS views,
    first(lang ORDER BY placed.views DESC NULLS LAST, lang) AS leading_lang,
    count(*) FILTER (place <= 10) AS top_ten_languages
FROM placed GROUP BY name HAVING count(*) > 1
"""


def title_overlaps(rows: DataFrame) -> DataFrame:
    """Return the shared title count and Jaccard similarity for each overlapping language pair.

    To avoid a self-join on title, titles are counted per distinct language set. Each set is then
    exploded into language pairs, whose counts are partially aggregated before the shuffle.
    """
    language_sets = materialize(
        _filter_comparable_pages(filter_positive_views(rows))
        .select(*PAGE_KEY)
        .distinct()
        .groupBy("name")
        .agg(sort_array(collect_list("lang")).alias("languages"))
        .groupBy("languages")
        .agg(count("*").alias("titles")),
        "language-sets",
    )
    exploded = language_sets.select(
        "*", posexplode("languages").alias("index", "lang_a")
    )
    title_counts = exploded.groupBy("lang_a").agg(F.sum("titles").alias("titles_a"))
    remaining_langs = F.slice("languages", col("index") + 2, size("languages"))
    shared_count = col("shared_titles")
    union_count = col("titles_a") + col("titles_b") - shared_count
    return (
        exploded.select("lang_a", explode(remaining_langs).alias("lang_b"), "titles")
        .groupBy("lang_a", "lang_b")
        .agg(F.sum("titles").alias("shared_titles"))
        .join(title_counts, "lang_a")
        .join(title_counts.toDF("lang_b", "titles_b"), "lang_b")
        .select(
            "lang_a",
            "lang_b",
            shared_count,
            (shared_count / union_count).alias("jaccard"),
        )
    )


def language_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise title overlap between the languages in `data_dir`."""
    return title_overlaps(read_table(spark, data_dir, "page_views"))


TITLE_OVERLAPS_SQL = f"""{COMMON_CTES},
titles AS (
    SELECT lang, name, count(*) OVER (PARTITION BY lang) AS size
    FROM viewed_totals WHERE lang IS NOT NULL AND name <> 'Main_Page')
SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS shared_titles,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM titles a JOIN titles b ON a.name = b.name AND a.lang < b.lang
GROUP BY a.lang, b.lang, a.size, b.size
"""


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Drop links without a target, self-links, and links to or from a main page."""
    is_self_link = (col("lang") == col("to_lang")) & (col("name") == col("to_name"))
    return links.filter(
        (col("name") != MAIN_PAGE) & (col("to_name") != MAIN_PAGE) & ~is_self_link
    )


def assign_page_topics(links: DataFrame) -> DataFrame:
    """Assign each linked page a `topic` ID identifying its connected component."""
    links = filter_valid_links(links)
    endpoints = (
        links.select(*PAGE_KEY).union(links.select("to_lang", "to_name")).distinct()
    )
    # Materialize the generated IDs so they stay stable across recomputation.
    pages = materialize(
        endpoints.withColumn("vertex", monotonically_increasing_id()), "linked-pages"
    )
    edges = links.join(pages.toDF(*PAGE_KEY, "a"), list(PAGE_KEY)).join(
        pages.toDF("to_lang", "to_name", "b"), ["to_lang", "to_name"]
    )
    labeled = pages.join(connected_components(edges), "vertex")
    return labeled.select(*PAGE_KEY, col("component").alias("topic"))


def topic_totals(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Return page, language and view counts per topic, labeled by its most viewed page."""
    topic_pages = assign_page_topics(links).join(
        page_totals(filter_positive_views(rows)), list(PAGE_KEY), "left"
    )
    return (
        topic_pages.fillna({"views": 0})
        .groupBy("topic")
        .agg(
            F.min(struct(-col("views"), *PAGE_KEY)).alias("leader"),
            count("*").alias("pages"),
            count_distinct("lang").alias("languages"),
            F.sum("views").alias("views"),
        )
        .select("leader.lang", "leader.name", "pages", "languages", "views")
    )


def cross_language_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the views in `data_dir` by topic, across languages and differing titles."""
    links = read_table(spark, data_dir, "language_links")
    return topic_totals(read_table(spark, data_dir, "page_views"), links)
