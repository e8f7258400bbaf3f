"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

With a row per document and a column per shingle, the product of the incidence matrix and its
transpose holds the overlap of every pair. The following optimizations use set-size bounds to skip
parts of that product, without introducing false negatives:

1. Deduplication: identical rows are multiplied once.
2. Overlap filter: a row of `n` shingles is dropped if fewer than `threshold * n` occur elsewhere.
3. Equivalent rows (same size, differing only in shingles unique to each row) are also multiplied
   once. This reduces any number of documents generated from a template to a few rows.
4. Prefix and length filters: with shingles sorted rarest first, linked rows share a shingle before
   either has fewer than the required overlap left. A row is routed only to blocks with a matching
   prefix shingle and a compatible set size.

Similar rows are grouped into blocks of bounded size, and each candidate block pair is a tile
processed by one task. Document pairs exist only within a tile, which emits link counts and a
spanning forest.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.shingles import count_shared_shingles, shingle_set, shingle_summary
from pagetally.llm.tables import read_table
from pagetally.llm.tiles import aggregate_tile_links
from pagetally.operators.graphs import connected_components
from pagetally.sources.scratch import materialize

NGRAM = 5
THRESHOLD = 0.75
BLOCK_ROWS = 1024

# Rows with more shingles than this count as multiple rows when sizing blocks.
_SHINGLES_PER_ROW = 1024
_LINKS_SCHEMA = "key bigint, root bigint, links bigint"


def jaccard_join(
    documents: DataFrame,
    ngram: int = NGRAM,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link documents whose `ngram`-word shingle sets have Jaccard similarity >= `threshold`.

    Adds `n_shingles`, `component_id` (the smallest id in the connected component), `n_links` (the
    number of other documents linked directly) and `is_first` (true for one document per component).

    ASCII letters are lowercased. Texts shorter than `ngram` form a single shingle, and null or
    blank texts are never linked. `component_id` is null only if every id in the component is null.
    Duplicate rows link to each other. See `pagetally.llm.corpus` for the handling of duplicate
    rows, extra columns and empty tables.
    """
    if ngram < 1 or not 0 < threshold <= 1:
        raise ValueError("ngram must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    corpus = Corpus(documents)
    members = _group_identical_sets(corpus, ngram)
    matrix = _filter_candidate_sets(corpus.texts, members, ngram, ratio)
    prefixes = _group_equivalent_rows(_compute_prefixes(matrix, ratio))
    routes = _routes(
        _assign_blocks(prefixes.filter(col("key") == col("root")), block_rows), ratio
    )

    def multiply_tile(tile: pa.Table) -> pa.Table:
        return aggregate_tile_links(tile, ratio)

    tiles = matrix.select("key", "shingles").join(routes, "key").groupBy("low", "high")
    links = materialize(tiles.applyInArrow(multiply_tile, _LINKS_SCHEMA), "tile-links")
    links = links.unionByName(
        materialize(_equivalent_row_links(prefixes, links), "twin-links")
    )
    return corpus.output(
        corpus.rows.join(_assign_components(members, links), "key"),
        n_shingles=col("size"),
        component_id=col("first_id"),
        n_links=col("links"),
        is_first=col("key") == col("first"),
    )


def drop_near_duplicates(
    documents: DataFrame, ngram: int = NGRAM, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each component of `jaccard_join`, with its columns unchanged."""
    corpus = Corpus(documents)
    joined = jaccard_join(
        corpus.texts.withColumnRenamed("key", "doc_id"), ngram, threshold
    )
    duplicate_keys = joined.filter(~col("is_first")).select(col("doc_id").alias("key"))
    return corpus.output(
        corpus.rows.join(
            prepare_join_side(duplicate_keys, "near-duplicates"), "key", "anti"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count, component id and link count."""
    joined = jaccard_join(read_table(spark, data_dir, "documents"))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def _meets_ratio(part: Column | str, ratio: Fraction, total: Column | str) -> Column:
    part, total = (
        col(count) if isinstance(count, str) else count for count in (part, total)
    )
    return (
        part.cast("bigint") * ratio.denominator
        >= total.cast("bigint") * ratio.numerator
    )


def _group_identical_sets(corpus: Corpus, ngram: int) -> DataFrame:
    """Group identical shingle sets, returning `size`, `leader`, `leader_id` and `copies` per key."""
    sets = corpus.rows.select(
        "key", "doc_id", shingle_summary("text", ngram).alias("set")
    )
    sets = materialize(sets.select("key", "doc_id", "set.*"), "shingle-sets")
    groups = sets.groupBy("digest").agg(
        F.min("key").alias("leader"),
        F.min("doc_id").alias("leader_id"),
        F.count("*").alias("copies"),
    )
    groups = prepare_join_side(groups.filter(col("copies") > 1), "equal-sets")
    return sets.join(groups, "digest", "left").select(
        "key",
        "size",
        coalesce("leader", "key").alias("leader"),
        coalesce("leader_id", "doc_id").alias("leader_id"),
        coalesce("copies", lit(1)).alias("copies"),
    )


def _filter_candidate_sets(
    texts: DataFrame, members: DataFrame, ngram: int, ratio: Fraction
) -> DataFrame:
    """Return the `shingles` of distinct sets that overlap enough with the rest of the corpus."""
    is_leader = col("key") == col("leader")
    (n_shingles,) = members.filter(is_leader).agg(F.sum("size")).first()
    distinct_texts = texts.join(
        prepare_join_side(members.filter(~is_leader).select("key"), "copies"),
        "key",
        "anti",
    )
    candidates = (
        count_shared_shingles(distinct_texts, ngram, n_shingles or 0)
        .join(members, "key")
        .filter(_meets_ratio("shared", ratio, "size"))
    )
    candidate_texts = texts.join(
        prepare_join_side(candidates.select("key", "copies"), "hopeful-sets"), "key"
    )
    return materialize(
        candidate_texts.select(
            "key", "copies", shingle_set("text", ngram).alias("shingles")
        ),
        "incidence",
    )


def _compute_prefixes(matrix: DataFrame, ratio: Fraction) -> DataFrame:
    """Compute each row's `prefix` (rare shingles that any match must overlap) and `family`.

    `family` is a blocking key that similar rows tend to share: the maximum hash from the last
    prefix shingle onward. Equivalent rows have the same `likeness` signature, and `twins_link`
    indicates whether their similarity to each other meets the threshold.
    """
    entries = matrix.withColumn("size", size("shingles")).select(
        "key", "size", explode("shingles").alias("shingle")
    )
    frequencies = entries.groupBy("shingle").count().filter(col("count") > 1)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = col("shared")
    overlap = size("shared")
    prefix = F.filter(
        shared, lambda _, index: _meets_ratio(overlap - index, ratio, "size")
    )
    prefixes = (
        entries.join(materialize(frequencies, "shingle-frequencies"), "shingle")
        .groupBy("key", "size")
        .agg(rarest_first.alias("shared"))
        .filter(_meets_ratio(overlap, ratio, "size"))
        .withColumn("prefix", prefix)
        .withColumn("family", array_max(F.slice(shared, size("prefix"), overlap)))
        .withColumn(
            "likeness", struct("size", "family", xxhash64(shared).alias("hash"))
        )
        .withColumn(
            "twins_link", _meets_ratio(overlap, ratio, 2 * col("size") - overlap)
        )
    )
    return materialize(
        prefixes.drop("shared").join(matrix.select("key", "copies"), "key"), "prefixes"
    )


def _group_equivalent_rows(prefixes: DataFrame) -> DataFrame:
    """Add each equivalence group's representative key (`root`) and document count (`documents`)."""
    groups = prefixes.groupBy("likeness").agg(
        F.min("key").alias("root"),
        F.sum("copies").alias("documents"),
        F.count("*").alias("twins"),
    )
    joined = prefixes.join(
        prepare_join_side(groups.filter(col("twins") > 1), "twins"), "likeness", "left"
    )
    return joined.withColumns(
        {"root": coalesce("root", "key"), "documents": coalesce("documents", "copies")}
    )


def _equivalent_row_links(prefixes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Count links the tiles omit: those among equivalent rows and those inherited from the root."""
    root_links = tile_links.groupBy(col("key").alias("root")).agg(
        F.sum("links").alias("outer")
    )
    group_links = when(col("twins_link"), col("documents") - col("copies"))
    inherited_links = when(col("key") != col("root"), col("outer"))
    return (
        prefixes.filter(isnotnull("twins"))
        .join(materialize(root_links, "root-links"), "root", "left")
        .select(
            "key",
            "root",
            (zeroifnull(group_links) + zeroifnull(inherited_links)).alias("links"),
        )
        .filter(col("links") > 0)
    )


def _assign_blocks(prefixes: DataFrame, block_rows: int) -> DataFrame:
    """Assign a `block` per `family`, salting large families across multiple blocks."""
    weighted_row_count = F.sum(greatest(col("size") / _SHINGLES_PER_ROW, lit(1)))
    families = prefixes.groupBy("family").agg(
        ceil(weighted_row_count / block_rows).alias("blocks")
    )
    large_families = prepare_join_side(
        families.filter(col("blocks") > 1), "large-families"
    )
    salt = pmod(xxhash64("key"), coalesce("blocks", lit(1)))
    return prefixes.join(large_families, "family", "left").withColumn(
        "block", xxhash64("family", salt)
    )


def _routes(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Map each row to the tiles (`low`, `high` block pairs) where it may have a match."""
    postings = blocks.withColumn("shingle", explode("prefix"))
    block_stats = postings.groupBy("shingle", col("block").alias("other")).agg(
        F.count("*").alias("rows"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    return (
        postings.join(materialize(block_stats, "prefix-holders"), "shingle")
        .filter((col("block") != col("other")) | (col("rows") > 1))
        .filter(
            _meets_ratio("largest", ratio, "size")
            & _meets_ratio("size", ratio, "smallest")
        )
        .select(
            "key",
            "documents",
            "block",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .distinct()
    )


def _assign_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each key's `size` and `links`, with its component's `first` key and `first_id`."""
    labels = connected_components(
        links.select(col("key").alias("a"), col("root").alias("b"))
    )
    linked_sets = materialize(
        links.groupBy("key")
        .agg(F.sum("links").alias("links"))
        .join(labels.withColumnRenamed("vertex", "key"), "key")
        .join(members.select("key", "leader_id"), "key"),
        "linked-sets",
    )
    components = linked_sets.groupBy("component").agg(
        F.min("key").alias("first"), F.min("leader_id").alias("first_id")
    )
    leaders = linked_sets.join(
        materialize(components, "components"), "component"
    ).select(col("key").alias("leader"), "links", "first", "first_id")
    return members.join(
        materialize(leaders, "linked-leaders"), "leader", "left"
    ).select(
        "key",
        "size",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        coalesce("first", "leader").alias("first"),
        coalesce("first_id", "leader_id").alias("first_id"),
    )
