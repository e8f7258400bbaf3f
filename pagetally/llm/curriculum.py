"""Mix data sources using weights that change over the course of training.

The integral of a source's weight schedule gives its share of the budget, and the running integral
gives its cumulative demand for words. Its documents are concatenated in a seeded random order that
repeats every epoch. Each copy is scheduled where cumulative demand reaches its midpoint.

Everything runs in the JVM. Only the source table (one row per source) goes to a single partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    element_at,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pagetally.llm.corpus import Corpus, prepare_join_side
from pagetally.llm.tables import read_table
from pagetally.llm.text import word_count
from pagetally.sources.scratch import materialize

MAX_EPOCHS = 3
DOCUMENTS_PER_SHARD = 1024


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    `schedule` assigns a `source` a `weight` at a `progress` from 0 to 1. Weights are linearly
    interpolated between points, held constant outside them, and averaged at equal progress. Points
    with a null, a negative weight or an out-of-range progress are ignored; sources with no valid
    points are not sampled. The budget is `budget_share` of the total word count. Each target is
    capped at `max_epochs` times the source size, and the excess is redistributed by weight.

    Adds `size` (word count), the source's `source_size` and `target`, `positions` (the progress at
    each copy) and `taken` (total words across copies). Documents are never split, so a source
    misses its target by at most half a document. Null is treated as a separate source, and texts
    with no words are never sampled. See `pagetally.llm.corpus` for the handling of ids, duplicate
    rows, extra columns and empty tables.
    """
    corpus = Corpus(documents)
    source_key = _null_safe_source_key(corpus.column("source"))
    size = word_count("text").alias("size")
    sizes = materialize(corpus.rows.select("key", source_key, size), "document-sizes")
    source_totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / documents_per_shard).alias("shards"),
    )
    sources = source_totals.join(_integrate_schedule(schedule), "origin", "left")
    sources = prepare_join_side(
        _allocate_budget(sources, budget_share, max_epochs), "mix-sources"
    )
    offsets = _with_word_offsets(sizes, sources, seed)
    plan = offsets.select(
        "key", "size", "source_size", "target", _copy_positions().alias("positions")
    )
    return corpus.output(
        corpus.rows.join(materialize(plan, "mix-plan"), "key"),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        taken=col("size") * F.size("positions"),
        positions=col("positions"),
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per document copy, globally sorted by `position`."""
    copies = plan.withColumn("position", explode("positions"))
    return copies.drop("positions", "taken").orderBy("position", "doc_id")


def ramp_schedule(documents: DataFrame) -> DataFrame:
    """Build a linear ramp from a uniform mix, with mean weights cycling 1, 2, 3 by source name."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    sources = (
        documents.select("source").distinct().withColumn("average", (rank - 1) % 3 + 1)
    )
    start_weight = lit(2.0)
    points = create_map(
        lit(0.0), start_weight, lit(1.0), 2 * col("average") - start_weight
    )
    return sources.select("source", explode(points).alias("progress", "weight"))


def ramped_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mix plan for the ramp schedule, ordered by each document's first position."""
    documents = read_table(spark, data_dir, "documents")
    return (
        plan_mix(documents, ramp_schedule(documents))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
        .orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    )


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(source.alias("source")).alias("origin")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's total `weight` and linear `pieces`, with the integral `before` each."""
    points = (
        schedule.filter(col("progress").between(0, 1) & (col("weight") >= 0))
        .groupBy(
            _null_safe_source_key(col("source")),
            col("progress").cast("double").alias("start"),
        )
        .agg(avg("weight").cast("double").alias("weight"))
    )
    endpoint_weights = create_map(
        lit(0.0), min_by("weight", "start"), lit(1.0), max_by("weight", "start")
    )
    endpoints = points.groupBy("origin").agg(endpoint_weights.alias("ends"))
    source_window = Window.partitionBy("origin").orderBy("start")
    span = lead("start").over(source_window) - col("start")
    weight = col("weight")
    next_weight = lead("weight").over(source_window)
    return (
        points.union(endpoints.select("origin", explode("ends")))
        .withColumn("slope", try_divide(next_weight - weight, span))
        .withColumn("area", span * (weight + next_weight) / 2)
        .filter(col("area") > 0)
        .withColumn("before", F.sum("area").over(source_window) - col("area"))
        .withColumn("piece", struct("start", "before", "weight", "slope"))
        .groupBy("origin")
        .agg(
            F.sum("area").alias("weight"),
            sort_array(collect_list("piece")).alias("pieces"),
        )
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight with per-source caps, using single-pass water-filling.

    Sources reach their caps in order of cap-to-weight ratio. Capping a prefix of that order leaves
    a fill level (words per unit weight) for the rest; the correct prefix maximizes that level.
    """
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * max_epochs
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = budget_share * F.sum("source_size").over(full_window)
    capped_words = F.sum(cap).over(cap_window) - cap
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cap_window) + weight
    )
    fill_level = when(weight > 0, try_divide(budget - capped_words, remaining_weight))
    allocation = weight * coalesce(F.max("level").over(full_window), lit(0.0))
    return sources.withColumn("level", fill_level).withColumn(
        "target", least(cap, allocation)
    )


def _with_word_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add `ahead`, each document's word offset within its source, using a sharded prefix sum."""
    size = col("size")
    key_hash = xxhash64(lit(seed), "key")
    sharded = sizes.join(sources, "origin").withColumn(
        "shard", pmod(key_hash, col("shards"))
    )
    shard_offset = (
        F.sum(size).over(Window.partitionBy("origin").orderBy("shard")) - size
    )
    shards = (
        sharded.groupBy("origin", "shard")
        .agg(F.sum(size).alias("size"))
        .select("origin", "shard", shard_offset.alias("ahead"))
    )
    local_offset = (
        F.sum(size).over(Window.partitionBy("origin", "shard").orderBy(key_hash, "key"))
        - size
    )
    return sharded.join(shards, ["origin", "shard"]).withColumn(
        "ahead", col("ahead") + local_offset
    )


def _copy_positions() -> Column:
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    midpoint = col("ahead") + size / 2
    epochs = sequence(lit(0), ceil((target - midpoint) / source_size) - 1)
    positions = transform(
        epochs,
        lambda n: _invert_cumulative_demand((n * source_size + midpoint) / target),
    )
    return when((size > 0) & (midpoint < target), positions).otherwise(array())


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Invert cumulative demand, which is quadratic within each piece of the schedule."""
    demand = fraction * col("weight")
    piece = element_at(F.filter("pieces", lambda piece: piece["before"] <= demand), -1)
    residual = demand - piece["before"]
    final_weight = sqrt(
        greatest(piece["weight"] ** 2 + 2 * piece["slope"] * residual, lit(0.0))
    )
    elapsed = try_divide(2 * residual, piece["weight"] + final_weight)
    return piece["start"] + coalesce(elapsed, lit(0.0))
