"""Redirect resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized in the shared scratch directory, so plans stay short and losing an
executor only recomputes its part of one iteration. Neighbors are never collected into lists, so
high-degree vertices do not create oversized tasks.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from pagetally.schema import PAGE_KEY
from pagetally.sources.scratch import materialize


def resolve_redirects(redirects: DataFrame) -> DataFrame:
    """Return each redirect's final `destination` and the number of `steps` to reach it.

    A page whose chain leads into a cycle is marked `looped` and resolves to itself in 0 steps.

    Pointer jumping doubles the distance covered in each iteration. A terminating chain has a page
    at every distance from its end, so once an iteration resolves no new page, all remaining chains
    lead into cycles.
    """
    hops = redirects.filter(col("target_name").isNotNull()).select(
        *PAGE_KEY,
        col("target_name").alias("target"),
        lit(1).cast("bigint").alias("steps"),
        lit(False).alias("arrived"),
    )
    is_resolved = col("arrived")
    unresolved_count = None
    while True:
        hops = materialize(
            hops.filter(is_resolved).unionByName(_pointer_jump(hops)), "redirect-hops"
        )
        previous_count = unresolved_count
        unresolved_count = hops.filter(~is_resolved).count()
        if unresolved_count in (0, previous_count):
            break
    return hops.select(
        *PAGE_KEY,
        when(is_resolved, col("target")).otherwise(col("name")).alias("destination"),
        when(is_resolved, col("steps")).otherwise(0).alias("steps"),
        (~is_resolved).alias("looped"),
    )


def _pointer_jump(hops: DataFrame) -> DataFrame:
    next_hops = hops.select(
        "lang",
        col("name").alias("target"),
        struct("target", "steps", "arrived").alias("next"),
    )
    return (
        hops.filter(~col("arrived"))
        .join(next_hops, ["lang", "target"], "left")
        .select(
            *PAGE_KEY,
            coalesce("next.target", "target").alias("target"),
            (col("steps") + coalesce("next.steps", lit(0))).alias("steps"),
            coalesce("next.arrived", lit(True)).alias("arrived"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` that has a neighbor with its `component`. Edges are bigints `a`, `b`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the first
    vertex of its neighborhood in a pseudo-random order, shrinking the graph by a constant factor.
    """
    contractions = []
    edges = materialize(_deduplicate_edges(edges), "edges")
    for seed in count():
        representatives = materialize(_select_representatives(edges, seed), "leaders")
        contractions.append(representatives)
        edges = materialize(
            _deduplicate_edges(_relabel_edges(edges, representatives)), "edges"
        )
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = representatives.join(
            labels.toDF("leader", "later"), "leader", "left"
        ).select("vertex", coalesce("later", "leader").alias("leader"))
    return labels.toDF("vertex", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return normalized_edges.filter(col("a") != col("b")).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex_col: str) -> Column:
        return xxhash64(lit(seed), vertex_col)

    min_endpoint = when(hash_vertex("a") < hash_vertex("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("vertex"), min_endpoint.alias("candidate")
        )
        .groupBy("vertex")
        .agg(min_by("candidate", hash_vertex("candidate")).alias("leader"))
    )


def _relabel_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(representatives.toDF(endpoint, "leader"), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
