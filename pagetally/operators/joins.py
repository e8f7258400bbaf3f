"""Joins on nullable or skewed keys, such as the language."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 64 * 2**20

_NUM_SALT_BUCKETS = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `left.join(right, keys, how)` for inner and left joins, but with null-safe equality."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(right_keys[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table with null-safe equality.

    The lookup is broadcast if it is small enough; estimating its size costs one extra evaluation.
    Otherwise it is replicated for a salted join, which spreads skewed keys across many tasks.
    """
    (size_bytes,) = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= max_broadcast_bytes:
        return join_null_safe(df, broadcast(lookup), keys, how)
    salted_df = df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return join_null_safe(
        salted_df, salted_lookup.hint("merge"), (*keys, "salt"), how
    ).drop("salt")
