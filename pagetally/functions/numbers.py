"""Integer arithmetic that stays exact over the whole range of 64-bit counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    call_function,
    col,
    isnull,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

# Euclid's algorithm needs at most this many steps for 64-bit numbers.
_MAX_GCD_STEPS = 92


def decimal_multiply(count: Column | str, factor: float) -> Column:
    """Multiply a count using decimal arithmetic to avoid bigint overflow."""
    column = col(count) if isinstance(count, str) else count
    return column.cast("decimal(19,0)") * lit(factor).cast("decimal(18,6)")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that `/` applies."""
    return call_function("div", dividend, lit(divisor))


def overflow_safe_sum(column: str) -> Column:
    """Sum without 64-bit overflow. Summing 32-bit halves as bigints is far faster than decimals."""
    high = F.sum(shiftright(column, 32))
    low = F.sum(col(column).bitwiseAND(2**32 - 1))
    return high.cast("decimal(19,0)") * 2**32 + low


def desc_nulls_last_key(count: Column | str) -> Column:
    """Build a `min_by` sort key that orders counts descending, with nulls last."""
    return struct(isnull(count).alias("missing"), bitwise_not(count).alias("reversed"))


def greatest_common_divisor(counts: Column) -> Column:
    """Return the greatest common divisor of an array of positive bigints."""

    def euclid_step(pair: Column, _: Column) -> Column:
        return when(pair[1] == 0, pair).otherwise(array(pair[1], pair[0] % pair[1]))

    def gcd(a: Column, b: Column) -> Column:
        steps = sequence(lit(1), lit(_MAX_GCD_STEPS))
        return aggregate(steps, array(a, b), euclid_step)[0]

    return aggregate(counts, lit(0).cast("bigint"), gcd)
