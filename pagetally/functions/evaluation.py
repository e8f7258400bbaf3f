"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluated_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    Spark inlines a regular column's expression into each downstream filter or lambda that uses it,
    but cannot inline the output of a generator.
    """
    return explode(array(expr))
