"""Row filters for dump rows and stored rows."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pagetally.functions.titles import has_no_colon
from pagetally.schema import DUMP_COLUMNS

PythonRule = Callable[[str | None, str | None, int | None, int | None], bool | None]
Rule = Column | str | PythonRule


def filter_rows(df: DataFrame, rule: Rule | None = None) -> DataFrame:
    """Keep the rows that satisfy `rule`; by default, those without a colon in the title.

    A rule is a column, a SQL condition, or a Python function of `(lang, name, views, bytes)`.
    The first two run in the JVM and are several times faster.
    """
    if rule is None:
        rule = has_no_colon()
    return df.where(
        rule if isinstance(rule, Column | str) else _evaluate_python_rule(rule)
    )


def keep_languages(df: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Keep the rows whose language code exactly matches one of `languages`."""
    return df.where(col("lang").isin(list(languages)))


def _evaluate_python_rule(rule: PythonRule) -> Column:
    """Evaluate the rule in an Arrow UDF, which unlike pandas keeps nullable 64-bit counts exact."""

    @arrow_udf("boolean")
    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array([bool(result) for result in map(rule, *values)], pa.bool_())

    return evaluate_batch(*DUMP_COLUMNS)
