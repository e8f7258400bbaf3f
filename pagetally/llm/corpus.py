"""Shared helpers for assigning row keys to documents and joining operator results back.

Operators work on narrow tables of keys and hashes, and join back to the text only at the end.
All operators follow these conventions:

- Every row is a document, so duplicate rows count as exact duplicate documents.
- Documents are ordered by `doc_id`, nulls last. Ties are broken deterministically.
- Extra columns pass through, except that a result column replaces one with the same name.
- Each text is processed in full by a single task, regardless of its length.
- Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    isnull,
    monotonically_increasing_id,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pagetally.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
BATCH_BYTES = 3 * 2**20

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


class Corpus:
    """Documents with a unique bigint `key` that increases in document order.

    `rows` contains `key`, `doc_id` and `text`, plus the other columns under internal aliases.
    """

    def __init__(self, documents: DataFrame) -> None:
        configure_arrow_batch_size(documents.sparkSession)
        self._names = _column_aliases(documents, ("doc_id", "text"))
        self.rows = _with_keys(documents.toDF(*self._names))

    @property
    def texts(self) -> DataFrame:
        """The `key` and `text` columns of `rows`."""
        return self.rows.select("key", "text")

    def column(self, name: str) -> Column:
        """Look up a column of `rows` by its original name, ignoring case."""
        aliases = {original.lower(): alias for alias, original in self._names.items()}
        return col(aliases[name.lower()])

    def joined(self, results_df: DataFrame) -> DataFrame:
        """Left-join `rows` to `results_df`, which has one row per key for a small set of keys."""
        return self.rows.join(prepare_join_side(results_df, "findings"), "key", "left")

    def output(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns."""
        input_columns = [
            results.pop(name.lower(), col(alias)).alias(name)
            for alias, name in self._names.items()
        ]
        return df.select(
            *input_columns, *(value.alias(name) for name, value in results.items())
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The setting is not restored, because results are evaluated lazily after the operator returns.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def prepare_join_side(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if it fits the size limit.

    Otherwise it goes through a shuffle join whose skewed keys adaptive query execution can split.
    """
    df = materialize(df, label)
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({name: col(temp_name)[name] for name in field_names}).drop(
        temp_name
    )


def protect_extra_columns(
    documents: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Alias extra columns to avoid name collisions; return the DataFrame and a restore function."""
    aliases = _column_aliases(documents, _DOCUMENT_COLUMNS)
    return documents.toDF(*aliases), lambda df: df.select(*aliases).toDF(
        *aliases.values()
    )


def _column_aliases(
    documents: DataFrame, known_columns: tuple[str, ...]
) -> dict[str, str]:
    """Map internal aliases to original column names. `known_columns` are only lowercased."""
    return {
        name.lower() if name.lower() in known_columns else f"given_{index}": name
        for index, name in enumerate(documents.columns)
    }


def _with_keys(df: DataFrame) -> DataFrame:
    """Use unique, non-null integer ids as `key`, or else generate and materialize surrogate keys."""
    invalid_ids = (
        df.groupBy("doc_id").count().filter(isnull("doc_id") | (col("count") > 1))
    )
    if (
        isinstance(df.schema["doc_id"].dataType, IntegralType)
        and invalid_ids.count() == 0
    ):
        return df.withColumn("key", col("doc_id").cast("bigint"))
    row_hash = xxhash64(to_json(struct(*df.columns)))
    # The temporary key avoids skew by letting the sort spread duplicate rows across partitions.
    sorted_df = df.withColumn("key", monotonically_increasing_id()).orderBy(
        asc_nulls_last("doc_id"), row_hash, "key"
    )
    return materialize(
        sorted_df.withColumn("key", monotonically_increasing_id()), "numbered"
    )
