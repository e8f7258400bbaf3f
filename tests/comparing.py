"""Compare Spark results with DuckDB query results over the same data directory."""

import io
import math
import os
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetally.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float values, so rounding errors cannot affect the order."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_type_category(t) for t in actual.schema.types] == [
        _type_category(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _type_category(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_category(data_type.value_type)}>"
    return str(data_type)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
