"""Helpers for building small test inputs and inspecting job output."""

import gzip
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagetally.schema import STORE_SCHEMA
from pagetally.sources.store import open_store
from pagetally.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}

TWO_HOUR_DUMPS = {
    "pagecounts-20120101-000000.gz": [
        "en Main_Page 100 1000",
        "en Comet 60 600",
        "en Harbor 70 700",
        "en Special:Search 500 5000",
        "en 404_error/x 40 400",
        "de Spezial:Suche 300 3000",
        "de Berlin 20 200",
        "en.b Main_Page 7 70",
    ],
    "pagecounts-20120101-010000.gz": [
        "en Main_Page 150 1500",
        "en Comet 60 600",
        "en Paris,_Texas 80 800",
        "de Berlin 5 50",
        "de Hamburg 25 250",
    ],
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = STORE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def at(hours: int) -> datetime:
    """Return the timestamp `hours` hours after 2012-01-01 00:00."""
    return datetime(2012, 1, 1) + timedelta(hours=hours)


def view(
    name: str, hours: int, views: int | None, lang: str | None = "en", size=0
) -> tuple:
    """Build a row in the store schema, timestamped `hours` hours after 2012-01-01 00:00."""
    return (lang, name, views, size, *f"{at(hours):%Y %m %d %H0000}".split())


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_store(spark: SparkSession, store_dir: str, rows: Iterable[tuple]) -> None:
    open_store(spark, store_dir).for_writing().append(make_df(spark, rows))


def write_dumps(folder: Path, dumps: Mapping[str, list[str]]) -> list[str]:
    for name, lines in dumps.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    return [str(folder / name) for name in dumps]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def read_visible_files(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under `folder`, keyed by relative path."""
    paths = (
        path.relative_to(folder)
        for path in sorted(Path(folder).rglob("*"))
        if path.is_file()
    )
    return {
        str(path): (folder / path).read_bytes()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def count_files_per_folder(folder: str | Path) -> Counter:
    return Counter(str(Path(path).parent) for path in read_visible_files(folder))


def read_single_file_lines(folder: str | Path) -> list[str]:
    """Return the lines of the only non-hidden file under `folder`."""
    (content,) = read_visible_files(folder).values()
    return content.decode().splitlines()
