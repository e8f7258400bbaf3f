"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pagetally.session import SKEW_JOIN_SETTINGS, defaults_for_block


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet created path below `<spark.checkpoint.dir>/pagetally/<application id>`."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/pagetally/{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and makes the result safe to join at any size. It is broadcast only
    if its files are below the broadcast threshold. Otherwise Spark uses a plain shuffle join,
    the only plan in which adaptive query execution (AQE) splits skewed partitions.
    """
    scratch_path = new_scratch_path(rows.sparkSession, label)
    with defaults_for_block(rows.sparkSession, SKEW_JOIN_SETTINGS):
        rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetally-"))
    return sc.getCheckpointDir()
