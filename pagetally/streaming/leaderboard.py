"""Maintain an all-time leaderboard per language from a stream of hourly rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pagetally.operators.joins import join_lookup, join_null_safe
from pagetally.operators.ranking import top_k
from pagetally.operators.totals import page_totals
from pagetally.schema import PAGE_KEY, REPORT_COLUMNS, REPORT_SCHEMA, TOP_K
from pagetally.session import ROCKSDB_STATE_SETTINGS, defaults_for_block
from pagetally.sources.scratch import cached
from pagetally.sources.snapshots import SnapshotTable
from pagetally.streaming.batches import for_each_batch, is_first


def open_leaderboard(spark: SparkSession, root: str) -> SnapshotTable:
    """Open the published leaderboard table."""
    return SnapshotTable(spark, root, f"{REPORT_SCHEMA}, place bigint")


def start_leaderboard(
    rows: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    k: int = TOP_K,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the top `k` pages of each language after every batch of stored rows.

    The state store holds one total per page, in RocksDB unless the session overrides it. Each batch
    ranks only the previous leaderboard and the updated pages. If a negative correction lowers a
    ranked page's total, any page could overtake it, so its language is fully re-ranked from state.
    """
    table = open_leaderboard(rows.sparkSession, table_dir).for_writing()

    def publish_leaderboard(totals: DataFrame, batch_name: str) -> None:
        with cached(totals):
            # Fully evaluate even a replayed batch, because evaluation commits the state.
            totals.count()
            if table.updates.is_done(batch_name):
                return
            if not is_first(batch_name):
                totals = _get_candidate_totals(
                    table.read().drop("place"), totals, checkpoint_dir
                )
            table.replace(top_k(totals, k), batch_name)

    with defaults_for_block(rows.sparkSession, ROCKSDB_STATE_SETTINGS):
        return for_each_batch(
            page_totals(rows), publish_leaderboard, checkpoint_dir, interval, "update"
        )


def _get_candidate_totals(
    leaderboard: DataFrame, updates: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Return the current totals of all pages that could appear on the next leaderboard."""
    ranked_updates = join_null_safe(
        updates, leaderboard.withColumnRenamed("views", "before"), PAGE_KEY
    )
    langs_to_rerank = (
        ranked_updates.filter(col("views") < col("before")).select("lang").distinct()
    )
    if not langs_to_rerank.isEmpty():
        state = updates.sparkSession.read.format("statestore").load(checkpoint_dir)
        totals = state.select("key.*", "value.*").toDF(*REPORT_COLUMNS)
        unaffected = join_null_safe(leaderboard, langs_to_rerank, ["lang"], "left_anti")
        leaderboard = unaffected.unionByName(
            join_lookup(totals, langs_to_rerank, ["lang"], "left_semi")
        )
    return join_null_safe(leaderboard, updates, PAGE_KEY, "left_anti").unionByName(
        updates
    )
