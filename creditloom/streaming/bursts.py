"""Streaming detection of transaction bursts, an indicator of bot activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds

from creditloom.operators.sessions import (
    to_intervals,
    merge_intervals,
    summarise_sessions,
)
from creditloom.operators.signals import RAPID_GAP_SECONDS
from creditloom.sources.history import clean_history
from creditloom.storage.keyed import Lookup, UpsertTable
from creditloom.storage.scratch import broadcast_if_small, checkpoint
from creditloom.streaming.job import StreamJob


class BurstSessions(StreamJob):
    """Detects sessions of two or more transactions, using `RAPID_GAP_SECONDS` as the session gap.

    Spark's session windows drop rows older than the watermark. Here a late row may extend or merge
    sessions of any age, so single-row sessions and per-session action counts are stored as well.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_schema = "wallet string, first_ts timestamp"
        actions_schema = f"{key_schema}, action string, transactions bigint"
        sessions_schema = f"{key_schema}, last_ts timestamp, transactions bigint, unique_actions bigint"
        self.actions = UpsertTable(
            spark,
            f"{folder}/session_actions",
            actions_schema,
            ["wallet", "first_ts", "action"],
        )
        self.table = UpsertTable(
            spark, f"{folder}/sessions", sessions_schema, ["wallet", "first_ts"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_history(stream).select("wallet", "action", "ts")

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        new_intervals = to_intervals(rows)
        wallets = Lookup(new_intervals, "wallet")
        keys = self.table.keys
        candidate_keys = checkpoint(
            _sessions_near(self.table.unmerged(wallets), new_intervals).select(keys)
        )
        nearby_sessions = checkpoint(
            self.table.rows_of(candidate_keys, wallets).select(*keys, "last_ts")
        )
        nearby_actions = checkpoint(
            self.actions.rows_of(candidate_keys, wallets, batch).join(
                nearby_sessions, keys
            )
        )
        merged = checkpoint(merge_intervals(nearby_actions.unionByName(new_intervals)))
        row_count = merged.count()
        self.actions.upsert(
            merged.drop("last_ts"), batch, replacing=nearby_actions, row_count=row_count
        )
        self.table.upsert(
            summarise_sessions(merged),
            batch,
            replacing=nearby_sessions,
            row_count=row_count,
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("transactions >= 2")


def _sessions_near(sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Return the stored sessions within `RAPID_GAP_SECONDS` of the time range of their wallet's new rows."""
    spans = new_intervals.groupBy(col("wallet").alias("span_wallet")).agg(
        (unix_seconds(F.min("first_ts")) - RAPID_GAP_SECONDS).alias("span_start"),
        (unix_seconds(F.max("last_ts")) + RAPID_GAP_SECONDS).alias("span_end"),
    )
    overlaps_span = expr(
        "wallet = span_wallet AND unix_seconds(last_ts) >= span_start AND unix_seconds(first_ts) <= span_end"
    )
    return sessions.join(
        broadcast_if_small(checkpoint(spans)), overlaps_span, "left_semi"
    )
