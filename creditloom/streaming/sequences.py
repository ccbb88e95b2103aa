"""Streaming jobs that compute order-dependent results from transactions that may arrive out of order."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from creditloom.frames import union_all
from creditloom.functions.score_ranges import score_segment
from creditloom.functions.times import utc_date
from creditloom.operators.ordered_groups import OrderedGroups, get_group_limit
from creditloom.operators.rules import rule_scores, score_totals
from creditloom.operators.signals import (
    HEALTHY_CYCLE,
    healthy_cycles,
    apply_per_timeline,
    with_day,
    with_signals,
)
from creditloom.operators.totals import (
    BASIC_TOTALS,
    SEQUENCE_TOTALS,
    merge_partial_totals,
    row_aggregates,
)
from creditloom.sources.history import clean_history
from creditloom.sources.tables import TRANSACTION_SCHEMA
from creditloom.storage.keyed import HistoryTable, Lookup, UpsertTable
from creditloom.storage.scratch import broadcast_if_small, checkpoint
from creditloom.streaming.job import StreamJob

# Gaps, repeats and cycles look back at most this many rows, and therefore at most this many active days.
_LOOKBACK_ROWS = len(HEALTHY_CYCLE) - 1
# Up to this many transactions, recomputing a wallet's full history is cheaper than maintaining it per day.
SHORT_HISTORY_THRESHOLD = 1_000


class RecomputeScope(NamedTuple):
    """The wallets and days whose signals a batch may have changed, and the rows needed to recompute them.

    `transactions` also includes lookback rows before those days, for which `is_revised` is false.
    """

    wallets: Lookup
    days: DataFrame
    transactions: DataFrame


class AffectedWallets(NamedTuple):
    """A batch's wallets, split into those with a `short` history and a `revision` scope for any busy ones.

    `histories` holds all transactions of the short-history wallets and may include a few other wallets.
    """

    short: Lookup
    histories: DataFrame
    revision: RecomputeScope | None


class DailyHistory:
    """Transaction history with an index of each busy wallet's active days.

    A new transaction only affects the signals of its own day and the wallet's next active days.
    The index locates those days, so a batch never re-sorts the rest of a busy wallet's history.
    Only the transaction ID, the day and the columns in `transaction_schema` are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        transaction_schema: str = TRANSACTION_SCHEMA,
    ):
        schema = f"txn_id bigint, {transaction_schema}, day date"
        self.spark = spark
        self.transactions = HistoryTable(
            spark, f"{folder}/transactions", schema, ["wallet", "day"]
        )
        self.sizes = HistoryTable(
            spark,
            f"{folder}/sizes",
            "wallet string, rows bigint, is_busy boolean",
            ["wallet"],
        )
        self.active_days = HistoryTable(
            spark, f"{folder}/active_days", "wallet string, day date", ["wallet", "day"]
        )

    def take_in(self, rows: DataFrame, batch: int) -> AffectedWallets:
        new_txns = self.transactions.append(
            with_day(rows).select(self.transactions.columns), batch, rows.count()
        )
        wallets = self._count(new_txns, batch)
        short, busy = (
            Lookup(wallets.filter(predicate), "wallet")
            for predicate in ("NOT is_busy", "is_busy")
        )
        scope = None
        if busy.hashes != []:
            # Backfill the index with all active days of wallets that have just become busy.
            newly_busy = Lookup(wallets.filter("is_busy AND NOT was_busy"), "wallet")
            backfill_days = self.transactions.look_up(newly_busy, batch).select(
                "wallet", "day"
            )
            scope = self._revise(
                busy,
                busy.matching(new_txns.select("wallet", "day")).union(backfill_days),
                batch,
            )
        return AffectedWallets(
            short, self.transactions.candidates(short, batch + 1), scope
        )

    def _count(self, new_txns: DataFrame, batch: int) -> DataFrame:
        """Record the batch's row count per wallet and return the counts with `was_busy` and `is_busy` flags."""
        batch_counts = checkpoint(
            new_txns.groupBy("wallet").agg(count("*").alias("rows"))
        )
        sizes_by_wallet = self.sizes.candidates(
            Lookup(batch_counts, "wallet"), batch
        ).groupBy("wallet")
        prior_counts = sizes_by_wallet.agg(
            F.sum("rows").alias("earlier_rows"), F.max("is_busy").alias("was_busy")
        )
        over_limit = col("rows") + col("earlier_rows") > min(
            SHORT_HISTORY_THRESHOLD, get_group_limit(self.spark)
        )
        wallets = batch_counts.join(prior_counts, "wallet", "left").fillna(
            {"earlier_rows": 0, "was_busy": False}
        )
        wallets = checkpoint(
            wallets.withColumn("is_busy", col("was_busy") | over_limit)
        )
        self.sizes.append(wallets.select(self.sizes.columns), batch, wallets.count())
        return wallets

    def _revise(
        self, wallets: Lookup, incoming_days: DataFrame, batch: int
    ) -> RecomputeScope:
        indexed_days = self.active_days.look_up(wallets, batch)
        new_days = incoming_days.distinct()
        # This window has one row per day, regardless of the wallet's transaction count.
        day_window = Window.partitionBy("wallet").orderBy("day")
        days = checkpoint(
            indexed_days.withColumn("is_new", lit(False))
            .unionByName(new_days.withColumn("is_new", lit(True)))
            .repartition("wallet")
            .groupBy("wallet", "day")
            .agg(F.max("is_new").alias("is_new"), F.min("is_new").alias("is_first"))
            .withColumn(
                "is_revised",
                F.max("is_new").over(day_window.rowsBetween(-_LOOKBACK_ROWS, 0)),
            )
            .withColumn(
                "is_needed",
                F.max("is_new").over(
                    day_window.rowsBetween(-_LOOKBACK_ROWS, _LOOKBACK_ROWS)
                ),
            )
            .filter("is_needed")
        )
        self.active_days.append(days.filter("is_first").select("wallet", "day"), batch)
        day_count, min_day, max_day = days.agg(
            count("*"), F.min("day"), F.max("day")
        ).first()
        scan_days = broadcast_if_small(
            days.select("wallet", "day", "is_revised"), day_count
        )
        txns = self.transactions.read(batch + 1, wallets).filter(
            col("day").between(min_day, max_day)
        )
        return RecomputeScope(
            wallets,
            scan_days.filter("is_revised"),
            checkpoint(txns.join(scan_days, ["wallet", "day"])),
        )


class LiveRuleScores(StreamJob):
    """Maintains each wallet's full rule score, using partial aggregates per day and reserve for busy wallets."""

    _TOTALS = BASIC_TOTALS | SEQUENCE_TOTALS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        total_fields = ", ".join(
            f"{name} {total.data_type}" for name, total in self._TOTALS.items()
        )
        totals_schema = f"wallet string, day date, reserve string, {total_fields}"
        scores_schema = (
            "wallet string, total_transactions bigint, last_ts timestamp, "
            "base_score double, rule_score int, segment string"
        )
        self.history = DailyHistory(spark, folder)
        self.daily_totals = UpsertTable(
            spark, f"{folder}/daily_totals", totals_schema, ["wallet", "day", "reserve"]
        )
        self.table = UpsertTable(spark, f"{folder}/scores", scores_schema, ["wallet"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_history(stream)

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        short, histories, scope = self.history.take_in(rows, batch)
        scores = [short.matching(self._as_stored(rule_scores(histories)))]
        if scope:
            self.daily_totals.upsert(
                apply_per_timeline(scope.transactions, self._revised_totals), batch
            )
            partials = self.daily_totals.look_up(scope.wallets)
            scores.append(
                self._as_stored(
                    score_totals(
                        merge_partial_totals(partials, self._TOTALS, ["day", "reserve"])
                    )
                )
            )
        self.table.upsert(union_all(scores), batch, row_count=short.values.count())

    def _as_stored(self, scores: DataFrame) -> DataFrame:
        derived_columns = {
            "total_transactions": col("transactions"),
            "segment": score_segment(col("rule_score")),
        }
        return checkpoint(
            scores.withColumns(derived_columns).select(self.table.columns)
        )

    def _revised_totals(self, timelines: OrderedGroups) -> DataFrame:
        recomputed = with_signals(timelines).filter("is_revised")
        return recomputed.groupBy("wallet", "day", "reserve").agg(
            *row_aggregates(self._TOTALS)
        )


class LiveCycles(StreamJob):
    """Maintains completed deposit-borrow-repay cycles, retracting any that a late transaction invalidates."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "wallet string, deposit_txn_id bigint, borrow_txn_id bigint, repay_txn_id bigint, "
            "started_at timestamp, finished_at timestamp"
        )
        self.history = DailyHistory(
            spark, folder, "wallet string, action string, ts timestamp"
        )
        self.table = UpsertTable(
            spark, f"{folder}/cycles", schema, ["wallet", "deposit_txn_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_history(stream)

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        short, histories, scope = self.history.take_in(rows, batch)

        def filter_to_recomputed_days(cycles: DataFrame) -> DataFrame:
            cycles_with_day = cycles.withColumn("day", utc_date(col("finished_at")))
            return cycles_with_day.join(
                scope.days, ["wallet", "day"], "left_semi"
            ).drop("day")

        detected = short.matching(checkpoint(healthy_cycles(histories)))
        existing = self.table.look_up(short)
        if scope:
            detected = detected.unionByName(
                checkpoint(
                    filter_to_recomputed_days(healthy_cycles(scope.transactions))
                )
            )
            existing = existing.unionByName(
                filter_to_recomputed_days(self.table.look_up(scope.wallets))
            )
        self.table.upsert(
            detected, batch, replacing=existing, row_count=detected.count()
        )
