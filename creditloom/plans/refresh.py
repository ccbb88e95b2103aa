"""Jobs that refresh stored tables incrementally, without a full recompute."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, percentile_approx, xxhash64

from creditloom.functions.times import month_bounds, utc_month
from creditloom.operators import filings
from creditloom.operators.features import FEATURES, feature_schema, wallet_features
from creditloom.operators.rules import with_rule_score
from creditloom.operators.score_history import monthly_scores
from creditloom.sources.history import clean_history
from creditloom.sources.tables import TRANSACTION_SCHEMA
from creditloom.storage.keyed import HistoryTable, Lookup, UpsertTable
from creditloom.storage.scratch import checkpoint, scratch_scope, scratch_table
from creditloom.storage.tables import AppendTable, PartitionedTable

log = logging.getLogger(__name__)

_MONTHLY_SCHEMA = "wallet string, month_start date, transactions_to_date bigint, base_score double, rule_score int, score_change int"


def _content_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    return df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(28, 0)"))
    ).first()


class FeatureRefresh:
    """Maintains every wallet's features and rule score, recomputing only the wallets in each batch.

    Exact medians need a wallet's full history, so the cleaned rows are stored as well. The committed
    versions of the feature table record which batches have been processed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"wallet string, refreshes bigint, last_batch date, {feature_schema()}, base_score double"
        self.history = HistoryTable(
            spark,
            f"{folder}/transactions",
            f"txn_id bigint, {TRANSACTION_SCHEMA}",
            ["wallet"],
        )
        self.features = UpsertTable(spark, f"{folder}/features", schema, ["wallet"])

    def apply_batch(self, raw_df: DataFrame, batch_date: date) -> None:
        """Ingest a batch of raw rows. Batches must arrive in date order; replaying a completed batch is a no-op.

        Raises ValueError if `batch_date` was already ingested with different rows. Use a later date for those rows.
        """
        batch_id = batch_date.toordinal()
        cleaned_df = clean_history(raw_df)
        self._check_turn(cleaned_df, batch_id)
        if self.features.has_reached(batch_id):
            log.info("The batch of %s is already done", batch_date)
            return
        appended_df = self.history.append(cleaned_df, batch_id, cleaned_df.count())
        with scratch_scope(raw_df.sparkSession):
            wallets = Lookup(appended_df, "wallet")
            self.features.upsert(
                self._refreshed_rows(wallets, batch_id),
                batch_id,
                row_count=wallets.values.count(),
            )

    def apply_by_month(self, raw_df: DataFrame) -> DataFrame:
        """Ingest a raw table as one batch per UTC month of `stored_at`, and return the feature table."""
        months = raw_df.select(utc_month(col("stored_at"))).distinct().collect()
        for (month,) in sorted(months):
            start, end = month_bounds(month)
            self.apply_batch(
                raw_df.filter((col("stored_at") >= start) & (col("stored_at") < end)),
                month,
            )
        return self.features.read()

    def _check_turn(self, df: DataFrame, batch_id: int) -> None:
        """Refuse a known batch with other rows, and a new one that precedes the last or would leave it unfinished."""
        last_batch_id = self.history.next_number() - 1
        if any(self.history.newest_first(batch_id)):
            if _content_fingerprint(df) != _content_fingerprint(
                self.history.batch(batch_id)
            ):
                raise ValueError(
                    f"the batch of {date.fromordinal(batch_id)} has already been taken in with other rows"
                )
        elif batch_id < last_batch_id:
            raise ValueError(
                f"the later batch of {date.fromordinal(last_batch_id)} has already been taken in"
            )
        elif last_batch_id > 0 and not self.features.has_reached(last_batch_id):
            raise ValueError(
                f"the batch of {date.fromordinal(last_batch_id)} must be finished first"
            )

    def _refreshed_rows(self, wallets: Lookup, batch_id: int) -> DataFrame:
        refreshed = with_rule_score(wallet_features(self.history.candidates(wallets)))
        refresh_counts = self.features.candidates(wallets).select("wallet", "refreshes")
        return refreshed.join(
            checkpoint(wallets.values.join(refresh_counts, "wallet", "left")), "wallet"
        ).select(
            "wallet",
            expr("coalesce(refreshes, 0) + 1").alias("refreshes"),
            lit(date.fromordinal(batch_id)).alias("last_batch"),
            *FEATURES,
            "base_score",
        )


def backfill_monthly_scores(
    transactions: DataFrame, path: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Write the score history partitioned by month, and return the stored table.

    If `months` (month start dates) is given, only those partitions are recomputed and overwritten, even with no rows.
    """
    table = PartitionedTable(
        transactions.sparkSession, path, _MONTHLY_SCHEMA, "month_start"
    )
    if months is None:
        table.replace(monthly_scores(transactions))
    elif months:
        _, end = month_bounds(max(months))
        scores = monthly_scores(transactions.filter(col("ts") < end))
        table.replace_partitions(
            scores.filter(col("month_start").isin(list(months))), months
        )
    return table.read()


class CurrentScores:
    """Maintains each wallet's latest score from score files that may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.scores = UpsertTable(
            spark, f"{folder}/scores", filings.CURRENT_SCORE_SCHEMA, ["wallet"]
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "run_id bigint, wallet string, filed_score int, reason string",
        )

    def merge(self, run_scores: DataFrame, score_runs: DataFrame) -> None:
        """Upsert one batch of score records and quarantine the invalid ones."""
        with scratch_scope(run_scores.sparkSession):
            validated_df = scratch_table(
                filings.validate_score_rows(run_scores, score_runs)
            )
            self.quarantine.append(
                validated_df.filter("reason IS NOT NULL").drop("run_at"),
                self.quarantine.next_number(),
            )
            existing_df = self.scores.look_up(Lookup(validated_df, "wallet"))
            self.scores.upsert(
                filings.merge_current_scores(
                    existing_df, filings.deduplicate_score_records(validated_df)
                ),
                self.scores.next_number(),
            )

    def merge_in_batches(
        self, run_scores: DataFrame, score_runs: DataFrame, num_batches: int = 2
    ) -> DataFrame:
        """Merge all score records in batches split by run ID range, and return the scores table."""
        boundaries = (
            score_runs.agg(
                percentile_approx(
                    "run_id", [i / num_batches for i in range(num_batches)]
                )
            ).first()[0]
            or []
        )
        run_id = col("run_id")
        for lower, upper in pairwise([None, *sorted(set(boundaries[1:])), None]):
            batch_df = (
                run_scores if lower is None else run_scores.filter(run_id > lower)
            )
            self.merge(
                batch_df if upper is None else batch_df.filter(run_id <= upper),
                score_runs,
            )
        return self.scores.read()
