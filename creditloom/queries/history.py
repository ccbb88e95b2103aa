"""Score history: incremental refreshes, backfills, replays and backtests."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import backtest, filings, score_history
from creditloom.plans import refresh
from creditloom.queries.inputs import home_transactions
from creditloom.sources.tables import read_table
from creditloom.storage.scratch import checkpoint, scratch_folder

DEFAULT_CUT_OFF = datetime(2024, 4, 1, tzinfo=timezone.utc)


def incremental_feature_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the history to the feature table in monthly batches, refreshing only affected wallets."""
    job = refresh.FeatureRefresh(spark, scratch_folder(spark, "refresh"))
    return job.apply_by_month(read_table(spark, tables_dir, "wallet_txns")).select(
        "wallet",
        "refreshes",
        "last_batch",
        "total_transactions",
        "days_active",
        "median_interval_hours",
        "consecutive_same_actions",
        "volume_consistency",
        "base_score",
    )


def monthly_score_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill each wallet's month-end rule score for every month in which it was active."""
    return refresh.backfill_monthly_scores(
        home_transactions(spark, tables_dir), scratch_folder(spark, "backfill")
    )


def score_before_each_borrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the wallet's point-in-time rule score just before each borrow, to replay lending decisions."""
    return score_history.scores_before_borrows(home_transactions(spark, tables_dir))


def liquidation_backtest(
    spark: SparkSession, tables_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Backtest the scores as of `cut_off` by computing subsequent liquidation rates per score range."""
    return backtest.liquidation_rates(
        backtest.outcomes_by_score(home_transactions(spark, tables_dir), cut_off)
    )


def score_discrimination(
    spark: SparkSession, tables_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Compute the backtest's AUC, Gini coefficient and Kolmogorov-Smirnov statistic."""
    return backtest.discrimination_metrics(
        backtest.outcomes_by_score(home_transactions(spark, tables_dir), cut_off)
    )


def upsert_current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the scores from all runs into a table of each wallet's current score."""
    run_scores, score_runs = (
        read_table(spark, tables_dir, name) for name in ("run_scores", "score_runs")
    )
    current = refresh.CurrentScores(
        spark, scratch_folder(spark, "current")
    ).merge_in_batches(run_scores, score_runs)
    return current.select(
        "wallet", "current_score", "run_id", "run_at", "previous_score"
    )


def score_range_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise score range transitions between each wallet's consecutive runs."""
    run_scores, score_runs = (
        read_table(spark, tables_dir, name) for name in ("run_scores", "score_runs")
    )
    return filings.range_migration(
        checkpoint(
            filings.deduplicate_score_records(
                filings.validate_score_rows(run_scores, score_runs)
            )
        )
    )
