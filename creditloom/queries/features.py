"""Behavioural features per wallet, as a full table or by feature group."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import features, signals, token_units
from creditloom.plans.scoring import FeatureTable
from creditloom.queries.inputs import home_transactions
from creditloom.sources.tables import read_table
from creditloom.storage.scratch import scratch_folder


def wallet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the table of all 32 features."""
    features_df = features.wallet_features(home_transactions(spark, tables_dir))
    return FeatureTable(spark, scratch_folder(spark, "features")).replace(features_df)


def wallet_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each wallet's activity level, lifetime and liquidation frequency."""
    return features.activity_features(home_transactions(spark, tables_dir))


def wallet_volume_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the size and dispersion of each wallet's transaction amounts."""
    return features.volume_features(home_transactions(spark, tables_dir))


def wallet_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each known action's share of a wallet's transactions."""
    return features.action_mix(home_transactions(spark, tables_dir))


def wallet_position_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how well each wallet's deposits and repayments cover its borrowing."""
    return features.position_features(home_transactions(spark, tables_dir))


def wallet_reserve_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each wallet's diversification across assets."""
    return features.reserve_features(home_transactions(spark, tables_dir))


def wallet_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each wallet's hour-of-day and day-of-week activity features."""
    return features.calendar_features(home_transactions(spark, tables_dir))


def wallet_interval_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each wallet's transaction interval statistics and share of rapid transactions."""
    return features.wallet_features(
        home_transactions(spark, tables_dir), features.INTERVAL_FEATURES
    )


def wallet_sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure bot-like repetition and healthy loan cycles in each wallet's action sequence."""
    return features.wallet_features(
        home_transactions(spark, tables_dir), features.SEQUENCE_FEATURES
    )


def wallet_activity_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how evenly each wallet's transactions are distributed over its active days."""
    return features.activity_consistency(home_transactions(spark, tables_dir))


def wallet_volume_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the consistency of each wallet's amounts over a rolling window of five transactions."""
    return features.wallet_features(
        home_transactions(spark, tables_dir), ["volume_consistency"]
    )


def wallet_reserve_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate activity by wallet and asset, with flows in decimal-adjusted token units."""
    assets = read_table(spark, tables_dir, "reserve_assets")
    return token_units.reserve_positions(home_transactions(spark, tables_dir), assets)


def transaction_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every transaction with the sequence signals used in its wallet's score, for audits and disputes."""
    return signals.transaction_evidence(home_transactions(spark, tables_dir))
