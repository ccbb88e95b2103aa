"""Derived inputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.features import wallet_features
from creditloom.operators.rules import rule_scores
from creditloom.sources.events import protocol_transactions
from creditloom.sources.export_folder import unpack_exports
from creditloom.sources.history import clean_history
from creditloom.sources.tables import read_table
from creditloom.storage.scratch import checkpoint, scratch_folder


def home_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_history(read_table(spark, tables_dir, "wallet_txns"))


def other_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return protocol_transactions(read_table(spark, tables_dir, "protocol_events"))


def unpack_archived_exports(spark: SparkSession, tables_dir: str) -> str:
    """Unpack the archived exports to their original JSON files in a new directory, and return its path."""
    exports_dir = scratch_folder(spark, "exports")
    unpack_exports(read_table(spark, tables_dir, "export_files"), exports_dir)
    return exports_dir


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and checkpoint all primary-protocol wallet features, for queries that scan them repeatedly."""
    return checkpoint(wallet_features(home_transactions(spark, tables_dir)))


def scored_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_scores(home_transactions(spark, tables_dir))
