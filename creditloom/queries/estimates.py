"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.scaling import approximate_scaler_parameters
from creditloom.operators import sketches
from creditloom.operators.features import FEATURES, wallet_features
from creditloom.queries.inputs import home_transactions


def approx_wallet_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each wallet's median amount and median interval between transactions."""
    return sketches.approximate_medians(home_transactions(spark, tables_dir))


def approx_scaler_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the quartiles of all 32 features without materialising the features."""
    return approximate_scaler_parameters(
        wallet_features(home_transactions(spark, tables_dir)), FEATURES
    )


def approx_active_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct active wallets per day, per month and overall."""
    return sketches.active_wallets(home_transactions(spark, tables_dir))


def approx_heavy_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters: wallets with a large share of all transactions, likely bots or pools."""
    return sketches.heavy_hitter_wallets(home_transactions(spark, tables_dir))
