"""Statistics, profiles, chart data and published outputs for rule scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.operators import analysis
from creditloom.operators.features import FEATURES
from creditloom.operators.rules import with_rule_score
from creditloom.plans import publishing
from creditloom.queries.inputs import home_transactions, scored_wallets, stored_features
from creditloom.storage.scratch import checkpoint, scratch_folder

_SCORE = "rule_score"


def score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics over all wallet scores."""
    return analysis.score_stats(scored_wallets(spark, tables_dir), _SCORE)


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the wallet count, share and classification of each 100-point score range."""
    return analysis.score_distribution(scored_wallets(spark, tables_dir), _SCORE)


def low_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the behaviour of high-risk wallets (scores below 300)."""
    return analysis.segment_profile(
        scored_wallets(spark, tables_dir), _SCORE, analysis.LOW_SEGMENT
    )


def high_score_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the behaviour of low-risk wallets (scores of 700 or more)."""
    return analysis.segment_profile(
        scored_wallets(spark, tables_dir), _SCORE, analysis.HIGH_SEGMENT
    )


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram with 20 equal-width bins between the minimum and maximum score."""
    return analysis.score_histogram(scored_wallets(spark, tables_dir), _SCORE)


def score_by_days_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return scatter plot data for wallet lifetime against score."""
    return analysis.score_scatter(
        scored_wallets(spark, tables_dir), _SCORE, "days_active"
    )


def score_by_liquidation_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return scatter plot data for liquidation count against score."""
    return analysis.score_scatter(
        scored_wallets(spark, tables_dir), _SCORE, "liquidation_count"
    )


def score_range_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and median of every feature per score range."""
    return analysis.score_range_profiles(
        with_rule_score(stored_features(spark, tables_dir)), _SCORE, FEATURES
    )


def feature_score_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each feature's correlation with the score to identify key risk indicators."""
    return analysis.score_correlations(
        with_rule_score(stored_features(spark, tables_dir)), _SCORE, FEATURES
    )


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the wallet count, transaction count and time range of the scored data."""
    return analysis.dataset_overview(home_transactions(spark, tables_dir))


def publish_ranked_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ranked score file using rule scores only, and read it back with each wallet's rank."""
    scores = checkpoint(
        scored_wallets(spark, tables_dir).select(
            "wallet", col(_SCORE).alias("final_score")
        )
    )
    published = publishing.publish_ranked_scores(
        scores, scratch_folder(spark, "published")
    )
    return analysis.with_score_rank(published, "final_score")


def publish_score_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the analysis document for the rule scores, and read its metrics back."""
    return publishing.publish_analysis(
        scored_wallets(spark, tables_dir), _SCORE, scratch_folder(spark, "published")
    )
