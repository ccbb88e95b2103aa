"""Rule-based scores, score explanations and what-if rescoring."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import exposure, rescoring, rules, token_units
from creditloom.queries.inputs import (
    home_transactions,
    other_transactions,
    scored_wallets,
)
from creditloom.sources.tables import read_table


def rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each wallet's rule-based score, before any model is applied."""
    scores = scored_wallets(spark, tables_dir)
    return scores.select(
        "wallet", "reward_points", "penalty_points", "base_score", "rule_score"
    )


def rule_score_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points each wallet earns under the eight reward rules."""
    return rules.explain_points(scored_wallets(spark, tables_dir), rules.REWARDS)


def rule_score_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points each wallet loses under the seven penalty rules."""
    return rules.explain_points(scored_wallets(spark, tables_dir), rules.PENALTIES)


def score_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three rules that cost each wallet the most points, to explain the score to the borrower."""
    return rules.score_reasons(scored_wallets(spark, tables_dir))


def top_bot_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 100 wallets with the largest penalties for bot-like behaviour."""
    return rules.top_bot_wallets(scored_wallets(spark, tables_dir))


def debt_by_loan_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate outstanding debt by asset and the loan terms that borrowers' current scores qualify for."""
    assets, loan_terms = (
        read_table(spark, tables_dir, name) for name in ("reserve_assets", "loan_terms")
    )
    positions = token_units.reserve_positions(
        home_transactions(spark, tables_dir), assets
    )
    return exposure.debt_by_terms(
        positions, scored_wallets(spark, tables_dir), loan_terms
    )


def token_unit_rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how each score changes when amounts are scaled by each asset's actual decimals."""
    assets = read_table(spark, tables_dir, "reserve_assets")
    return rescoring.rescore_in_token_units(
        home_transactions(spark, tables_dir), assets
    )


def deduplicated_rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how each score changes after deduplication, since duplicate records look like bot activity."""
    return rescoring.rescore_deduplicated(home_transactions(spark, tables_dir))


def multi_protocol_rule_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each wallet on its combined history across protocols."""
    return rescoring.score_across_protocols(
        home_transactions(spark, tables_dir), other_transactions(spark, tables_dir)
    )
