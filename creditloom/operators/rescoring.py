"""Recompute rule scores on corrected or extended transaction histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from creditloom.operators.ordered_groups import OrderedGroups
from creditloom.operators.rules import RULE_FEATURES, rule_scores, score_totals
from creditloom.operators.signals import apply_per_timeline
from creditloom.operators.token_units import with_token_units
from creditloom.operators.totals import FLOWS, timeline_totals


def rescore_in_token_units(
    transactions: DataFrame, reserve_assets: DataFrame
) -> DataFrame:
    """Compare each wallet's baseline rule score with its score using each asset's actual decimals.

    The rules depend on amounts only through three sums, so one pass over the history yields both scores.
    """
    token_flows = {
        f"{name}_tokens": f"sum(if(action = '{action}', tokens, 0))"
        for name, action in FLOWS.items()
    }
    baseline_scores = rule_scores(
        with_token_units(transactions, reserve_assets), extra=token_flows
    )
    token_totals = baseline_scores.drop(*RULE_FEATURES).withColumns(
        {
            "usual_score": col("rule_score"),
            **{name: col(f"{name}_tokens") for name in FLOWS},
        }
    )
    return score_totals(token_totals).selectExpr(
        "wallet",
        "usual_score AS rule_score",
        "base_score AS token_base_score",
        "rule_score AS token_rule_score",
        "rule_score - usual_score AS score_change",
    )


def rescore_deduplicated(transactions: DataFrame) -> DataFrame:
    """Compare each wallet's baseline rule score with its score after deduplicating transactions."""

    def compare_scores(timelines: OrderedGroups) -> DataFrame:
        baseline_scores = score_totals(timeline_totals(timelines)).select(
            "wallet", "rule_score", "transactions"
        )
        # Rows with the same ID are exact duplicates, so they are adjacent in the timeline.
        lagged = timelines.with_neighbours({"txn_id_before": ("txn_id", -1)})
        deduplicated = lagged.filter("txn_id IS DISTINCT FROM txn_id_before").drop(
            "txn_id_before"
        )
        dedup_scores = score_totals(
            timeline_totals(timelines.reordered(deduplicated, timelines.order))
        ).selectExpr(
            "wallet",
            "transactions AS kept",
            "base_score AS dedup_base_score",
            "rule_score AS dedup_rule_score",
        )
        return baseline_scores.join(dedup_scores, "wallet")

    return apply_per_timeline(transactions, compare_scores).selectExpr(
        "wallet",
        "rule_score",
        "transactions - kept AS repeats_removed",
        "dedup_base_score",
        "dedup_rule_score",
        "dedup_rule_score - rule_score AS score_change",
    )


def score_across_protocols(
    home_transactions: DataFrame, other_transactions: DataFrame
) -> DataFrame:
    """Compute rule scores on the combined history of all protocols. Home transactions sort first on timestamp ties."""
    combined = home_transactions.withColumn("is_other", lit(False)).unionByName(
        other_transactions.withColumnRenamed("event_id", "txn_id")
        .withColumn("is_other", lit(True))
        .drop("protocol")
    )
    scores = rule_scores(
        combined,
        tie_break=("is_other", "txn_id"),
        extra={"other_transactions": "count_if(is_other)"},
    )
    protocol_counts = other_transactions.groupBy("wallet").agg(
        count_distinct("protocol").alias("other_protocols")
    )
    return scores.join(protocol_counts, "wallet", "left").selectExpr(
        "wallet",
        "transactions - other_transactions AS home_transactions",
        "other_transactions",
        "coalesce(other_protocols, 0) AS other_protocols",
        "base_score",
        "rule_score",
    )
