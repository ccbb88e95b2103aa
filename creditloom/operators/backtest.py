"""Backtest the rule score by comparing scores at a cut-off with subsequent liquidations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from creditloom.frames import to_aliased_columns
from creditloom.operators.analysis import sum_by_score_range
from creditloom.operators.rules import rule_scores
from creditloom.operators.totals import basic_totals

_OUTCOME_AGGREGATES = {
    "wallets": "count(*)",
    "active_later": "count(liquidations)",
    "liquidated_later": "count_if(liquidations > 0)",
}


def outcomes_by_score(transactions: DataFrame, cut_off: datetime) -> DataFrame:
    """Count wallets per rule score at `cut_off`, and how many were active or liquidated at or after it.

    Returns at most 1001 rows. Wallets with no transactions before the cut-off are excluded.
    """
    is_before_cut_off = col("ts") < lit(cut_off)
    scores = rule_scores(transactions.filter(is_before_cut_off)).select(
        "wallet", "rule_score"
    )
    outcomes = basic_totals(transactions.filter(~is_before_cut_off)).select(
        "wallet", "liquidations"
    )
    return (
        scores.join(outcomes, "wallet", "left")
        .groupBy("rule_score")
        .agg(*to_aliased_columns(_OUTCOME_AGGREGATES))
    )


def liquidation_rates(outcomes: DataFrame) -> DataFrame:
    """Compute the subsequent liquidation rate for each of the ten score ranges; null for empty ranges."""
    range_totals = sum_by_score_range(
        outcomes, "rule_score", {name: name for name in _OUTCOME_AGGREGATES}
    )
    rate = try_divide("liquidated_later", "wallets")
    return range_totals.select(
        "score_range", *_OUTCOME_AGGREGATES, rate.alias("liquidation_rate")
    )


def discrimination_metrics(outcomes: DataFrame) -> DataFrame:
    """Return one row with the score's AUC, Gini and KS statistic for predicting liquidation; null if undefined.

    `auc` is the probability that a non-liquidated wallet outscores a liquidated one, with ties counted as half.
    `ks_distance` is the maximum difference between the cumulative score distributions of the two classes.
    """
    bad_count = col("liquidated_later")
    good_count = col("wallets") - col("liquidated_later")
    running_window = Window.orderBy("rule_score")
    global_window = Window.partitionBy()
    distributions = outcomes.withColumns(
        {
            "good": try_divide(good_count, F.sum(good_count).over(global_window)),
            "bad": try_divide(bad_count, F.sum(bad_count).over(global_window)),
        }
    ).withColumns(
        {
            "good_so_far": F.sum("good").over(running_window),
            "bad_so_far": F.sum("bad").over(running_window),
        }
    )
    auc = "sum(good * (bad_so_far - bad / 2))"
    return distributions.selectExpr(
        "coalesce(sum(wallets), 0) AS wallets",
        "coalesce(sum(liquidated_later), 0) AS liquidated_later",
        f"{auc} AS auc",
        f"2 * {auc} - 1 AS gini",
        "max(abs(bad_so_far - good_so_far)) AS ks_distance",
    )
