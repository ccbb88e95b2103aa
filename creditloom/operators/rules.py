"""Rule-based credit scoring: a neutral starting score adjusted by eight rewards and seven penalties."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    expr,
    posexplode,
    rint,
    row_number,
    sort_array,
)

from creditloom.frames import to_aliased_columns, with_sql_columns
from creditloom.functions.numbers import clip
from creditloom.functions.score_ranges import MAX_SCORE, MIN_SCORE
from creditloom.operators.features import feature_columns
from creditloom.operators.signals import DEFAULT_TIE_BREAK, apply_per_timeline
from creditloom.operators.totals import timeline_totals


class Rule(NamedTuple):
    """A weighted SQL expression over features. If `cap` is set, points are clipped to [0, cap]."""

    measure: str
    weight: int
    cap: int | None = None

    @property
    def points(self) -> str:
        weighted = f"double({self.measure}) * {self.weight}"
        return (
            weighted
            if self.cap is None
            else f"least(greatest({weighted}, 0), {self.cap})"
        )


# Scorecard definition: the starting score, and the weight and cap of each rule.
NEUTRAL_SCORE = 500
REWARDS = {
    "longevity": Rule("days_active / 30", 50, cap=100),
    "consistency": Rule("activity_consistency", 80),
    "deposit_cover": Rule("deposit_to_borrow_ratio", 20, cap=60),
    "repayment": Rule("repay_to_borrow_ratio", 40, cap=40),
    "diversification": Rule("unique_reserves", 10, cap=40),
    "low_concentration": Rule("1 - reserve_concentration", 20),
    "action_balance": Rule("1 - abs(deposit_ratio - borrow_ratio)", 40),
    "healthy_cycles": Rule("healthy_patterns", 40),
}
PENALTIES = {
    "repeated_actions": Rule("consecutive_same_actions", 100),
    "rapid_fire": Rule("very_short_intervals", 100),
    "liquidations": Rule("liquidation_count", 50),
    "liquidation_rate": Rule("liquidation_frequency", 100),
    "heavy_borrowing": Rule("borrow_ratio - 0.5", 200, cap=100),
    "low_repayment": Rule("0.3 - repay_ratio", 100, cap=50),
    "inactivity": Rule("7 - days_active", 10, cap=50),
}

# Features used by the rules. None is a median, so rule scores need only mergeable totals.
RULE_FEATURES = (
    "days_active",
    "deposit_ratio",
    "borrow_ratio",
    "repay_ratio",
    "deposit_to_borrow_ratio",
    "repay_to_borrow_ratio",
    "unique_reserves",
    "reserve_concentration",
    "very_short_intervals",
    "consecutive_same_actions",
    "healthy_patterns",
    "liquidation_count",
    "liquidation_frequency",
    "activity_consistency",
)


def explain_points(features: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return each wallet's points, with one column per rule in `rules`."""
    return features.select(
        "wallet",
        *to_aliased_columns({name: rule.points for name, rule in rules.items()}),
    )


def with_rule_score(features: DataFrame) -> DataFrame:
    """Add `reward_points`, `penalty_points`, the unrounded `base_score` and the integer `rule_score`."""
    points = {
        "reward_points": " + ".join(rule.points for rule in REWARDS.values()),
        "penalty_points": " + ".join(rule.points for rule in PENALTIES.values()),
    }
    base_score = clip(
        NEUTRAL_SCORE + col("reward_points") - col("penalty_points"),
        MIN_SCORE,
        MAX_SCORE,
    )
    # Round to six decimals first so that floating-point error cannot change how an exact half is rounded.
    rule_score = rint(rint(col("base_score") * 1e6) / 1e6).cast("int")
    return (
        with_sql_columns(features, points)
        .withColumn("base_score", base_score)
        .withColumn("rule_score", rule_score)
    )


def score_totals(totals: DataFrame) -> DataFrame:
    """Add the rule features and the rule score to `totals`."""
    return with_rule_score(totals.select("*", *feature_columns(RULE_FEATURES)))


def rule_scores(
    transactions: DataFrame,
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    extra: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Return one row per wallet with its totals, any `extra` aggregates, rule features and rule score."""
    return score_totals(
        apply_per_timeline(
            transactions,
            lambda timelines: timeline_totals(timelines, extra=extra),
            tie_break,
        )
    )


def score_reasons(scores: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` rules that cost each wallet the most points, through penalties or missed rewards."""
    # Uncapped rewards measure a fraction, so their maximum is their weight.
    losses = {
        name: f"{rule.cap or rule.weight} - {rule.points}"
        for name, rule in REWARDS.items()
    }
    losses |= {name: rule.points for name, rule in PENALTIES.items()}
    # Compare losses at six decimals and break ties by rule name.
    entries = [
        f"struct(-rint(({x}) * 1e6) AS place, '{name}' AS reason, {x} AS lost)"
        for name, x in losses.items()
    ]
    top_losses = F.slice(sort_array(array(*map(expr, entries))), 1, top_n)
    return (
        scores.select(
            "wallet", "rule_score", posexplode(top_losses).alias("index", "loss")
        )
        .filter("loss.lost > 0")
        .selectExpr(
            "wallet",
            "rule_score",
            "index + 1 AS reason_rank",
            "loss.reason",
            "loss.lost AS points_lost",
        )
    )


def top_bot_wallets(scores: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` wallets from `rule_scores` penalised most for repetitive, high-frequency activity."""
    # With 25 decimals, two shares compare as equal only if they are the same fraction.
    bot_share = "cast(repeats + rapid_gaps AS decimal(13, 0)) / cast(greatest(transactions - 1, 1) AS decimal(24, 0))"
    order = [desc("bot_share"), desc("transactions"), asc("wallet")]
    top_wallets = (
        with_sql_columns(scores, {"bot_share": bot_share}).orderBy(*order).limit(top_n)
    )
    return top_wallets.select(
        row_number().over(Window.orderBy(*order)).alias("bot_rank"),
        "wallet",
        expr(
            f"{PENALTIES['repeated_actions'].points} + {PENALTIES['rapid_fire'].points}"
        ).alias("bot_penalty"),
        col("transactions").alias("total_transactions"),
        "rule_score",
    )
