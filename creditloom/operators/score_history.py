"""Point-in-time rule scores.

A transaction's signals never depend on later rows, so running totals give the totals for any prefix of
a history. A wallet can therefore be scored at any number of points in time in a single pass.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, struct, when

from creditloom.functions.times import utc_month
from creditloom.operators.ordered_groups import OrderedGroups
from creditloom.operators.rules import score_totals
from creditloom.operators.signals import apply_per_timeline, with_signals
from creditloom.operators.totals import (
    ORDINAL_TOTALS,
    BASIC_TOTALS,
    SEQUENCE_TOTALS,
    row_aggregates,
    with_ordinals,
    with_row_totals,
)
from creditloom.storage.scratch import scratch_table

_TOTALS = BASIC_TOTALS | SEQUENCE_TOTALS | ORDINAL_TOTALS
_RUNNING_AGGREGATES = {name: total.aggregate for name, total in _TOTALS.items()}


def monthly_scores(transactions: DataFrame) -> DataFrame:
    """Return each wallet's rule score at the end of every UTC month in which it was active."""

    def compute_running_totals(timelines: OrderedGroups) -> DataFrame:
        rows = with_ordinals(timelines, with_signals(timelines))
        monthly_totals = rows.groupBy(
            "wallet", utc_month(col("ts")).alias("month_start")
        ).agg(*row_aggregates(_TOTALS))
        # No skew handling is needed: valid timestamps limit each wallet to a few thousand monthly rows.
        return OrderedGroups(monthly_totals, ["wallet"], ["month_start"]).accumulated(
            monthly_totals, _RUNNING_AGGREGATES
        )

    previous_score = lag("rule_score").over(
        Window.partitionBy("wallet").orderBy("month_start")
    )
    return score_totals(
        apply_per_timeline(transactions, compute_running_totals)
    ).select(
        "wallet",
        "month_start",
        col("transactions").alias("transactions_to_date"),
        "base_score",
        "rule_score",
        (col("rule_score") - previous_score).alias("score_change"),
    )


def scores_before_borrows(transactions: DataFrame) -> DataFrame:
    """Return each borrow's rule score from the wallet's strictly earlier transactions, or null if there are none."""

    def compute_prior_totals(timelines: OrderedGroups) -> DataFrame:
        rows = with_ordinals(
            timelines, with_signals(timelines, {"ts_after": ("ts", 1)})
        )
        sort_key = struct("ts", "txn_id")
        rows = with_row_totals(rows, _TOTALS).withColumn("previous", sort_key)
        prior_totals = timelines.accumulated(
            rows, {**_RUNNING_AGGREGATES, "previous": "max"}, include_current=False
        )
        # Only the first row at a timestamp has totals from strictly earlier transactions. Forward-fill
        # those totals to the borrows at that timestamp. Duplicate borrows are scored once.
        is_first_at_ts = col("previous.ts") < col("ts")
        is_distinct_borrow = (col("action") == "borrow") & ~col("previous").eqNullSafe(
            sort_key
        )
        snapshots = prior_totals.filter(
            is_distinct_borrow | (is_first_at_ts & (col("ts") == col("ts_after")))
        ).select(
            *timelines.place_columns,
            is_distinct_borrow.alias("is_decision"),
            when(is_first_at_ts, struct("ts", struct(*_TOTALS).alias("totals"))).alias(
                "standing"
            ),
        )
        if not timelines.fit_in_a_task:
            snapshots = scratch_table(snapshots)
        return timelines.accumulated(snapshots, {"standing": "max"}).filter(
            "is_decision"
        )

    scored_borrows = score_totals(
        apply_per_timeline(transactions, compute_prior_totals).select(
            "txn_id", "wallet", "ts", "standing.totals.*"
        )
    )
    score_exprs = [
        f"if(transactions > 0, {name}, NULL) AS {name}"
        for name in ("base_score", "rule_score")
    ]
    return scored_borrows.selectExpr(
        "txn_id",
        "wallet",
        "ts",
        "coalesce(transactions, 0) AS prior_transactions",
        *score_exprs,
    )
