"""Score history operators: current scores, migration between score ranges and loan terms.

A score record (filing) is one wallet's score in one run. A wallet's records are ordered by `run_at`, then `run_id`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from creditloom.functions.score_ranges import MAX_SCORE, MIN_SCORE, score_range
from creditloom.operators.ordered_groups import OrderedGroups, apply_per_group
from creditloom.storage.scratch import broadcast_if_small

SCORE_RECORD_SCHEMA = "wallet string, run_id bigint, run_at timestamp, filed_score int"
CURRENT_SCORE_SCHEMA = (
    "wallet string, current_score int, run_id bigint, run_at timestamp, "
    "previous_score int, previous_run_id bigint, previous_run_at timestamp"
)
TERM_COLUMNS = ("rate_spread_bps", "collateral_pct", "may_borrow")


def validate_score_rows(run_scores: DataFrame, score_runs: DataFrame) -> DataFrame:
    """Add `run_at` and a rejection `reason` (null if valid) to each row of a score file."""
    reason = (
        when(col("run_at").isNull(), "unknown_run")
        .when(col("wallet").isNull(), "no_wallet")
        .when(col("filed_score").isNull(), "no_score")
        .when(~col("filed_score").between(MIN_SCORE, MAX_SCORE), "score_out_of_range")
    )
    runs = broadcast_if_small(score_runs.select("run_id", "run_at"))
    return run_scores.join(runs, "run_id", "left").withColumn("reason", reason)


def _min_score_per_run(score_records: DataFrame) -> DataFrame:
    return score_records.groupBy("wallet", "run_id", "run_at").agg(
        F.min("filed_score").alias("filed_score")
    )


def deduplicate_score_records(validated_rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by wallet and run, keeping the lowest score."""
    return _min_score_per_run(validated_rows.filter("reason IS NULL"))


def merge_current_scores(
    current_scores: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Merge new score records into rows of the current-score table.

    Each row retains its wallet's two latest records in full, so the merge is idempotent and handles out-of-order runs.
    """
    existing_records = current_scores.selectExpr(
        "wallet",
        "stack(2, run_id, run_at, current_score, previous_run_id, previous_run_at, previous_score)"
        " AS (run_id, run_at, filed_score)",
    ).filter("run_id IS NOT NULL")
    recency_window = Window.partitionBy("wallet").orderBy(
        desc("run_at"), desc("run_id")
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives a wallet's full history.
    latest_two_records = (
        _min_score_per_run(existing_records.unionByName(new_records))
        .withColumn("age", row_number().over(recency_window))
        .filter("age <= 2")
    )
    previous_cols = {
        "previous_score": "filed_score",
        "previous_run_id": "run_id",
        "previous_run_at": "run_at",
    }
    return (
        latest_two_records.withColumns(
            {
                name: lead(source).over(recency_window)
                for name, source in previous_cols.items()
            }
        )
        .filter("age = 1")
        .select(
            "wallet",
            col("filed_score").alias("current_score"),
            "run_id",
            "run_at",
            *previous_cols
        )
    )


def range_migration(score_history: DataFrame) -> DataFrame:
    """Compute the transition matrix of score ranges from each wallet's consecutive score records."""

    def pair_consecutive_scores(groups: OrderedGroups) -> DataFrame:
        return groups.with_neighbours({"score_before": ("filed_score", -1)}).filter(
            "score_before IS NOT NULL"
        )

    range_cols = score_range(col("score_before")).alias("from_range"), score_range(
        col("filed_score")
    ).alias("to_range")
    return (
        apply_per_group(
            score_history, ["wallet"], ["run_at", "run_id"], pair_consecutive_scores
        )
        .groupBy(*range_cols)
        .agg(count("*").alias("moves"), count_distinct("wallet").alias("wallets"))
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_range")),
        )
    )


def with_score_as_of(borrows: DataFrame, score_history: DataFrame) -> DataFrame:
    """Add to each borrow the `run_id` and `filed_score` of its wallet's latest record at or before its `ts`.

    This as-of join unions borrows with score records and forward-fills the latest record, which
    avoids a many-to-many join on wallet.
    """
    score_record = struct("run_at", "run_id", "filed_score").alias("filing")
    events = borrows.withColumn("is_borrow", lit(True)).unionByName(
        score_history.select(
            "wallet",
            col("run_at").alias("ts"),
            lit(False).alias("is_borrow"),
            score_record,
        ),
        allowMissingColumns=True,
    )

    def forward_fill_scores(groups: OrderedGroups) -> DataFrame:
        return groups.accumulated(groups.rows, {"filing": "max"}).filter("is_borrow")

    scored_borrows = apply_per_group(
        events, ["wallet"], ["ts", "is_borrow"], forward_fill_scores
    )
    return scored_borrows.select(
        *borrows.columns, "filing.run_id", "filing.filed_score"
    )


def expand_terms_by_score(loan_terms: DataFrame) -> DataFrame:
    """Expand the loan terms into a lookup table with one row per covered score (at most 1001 rows)."""
    tiers = (
        loan_terms.filter(col("min_score") <= MAX_SCORE)
        .groupBy(greatest("min_score", lit(MIN_SCORE)).cast("int").alias("start"))
        .agg(max_by(struct(*TERM_COLUMNS), "min_score").alias("terms"))
        .withColumn(
            "end",
            lead("start", default=MAX_SCORE + 1).over(Window.orderBy("start")) - 1,
        )
    )
    return tiers.select(
        explode(sequence("start", "end")).alias("filed_score"), "terms.*"
    )


def with_loan_terms(scored_df: DataFrame, loan_terms: DataFrame) -> DataFrame:
    """Add the loan terms that apply to each row's `filed_score`; null if none match."""
    terms_lookup = broadcast(expand_terms_by_score(loan_terms))
    return scored_df.join(terms_lookup, "filed_score", "left").select(
        *scored_df.columns, *TERM_COLUMNS
    )
