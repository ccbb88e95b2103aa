"""Validation, conversion and data quality metrics for the raw transaction history."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from creditloom.frames import repartition_by_keys
from creditloom.functions.amounts import classify_amount_issue, parse_amount
from creditloom.functions.times import from_epoch_seconds, in_epoch_range, utc_date


def is_valid_row() -> Column:
    """Return a predicate for raw rows that can be scored, using simple comparisons to allow Parquet pushdown."""
    return (
        col("user_wallet").isNotNull()
        & col("action_name").isNotNull()
        & col("epoch_seconds").isNotNull()
        & in_epoch_range(col("epoch_seconds"))
    )


def clean_history(raw_df: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Convert the valid rows of a table or stream to standard transactions, without deduplicating.

    Strings are never trimmed or case-folded: wallets, actions and reserves are compared exactly.
    """
    return raw_df.filter(is_valid_row()).select(
        "txn_id",
        col("user_wallet").alias("wallet"),
        col("action_name").alias("action"),
        col("action_data.asset_symbol").alias("reserve"),
        parse_amount(col("action_data.amount")).alias("amount"),
        from_epoch_seconds(col("epoch_seconds")).alias("ts"),
        *extra_columns,
    )


def rejected_history(raw_df: DataFrame) -> DataFrame:
    """Return the rows that `clean_history` filters out, with all columns and the first matching rejection reason."""
    reason = (
        when(col("user_wallet").isNull(), "no_wallet")
        .when(col("action_name").isNull(), "no_action")
        .when(col("epoch_seconds").isNull(), "no_time")
        .otherwise("bad_time")
    )
    return raw_df.filter(~is_valid_row()).withColumn("reason", reason)


def suspect_amounts(raw_df: DataFrame) -> DataFrame:
    """Return one row per transaction, valid or not, whose amount is zeroed, altered or overflows when parsed."""
    amount_text = col("amount_text")
    return (
        raw_df.select("txn_id", col("action_data.amount").alias("amount_text"))
        .filter(classify_amount_issue(amount_text).isNotNull())
        .distinct()
        .withColumns(
            {
                "problem": classify_amount_issue(amount_text),
                "amount": parse_amount(amount_text),
            }
        )
    )


def daily_load_health(raw_df: DataFrame) -> DataFrame:
    """Count input, removed, output, duplicate and late rows, and distinct wallets, per UTC arrival date."""
    is_valid = is_valid_row()
    arrivals_df = raw_df.select(
        utc_date(col("stored_at")).alias("arrival_date"),
        when(is_valid, col("txn_id")).alias("txn_id"),
        when(is_valid, col("user_wallet")).alias("wallet"),
        when(is_valid, utc_date(from_epoch_seconds(col("epoch_seconds")))).alias(
            "event_date"
        ),
    )
    row_count = raw_df.count()

    # Repartition before grouping: partial aggregation in the scan stage would hold all IDs of a split in memory.
    def group_by_date_and_key(key: str) -> GroupedData:
        return repartition_by_keys(
            arrivals_df, ["arrival_date", key], row_count
        ).groupBy("arrival_date", key)

    txn_counts_df = group_by_date_and_key("txn_id").agg(
        count("event_date").alias("valid_rows"),
        count_if(col("event_date") < col("arrival_date")).alias("late_rows"),
    )
    wallet_counts_df = group_by_date_and_key("wallet").agg(count("*").alias("rows"))
    counts_df = txn_counts_df.unionByName(wallet_counts_df, allowMissingColumns=True)
    rows_in = F.sum("rows")
    rows_out = F.sum("valid_rows")
    return counts_df.groupBy("arrival_date").agg(
        rows_in.alias("rows_in"),
        (rows_in - rows_out).alias("rows_removed"),
        rows_out.alias("rows_out"),
        count("wallet").alias("wallets"),
        (rows_out - count("txn_id")).alias("repeated_rows"),
        F.sum("late_rows").alias("late_rows"),
    )
