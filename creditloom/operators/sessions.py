"""Group wallet activity into sessions in which every gap is shorter than `RAPID_GAP_SECONDS`.

Sessions are built from *intervals*: rows of `wallet`, `action`, `first_ts`, `last_ts` and
`transactions` whose time range is known to fall within one session. New transactions and existing sessions
share this schema, so a late-arriving transaction can merge two sessions without reprocessing their history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros, when

from creditloom.frames import to_aliased_columns
from creditloom.functions.times import MICROS_PER_SECOND, period_number
from creditloom.operators.ordered_groups import OrderedGroups, apply_per_group
from creditloom.operators.signals import RAPID_GAP_SECONDS

_ORDER = ["first_ts", "last_ts", "action"]


def to_intervals(transactions: DataFrame) -> DataFrame:
    """Convert each transaction to a zero-length interval."""
    return transactions.selectExpr(
        "wallet", "action", "ts AS first_ts", "ts AS last_ts", "1L AS transactions"
    )


def _merge_by_time_bucket(intervals: DataFrame) -> DataFrame:
    """Pre-aggregate intervals by wallet, action and start time bucket.

    A bucket is too short to contain a session-ending gap. The resulting intervals are unique.
    """
    time_bucket = period_number(col("first_ts"), RAPID_GAP_SECONDS).alias("period")
    aggs = to_aliased_columns(
        {
            "first_ts": "min(first_ts)",
            "last_ts": "max(last_ts)",
            "transactions": "sum(transactions)",
        }
    )
    return intervals.groupBy("wallet", "action", time_bucket).agg(*aggs).drop("period")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals into one row per session and action, with the session start as `first_ts`.

    `intervals` should be materialised.
    """

    def sessionise(groups: OrderedGroups) -> DataFrame:
        groups = groups.reordered(_merge_by_time_bucket(groups.rows), _ORDER)
        end_times = groups.rows.withColumn("reached", unix_micros("last_ts"))
        end_times = groups.accumulated(
            end_times, {"reached": "max"}, include_current=False
        )
        is_same_session = (
            unix_micros("first_ts") - col("reached")
            < RAPID_GAP_SECONDS * MICROS_PER_SECOND
        )
        session_starts = end_times.withColumn(
            "start", when(is_same_session, None).otherwise(col("first_ts"))
        )
        return (
            groups.accumulated(session_starts, {"start": "max"})
            .groupBy("wallet", "action", col("start").alias("first_ts"))
            .agg(
                *to_aliased_columns(
                    {"last_ts": "max(last_ts)", "transactions": "sum(transactions)"}
                )
            )
        )

    return apply_per_group(intervals, ["wallet"], _ORDER, sessionise)


def summarise_sessions(merged_intervals: DataFrame) -> DataFrame:
    """Aggregate the output of `merge_intervals` to one row per session."""
    aggs = {
        "last_ts": "max(last_ts)",
        "transactions": "sum(transactions)",
        "unique_actions": "count(*)",
    }
    return merged_intervals.groupBy("wallet", "first_ts").agg(*to_aliased_columns(aggs))
