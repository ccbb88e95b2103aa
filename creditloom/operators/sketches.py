"""Approximate aggregations using mergeable sketches, for histories where exact results are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    xxhash64,
)

from creditloom.frames import to_aliased_columns
from creditloom.operators.features import feature_columns
from creditloom.operators.ordered_groups import OrderedGroups
from creditloom.operators.signals import apply_per_timeline, with_day, with_signals

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
_DISTINCT_SKETCH_BITS = 15
# Number of input partitions whose sketches are merged in one task before the final merge.
_MERGE_FAN_IN = 256


def approximate_medians(
    transactions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each wallet's median amount and median transaction gap, within a relative `rank_error`."""
    accuracy = math.ceil(1 / rank_error)
    medians = {
        f"median_{name}": percentile_approx(name, 0.5, accuracy)
        for name in ("amount", "gap_micros")
    }

    def estimate_medians(timelines: OrderedGroups) -> DataFrame:
        return (
            with_signals(timelines)
            .groupBy("wallet")
            .agg(count("*").alias("transactions"), *to_aliased_columns(medians))
        )

    feature_names = [
        "total_transactions",
        "median_transaction_size",
        "median_interval_hours",
    ]
    return apply_per_timeline(transactions, estimate_medians).select(
        "wallet", *feature_columns(feature_names)
    )


def active_wallets(transactions: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct wallets per UTC day, per month and overall (`all`).

    Daily sketches are built once, then unioned to produce the monthly and overall estimates.
    """
    # Hash the wallet first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("wallet"), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        with_day(transactions)
        .groupBy("day")
        .agg(count("*").alias("transactions"), sketch.alias("sketch"))
    )
    day = col("day").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_wallets"),
        )
    )


def heavy_hitter_wallets(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every wallet with at least `min_share` of all transactions, and none with less than half of that.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count. It is sized for an
    error below a quarter of `min_share`, and the reporting threshold is three quarters of `min_share`.
    """
    num_counters = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        transactions.select(
            "wallet", floor(spark_partition_id() / _MERGE_FAN_IN).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            *to_aliased_columns(
                {
                    "rows": "count(*)",
                    "sketch": f"approx_top_k_accumulate(wallet, {num_counters})",
                }
            )
        )
    )
    # Combining zero sketches fails, so group by a constant key to return no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        *to_aliased_columns(
            {
                "all_transactions": "sum(rows)",
                "sketch": f"approx_top_k_combine(sketch, {num_counters})",
            }
        )
    )
    return (
        merged.selectExpr(
            "all_transactions", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(col("count") >= 0.75 * min_share * col("all_transactions"))
        .selectExpr(
            "item AS wallet", "count AS approx_transactions", "all_transactions"
        )
    )
