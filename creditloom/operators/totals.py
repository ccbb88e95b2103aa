"""Per-wallet totals: the intermediate aggregates between transactions and features.

Most totals are a sum, minimum or maximum of one value per transaction. Partial totals (per row, day
or batch) can therefore be merged into totals for the full history. Map-side aggregation, running
scores and the streaming jobs all rely on this.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, median

from creditloom.frames import to_aliased_columns, with_sql_columns
from creditloom.functions.numbers import LARGEST_SQUARABLE
from creditloom.functions.times import utc_hour
from creditloom.operators.ordered_groups import OrderedGroups
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.signals import with_signals
from creditloom.storage.scratch import scratch_table


class Total(NamedTuple):
    aggregate: str
    per_row: str
    data_type: str = "bigint"


def _count(condition: str) -> Total:
    return Total("sum", f"bigint({condition})")


# Maps each count column to the protocol's action name. Names are matched exactly.
ACTIONS = {
    "deposits": "deposit",
    "borrows": "borrow",
    "repays": "repay",
    "redeems": "redeemunderlying",
    "liquidations": "liquidationcall",
}

# Maps each column of a wallet's position to the action whose amounts it sums.
FLOWS = {"deposited": "deposit", "borrowed": "borrow", "repaid": "repay"}

# Totals that do not depend on the order of transactions.
BASIC_TOTALS = {
    "transactions": Total("sum", "1L"),
    "first_ts": Total("min", "ts", "timestamp"),
    "last_ts": Total("max", "ts", "timestamp"),
    "volume": Total("sum", "amount", "double"),
    **{name: _count(f"action = '{action}'") for name, action in ACTIONS.items()},
    **{
        name: Total("sum", f"if(action = '{action}', amount, 0)", "double")
        for name, action in FLOWS.items()
    },
}

# Totals of the signals derived from time-ordered transactions.
SEQUENCE_TOTALS = {
    "rapid_gaps": _count("is_rapid"),
    "repeats": _count("repeats_action"),
    "cycles": _count("ends_cycle"),
}

# Distribution of transactions over days and reserves, from each row's ordinal within its day and reserve.
# The odd numbers up to 2k - 1 sum to k squared, which yields the sum of squared daily counts.
ORDINAL_TOTALS = {
    "active_dates": _count("day_ordinal = 1"),
    "daily_squares": Total("sum", "2D * day_ordinal - 1", "double"),
    "distinct_reserves": _count("reserve_ordinal = 1 AND reserve IS NOT NULL"),
    "top_reserve_rows": Total("max", "if(reserve IS NULL, 0, reserve_ordinal)"),
}

# The same distribution metrics, plus one for actions, from `transactions` counts per wallet and dimension value.
DISTRIBUTION_AGGREGATES = {
    "day": {
        "active_dates": "count(*)",
        "daily_squares": "sum(double(transactions) * transactions)",
    },
    "reserve": {
        "distinct_reserves": "count(reserve)",
        "top_reserve_rows": "max(if(reserve IS NULL, 0, transactions))",
    },
    "action": {"distinct_actions": "count(*)"},
}


def with_row_totals(df: DataFrame, totals: Mapping[str, Total]) -> DataFrame:
    """Add the per-row values of `totals`, so each transaction can be merged as a partial aggregate."""
    return with_sql_columns(df, {name: total.per_row for name, total in totals.items()})


def row_aggregates(totals: Mapping[str, Total]) -> list[Column]:
    """Return aggregate expressions that compute `totals` from transactions."""
    return to_aliased_columns(
        {name: f"{total.aggregate}({total.per_row})" for name, total in totals.items()}
    )


def merge_aggregates(totals: Mapping[str, Total]) -> list[Column]:
    """Return aggregate expressions that merge partial `totals`."""
    return to_aliased_columns(
        {name: f"{total.aggregate}({name})" for name, total in totals.items()}
    )


def amount_std_aggregates() -> list[Column]:
    """Return the sample standard deviation of amounts: exactly 0 if all are equal, and rescaled to avoid overflow."""
    scale = 2.0**500
    stddev_expr = (
        f"CASE WHEN min(amount) = max(amount) THEN 0 WHEN max(amount) < {LARGEST_SQUARABLE} THEN stddev_samp(amount) "
        f"ELSE stddev_samp(amount / {scale}) * {scale} END"
    )
    return to_aliased_columns({"amount_std": stddev_expr})


def calendar_totals() -> list[Column]:
    """Return the weekend row count and bitmasks of active hours and weekdays, which avoid distinct aggregation."""
    return to_aliased_columns(
        {
            "hour_bits": bit_or(
                call_function("shiftleft", lit(1), utc_hour(col("ts")))
            ),
            "weekday_bits": "bit_or(shiftleft(1, weekday(day)))",
            "weekend_rows": "count_if(weekday(day) >= 5)",
        }
    )


def basic_totals(transactions: DataFrame) -> DataFrame:
    """Compute the basic totals per wallet from a batch or streaming DataFrame."""
    return transactions.groupBy("wallet").agg(*row_aggregates(BASIC_TOTALS))


def totals_with_distribution(transactions: DataFrame, dimension: str) -> DataFrame:
    """Compute each wallet's basic totals and distribution over `dimension`. Only pre-aggregated rows are shuffled."""
    partials = transactions.groupBy("wallet", dimension).agg(
        *row_aggregates(BASIC_TOTALS)
    )
    return partials.groupBy("wallet").agg(
        *merge_aggregates(BASIC_TOTALS),
        *to_aliased_columns(DISTRIBUTION_AGGREGATES[dimension]),
    )


def merge_partial_totals(
    partials: DataFrame, totals: Mapping[str, Total], dimensions: Sequence[str]
) -> DataFrame:
    """Merge each wallet's partial `totals` and compute its distributions over `dimensions` in one pass."""
    grouping_flags = {
        f"is_by_{dimension}": f"grouping({dimension}) = 0" for dimension in dimensions
    }
    grouped = partials.groupingSets(
        [["wallet", dimension] for dimension in dimensions], "wallet", *dimensions
    )
    # Each grouping set covers the full history, so merge the totals from only the first one.
    agg_exprs = {
        name: f"{x.aggregate}({name}) FILTER (WHERE is_by_{dimensions[0]})"
        for name, x in totals.items()
    }
    for dimension in dimensions:
        agg_exprs |= {
            name: f"{expr} FILTER (WHERE is_by_{dimension})"
            for name, expr in DISTRIBUTION_AGGREGATES[dimension].items()
        }
    return (
        grouped.agg(*merge_aggregates(totals), *to_aliased_columns(grouping_flags))
        .groupBy("wallet")
        .agg(*to_aliased_columns(agg_exprs))
    )


def aggregate_ordinary(
    df: DataFrame, aggregates: Sequence[Column], median_columns: Sequence[str]
) -> DataFrame:
    """Aggregate wallets of bounded size, adding exact medians as `median_<column>`.

    The medians use a window, which buffers one wallet at a time. Computing them in the aggregation
    would disable code generation for all the other aggregates and force an extra sort.
    """
    medians = {
        f"median_{name}": median(name).over(Window.partitionBy("wallet"))
        for name in median_columns
    }
    return (
        df.withColumns(medians)
        .groupBy("wallet")
        .agg(*aggregates, *(F.max(name).alias(name) for name in medians))
    )


def aggregate_oversized(
    df: DataFrame,
    aggregates: Sequence[Column],
    median_columns: Sequence[str],
    stored_rows: float | None = None,
) -> DataFrame:
    """Aggregate like `aggregate_ordinary`, without collecting all of a wallet's values in one task.

    If `df` is already materialised, pass its approximate row count as `stored_rows`.
    """
    if not median_columns:
        return df.groupBy("wallet").agg(*aggregates)
    if stored_rows is None:
        df = scratch_table(df)
    medians = {
        f"median_{name}": f"max(quantile) FILTER (WHERE column = '{name}')"
        for name in median_columns
    }
    medians_df = (
        exact_quantiles(df, median_columns, [0.5], ["wallet"], stored_rows)
        .groupBy("wallet")
        .agg(*to_aliased_columns(medians))
    )
    return df.groupBy("wallet").agg(*aggregates).join(medians_df, "wallet", "left")


def with_ordinals(timelines: OrderedGroups, df: DataFrame) -> DataFrame:
    """Add the columns that `ORDINAL_TOTALS` are computed from."""
    df = timelines.numbered(df, "day_ordinal", within=["day"])
    return timelines.numbered(df, "reserve_ordinal", within=["reserve"])


def _signal_totals(extra: Mapping[str, str | Column] | None) -> list[Column]:
    return [
        *row_aggregates(BASIC_TOTALS | SEQUENCE_TOTALS),
        *amount_std_aggregates(),
        *calendar_totals(),
        *to_aliased_columns(
            {
                "gap_std": "if(min(gap_micros) = max(gap_micros), 0, stddev_samp(gap_micros))",
                "mean_rolling_std": "avg(rolling_std)",
            }
        ),
        *to_aliased_columns(extra or {}),
    ]


def oversized_totals(
    transactions: DataFrame,
    signals: DataFrame,
    median_columns: Sequence[str],
    extra: Mapping[str, str | Column] | None = None,
    stored_rows: float | None = None,
) -> DataFrame:
    """Compute all totals for wallets of any size. `signals` is `transactions` with the signal columns added."""
    counts = {"transactions": BASIC_TOTALS["transactions"]}
    distributions = merge_partial_totals(
        with_row_totals(transactions, counts), counts, list(DISTRIBUTION_AGGREGATES)
    ).drop(*counts)
    return aggregate_oversized(
        signals, _signal_totals(extra), median_columns, stored_rows
    ).join(distributions, "wallet", "left")


def timeline_totals(
    timelines: OrderedGroups,
    median_columns: Sequence[str] = (),
    extra: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Compute all totals per wallet, plus `extra` aggregates. Catalyst prunes any that are unused.

    Ordinary wallets are already partitioned by wallet, so they need no further shuffle.
    """
    signals = with_signals(timelines)
    if not timelines.fit_in_a_task:
        return oversized_totals(timelines.rows, signals, median_columns, extra)
    distribution_aggs = [
        *row_aggregates(ORDINAL_TOTALS),
        *to_aliased_columns({"distinct_actions": "count(DISTINCT action)"}),
    ]
    return aggregate_ordinary(
        with_ordinals(timelines, signals),
        _signal_totals(extra) + distribution_aggs,
        median_columns,
    )
