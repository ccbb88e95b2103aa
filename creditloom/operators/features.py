"""The 32 behavioural features of a wallet, defined as SQL expressions over per-wallet totals."""

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import NumericType

from creditloom.errors import SchemaError
from creditloom.frames import to_aliased_columns, union_all, with_sql_columns
from creditloom.functions.numbers import finite_or_zero
from creditloom.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from creditloom.operators import timeline_arrays, totals
from creditloom.operators.ordered_groups import (
    OrderedGroups,
    estimate_group_sizes,
    split_by_size,
)
from creditloom.operators.signals import (
    DEFAULT_TIE_BREAK,
    ROLLING_ROWS,
    apply_per_timeline,
    with_day,
)

# Serialise the module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(timeline_arrays)

# Minimum denominator, so a wallet that never borrows gets a very large coverage ratio rather than an undefined one.
_EPSILON = "1e-10D"
_SPAN_MICROS = "(unix_micros(last_ts) - unix_micros(first_ts))"
# Elapsed days, not calendar days.
_SPAN_DAYS = f"({_SPAN_MICROS} div {MICROS_PER_DAY} + 1)"
_DAILY_VARIANCE = "try_divide(active_dates * daily_squares - pow(transactions, 2), active_dates * (active_dates - 1))"
_DAILY_VARIATION = (
    f"sqrt(greatest({_DAILY_VARIANCE}, 0)) / (transactions / active_dates)"
)

FEATURE_EXPRESSIONS = {
    "total_transactions": "transactions",
    "unique_actions": "distinct_actions",
    "days_active": _SPAN_DAYS,
    "avg_daily_transactions": f"transactions / {_SPAN_DAYS}",
    "total_volume": "volume",
    "avg_transaction_size": "volume / transactions",
    "median_transaction_size": "median_amount",
    "volume_std": "amount_std",
    "volume_coefficient_variation": f"amount_std / greatest(volume / transactions, {_EPSILON})",
    "deposit_ratio": "deposits / transactions",
    "borrow_ratio": "borrows / transactions",
    "repay_ratio": "repays / transactions",
    "redeem_ratio": "redeems / transactions",
    "liquidation_ratio": "liquidations / transactions",
    "deposit_to_borrow_ratio": f"deposited / greatest(borrowed, {_EPSILON})",
    "repay_to_borrow_ratio": f"repaid / greatest(borrowed, {_EPSILON})",
    "net_position": "deposited - borrowed + repaid",
    "unique_reserves": "distinct_reserves",
    "reserve_concentration": "top_reserve_rows / transactions",
    "unique_hours": "bit_count(hour_bits)",
    "unique_days_of_week": "bit_count(weekday_bits)",
    "weekend_ratio": "weekend_rows / transactions",
    "avg_interval_hours": f"try_divide({_SPAN_MICROS}, transactions - 1) / {MICROS_PER_HOUR}",
    "median_interval_hours": f"median_gap_micros / {MICROS_PER_HOUR}",
    "interval_std": f"gap_std / {MICROS_PER_HOUR}",
    "very_short_intervals": "try_divide(rapid_gaps, transactions - 1)",
    "consecutive_same_actions": "try_divide(repeats, transactions - 1)",
    "healthy_patterns": "cycles / greatest(transactions - 2, 1)",
    "liquidation_count": "liquidations",
    "liquidation_frequency": f"liquidations / {_SPAN_DAYS}",
    "activity_consistency": f"if({_SPAN_DAYS} > 7, 1 - {_DAILY_VARIATION}, 0)",
    "volume_consistency": f"if(transactions > {ROLLING_ROWS}, 1 / (1 + mean_rolling_std), 0.5D)",
}
FEATURES = tuple(FEATURE_EXPRESSIONS)

_COUNT_FEATURES = {
    "total_transactions",
    "unique_actions",
    "days_active",
    "unique_reserves",
    "unique_hours",
    "unique_days_of_week",
    "liquidation_count",
}
_MEDIAN_SOURCES = {
    "median_transaction_size": "amount",
    "median_interval_hours": "gap_micros",
}

ACTIVITY_FEATURES = (
    "total_transactions",
    "unique_actions",
    "days_active",
    "avg_daily_transactions",
    "liquidation_count",
    "liquidation_frequency",
)
VOLUME_FEATURES = (
    "total_volume",
    "avg_transaction_size",
    "median_transaction_size",
    "volume_std",
    "volume_coefficient_variation",
)
ACTION_MIX_FEATURES = (
    "deposit_ratio",
    "borrow_ratio",
    "repay_ratio",
    "redeem_ratio",
    "liquidation_ratio",
)
POSITION_FEATURES = ("deposit_to_borrow_ratio", "repay_to_borrow_ratio", "net_position")
RESERVE_FEATURES = ("unique_reserves", "reserve_concentration")
CALENDAR_FEATURES = ("unique_hours", "unique_days_of_week", "weekend_ratio")
INTERVAL_FEATURES = (
    "avg_interval_hours",
    "median_interval_hours",
    "interval_std",
    "very_short_intervals",
)
SEQUENCE_FEATURES = ("consecutive_same_actions", "healthy_patterns")


def feature_schema(names: Sequence[str] = FEATURES) -> str:
    return ", ".join(
        f"{name} {'bigint' if name in _COUNT_FEATURES else 'double'}" for name in names
    )


def _null_safe_expression(name: str) -> str:
    if name in _COUNT_FEATURES:
        return f"bigint({FEATURE_EXPRESSIONS[name]})"
    # Only amount-based features can be infinite. Checking every feature makes the generated code too large to compile.
    if name in (*VOLUME_FEATURES, *POSITION_FEATURES):
        return finite_or_zero(FEATURE_EXPRESSIONS[name])
    return f"coalesce({FEATURE_EXPRESSIONS[name]}, 0)"


def feature_columns(names: Sequence[str]) -> list[Column]:
    """Build the named feature columns from per-wallet totals. Undefined and infinite values become 0."""
    return to_aliased_columns({name: _null_safe_expression(name) for name in names})


def wallet_features(
    transactions: DataFrame,
    names: Sequence[str] = FEATURES,
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    added: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """Return one row per wallet with the named features (all 32 by default).

    `added` defines custom features as numeric aggregates over a wallet's transactions. They may reference
    the transaction columns, the UTC `day` and sequence signals such as `is_rapid`.
    """
    added = added or {}
    if conflicting_names := sorted(set(added) & {"wallet", *FEATURES}):
        raise SchemaError(
            f"added features need names of their own: {', '.join(conflicting_names)}"
        )
    median_cols = [source for name, source in _MEDIAN_SOURCES.items() if name in names]
    added_aggregates = {f"added_{name}": aggregate for name, aggregate in added.items()}
    # For a subset of features, Catalyst prunes the windows and the scan, which it cannot do on the vectorised path.
    all_features_requested = set(names) == set(FEATURES)

    def aggregate_timelines(timelines: OrderedGroups) -> DataFrame:
        if all_features_requested and timeline_arrays.can_vectorise(timelines):
            return timeline_arrays.vectorised_totals(timelines, added_aggregates)
        return totals.timeline_totals(timelines, median_cols, added_aggregates)

    group_sizes = wallet_totals = None
    if all_features_requested and not added_aggregates:
        group_sizes = estimate_group_sizes(transactions, ["wallet"], within=["ts"])
        wallet_totals = timeline_arrays.skewed_totals(
            with_day(transactions), tie_break, group_sizes
        )
    if wallet_totals is None:
        wallet_totals = apply_per_timeline(
            transactions, aggregate_timelines, tie_break, group_sizes
        )
    added_columns = {name: finite_or_zero(f"double(`added_{name}`)") for name in added}
    return wallet_totals.select(
        "wallet", *feature_columns(names), *to_aliased_columns(added_columns)
    )


def feature_names(features: DataFrame) -> list[str]:
    """Validate a feature table's schema and return the standard feature names followed by any custom ones."""
    added_cols = [
        name for name in features.columns if name not in ("wallet", *FEATURES)
    ]
    if missing_cols := [
        name for name in ("wallet", *FEATURES) if name not in features.columns
    ]:
        raise SchemaError(f"the feature table lacks {', '.join(missing_cols)}")
    names = [*FEATURES, *added_cols]
    if non_numeric_cols := [
        name
        for name in names
        if not isinstance(features.schema[name].dataType, NumericType)
    ]:
        raise SchemaError(f"features must be numeric: {', '.join(non_numeric_cols)}")
    return names


def with_finite_features(features: DataFrame) -> DataFrame:
    """Replace null, NaN and infinite values with 0 in a feature table that may come from an external source."""
    return with_sql_columns(
        features,
        {
            name: finite_or_zero(f"`{name}`")
            for name in features.columns
            if name != "wallet"
        },
    )


# The feature groups below do not depend on row order, so they skip the sort in `wallet_features`.


def activity_features(transactions: DataFrame) -> DataFrame:
    wallet_totals = totals.totals_with_distribution(transactions, "action")
    return wallet_totals.select("wallet", *feature_columns(ACTIVITY_FEATURES))


def action_mix(transactions: DataFrame) -> DataFrame:
    return totals.basic_totals(transactions).select(
        "wallet", *feature_columns(ACTION_MIX_FEATURES)
    )


def position_features(transactions: DataFrame) -> DataFrame:
    return totals.basic_totals(transactions).select(
        "wallet", *feature_columns(POSITION_FEATURES)
    )


def reserve_features(transactions: DataFrame) -> DataFrame:
    wallet_totals = totals.totals_with_distribution(transactions, "reserve")
    return wallet_totals.select("wallet", *feature_columns(RESERVE_FEATURES))


def calendar_features(transactions: DataFrame) -> DataFrame:
    aggregates = [count("*").alias("transactions"), *totals.calendar_totals()]
    wallet_totals = with_day(transactions).groupBy("wallet").agg(*aggregates)
    return wallet_totals.select("wallet", *feature_columns(CALENDAR_FEATURES))


def activity_consistency(transactions: DataFrame) -> DataFrame:
    wallet_totals = totals.totals_with_distribution(with_day(transactions), "day")
    return wallet_totals.select(
        "wallet",
        "active_dates",
        *feature_columns(["days_active", "activity_consistency"]),
    )


def volume_features(transactions: DataFrame) -> DataFrame:
    split = split_by_size(transactions.select("wallet", "amount"), ["wallet"])
    sums = {name: totals.BASIC_TOTALS[name] for name in ("transactions", "volume")}
    aggregates = [*totals.row_aggregates(sums), *totals.amount_std_aggregates()]
    totals_dfs = [
        totals.aggregate_ordinary(
            split.ordinary.repartition("wallet"), aggregates, ["amount"]
        )
    ]
    if split.oversized is not None:
        totals_dfs.append(
            totals.aggregate_oversized(split.oversized, aggregates, ["amount"])
        )
    return union_all(totals_dfs).select("wallet", *feature_columns(VOLUME_FEATURES))
