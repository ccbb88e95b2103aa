"""Per-transaction signals derived from adjacent rows in a wallet's timeline."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.frames import with_sql_columns
from creditloom.functions.numbers import LARGEST_SQUARABLE
from creditloom.functions.times import MICROS_PER_SECOND, utc_date
from creditloom.operators.ordered_groups import (
    GroupSizes,
    OrderedGroups,
    apply_per_group,
)

# Gaps between transactions shorter than this suggest automated activity.
RAPID_GAP_SECONDS = 300
# Three consecutive actions that make up a healthy loan cycle.
HEALTHY_CYCLE = ("deposit", "borrow", "repay")
# Window size, in transactions, for the rolling standard deviation of amounts.
ROLLING_ROWS = 5

DEFAULT_TIE_BREAK = ("txn_id",)

_AMOUNT_LAGS = {
    f"amount_before_{lag}": ("amount", -lag) for lag in range(1, ROLLING_ROWS)
}
_ACTION_LAGS = {"action_before": ("action", -1), "action_before_2": ("action", -2)}
_LAG_COLUMNS = {"ts_before": ("ts", -1), **_ACTION_LAGS, **_AMOUNT_LAGS}


def _is_cycle(*action_columns: str) -> str:
    return " AND ".join(
        f"{column} <=> '{action}'"
        for column, action in zip(action_columns, HEALTHY_CYCLE, strict=True)
    )


def _rolling_std() -> str:
    """Build the SQL expression for the rolling sample standard deviation of amounts.

    The result is null if the window is incomplete or contains an infinite amount. Using pairwise differences
    gives exactly 0 for equal amounts and avoids precision loss from a very large amount that has left the window.
    """
    amount_columns = ["amount", *_AMOUNT_LAGS]
    differences = [f"({a} - {b})" for a, b in combinations(amount_columns, 2)]
    max_amount = f"greatest({', '.join(amount_columns)})"
    norm = f"sqrt({' + '.join(f'{x} * {x}' for x in differences)})"
    overflow_safe_norm = reduce(lambda acc, x: f"hypot({acc}, {x})", differences)
    return (
        f"CASE WHEN {max_amount} < {LARGEST_SQUARABLE} THEN {norm} WHEN {max_amount} < double('Infinity') "
        f"THEN {overflow_safe_norm} END / sqrt({ROLLING_ROWS * (ROLLING_ROWS - 1)})"
    )


_GAP_MICROS = "unix_micros(ts) - unix_micros(ts_before)"
SIGNALS = {
    "gap_micros": _GAP_MICROS,
    "is_rapid": f"coalesce({_GAP_MICROS} < {RAPID_GAP_SECONDS * MICROS_PER_SECOND}, false)",
    "repeats_action": "action <=> action_before",
    "ends_cycle": _is_cycle("action_before_2", "action_before", "action"),
    "rolling_std": _rolling_std(),
}


def with_day(transactions: DataFrame) -> DataFrame:
    """Add each transaction's UTC date as `day`."""
    return transactions.withColumn("day", utc_date(col("ts")))


def apply_per_timeline(
    transactions: DataFrame,
    transform: Callable[[OrderedGroups], DataFrame],
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply `transform` to each wallet's transactions, ordered by timestamp and then by `tie_break`."""
    # Sorting by day first does not change the order, but lets per-day windows reuse the same sort.
    return apply_per_group(
        with_day(transactions), ["wallet"], ["day", "ts", *tie_break], transform, sizes
    )


def with_signals(
    timelines: OrderedGroups, extra_offsets: Mapping[str, tuple[str, int]] | None = None
) -> DataFrame:
    """Return the transactions with the `SIGNALS` columns and any lag or lead columns in `extra_offsets`."""
    rows = timelines.with_neighbours({**_LAG_COLUMNS, **(extra_offsets or {})})
    return with_sql_columns(rows, SIGNALS).drop(*_LAG_COLUMNS)


def transaction_evidence(transactions: DataFrame) -> DataFrame:
    """Return each transaction's sequence number within its wallet and its signals, for auditing."""

    def build_evidence(timelines: OrderedGroups) -> DataFrame:
        signals = with_signals(
            timelines, {"action_after": ("action", 1), "action_after_2": ("action", 2)}
        )
        return timelines.numbered(signals, "seq_no").selectExpr(
            "wallet",
            "seq_no",
            "txn_id",
            f"gap_micros div {MICROS_PER_SECOND} AS gap_seconds",
            "is_rapid",
            "repeats_action",
            f"{_is_cycle('action', 'action_after', 'action_after_2')} AS starts_cycle",
            "rolling_std",
        )

    return apply_per_timeline(transactions, build_evidence)


def healthy_cycles(transactions: DataFrame) -> DataFrame:
    """Return one row per consecutive deposit, borrow and repay sequence in a wallet."""
    lag_columns = {
        "deposit_txn_id": ("txn_id", -2),
        "borrow_txn_id": ("txn_id", -1),
        "started_at": ("ts", -2),
    }
    lag_columns |= _ACTION_LAGS

    def find_cycles(timelines: OrderedGroups) -> DataFrame:
        repays = timelines.with_neighbours(lag_columns).filter(SIGNALS["ends_cycle"])
        return repays.selectExpr(
            "wallet",
            "deposit_txn_id",
            "borrow_txn_id",
            "txn_id AS repay_txn_id",
            "started_at",
            "ts AS finished_at",
        )

    return apply_per_timeline(transactions, find_cycles)
