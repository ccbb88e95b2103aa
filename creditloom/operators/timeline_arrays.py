"""Vectorised per-wallet totals for large tables, computed in one pass over each partition.

With window functions and aggregates, the totals need two sorts and five passes that each copy every
row. Here Spark repartitions the wallets into tasks of bounded size, and each task sorts its rows once,
as arrays. The signals and totals match the definitions in `signals` and `totals`. Oversized wallets go
through the same shuffle as time slices; their rows are returned with signals for Spark to aggregate.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from creditloom.frames import BYTES_PER_TASK, to_aliased_columns, repartition_by_keys
from creditloom.functions.numbers import LARGEST_SQUARABLE
from creditloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
)
from creditloom.operators.ordered_groups import (
    GroupSizes,
    OrderedGroups,
    with_slice_numbers,
)
from creditloom.operators.signals import (
    HEALTHY_CYCLE,
    RAPID_GAP_SECONDS,
    ROLLING_ROWS,
    with_signals,
)
from creditloom.operators.totals import (
    ACTIONS,
    FLOWS,
    ORDINAL_TOTALS,
    BASIC_TOTALS,
    SEQUENCE_TOTALS,
    oversized_totals,
)
from creditloom.session import ROW_LIMITED_BATCH_SETTINGS, settings_in_force
from creditloom.sources.tables import TRANSACTION_COLUMNS
from creditloom.storage.scratch import checkpoint, scratch_table

# Minimum row count at which the single pass outweighs the cost of starting the Python workers.
MANY_TRANSACTIONS = 2_000_000

# Types with the same comparison semantics in Arrow and Spark. Collated strings are excluded.
_SUPPORTED_TYPES = {
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "double",
    "string",
    "date",
    "timestamp",
}
_SIGNAL_SCHEMA = "gap_micros bigint, is_rapid boolean, repeats_action boolean, ends_cycle boolean, rolling_std double"
_TOTAL_TYPES = {
    **{
        name: total.data_type
        for name, total in (BASIC_TOTALS | SEQUENCE_TOTALS | ORDINAL_TOTALS).items()
    },
    **dict.fromkeys(
        ("distinct_actions", "hour_bits", "weekday_bits", "weekend_rows"), "bigint"
    ),
    **dict.fromkeys(
        (
            "amount_std",
            "gap_std",
            "mean_rolling_std",
            "median_amount",
            "median_gap_micros",
        ),
        "double",
    ),
}
_TOTAL_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _TOTAL_TYPES.items()
)
# Number of preceding rows that a transaction's signals depend on.
_LOOKBACK_ROWS = max(ROLLING_ROWS, len(HEALTHY_CYCLE)) - 1
# Whole wallets are aggregated in chunks of about this many rows, so the arrays fit in the CPU cache.
CHUNK_ROWS = 30_000


class _GroupedValues:
    """The non-null `values` of a column in contiguous per-wallet groups, with the group `sizes`."""

    def __init__(self, wallets: np.ndarray, column: pa.Array):
        self.values = column.drop_null().to_numpy(zero_copy_only=False)
        self.owners = wallets[_is_not_null(column)] if column.null_count else wallets
        self.sizes = np.bincount(self.owners, minlength=wallets[-1] + 1)
        self.starts = (np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]

    def fold(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` per wallet with `ufunc`, returning 0 for wallets with no values."""
        reduced = ufunc.reduceat(values, self.starts)
        result = np.zeros(len(self.sizes), reduced.dtype)
        result[self.sizes > 0] = reduced
        return result

    def or_null(self, per_wallet: np.ndarray) -> pa.Array:
        return pa.array(per_wallet, mask=self.sizes == 0)

    def deviation(self) -> pa.Array:
        minimums = self.fold(np.minimum, self.values)
        maximums = self.fold(np.maximum, self.values)
        scale = np.where(maximums < LARGEST_SQUARABLE, 1, 2.0**500)
        scaled = self.values / scale.take(self.owners)
        centred = scaled - (self.fold(np.add, scaled) / self.sizes).take(self.owners)
        stddev = (
            np.sqrt(self.fold(np.add, centred * centred) / (self.sizes - 1)) * scale
        )
        return self.or_null(np.where(minimums == maximums, 0, stddev))

    def median(self) -> pa.Array:
        sort_indices = _argsort_within_groups(self.owners, self.values)
        sizes = self.sizes[self.sizes > 0]
        lower, upper = (
            self.values[sort_indices[self.starts + offset]]
            for offset in ((sizes - 1) // 2, sizes // 2)
        )
        medians = np.zeros(len(self.sizes))
        medians[self.sizes > 0] = np.where(lower == upper, lower, lower / 2 + upper / 2)
        return self.or_null(medians)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the wallet and count of each distinct (wallet, value). Values must be non-negative 32-bit integers."""
        packed_keys, counts = np.unique(
            self.owners << 32 | self.values, return_counts=True
        )
        return packed_keys >> 32, counts


def _argsort_within_groups(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows by group ID, then by value."""
    value_order = np.argsort(values)
    return value_order.take(
        np.sort(group_ids.take(value_order) << 32 | np.arange(len(values))) & 0xFFFFFFFF
    )


def _is_not_null(column: pa.Array) -> np.ndarray:
    return column.is_valid().to_numpy(zero_copy_only=False)


def _dictionary_encode(column: pa.Array, null_encoding: str = "encode") -> pa.Array:
    return pc.dictionary_encode(column, null_encoding=null_encoding).indices.cast(
        pa.int64()
    )


def _argsort_by_time(
    rows: pa.RecordBatch, wallets: np.ndarray, order: Sequence[str]
) -> np.ndarray:
    """Return the indices that sort rows by wallet, time and `order`. As in Spark, nulls sort first and NaN last."""
    micros = rows["ts"].cast(pa.int64()).fill_null(-(2**63)).to_numpy()
    indices = _argsort_within_groups(wallets, micros)
    is_repeat = (np.diff(wallets.take(indices), prepend=-1) == 0) & (
        np.diff(micros.take(indices), prepend=0) == 0
    )
    is_tied = is_repeat | np.roll(is_repeat, -1)
    tied_indices = indices[is_tied]
    keys = [pa.array(np.cumsum(~is_repeat[is_tied]))]
    for column in rows.select(order).take(tied_indices).columns:
        keys += (
            [pc.is_nan(column), column]
            if pa.types.is_floating(column.type)
            else [column]
        )
    names = [f"key{i}" for i in range(len(keys))]
    tie_order = pc.sort_indices(
        pa.record_batch(keys, names),
        [(x, "ascending") for x in names],
        null_placement="at_start",
    )
    indices[is_tied] = tied_indices[tie_order.to_numpy()]
    return indices


def _has_action(rows: pa.RecordBatch, action: str) -> np.ndarray:
    return (
        pc.equal(rows["action"], action).fill_null(False).to_numpy(zero_copy_only=False)
    )


def _rolling_std(amounts: pa.Array, positions: np.ndarray) -> pa.Array:
    values = amounts.fill_null(0).to_numpy()
    is_valid = _is_not_null(amounts)
    lagged = [np.roll(values, lag) for lag in range(ROLLING_ROWS)]
    window_max = reduce(np.maximum, lagged)
    norm = np.sqrt(sum((a - b) ** 2 for a, b in combinations(lagged, 2)))
    overflow_idx = np.flatnonzero(window_max >= LARGEST_SQUARABLE)
    norm[overflow_idx] = reduce(
        np.hypot,
        (a[overflow_idx] - b[overflow_idx] for a, b in combinations(lagged, 2)),
    )
    is_complete = np.all([np.roll(is_valid, lag) for lag in range(ROLLING_ROWS)], 0) & (
        positions >= ROLLING_ROWS - 1
    )
    return pa.array(
        norm / math.sqrt(ROLLING_ROWS * (ROLLING_ROWS - 1)),
        mask=~(is_complete & (window_max < np.inf)),
    )


def _compute_signals(
    rows: pa.RecordBatch, positions: np.ndarray, action_masks: Mapping[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Compute the signals of time-ordered rows, given their zero-based `positions` within each timeline."""
    gaps = pc.if_else(
        positions > 0, pc.pairwise_diff(rows["ts"].cast(pa.int64())), None
    )
    actions = _dictionary_encode(rows["action"]).to_numpy()
    cycle_matches = [
        np.roll(action_masks[action], lag)
        for lag, action in enumerate(reversed(HEALTHY_CYCLE))
    ]
    return {
        "gap_micros": gaps,
        "is_rapid": pc.less(gaps, RAPID_GAP_SECONDS * MICROS_PER_SECOND).fill_null(
            False
        ),
        "repeats_action": pa.array(
            np.where(
                positions > 0,
                actions == np.roll(actions, 1),
                ~_is_not_null(rows["action"]),
            )
        ),
        "ends_cycle": pa.array(
            np.all(cycle_matches, 0) & (positions >= len(cycle_matches) - 1)
        ),
        "rolling_std": _rolling_std(rows["amount"], positions),
    }


def _with_signals(
    rows: pa.RecordBatch, positions: np.ndarray, action_masks: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    with np.errstate(all="ignore"):
        for name, signal in _compute_signals(rows, positions, action_masks).items():
            rows = rows.append_column(name, signal)
    return rows


def _totals(
    rows: pa.RecordBatch, wallets: np.ndarray, action_masks: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Aggregate time-ordered rows and their signals into one row of totals per wallet."""
    days = _GroupedValues(wallets, _dictionary_encode(rows["day"]))
    times = _GroupedValues(wallets, rows["ts"].cast(pa.int64()))
    amounts, gaps, rolling_stds = (
        _GroupedValues(wallets, rows[name])
        for name in ("amount", "gap_micros", "rolling_std")
    )
    wallet_count = len(days.sizes)
    filled_amounts = rows["amount"].fill_null(0).to_numpy()
    actions, reserves = (
        _GroupedValues(wallets, _dictionary_encode(rows[name], "mask"))
        for name in ("action", "reserve")
    )
    sum_inputs = {
        name: np.where(action_masks[action], filled_amounts, 0)
        for name, action in FLOWS.items()
    }
    for name, signal in (
        ("rapid_gaps", "is_rapid"),
        ("repeats", "repeats_action"),
        ("cycles", "ends_cycle"),
    ):
        sum_inputs[name] = rows[signal].to_numpy(zero_copy_only=False)
    # Offset by 3 because the Unix epoch was a Thursday (Monday = 0).
    weekdays = (times.values // MICROS_PER_DAY + 3) % 7
    day_wallet_ids, day_counts = days.frequencies()
    action_wallet_ids, _ = actions.frequencies()
    reserve_wallet_ids, reserve_counts = reserves.frequencies()
    top_reserve_rows = np.zeros(wallet_count, np.int64)
    np.maximum.at(top_reserve_rows, reserve_wallet_ids, reserve_counts)
    totals = {
        **{name: days.fold(np.add, values) for name, values in sum_inputs.items()},
        **{
            name: actions.or_null(days.fold(np.add, action_masks[action]))
            for name, action in ACTIONS.items()
        },
        "transactions": days.sizes,
        "first_ts": times.or_null(times.fold(np.minimum, times.values)).cast(
            rows["ts"].type
        ),
        "last_ts": times.or_null(times.fold(np.maximum, times.values)).cast(
            rows["ts"].type
        ),
        "volume": amounts.or_null(amounts.fold(np.add, amounts.values)),
        "active_dates": np.bincount(day_wallet_ids),
        "daily_squares": np.bincount(day_wallet_ids, day_counts**2),
        "distinct_reserves": np.bincount(reserve_wallet_ids, minlength=wallet_count),
        "top_reserve_rows": top_reserve_rows,
        "distinct_actions": np.bincount(action_wallet_ids, minlength=wallet_count),
        "hour_bits": times.or_null(
            times.fold(np.bitwise_or, 1 << (times.values // MICROS_PER_HOUR % 24))
        ),
        "weekday_bits": times.or_null(times.fold(np.bitwise_or, 1 << weekdays)),
        "weekend_rows": times.fold(np.add, weekdays >= 5),
        "amount_std": amounts.deviation(),
        "gap_std": gaps.deviation(),
        "mean_rolling_std": rolling_stds.or_null(
            rolling_stds.fold(np.add, rolling_stds.values) / rolling_stds.sizes
        ),
        "median_amount": amounts.median(),
        "median_gap_micros": gaps.median(),
    }
    return pa.record_batch({name: totals[name] for name in _TOTAL_TYPES})


def _compute_signals_and_totals(
    rows: pa.RecordBatch, wallets: np.ndarray
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    group_starts = np.flatnonzero(np.diff(wallets, prepend=-1))
    action_masks = {
        action: _has_action(rows, action)
        for action in {*ACTIONS.values(), *FLOWS.values(), *HEALTHY_CYCLE}
    }
    rows = _with_signals(
        rows, np.arange(len(rows)) - group_starts.take(wallets), action_masks
    )
    # Infinite amounts and single-transaction wallets produce NaN, which is replaced when features are computed.
    with np.errstate(all="ignore"):
        return rows, _totals(rows, wallets, action_masks)


def _aggregate_batches(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], keep_rows: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one row per wallet or, with `keep_rows`, every transaction with `_totals` on each wallet's first row."""
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    rows = pa.concat_batches(batches)
    batches.clear()
    wallets = _dictionary_encode(rows["wallet"]).to_numpy()
    sort_indices = _argsort_by_time(rows, wallets, order)
    wallets = wallets.take(sort_indices)
    projected = (
        rows if keep_rows else rows.select(["action", "reserve", "amount", "ts", "day"])
    )
    for start, end in pairwise(
        [*np.unique(np.searchsorted(wallets, wallets[::CHUNK_ROWS])), len(rows)]
    ):
        indices = sort_indices[start:end]
        group_ids = wallets[start:end] - wallets[start]
        chunk, totals = _compute_signals_and_totals(projected.take(indices), group_ids)
        if keep_rows:
            offsets = np.append(0, group_ids + 1).astype(np.int32)
            yield chunk.append_column(
                "_totals", pa.ListArray.from_arrays(offsets, totals.to_struct_array())
            )
        else:
            yield totals.append_column(
                "wallet",
                rows["wallet"].take(indices[np.diff(group_ids, prepend=-1) > 0]),
            )


def _compute_slice_signals(
    rows: pa.RecordBatch, order: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute signals for each slice as an independent timeline, setting `_place` on its boundary rows."""
    packed_keys = (
        _dictionary_encode(rows["wallet"]).to_numpy() << 32 | rows["_slice"].to_numpy()
    )
    slice_ids = _dictionary_encode(pa.array(packed_keys)).to_numpy()
    for indices in np.split(
        _argsort_by_time(rows, slice_ids, order), np.cumsum(np.bincount(slice_ids))[:-1]
    ):
        chunk, positions = rows.take(indices), np.arange(len(indices))
        action_masks = {action: _has_action(chunk, action) for action in HEALTHY_CYCLE}
        is_boundary = np.minimum(positions, positions[::-1]) < _LOOKBACK_ROWS
        yield _with_signals(chunk, positions, action_masks).append_column(
            "_place", pa.array(positions, mask=~is_boundary)
        )


def _process_wallets_and_slices(
    batches: Iterator[pa.RecordBatch], order: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield totals for unsliced wallets and rows with signals for slices, both null-padded to `schema`."""
    sliced_batches = []

    def iter_unsliced_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch["_slice"].null_count < len(batch):
                sliced_batches.append(batch.filter(batch["_slice"].is_valid()))
                batch = batch.filter(batch["_slice"].is_null())
            yield batch

    def align_to_schema(rows: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            rows[x.name] if x.name in rows.schema.names else pa.nulls(len(rows), x.type)
            for x in schema
        ]
        return pa.record_batch(columns, schema.names).cast(schema)

    yield from map(
        align_to_schema,
        _aggregate_batches(iter_unsliced_batches(), order, keep_rows=False),
    )
    if sliced_batches:
        yield from map(
            align_to_schema,
            _compute_slice_signals(pa.concat_batches(sliced_batches), order),
        )


def _can_vectorise_rows(rows: DataFrame, row_count: float) -> bool:
    dtypes = dict(rows.dtypes)
    return (
        row_count >= MANY_TRANSACTIONS
        and set(dtypes.values()) <= _SUPPORTED_TYPES
        and (dtypes["action"], dtypes["amount"], dtypes["ts"])
        == ("string", "double", "timestamp")
        and dtypes.keys().isdisjoint(StructType.fromDDL(_SIGNAL_SCHEMA).names)
    )


def can_vectorise(timelines: OrderedGroups) -> bool:
    """Return whether each timeline fits in a task and the input has enough rows and a supported schema."""
    return timelines.fit_in_a_task and _can_vectorise_rows(
        timelines.rows, timelines.spread_rows
    )


def _nullable_schema(*fields: StructField) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in fields])


def skewed_totals(
    transactions: DataFrame, tie_break: Sequence[str], sizes: GroupSizes
) -> DataFrame | None:
    """Compute totals and both medians for ordinary and oversized wallets in one scan and shuffle of `transactions`.

    `sizes` must be estimated within `ts`. Returns None unless the table can be vectorised and has
    oversized wallets that can all be split into time slices.
    """
    base_columns = [*TRANSACTION_COLUMNS, "day"]
    rows = transactions.select(*dict.fromkeys([*base_columns, *tie_break]))
    if sizes.oversized is None or not _can_vectorise_rows(rows, sizes.estimated_rows):
        return None
    if (rows := with_slice_numbers(rows, ["wallet"], "ts", sizes, "_slice")) is None:
        return None
    total_schema = StructType.fromDDL(_TOTAL_SCHEMA)
    signal_schema = StructType.fromDDL(_SIGNAL_SCHEMA)
    schema = _nullable_schema(
        *rows.select(*base_columns, "_slice").schema,
        StructField("_place", LongType()),
        *signal_schema,
        *total_schema,
    )
    process_partition = partial(
        _process_wallets_and_slices,
        order=list(tie_break),
        schema=to_arrow_schema(schema),
    )
    with settings_in_force(
        rows.sparkSession,
        {
            **ROW_LIMITED_BATCH_SETTINGS,
            "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        },
    ):
        materialised = scratch_table(
            repartition_by_keys(
                rows, ["wallet", "_slice"], sizes.estimated_rows
            ).mapInArrow(process_partition, schema)
        )

    # The leading rows of a slice depend on earlier slices, so recompute their signals.
    sliced = materialised.where("_slice IS NOT NULL").drop(*total_schema.names)
    is_leading = f"_place < {_LOOKBACK_ROWS}"
    boundaries = OrderedGroups(
        sliced.where("_place IS NOT NULL").drop(*signal_schema.names),
        ["wallet"],
        ["_slice", "_place"],
    )
    leading_rows = checkpoint(with_signals(boundaries).where(is_leading))
    signal_rows = sliced.where(f"_place IS NULL OR NOT {is_leading}").unionByName(
        leading_rows
    )
    oversized = oversized_totals(
        sliced,
        signal_rows,
        ["amount", "gap_micros"],
        stored_rows=sizes.estimated_oversized_rows,
    )
    return (
        materialised.where("_slice IS NULL")
        .select("wallet", *total_schema.names)
        .unionByName(oversized)
    )


def vectorised_totals(
    timelines: OrderedGroups, extra: Mapping[str, str | Column]
) -> DataFrame:
    """Compute the same result as `timeline_totals` with both medians, for timelines that pass `can_vectorise`."""
    order, keep_rows = timelines.order, bool(extra)
    total_schema = StructType.fromDDL(_TOTAL_SCHEMA)

    def aggregate_partitions(*fields: StructField) -> DataFrame:
        return timelines.rows.mapInArrow(
            lambda batches: _aggregate_batches(batches, order, keep_rows),
            _nullable_schema(*fields),
        )

    if not extra:
        return aggregate_partitions(*total_schema, timelines.rows.schema["wallet"])
    # `extra` may contain any Spark aggregate, so return the transactions and their signals to Spark.
    signal_schema = StructType.fromDDL(_SIGNAL_SCHEMA)
    rows = aggregate_partitions(
        *timelines.rows.schema,
        *signal_schema,
        StructField("_totals", ArrayType(total_schema)),
    )
    total_exprs = {name: F.max(get("_totals", 0)[name]) for name in total_schema.names}
    return rows.groupBy("wallet").agg(
        *to_aliased_columns(total_exprs), *to_aliased_columns(extra)
    )
