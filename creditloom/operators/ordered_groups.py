"""Skew-aware window functions over groups of any size.

`Window.partitionBy(key)` sorts each group in one task, and one wallet may hold a third of all rows.
`apply_per_group` detects oversized groups from a sample and processes them separately:

* Ordinary groups use one shuffle and standard window functions (`OrderedGroups`).
* Oversized groups are range-partitioned into slices that are processed in parallel. Only a few
  boundary rows or partial aggregates are exchanged between slices (`SlicedGroups`).

Both paths produce the same exact results. Sampling only determines which path a group takes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from creditloom.frames import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_num_partitions,
    union_all,
)
from creditloom.storage.scratch import broadcast_if_small, checkpoint, scratch_table

GROUP_LIMIT_SETTING = "spark.creditloom.maxGroupRows"
DEFAULT_GROUP_LIMIT = 250_000
# Unless a limit is configured, groups up to this size are not sliced if they are no larger than an average partition.
_SKEW_TOLERANCE_ROWS = 1_000_000

# Expected number of sampled rows for a group at the limit. A group twice that size goes undetected
# with a probability below 1e-14.
_SAMPLED_ROWS_AT_LIMIT = 100
# Slices are hash-partitioned across tasks, so balancing the load requires several slices per task.
_SLICES_PER_TASK = 4

_SLICE = "_slice"
# -1 marks a row copied from an earlier slice, 1 a row copied from a later slice, and 0 the slice's own rows.
_SIDE = "_side"
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_COMBINERS = {"sum": lambda a, b: coalesce(a + b, a, b), "min": least, "max": greatest}


def get_group_limit(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


class GroupSizes(NamedTuple):
    """A checkpointed `sample` with estimated row counts in `_rows`, and the keys of any `oversized` groups."""

    sample: DataFrame
    oversized: DataFrame | None
    estimated_oversized_rows: float
    estimated_rows: float


class SizeSplit(NamedTuple):
    ordinary: DataFrame
    oversized: DataFrame | None
    estimated_oversized_rows: float
    estimated_ordinary_rows: float


def _is_skew_tolerable(
    spark: SparkSession, max_group_rows: float, total_rows: float
) -> bool:
    """Return whether the skew is mild enough that the extra passes for slicing would cost more than they save."""
    if (
        spark.conf.get(GROUP_LIMIT_SETTING, None)
        or max_group_rows > _SKEW_TOLERANCE_ROWS
    ):
        return False
    return max_group_rows <= total_rows / get_shuffle_partitions(spark)


def estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], within: Sequence[str] = ()
) -> GroupSizes:
    """Sample `rows` to detect oversized groups and estimate their distribution over the `within` columns."""
    limit = get_group_limit(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    row_estimate = (count("*") / fraction).alias("_rows")
    sample = checkpoint(
        rows.select(*keys, *within)
        .sample(fraction, seed=0)
        .groupBy(*keys, *within)
        .agg(row_estimate)
    )
    sizes = (
        sample.groupBy(*keys).agg(F.sum("_rows").alias("_rows")) if within else sample
    )
    size_if_oversized = when(col("_rows") > limit, col("_rows"))
    num_oversized, oversized_rows, max_group_rows, total_rows = sizes.agg(
        count(size_if_oversized),
        F.sum(size_if_oversized),
        F.max(size_if_oversized),
        zeroifnull(F.sum("_rows")),
    ).first()
    if not num_oversized or _is_skew_tolerable(
        rows.sparkSession, max_group_rows, total_rows
    ):
        return GroupSizes(sample, None, 0, total_rows)
    return GroupSizes(
        sample,
        broadcast_if_small(sizes.filter(col("_rows") > limit), num_oversized),
        oversized_rows,
        total_rows,
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str], group_sizes: GroupSizes | None = None
) -> SizeSplit:
    """Split `rows` into ordinary groups and any oversized groups. Keys must not be null.

    Oversized rows are materialised, so `rows` is scanned at most three times: once for the sample and once per subset.
    """
    _, oversized_keys, oversized_rows, total_rows = group_sizes or estimate_group_sizes(
        rows, keys
    )
    if oversized_keys is None:
        return SizeSplit(rows, None, 0, total_rows)
    oversized_df = scratch_table(rows.join(oversized_keys, list(keys), "left_semi"))
    return SizeSplit(
        rows.join(oversized_keys, list(keys), "left_anti"),
        oversized_df,
        oversized_rows,
        total_rows - oversized_rows,
    )


def with_slice_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    group_sizes: GroupSizes,
    output_col: str,
) -> DataFrame | None:
    """Assign slice numbers to oversized groups by ranges of `order_col`, without an extra scan of `rows`.

    `group_sizes` must be estimated with `within=[order_col]`. Rows of ordinary groups get null. Returns None
    if a group has too many rows tied on one value, since range partitioning cannot split them.
    """
    limit = get_group_limit(rows.sparkSession)
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - col("_rows")
    boundaries = checkpoint(
        group_sizes.sample.join(group_sizes.oversized, list(keys), "left_semi")
        .withColumn(output_col, floor(preceding_rows * _SLICES_PER_TASK / limit))
        .groupBy(*keys, output_col)
        .agg(F.min(order_col).alias("_start"), F.max("_rows").alias("_tied"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("_start")).alias("_starts"),
            F.max("_tied").alias("_tied"),
        )
    )
    num_groups, max_slices, max_tied_rows = boundaries.agg(
        count("*"), F.max(size("_starts")), F.max("_tied")
    ).first()
    if not num_groups or max_tied_rows > limit:
        return None
    boundaries = broadcast_if_small(
        boundaries.select(*keys, "_starts", lit(0).alias(output_col)), num_groups
    )
    numbered_df = rows.join(boundaries, list(keys), "left")
    # Binary search for the number of slice boundaries at or below each row's value.
    for bit in reversed(range(max_slices.bit_length())):
        candidate = col(output_col) + 2**bit
        is_start_reached = get("_starts", candidate - 1) <= col(order_col)
        numbered_df = numbered_df.withColumn(
            output_col, when(is_start_reached, candidate).otherwise(col(output_col))
        )
    return numbered_df.drop("_starts")


def _with_offset_columns(
    rows: DataFrame, offset_specs: Mapping[str, tuple[str, int]], window: WindowSpec
) -> DataFrame:
    return rows.withColumns(
        {name: lead(*spec).over(window) for name, spec in offset_specs.items()}
    )


class OrderedGroups:
    """Window operations over ordered groups that each fit in a single task."""

    fit_in_a_task = True

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        estimated_rows: float = 0,
    ):
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order)
        # Estimated row count, if the rows have been repartitioned by key into partitions of bounded size.
        self.spread_rows = estimated_rows

    @property
    def place_columns(self) -> list[str]:
        """The partition and sort columns required by `numbered` and `accumulated`."""
        return [*self.keys, *self.order]

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> "OrderedGroups":
        """The same groups with other rows, such as an aggregate of the present ones."""
        return OrderedGroups(rows, self.keys, order)

    def with_neighbours(self, offset_specs: Mapping[str, tuple[str, int]]) -> DataFrame:
        """Add lag/lead columns, specified as output name -> (column, offset). Offset -1 is the previous row."""
        return _with_offset_columns(self.rows, offset_specs, self._window())

    def numbered(
        self, rows: DataFrame, output_col: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add a 1-based row number, partitioned by the group keys and any `within` columns.

        `rows` must be this object's rows, optionally with additional columns.
        """
        return rows.withColumn(
            output_col, row_number().over(self._window(within)).cast("long")
        )

    def accumulated(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, str],
        include_current: bool = True,
    ) -> DataFrame:
        """Replace columns with their running `sum`, `min` or `max` per group, specified as column -> aggregate.

        `rows` must be some or all of this object's rows and may have other columns. `SlicedGroups` scans it twice.
        """
        window = self._window().rowsBetween(
            Window.unboundedPreceding, 0 if include_current else -1
        )
        return rows.withColumns(
            {
                name: _AGGREGATES[agg](name).over(window)
                for name, agg in aggregates.items()
            }
        )

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.keys, *within).orderBy(
            *(name for name in self.order if name not in within)
        )


class SlicedGroups(OrderedGroups):
    """Window operations over oversized groups, range-partitioned by sort order into slices of similar size."""

    fit_in_a_task = False

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int
    ):
        # Use the input partition ID as the last sort key so that even large numbers of tied rows can be split.
        # Range boundaries are sampled, so materialise the result to keep them stable across later passes.
        sliced_df = (
            rows.withColumn(_SLICE, spark_partition_id())
            .repartitionByRange(slices, *keys, *order, _SLICE)
            .withColumn(_SLICE, spark_partition_id())
        )
        super().__init__(scratch_table(sliced_df), keys, order)
        self.slices = slices

    @property
    def place_columns(self) -> list[str]:
        return [*super().place_columns, _SLICE]

    def reordered(self, rows: DataFrame, order: Sequence[str]) -> "SlicedGroups":
        return SlicedGroups(rows, self.keys, order, self.slices)

    def with_neighbours(self, offset_specs: Mapping[str, tuple[str, int]]) -> DataFrame:
        offsets = [offset for _, offset in offset_specs.values()]
        boundary_dfs = [
            self._edge_rows(offset)
            for offset in (min(0, *offsets), max(0, *offsets))
            if offset
        ]
        rows = self._by_slice(
            union_all([self.rows.withColumn(_SIDE, lit(0)), *boundary_dfs])
        )
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order, _SIDE)
        return (
            _with_offset_columns(rows, offset_specs, window)
            .filter(col(_SIDE) == 0)
            .drop(_SIDE)
        )

    def numbered(
        self, rows: DataFrame, output_col: str, within: Sequence[str] = ()
    ) -> DataFrame:
        partial_df = super().numbered(self._by_slice(rows), output_col, within)
        return self._add_earlier_slices(
            partial_df,
            self.rows.withColumn(output_col, lit(1)),
            {output_col: "sum"},
            within,
        )

    def accumulated(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, str],
        include_current: bool = True,
    ) -> DataFrame:
        partial_df = super().accumulated(
            self._by_slice(rows), aggregates, include_current
        )
        return self._add_earlier_slices(partial_df, rows, aggregates)

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return super()._window([_SLICE, *within])

    def _by_slice(self, rows: DataFrame) -> DataFrame:
        """Repartition by keys and slice; Spark skips the shuffle if the rows are already partitioned this way.

        The partition count is fixed because a skewed group compresses so well that AQE would coalesce its slices.
        """
        return rows.repartition(self.slices, *self.keys, _SLICE)

    def _edge_rows(self, offset: int) -> DataFrame:
        """Replicate the boundary rows that other slices need for a lag (negative `offset`) or lead (positive).

        No slice is empty, so those rows lie at the boundaries of the nearest `abs(offset)` slices.
        """
        num_rows = abs(offset)
        direction = 1 if offset > 0 else -1
        sort_cols = [asc(name) if direction > 0 else desc(name) for name in self.order]
        boundary_rank = row_number().over(
            Window.partitionBy(*self.keys, _SLICE).orderBy(*sort_cols)
        )
        target_slices = sequence(col(_SLICE) - direction, col(_SLICE) - offset)
        return (
            self.rows.withColumn(_SIDE, boundary_rank)
            .filter(col(_SIDE) <= num_rows)
            .withColumn(_SLICE, explode(target_slices))
            .withColumn(_SIDE, lit(direction))
        )

    def _add_earlier_slices(
        self,
        partial_df: DataFrame,
        source_df: DataFrame,
        aggregates: Mapping[str, str],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Combine per-slice running aggregates with the aggregates of `source_df` over all preceding slices."""
        slice_keys = [*self.keys, *within, _SLICE]
        preceding_window = (
            Window.partitionBy(*self.keys, *within)
            .orderBy(_SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = source_df.groupBy(*slice_keys).agg(
            *(_AGGREGATES[agg](name).alias(name) for name, agg in aggregates.items())
        )
        prefix_totals = slice_totals.select(
            *(col(name).alias(f"_at_{name}") for name in slice_keys),
            *(
                _AGGREGATES[agg](name).over(preceding_window).alias(f"_earlier_{name}")
                for name, agg in aggregates.items()
            ),
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_at_{name}")) for name in slice_keys
        ]
        combined_cols = {
            name: _COMBINERS[agg](col(name), col(f"_earlier_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            partial_df.join(
                broadcast_if_small(checkpoint(prefix_totals)), join_condition
            )
            .withColumns(combined_cols)
            .drop(*prefix_totals.columns)
        )


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[OrderedGroups], DataFrame],
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply `transform` separately to ordinary and oversized groups, and union the results.

    Rows within a group that tie on `order` must be interchangeable.
    """
    spark = rows.sparkSession
    split = split_by_size(rows, keys, group_sizes)
    ordinary_df = repartition_by_keys(
        split.ordinary, keys, split.estimated_ordinary_rows
    )
    group_sets = [
        OrderedGroups(ordinary_df, keys, order, split.estimated_ordinary_rows)
    ]
    if split.oversized is not None:
        num_tasks = math.ceil(split.estimated_oversized_rows / get_group_limit(spark))
        num_tasks = max(
            min(num_tasks, get_shuffle_partitions(spark)),
            estimate_num_partitions(split.estimated_oversized_rows),
        )
        num_slices = _SLICES_PER_TASK * num_tasks
        group_sets.append(SlicedGroups(split.oversized, keys, order, num_slices))
    return union_all(transform(groups).drop(_SLICE) for groups in group_sets)
