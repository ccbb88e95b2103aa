import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom.operators.ordered_groups import (
    SlicedGroups,
    apply_per_group,
    split_by_size,
)
from creditloom.storage import scratch
from tests.support.compare import assert_rows_equal

NEIGHBOUR_OFFSETS = {
    "back_4": ("value", -4),
    "back_1": ("value", -1),
    "ahead_2": ("value", 2),
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return rows in random order, with skewed group sizes and some duplicates."""
    rng = random.Random(3)
    distinct_rows = [
        (key, position, rng.choice(["a", "b", None]), rng.randrange(100))
        for key, size in {"huge": 150, "large": 40, "small": 6, "single": 1}.items()
        for position in range(size)
    ]
    rows_with_duplicates = (
        distinct_rows + rng.choices(distinct_rows[:-1], k=30) + [distinct_rows[70]] * 60
    )
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


@pytest.fixture(scope="module")
def frame(spark, rows):
    return scratch.checkpoint(
        spark.createDataFrame(rows, "key string, place int, kind string, value bigint")
    )


def window_functions(groups):
    df = groups.numbered(groups.with_neighbours(NEIGHBOUR_OFFSETS), "number")
    df = df.withColumns({"total": col("value"), "earlier_max": col("value")})
    df = groups.accumulated(df, {"total": "sum"})
    df = groups.accumulated(df, {"earlier_max": "max"}, include_current=False)
    return df.select(
        "key", "number", "place", *NEIGHBOUR_OFFSETS, "total", "earlier_max"
    )


def expected_window_functions(rows):
    for key, group in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        _, positions, _, values = zip(*group, strict=True)
        value_by_index = dict(enumerate(values))
        running_totals = list(accumulate(values))
        for i, position in enumerate(positions):
            lag_lead_values = (
                value_by_index.get(i - 4),
                value_by_index.get(i - 1),
                value_by_index.get(i + 2),
            )
            yield key, i + 1, position, *lag_lead_values, running_totals[i], max(
                values[:i], default=None
            )


def test_unsliced_groups_match_python_reference(frame, rows):
    assert_rows_equal(
        apply_per_group(frame, ["key"], ["place"], window_functions),
        expected_window_functions(rows),
    )


def test_mixed_sliced_and_unsliced_groups_match_python_reference(
    frame, rows, tiny_groups
):
    assert_rows_equal(
        apply_per_group(frame, ["key"], ["place"], window_functions),
        expected_window_functions(rows),
    )


def test_lag_and_lead_offsets_can_exceed_slice_size(frame, rows):
    sliced = SlicedGroups(frame.filter("key != 'huge'"), ["key"], ["place"], slices=40)
    assert_rows_equal(
        window_functions(sliced),
        expected_window_functions(row for row in rows if row[0] != "huge"),
    )


def test_row_numbers_partitioned_by_nullable_column_continue_across_slices(frame, rows):
    sliced = SlicedGroups(frame, ["key"], ["place"], slices=7)
    row_counts, expected = Counter(), []
    for key, position, kind, _ in sorted(rows, key=lambda row: row[:2]):
        row_counts[key, kind] += 1
        expected.append((key, position, row_counts[key, kind]))
    assert_rows_equal(
        sliced.numbered(sliced.rows, "number", within=["kind"]).select(
            "key", "place", "number"
        ),
        expected,
    )


def test_duplicate_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(8_000, numPartitions=8).selectExpr(
        "'key' AS key", "1 AS place"
    )
    sliced = SlicedGroups(duplicates_df, ["key"], ["place"], slices=8)
    assert (
        sliced.rows.groupBy(sliced.rows.columns).count().agg(F.max("count")).first()[0]
        <= 2_000
    )


def test_sampling_detects_skewed_key_with_one_third_of_rows(spark):
    skewed_df = spark.range(1_500_000).selectExpr(
        "if(id < 500000, -1, id div 50) AS key"
    )
    split = split_by_size(skewed_df, ["key"])
    assert (split.oversized.count(), split.ordinary.count()) == (500_000, 1_000_000)


@pytest.mark.parametrize(
    ("group_rows", "is_sliced"), [(500_000, False), (2_000_000, True)]
)
def test_group_smaller_than_partition_is_sliced_only_above_size_threshold(
    spark, group_rows, is_sliced
):
    skewed_df = spark.range(20 * group_rows).selectExpr(
        f"if(id < {group_rows}, -1, id div 50) AS key"
    )
    assert (split_by_size(skewed_df, ["key"]).oversized is not None) == is_sliced


def test_results_are_unchanged_with_broadcast_disabled(
    frame, rows, tiny_groups, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 0)
    assert_rows_equal(
        apply_per_group(frame, ["key"], ["place"], window_functions),
        expected_window_functions(rows),
    )
