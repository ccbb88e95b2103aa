import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from creditloom.operators import quantiles, sorted_runs
from creditloom.operators.ordered_groups import GROUP_LIMIT_SETTING
from creditloom.operators.quantiles import exact_quantiles
from creditloom.session import settings_in_force
from creditloom.storage.scratch import checkpoint
from tests.support.compare import assert_rows_equal
from tests.support.reads import counted_reads

PROBABILITIES = [0.0, 0.25, 0.5, 0.9, 1.0]
GROUP_SIZES = {"one": 1, "two": 2, "just bracketed": 4_000, "large": 30_001}


@pytest.fixture(scope="module")
def groups() -> dict[str, dict[str, np.ndarray]]:
    rng = np.random.default_rng(4)
    return {
        key: {
            "heavy_tailed": rng.lognormal(0, 20, size),
            "mostly_tied": rng.choice([0.0, 0.0, 0.0, 1.0, -7.5], size),
            "two_halves": (np.arange(size) >= size / 2) * 1e9,
        }
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    group_tables = [
        pa.table({"key": [key] * GROUP_SIZES[key], **columns})
        for key, columns in groups.items()
    ]
    return checkpoint(
        spark.createDataFrame(pa.concat_tables(group_tables)).repartition(5)
    )


def expected_quantiles(groups):
    return [
        (key, name, p, float(np.quantile(values, p)))
        for key, columns in groups.items()
        for name, values in columns.items()
        for p in PROBABILITIES
    ]


def test_small_input_matches_numpy(frame, groups):
    actual_df = exact_quantiles(
        frame, frame.columns[1:], PROBABILITIES, ["key"], row_count=frame.count()
    )
    assert_rows_equal(actual_df, expected_quantiles(groups))


def test_sliced_brackets_match_numpy(frame, groups, tiny_groups):
    assert_rows_equal(
        exact_quantiles(frame, frame.columns[1:], PROBABILITIES, ["key"]),
        expected_quantiles(groups),
    )


def test_raises_when_quantile_is_outside_bracket(frame, monkeypatch):
    monkeypatch.setattr(quantiles, "_MARGIN", -0.1)
    with pytest.raises(PySparkException, match="outside the bracket"):
        exact_quantiles(frame, ["heavy_tailed"], [0.5]).collect()


@pytest.mark.parametrize("row_count", [4, None])
def test_nulls_are_ignored_and_infinity_ranks_highest(spark, row_count):
    values_df = spark.createDataFrame(
        [(1.0,), (None,), (math.inf,), (3.0,)], "x double"
    )
    actual_df = exact_quantiles(
        values_df, ["x"], [0.25, 0.5, 0.75, 1.0], row_count=row_count
    )
    assert_rows_equal(
        actual_df,
        [
            ("x", 0.25, 2.0),
            ("x", 0.5, 3.0),
            ("x", 0.75, math.inf),
            ("x", 1.0, math.inf),
        ],
    )


def test_values_are_counted_once_for_all_probabilities(spark, frame, groups):
    with counted_reads(spark) as metrics:
        actual_df = exact_quantiles(frame, frame.columns[1:], PROBABILITIES, ["key"])
    grouping_keys = re.findall(
        r"Keys \[\d+\]: (.*)\nFunctions .*partial_count\(1\)", metrics.plans
    )
    assert "probability" not in grouping_keys[0]
    assert_rows_equal(actual_df, expected_quantiles(groups))


def test_overlapping_brackets_return_exact_quantiles(frame, groups):
    probabilities = [0.5, 0.499, 0.5005, 0.503]
    actual_df = exact_quantiles(
        frame.filter("key = 'large'"), ["heavy_tailed"], probabilities
    )
    assert_rows_equal(
        actual_df,
        [
            ("heavy_tailed", p, float(np.quantile(groups["large"]["heavy_tailed"], p)))
            for p in probabilities
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 130_000])
def test_sorted_runs_return_exact_quantiles_in_one_scan(
    spark, frame, groups, monkeypatch, block_rows
):
    monkeypatch.setattr(sorted_runs, "BLOCK_ROWS", block_rows)
    row_count = frame.count()
    with settings_in_force(spark, {GROUP_LIMIT_SETTING: 1000}), counted_reads(
        spark
    ) as metrics:
        actual_df = exact_quantiles(
            frame.coalesce(2), frame.columns[1:], PROBABILITIES, ["key"], row_count
        )
        assert_rows_equal(actual_df, expected_quantiles(groups))
    assert metrics.records < 1.1 * row_count


def test_sorted_runs_ignore_nulls_and_rank_infinity_highest(spark, tiny_groups):
    rows = [
        (None, x, None)
        for x in (1.0, None, math.inf, 3.0, -math.inf)
        for _ in range(300)
    ]
    values_df = spark.createDataFrame(
        rows, "key string, x double, empty double"
    ).coalesce(1)
    actual_df = exact_quantiles(
        values_df, ["x", "empty"], [0.0, 0.3, 0.5, 0.7, 1.0], ["key"], len(rows)
    )
    expected = {0.0: -math.inf, 0.3: 1.0, 0.5: 2.0, 0.7: 3.0, 1.0: math.inf}
    assert_rows_equal(actual_df, [(None, "x", *pair) for pair in expected.items()])
