import json
import math
import random

import pytest
from pyspark.sql.functions import col, lit
from creditloom.functions import times
from creditloom.functions.amounts import classify_amount_issue, parse_amount
from creditloom.functions.numbers import finite_or_zero, format_double
from creditloom.functions.score_ranges import score_range, score_segment
from tests.support import brute_force, odd_rows
from tests.support.compare import assert_rows_equal
from tests.support.tables import utc

TEXT_COLUMN = "text"


def create_text_df(spark, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{TEXT_COLUMN} string"
    )


def test_parse_amount_keeps_only_digits_and_decimal_points(spark):
    expected = [
        (None, 0.0, "missing"),
        ("", 0.0, "missing"),
        ("abc", 0.0, "unreadable"),
        (".", 0.0, "unreadable"),
        ("1.2.3", 0.0, "unreadable"),
        ("2000000000000000000", 2.0, None),
        ("12.", 1.2e-17, None),
        (".5", 5e-19, None),
        ("-5e18", 5.18e-16, "altered"),
        ("0x10", 1e-17, "altered"),
        ("1٣", 1e-18, "altered"),
        ("1" * 400, math.inf, "overflow"),
    ]
    text_col = col(TEXT_COLUMN)
    parsed_df = create_text_df(spark, [row[0] for row in expected]).select(
        TEXT_COLUMN,
        parse_amount(text_col).alias("amount"),
        classify_amount_issue(text_col).alias("problem"),
    )
    assert_rows_equal(parsed_df, expected)


def test_parse_amount_returns_nearest_double_for_any_digit_count(spark):
    rng = random.Random(1)
    values = [
        str(rng.randrange(10**digits)) for digits in range(1, 45) for _ in range(50)
    ]
    values += [str(2**63 - 1), str(2**63), str(-(2**63)), *odd_rows.EDGE_CASE_AMOUNTS]
    parsed_rows = (
        create_text_df(spark, values).select(parse_amount(col(TEXT_COLUMN))).collect()
    )
    assert [row[0] for row in parsed_rows] == [
        brute_force.amount(value) for value in values
    ]


def test_parse_time_detects_format_per_value(spark):
    parsed_df = create_text_df(spark, odd_rows.EDGE_CASE_TIMESTAMPS).select(
        TEXT_COLUMN, times.parse_time(col(TEXT_COLUMN)).alias("ts")
    )
    assert_rows_equal(
        parsed_df,
        [
            (text, brute_force.parse_timestamp(text))
            for text in odd_rows.EDGE_CASE_TIMESTAMPS
        ],
    )


def test_timestamp_parts_are_extracted_in_utc(spark):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(1700, 3, 1),
        utc(2024, 3, 10, 2, 30),
        utc(2024, 4, 1),
    ]
    ts_col = col("ts")
    parts_df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "ts timestamp"
    ).select(
        times.utc_date(ts_col).alias("date"),
        times.utc_month(ts_col).alias("month"),
        times.utc_hour(ts_col).alias("hour"),
        times.format_utc(ts_col).alias("text"),
    )
    assert_rows_equal(
        parts_df,
        [
            (t.date(), t.date().replace(day=1), t.hour, f"{t:%Y-%m-%d %H:%M:%S}")
            for t in timestamps
        ],
    )


def test_null_nan_and_infinite_values_become_zero(spark):
    values_df = spark.createDataFrame(
        [(x,) for x in (None, math.nan, math.inf, -math.inf, -1.5)], "x double"
    )
    assert [row[0] for row in values_df.selectExpr(finite_or_zero("x")).collect()] == [
        0,
        0,
        0,
        0,
        -1.5,
    ]


def test_format_double_uses_exact_binary_value(spark):
    expected = [
        (0.25, ".1f", "0.2"),
        (0.35, ".1f", "0.3"),
        (2.675, ".2f", "2.67"),
        (1e23, ",.0f", "99,999,999,999,999,991,611,392"),
        (0.0625, ".1%", "6.2%"),
        (None, ".1f", None),
    ]
    values_df = spark.createDataFrame(
        [row[:2] for row in expected], "x double, spec string"
    )
    assert_rows_equal(
        values_df.withColumn(TEXT_COLUMN, format_double(col("x"), col("spec"))),
        expected,
    )


@pytest.mark.parametrize(
    ("score", "range_name", "segment"),
    [
        (299, "200-300", "low"),
        (300, "300-400", "middle"),
        (700, "700-800", "high"),
        (1000, "900-1000", "high"),
    ],
)
def test_score_range_and_segment_boundaries(spark, score, range_name, segment):
    labels_df = spark.range(1).select(
        score_range(lit(score)), score_segment(lit(score))
    )
    assert tuple(labels_df.first()) == (range_name, segment)
