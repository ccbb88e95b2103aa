"""Helpers for order-independent row comparison with floating-point tolerance."""

import math
import tempfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from creditloom.queries.sql import render_statement
from creditloom.sources.tables import TRANSACTION_COLUMNS


def plain(value):
    """Normalize timestamps to naive UTC and lists to tuples for comparison across engines."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def records(df: DataFrame) -> list[dict]:
    return [
        {name: plain(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_by_key(df: DataFrame, key: str = "wallet") -> dict:
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence] | DataFrame) -> None:
    """Assert that `df` contains exactly the `expected` rows, in any order."""
    if isinstance(expected, DataFrame):
        expected = [row.values() for row in records(expected.select(df.columns))]
    expected_rows = sorted((tuple(map(plain, row)) for row in expected), key=_sort_key)
    actual_rows = sorted((tuple(row.values()) for row in records(df)), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    # Amounts can be as small as 1e-18 and are computed without subtraction, so use no absolute tolerance.
    tolerances = [0.0 if name == "amount" else 1e-12 for name in df.columns]
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        differences = {
            name: (a, b)
            for name, a, b, tolerance in zip(
                df.columns, actual_row, expected_row, tolerances, strict=True
            )
            if not _values_match(a, b, tolerance)
        }
        assert not differences, f"(found, expected) {differences} in row {actual_row}"


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_records(tables_dir: str, sql: str) -> list[dict]:
    columns, rows = run_sql(tables_dir, sql)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(df: DataFrame, tables_dir: str, statement_name: str) -> None:
    columns, rows = run_sql(tables_dir, render_statement(statement_name))
    assert df.columns == columns
    assert_rows_equal(df, rows)


def score_in_sql(transactions: Sequence[tuple]) -> list[dict]:
    """Compute features and rule scores in DuckDB from (id, wallet, action, reserve, amount, timestamp) rows."""
    columns = ("txn_id", *TRANSACTION_COLUMNS)
    input_table = pa.Table.from_pylist(
        [dict(zip(columns, map(plain, row), strict=True)) for row in transactions]
    )
    with tempfile.TemporaryDirectory() as tmp_dir:
        pq.write_table(input_table, f"{tmp_dir}/given.parquet")
        sql = render_statement("scored_wallets").replace(
            render_statement("clean_transactions"), f"FROM '{tmp_dir}/given.parquet'"
        )
        return sql_records(tmp_dir, sql)
