"""Helpers for building DataFrame plans."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, get, inline, struct, transform
from pyspark.sql.types import StructType

# Target row count per sort or aggregation task, regardless of table size.
ROWS_PER_TASK = 400_000
# Approximate size of ROWS_PER_TASK transactions in compressed Parquet.
BYTES_PER_TASK = 16 * 2**20


def to_aliased_columns(expressions: Mapping[str, str | Column]) -> list[Column]:
    """Convert a mapping of names to expressions (SQL strings or Columns) into aliased columns."""
    return [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in expressions.items()
    ]


def with_sql_columns(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    existing_cols = {name: f"`{name}`" for name in rows.columns}
    computed_cols = {
        name: f"{sql_expr} AS `{name}`" for name, sql_expr in expressions.items()
    }
    return rows.selectExpr(*(existing_cols | computed_cols).values())


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream filters.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse the
    same text once per condition. Generator output is never inlined this way.
    """
    return rows.select("*", inline(array(struct(*to_aliased_columns(columns)))))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced, even inside a lambda."""
    return get(transform(array(value), func), 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(row_count: float) -> int:
    return max(1, math.ceil(row_count / ROWS_PER_TASK))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `row_count` to keep task size stable."""
    spark = rows.sparkSession
    num_partitions = estimate_num_partitions(row_count)
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows.repartition(*keys)
    return rows.repartition(num_partitions, *keys)


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def create_empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins and unions with it can be optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def unpivot_columns(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str
) -> DataFrame:
    """Unpivot `columns` to long format: the keys, the source column name in `name`, and its `value`."""
    return rows.unpivot(list(keys), list(columns), name, "value")
