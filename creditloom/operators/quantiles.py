"""Exact quantiles for groups that are too large for a single task.

Spark's `percentile` collects all distinct values of a group in one task. This module first uses a sketch
with a guaranteed rank error to bracket each quantile between two bounds. A second pass counts the values
below the bracket and ranks only the distinct values inside it, a few thousandths of the group.

For up to tens of millions of rows, a faster method computes the brackets: tasks sort blocks of rows
into runs, and only the sparse indexes of those runs are merged and ranked.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from creditloom.frames import unpivot_columns, to_aliased_columns
from creditloom.operators import sorted_runs
from creditloom.operators.ordered_groups import (
    OrderedGroups,
    get_group_limit,
    apply_per_group,
)
from creditloom.operators.sorted_runs import (
    INDEX_STRIDE,
    cut_at_brackets,
    sort_into_runs,
)
from creditloom.session import ROW_LIMITED_BATCH_SETTINGS, settings_in_force
from creditloom.storage.scratch import broadcast_if_small, checkpoint

# Pickle `sorted_runs` by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sorted_runs)

_RUN_SCHEMA = "column string, size bigint, marks array<double>, run binary"
_CUT_SCHEMA = "reached bigint, inside array<double>"

_SKETCH_ACCURACY = 1_000
# Twice the sketch's rank error. For groups of at least the size below, this also covers both interpolation points.
_MARGIN = 2 / _SKETCH_ACCURACY
_MIN_BRACKETED_VALUES = 4 * _SKETCH_ACCURACY


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    row_count: float | None = None,
) -> DataFrame:
    """Return the linearly interpolated `quantile` for each group, `column` and `probability`.

    Null values are ignored. `rows` is scanned twice, so it should be materialised. Passing an approximate
    `row_count` enables a single aggregation for small inputs and sorted runs for medium-sized ones.
    """
    rows = rows.selectExpr(
        *keys, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    if row_count is not None and row_count <= get_group_limit(rows.sparkSession):
        values = unpivot_columns(rows, keys, columns, "column").filter(
            "value IS NOT NULL"
        )
        sorted_values = values.groupBy(*keys, "column").agg(
            sort_array(collect_list("value")).alias("values")
        )
        bounds = (
            sorted_values.withColumn("probability", explode(lit(list(probabilities))))
            .withColumn("position", col("probability") * (size("values") - 1))
            .withColumn("lower", get("values", floor("position").cast("int")))
            .withColumn("upper", get("values", ceil("position").cast("int")))
        )
    elif row_count is not None and row_count / INDEX_STRIDE <= get_group_limit(
        rows.sparkSession
    ):
        bounds = _bounds_from_sorted_runs(rows, columns, probabilities, keys)
    else:
        brackets = checkpoint(_estimate_brackets(rows, columns, probabilities, keys))
        brackets = broadcast_if_small(
            brackets, (brackets.count() if keys else len(columns)) * len(probabilities)
        )
        value_counts = _count_values(rows, brackets, columns, len(probabilities), keys)
        bounds = _bounds_from_brackets(value_counts, brackets, keys)
    quantile = expr(
        "if(lower = upper, lower, lower + (upper - lower) * (position - floor(position)))"
    )
    return bounds.select(*keys, "column", "probability", quantile.alias("quantile"))


def _bounds_from_sorted_runs(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str],
) -> DataFrame:
    """Find the `lower` and `upper` interpolation points of each quantile in one pass over `rows`."""
    run_schema = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(_RUN_SCHEMA)]
    )
    with settings_in_force(rows.sparkSession, ROW_LIMITED_BATCH_SETTINGS):
        runs = rows.mapInArrow(
            partial(sort_into_runs, keys=list(keys), columns=list(columns)), run_schema
        )
        runs = checkpoint(
            runs.select(struct(*keys, "column").alias("group"), "size", "marks", "run")
        )

    # At least (n + 1) * INDEX_STRIDE values are at or below entry n (zero-based) of the merged index. At most
    # n * INDEX_STRIDE values, plus those after each run's last smaller entry, are strictly below it.
    # A missing entry leaves that side of the bracket unbounded.
    def build_bracket_sql(probability: float) -> str:
        position = f"{float(probability)!r}D * (size - 1)"
        low = f"get(marks, int(floor((floor({position}) - runs * {INDEX_STRIDE - 1}) / {INDEX_STRIDE}D)))"
        high = f"get(marks, int(ceil({position}) div {INDEX_STRIDE}))"
        return f"struct({float(probability)!r}D AS probability, {position} AS position, {low} AS low, {high} AS high)"

    def get_value_at_rank(rank: str) -> str:
        return f"if({rank} < reached, low, coalesce(get(inside, int({rank} - reached)), high))"

    index_aggs = {
        "size": "sum(size)",
        "runs": "count(*)",
        "marks": "sort_array(flatten(collect_list(marks)))",
    }
    brackets = runs.groupBy("group").agg(*to_aliased_columns(index_aggs))
    brackets = brackets.selectExpr(
        "group",
        f"array({', '.join(map(build_bracket_sql, probabilities))}) AS brackets",
    )
    brackets = broadcast_if_small(checkpoint(brackets)) if keys else broadcast(brackets)
    exploded_brackets = brackets.select("group", explode("brackets").alias("bracket"))
    return (
        runs.select("group", "run")
        .join(brackets, "group")
        .mapInArrow(
            cut_at_brackets,
            StructType([*exploded_brackets.schema, *StructType.fromDDL(_CUT_SCHEMA)]),
        )
        .groupBy("group", "bracket")
        .agg(
            *to_aliased_columns(
                {
                    "reached": "sum(reached)",
                    "inside": "sort_array(flatten(collect_list(inside)))",
                }
            )
        )
        .select("group.*", "bracket.*", "reached", "inside")
        .select(
            "*",
            *to_aliased_columns(
                {
                    "lower": get_value_at_rank("floor(position)"),
                    "upper": get_value_at_rank("ceil(position)"),
                }
            ),
        )
    )


def _estimate_brackets(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str],
) -> DataFrame:
    """Return one row per group and `column`, with the column's index (`number`) and its `brackets`.

    Each bracket holds a quantile's exact `position` and its `low` and `high` bounds. Null means unbounded.
    """
    bound_probs = [
        min(1.0, max(0.0, p + margin))
        for p in probabilities
        for margin in (-_MARGIN, _MARGIN)
    ]
    sketches = [
        struct(
            F.count(name).alias("count"),
            percentile_approx(name, bound_probs, _SKETCH_ACCURACY).alias("edges"),
        )
        for name in columns
    ]
    estimates = rows.groupBy(*keys).agg(
        *(sketch.alias(name) for name, sketch in zip(columns, sketches, strict=True))
    )
    count = col("value.count")
    is_large = count >= _MIN_BRACKETED_VALUES
    brackets = [
        struct(
            probability.alias("probability"),
            (probability * (count - 1)).alias("position"),
            when(
                is_large & (probability > _MARGIN), get("value.edges", 2 * index)
            ).alias("low"),
            when(
                is_large & (probability < 1 - _MARGIN),
                get("value.edges", 2 * index + 1),
            ).alias("high"),
        )
        for index, probability in enumerate(map(lit, probabilities))
    ]
    column_index = (array_position(lit(list(columns)), col("column")) - 1).cast("int")
    return unpivot_columns(estimates, keys, columns, "column").select(
        *keys,
        "column",
        column_index.alias("number"),
        array(*brackets).alias("brackets"),
    )


def _count_values(
    rows: DataFrame,
    brackets: DataFrame,
    columns: Sequence[str],
    num_quantiles: int,
    keys: Sequence[str],
) -> DataFrame:
    """Count occurrences of each `value` as `times`. Values between two brackets are counted under their minimum."""
    # Spark orders NaN above all other values.
    lows = {
        f"_low{n}": f"coalesce(brackets[{n}].low, double('-Infinity'))"
        for n in range(num_quantiles)
    }
    highs = {
        f"_high{n}": f"coalesce(brackets[{n}].high, double('NaN'))"
        for n in range(num_quantiles)
    }
    is_inside = " OR ".join(
        f"value >= {low} AND value <= {high}"
        for low, high in zip(lows, highs, strict=True)
    )
    brackets_above = " + ".join(f"if(value < {low}, 1, 0)" for low in lows)
    return (
        rows.select(*keys, posexplode(array(*columns)).alias("number", "value"))
        .filter("value IS NOT NULL")
        .join(
            brackets.select(*keys, "number", *to_aliased_columns(lows | highs)),
            [*keys, "number"],
        )
        .select(
            *keys,
            "number",
            "value",
            expr(f"if({is_inside}, -1, {brackets_above})").alias("stretch"),
        )
        .groupBy(
            *keys,
            "number",
            "stretch",
            expr("if(stretch < 0, value, 0)").alias("inside"),
        )
        .agg(F.min("value").alias("value"), F.count("*").alias("times"))
    )


def _bounds_from_brackets(
    value_counts: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the `lower` and `upper` interpolation points of each quantile from cumulative value counts."""
    quantile_keys = [*keys, "column", "probability", "position"]
    candidates = checkpoint(
        value_counts.join(brackets, [*keys, "number"])
        .select(*keys, "column", "value", "times", inline("brackets"))
        .filter("high IS NULL OR value <= high")
        # Only the count of values below the bracket matters, so group them under null, which sorts first.
        .groupBy(*quantile_keys, expr("if(value < low, NULL, value)").alias("value"))
        .agg(F.sum("times").alias("reached"))
    )

    def compute_cumulative_counts(groups: OrderedGroups) -> DataFrame:
        return groups.accumulated(groups.rows, {"reached": "sum"})

    def get_value_at_rank(rank: str) -> Column:
        value = expr(f"min_by(value, reached) FILTER (WHERE reached > {rank})")
        return coalesce(
            value, raise_error(lit("a quantile lies outside the bracket of its sketch"))
        )

    ranked = apply_per_group(
        candidates, quantile_keys, ["value"], compute_cumulative_counts
    ).groupBy(*quantile_keys)
    return ranked.agg(
        get_value_at_rank("floor(position)").alias("lower"),
        get_value_at_rank("ceil(position)").alias("upper"),
    )
