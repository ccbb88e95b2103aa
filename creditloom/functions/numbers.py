"""Small numeric expressions shared by features, scores and reports."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, greatest, least, lit, xxhash64

# Above this value, a sum of squares may overflow a double.
LARGEST_SQUARABLE = 1e140


def finite_or_zero(sql_expr: str) -> str:
    """Wrap a SQL expression so that null, NaN and infinite results become 0."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"if(abs({sql_expr}) < double('Infinity'), {sql_expr}, 0)"


def clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def deterministic_uniform(*keys: Column) -> Column:
    """Hash `keys` to a pseudo-random number between 0 and 1 that is stable across retries."""
    return xxhash64(*keys) / 2.0**64 + 0.5


def format_double(value: Column, spec: Column) -> Column:
    """Format doubles using Python format specs, such as `,.0f` or `.1%`.

    Python rounds the exact binary value half to even. JVM formatters start from the shortest decimal
    representation instead, and produce different digits for ties and for very large coverage ratios.
    """

    @arrow_udf("string")
    def format_batch(values: pa.Array, specs: pa.Array) -> pa.Array:
        pairs = zip(values.to_pylist(), specs.to_pylist(), strict=True)
        return pa.array(
            [None if x is None else format(x, spec) for x, spec in pairs], pa.string()
        )

    return format_batch(value, spec)
