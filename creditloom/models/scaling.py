"""Robust feature scaling: centre on the median and divide by the interquartile range (IQR)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, when

from creditloom.frames import unpivot_columns, to_aliased_columns
from creditloom.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# An IQR below this is treated as zero, so the feature is centred but not scaled.
_MIN_RANGE = 2e-15
_MAX_FLOAT = 3.4e38


def _with_divisor(quartiles: DataFrame) -> DataFrame:
    iqr = col("q3") - col("q1")
    return quartiles.withColumn("divisor", when(iqr < _MIN_RANGE, 1.0).otherwise(iqr))


def compute_scaler_parameters(
    features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return one row per feature with its exact quartiles and divisor. `features` should be materialised."""
    quantiles_df = exact_quantiles(
        features, feature_cols, list(QUARTILES.values()), row_count=features.count()
    )
    quartiles = {
        name: F.max(when(col("probability") == p, col("quantile")))
        for name, p in QUARTILES.items()
    }
    return _with_divisor(
        quantiles_df.groupBy(col("column").alias("feature")).agg(
            *to_aliased_columns(quartiles)
        )
    )


def approximate_scaler_parameters(
    features: DataFrame, feature_cols: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Approximate `compute_scaler_parameters` in a single pass, with a relative rank error of at most `rank_error`."""
    accuracy = math.ceil(1 / rank_error)
    probabilities = list(QUARTILES.values())
    aggregates = {
        name: percentile_approx(col(name).cast("double"), probabilities, accuracy)
        for name in feature_cols
    }
    quantiles_df = features.agg(
        count("*").alias("wallets"), *to_aliased_columns(aggregates)
    ).filter("wallets > 0")
    quartiles = to_aliased_columns(
        {name: col("value")[index] for index, name in enumerate(QUARTILES)}
    )
    return _with_divisor(
        unpivot_columns(quantiles_df, ["wallets"], feature_cols, "feature").select(
            "feature", "wallets", *quartiles
        )
    )


@dataclass(frozen=True)
class RobustScaling:
    """The fitted centre and divisor of each feature, in model input order."""

    centres: dict[str, float]
    divisors: dict[str, float]

    @classmethod
    def fit(
        cls, features: DataFrame, feature_cols: Sequence[str], exact: bool = True
    ) -> "RobustScaling":
        """Fit on a materialised table of finite features. Empty input yields the identity transform."""
        parameters = (
            compute_scaler_parameters(features, feature_cols)
            if exact
            else approximate_scaler_parameters(features, feature_cols)
        )
        params_by_feature = {row["feature"]: row for row in parameters.collect()}
        return cls(
            centres={
                name: params_by_feature[name]["q2"] if params_by_feature else 0.0
                for name in feature_cols
            },
            divisors={
                name: params_by_feature[name]["divisor"] if params_by_feature else 1.0
                for name in feature_cols
            },
        )

    @property
    def names(self) -> list[str]:
        return list(self.centres)

    def scaled(self, name: str) -> str:
        """Return the SQL expression for a feature's scaled value."""
        return f"(`{name}` - {self.centres[name]!r}D) / {self.divisors[name]!r}D"

    def model_input(self, feature_cols: Sequence[str] | None = None) -> Column:
        """Return the scaled features (all by default) as a single-precision array column.

        The low-order bits of a distributed sum depend on summation order. Casting to float drops
        them, which keeps fitted models reproducible across runs.
        """
        values = (
            f"float(least(greatest({self.scaled(x)}, -{_MAX_FLOAT}), {_MAX_FLOAT}))"
            for x in feature_cols or self.names
        )
        return expr(f"array({', '.join(values)})")
