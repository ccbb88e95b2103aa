"""Feature drift between the current population and the baseline that the models were fitted on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from creditloom.frames import unpivot_columns
from creditloom.operators.quantiles import exact_quantiles

# Conventional thresholds for the population stability index (PSI).
MODERATE_PSI_THRESHOLD = 0.1
MAJOR_PSI_THRESHOLD = 0.25

_DECILES = [n / 10 for n in range(1, 10)]
# Lower bound on a bin's fraction, which avoids log(0) for empty bins.
_MIN_BIN_FRACTION = 1e-4


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's PSI over the deciles of `baseline`, which should be materialised.

    A decile edge shared by several baseline wallets gets its own bin, so shifts in either direction are detected.
    `drift` classifies the PSI as `stable`, `moderate` or `major`. Returns no rows if either input is empty.
    """
    # Safe to broadcast: one small row per feature, regardless of the number of wallets.
    bin_edges = (
        exact_quantiles(baseline, feature_cols, _DECILES, row_count=baseline.count())
        .groupBy(col("column").alias("feature"))
        .agg(collect_list("quantile").alias("edges"))
    )
    wallets = baseline.select(lit(True).alias("is_baseline"), *feature_cols).union(
        current.select(lit(False), *feature_cols)
    )
    edge_indexes = range(len(_DECILES))
    bin_index = expr(
        " + ".join(f"int(value > edges[{index}])" for index in edge_indexes)
    )
    is_on_edge = expr(" OR ".join(f"value = edges[{index}]" for index in edge_indexes))
    bin_counts = (
        unpivot_columns(wallets, ["is_baseline"], feature_cols, "feature")
        .join(broadcast(bin_edges), "feature")
        .groupBy("feature", bin_index.alias("above"), is_on_edge.alias("on_edge"))
        .agg(
            count_if("is_baseline").alias("baseline"),
            count_if(~col("is_baseline")).alias("current"),
        )
        .groupBy("feature", "above", expr("on_edge AND baseline > 1"))
        .agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
    )
    expected, actual = (
        greatest(
            try_divide(count_col, F.sum(count_col).over(Window.partitionBy("feature"))),
            lit(_MIN_BIN_FRACTION),
        )
        for count_col in ("baseline", "current")
    )
    psi = col("stability_index")
    drift = (
        when(psi >= MAJOR_PSI_THRESHOLD, "major")
        .when(psi >= MODERATE_PSI_THRESHOLD, "moderate")
        .otherwise("stable")
    )
    return (
        bin_counts.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy("feature")
        .agg(
            F.sum("baseline").alias("baseline_wallets"),
            F.sum("current").alias("current_wallets"),
            F.sum("shift").alias("stability_index"),
        )
        .filter("current_wallets > 0")
        .withColumn("drift", drift)
    )
