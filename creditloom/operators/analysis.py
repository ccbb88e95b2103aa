"""Statistics, segment profiles and chart data for scored wallets.

Functions take one row per wallet and the name of the integer score column. There are only
1001 possible scores, so results grouped by score stay small regardless of the number of wallets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    corr,
    count,
    count_distinct,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from creditloom.frames import unpivot_columns, to_aliased_columns
from creditloom.functions.numbers import clip
from creditloom.functions.score_ranges import (
    CLASSIFICATIONS,
    HIGH_SEGMENT_FROM,
    LOW_SEGMENT_BELOW,
    MAX_SCORE,
    MIN_SCORE,
    RANGE_NAMES,
    score_range,
)
from creditloom.operators.quantiles import exact_quantiles

HISTOGRAM_BINS = 20


class Segment(NamedTuple):
    """Wallets whose score meets `condition`, profiled by the means of selected features."""

    condition: str
    means: Mapping[str, str]

    def aggregates(self, score_col: str) -> dict[str, str]:
        filter_sql = f"FILTER (WHERE {score_col} {self.condition})"
        return {
            "count": f"count(*) {filter_sql}",
            **{name: f"avg({x}) {filter_sql}" for name, x in self.means.items()},
        }


LOW_SEGMENT = Segment(
    f"< {LOW_SEGMENT_BELOW}",
    {
        "avg_liquidations": "liquidation_count",
        "avg_consecutive_actions": "consecutive_same_actions",
        "avg_very_short_intervals": "very_short_intervals",
        "avg_days_active": "days_active",
    },
)
HIGH_SEGMENT = Segment(
    f">= {HIGH_SEGMENT_FROM}",
    {
        "avg_days_active": "days_active",
        "avg_deposit_to_borrow_ratio": "deposit_to_borrow_ratio",
        "avg_repay_to_borrow_ratio": "repay_to_borrow_ratio",
        "avg_unique_reserves": "unique_reserves",
        "avg_healthy_patterns": "healthy_patterns",
    },
)
SEGMENT_SECTIONS = {
    "low_score_behavior": LOW_SEGMENT,
    "high_score_behavior": HIGH_SEGMENT,
}

STATISTICS = {
    "mean": "avg",
    "median": "median",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}

# Metric keys for each section of the analysis document.
DOCUMENT_KEYS = {
    "score_stats": list(STATISTICS),
    "score_distribution": list(RANGE_NAMES),
    **{name: ["count", *segment.means] for name, segment in SEGMENT_SECTIONS.items()},
}


def _count_wallets_by(scores: DataFrame, *columns: str | Column) -> DataFrame:
    return scores.groupBy(*columns).agg(count("*").alias("wallets"))


def sum_by_score_range(
    df: DataFrame, score_col: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Sum the integer `value_exprs` into ten rows, one per `score_range` with its `classification`.

    Empty ranges have sums of 0. For each expression, `all_<name>` holds the total across all ranges.
    """
    range_structs = []
    for name, classification in zip(RANGE_NAMES, CLASSIFICATIONS, strict=True):
        fields = [f"'{name}' AS score_range", f"'{classification}' AS classification"]
        fields += [
            f"coalesce(sum(if(in_range = '{name}', {expr}, 0)), 0) AS {key}"
            for key, expr in value_exprs.items()
        ]
        range_structs.append(f"struct({', '.join(fields)})")
    grand_totals = [
        f"coalesce(sum({expr}), 0) AS all_{key}" for key, expr in value_exprs.items()
    ]
    return (
        df.withColumn("in_range", score_range(col(score_col)))
        .selectExpr(f"array({', '.join(range_structs)}) AS lines", *grand_totals)
        .select(inline("lines"), *(f"all_{key}" for key in value_exprs))
    )


def score_stats(scores: DataFrame, score_col: str) -> DataFrame:
    """Return one row with the wallet count and the mean, median, standard deviation, min and max of the scores."""
    statistics = {
        f"{name}_score": f"{aggregate}({score_col})"
        for name, aggregate in STATISTICS.items()
    }
    return scores.agg(count("*").alias("wallets"), *to_aliased_columns(statistics))


def score_distribution(scores: DataFrame, score_col: str) -> DataFrame:
    """Return the wallet count, percentage and classification of all ten score ranges, including empty ones."""
    return sum_by_score_range(scores, score_col, {"wallets": "1"}).selectExpr(
        "score_range",
        "wallets",
        "100 * wallets / greatest(all_wallets, 1) AS percentage",
        "classification",
    )


def segment_profile(scores: DataFrame, score_col: str, segment: Segment) -> DataFrame:
    """Return one row with a segment's wallet count and feature means, or no rows if it is empty."""
    return (
        scores.agg(*to_aliased_columns(segment.aggregates(score_col)))
        .withColumnRenamed("count", "wallets")
        .filter("wallets > 0")
    )


def analysis_document(scores: DataFrame, score_col: str) -> DataFrame:
    """Aggregate the statistics, distribution and both segment profiles into one nested row in a single pass.

    The section for an empty segment is null. Empty input yields no rows.
    """
    statistics = {
        name: f"{aggregate}({score_col})" for name, aggregate in STATISTICS.items()
    }
    distribution = {name: f"count_if(score_range = '{name}')" for name in RANGE_NAMES}
    sections = {"score_stats": statistics, "score_distribution": distribution}
    sections |= {
        name: segment.aggregates(score_col)
        for name, segment in SEGMENT_SECTIONS.items()
    }
    return (
        scores.withColumn("score_range", score_range(col(score_col)))
        .agg(
            *(
                struct(*to_aliased_columns(metrics)).alias(name)
                for name, metrics in sections.items()
            )
        )
        .withColumns(
            {name: when(col(name)["count"] > 0, col(name)) for name in SEGMENT_SECTIONS}
        )
        .filter("score_stats.mean IS NOT NULL")
    )


def score_histogram(
    scores: DataFrame, score_col: str, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count wallets in equal-width bins from the min to the max score. Constant scores get a span of one point."""
    counts = _count_wallets_by(scores, col(score_col).alias("score"))
    summary = counts.agg(
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        collect_list(struct("score", "wallets")).alias("counts"),
    )
    # Express the bounds in half points so that bin assignment uses only integer arithmetic.
    bins_df = summary.filter("lowest IS NOT NULL").selectExpr(
        "counts",
        "2 * lowest - int(lowest = highest) AS start",
        "2 * greatest(highest - lowest, 1) AS span",
        f"explode(sequence(0, {num_bins - 1})) AS bin_no",
    )
    bin_index = (
        f"least((2 * point.score - start) * {num_bins} div span, {num_bins - 1})"
    )
    return bins_df.selectExpr(
        "bin_no",
        f"(start + bin_no * span / {num_bins}) / 2 AS bin_start",
        f"(start + (bin_no + 1) * span / {num_bins}) / 2 AS bin_end",
        f"aggregate(counts, 0L, (total, point) -> total + if({bin_index} = bin_no, point.wallets, 0)) AS wallets",
    )


def score_scatter(scores: DataFrame, score_col: str, feature_col: str) -> DataFrame:
    """Count wallets per distinct (feature value, score) pair for a scatter plot."""
    return _count_wallets_by(scores, feature_col, score_col)


def with_score_rank(scores: DataFrame, score_col: str) -> DataFrame:
    """Add `score_rank`, 1 plus the number of wallets with a higher score, without a global sort.

    `scores` is scanned twice, so it should be materialised.
    """
    counts_by_score = dict(_count_wallets_by(scores, score_col).collect())
    ranks = accumulate(
        (counts_by_score.get(score, 0) for score in range(MAX_SCORE, MIN_SCORE, -1)),
        initial=1,
    )
    rank_lookup = F.expr(f"array({', '.join(f'{rank}L' for rank in ranks)})")
    return scores.withColumn("score_rank", get(rank_lookup, MAX_SCORE - col(score_col)))


def score_range_profiles(
    scores: DataFrame, score_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and exact median per score range. `scores` should be materialised."""
    wallets = scores.select(
        score_range(col(score_col)).alias("score_range"), *feature_cols
    )
    means = wallets.groupBy("score_range").agg(
        count("*").alias("wallets"), *(avg(x).alias(x) for x in feature_cols)
    )
    medians = exact_quantiles(
        wallets, feature_cols, [0.5], keys=["score_range"], row_count=scores.count()
    )
    return (
        unpivot_columns(means, ["score_range", "wallets"], feature_cols, "column")
        .join(medians, ["score_range", "column"])
        .selectExpr(
            "score_range",
            "column AS feature",
            "wallets",
            "value AS mean_value",
            "quantile AS median_value",
        )
    )


def score_correlations(
    scores: DataFrame, score_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with the score; null if either is constant.

    `scores` is scanned twice, so it should be materialised.
    """
    columns = [score_col, *feature_cols]
    bounds = scores.agg(*(array(F.min(x), F.max(x)).alias(x) for x in columns)).first()

    def build_correlation(feature_col: str) -> Column:
        min_value, max_value = bounds[feature_col]
        if min_value == max_value or bounds[score_col][0] == bounds[score_col][1]:
            return lit(None).cast("double")
        # Min-max scale first, because coverage ratios can be large enough to overflow when squared.
        scaled = (col(feature_col) - min_value) / (max_value - min_value)
        return clip(corr(scaled, score_col), -1.0, 1.0)

    correlations = scores.agg(
        count("*"), *(build_correlation(x).alias(x) for x in feature_cols)
    )
    return unpivot_columns(correlations, [], feature_cols, "feature").withColumnRenamed(
        "value", "correlation"
    )


def dataset_overview(transactions: DataFrame) -> DataFrame:
    """Return one row summarising the wallet count, transaction count and time range of a scoring run."""
    return transactions.agg(
        count_distinct("wallet").alias("total_wallets"),
        count("*").alias("total_transactions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).withColumn(
        "avg_transactions_per_wallet", try_divide("total_transactions", "total_wallets")
    )
