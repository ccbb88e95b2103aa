"""Score document quality with hierarchical empirical Bayes, combining text evidence with a site-level prior.

A label's rate on a host follows a beta distribution centred on the corpus rate, and its rate on a path
follows one centred on the host rate. The prior strength at each level is estimated from the corpus. Sites
with few documents are shrunk towards the parent level, while large sites are dominated by their own data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    lower,
    split,
    try_parse_url,
    xxhash64,
)

from creditloom.llm.joins import skew_join_groups, exclude_documents
from creditloom.llm.tasks import with_text_columns
from creditloom.llm.text_features import TextClassifier
from creditloom.storage.scratch import scratch_table

# Bounds on the prior strength, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e4
# Clamp prior rates away from 0 and 1 so that text evidence can always outweigh the site prior.
_MIN_RATE = 1e-3


class SitePrior(NamedTuple):
    """A label's corpus-wide rate and its host and path prior strengths, as pseudo-counts of documents."""

    rate: float
    host_strength: float
    path_strength: float


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lower-case host and the first path segment of a URL. Each is null if missing."""
    return lower(try_parse_url(url, lit("HOST"))), get(
        split(try_parse_url(url, lit("PATH")), "/"), 1
    )


def _posterior(evidence: Column, rate: Column) -> Column:
    rate = least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return 1 / (1 + exp(-evidence) * (1 - rate) / rate)


def _estimate_prior_strength(
    rate: float, sum_squares: float, dof: int, leverage: float
) -> float:
    """Estimate a beta prior's strength, in documents, by the method of moments (Kleinman, 1973).

    `sum_squares` is the size-weighted sum of squared deviations of group rates from their parent rates.
    Sampling noise alone contributes one binomial variance per degree of freedom (`dof`). If labels are
    constant within each group, the sum is `leverage` times that variance.
    """
    excess = sum_squares / max(rate * (1 - rate), 1e-12) - dof
    max_excess = leverage - dof
    if excess <= 0 or max_excess <= 1e-9:
        return _MAX_STRENGTH
    return min(max(max_excess / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)


def _estimate_site_priors(host_stats: DataFrame, num_labels: int) -> list[SitePrior]:
    """Estimate each label's prior from the variance of hosts within the corpus and of paths within hosts."""
    sum_exprs = {
        "docs": "host_docs",
        "hosts": "1",
        "paths": "paths",
        "squared_host_docs": "pow(host_docs, 2)",
        "mean_path_docs": "squared_path_docs / host_docs",
        **{f"positives_{n}": f"host_sum_{n}" for n in range(num_labels)},
        **{
            f"host_squares_{n}": f"pow(host_sum_{n}, 2) / host_docs"
            for n in range(num_labels)
        },
        **{f"path_squares_{n}": f"path_squares_{n}" for n in range(num_labels)},
    }
    total = host_stats.selectExpr(
        *(f"sum({expr}) AS {name}" for name, expr in sum_exprs.items())
    ).first()
    if not total.docs:
        return [SitePrior(0.5, _MAX_STRENGTH, _MAX_STRENGTH)] * num_labels
    host_leverage = total.docs - total.squared_host_docs / total.docs
    path_leverage = total.docs - total.mean_path_docs

    def estimate_prior(n: int) -> SitePrior:
        rate = total[f"positives_{n}"] / total.docs
        host_squares = total[f"host_squares_{n}"]
        path_squares = total[f"path_squares_{n}"]
        return SitePrior(
            rate,
            _estimate_prior_strength(
                rate,
                host_squares - total.docs * rate**2,
                total.hosts - 1,
                host_leverage,
            ),
            _estimate_prior_strength(
                rate,
                path_squares - host_squares,
                total.paths - total.hosts,
                path_leverage,
            ),
        )

    return [estimate_prior(n) for n in range(num_labels)]


def compute_site_posteriors(
    evidence: DataFrame, base_rates: dict[str, float]
) -> DataFrame:
    """Compute each label's `_prior` and `_score` from `doc_id`, `host`, `path` and its log likelihood ratio.

    Site rates are leave-one-out estimates from the expected labels of the site's other documents.
    Sums are partially aggregated before each shuffle, and large sites are split in joins to limit skew.
    """
    labels = list(enumerate(base_rates))
    docs = scratch_table(
        evidence.select(
            "doc_id",
            xxhash64("host").alias("host"),
            xxhash64(xxhash64("host"), "path").alias("path"),
            *(evidence[label].alias(f"evidence_{n}") for n, label in labels),
        )
    ).withColumns(
        {
            f"own_{n}": _posterior(col(f"evidence_{n}"), lit(base_rates[label]))
            for n, label in labels
        }
    )
    path_stats = scratch_table(
        docs.groupBy("host", "path").agg(
            count("*").alias("path_docs"),
            *(F.sum(f"own_{n}").alias(f"path_sum_{n}") for n, _ in labels),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum("path_docs").alias("host_docs"),
        F.sum(F.pow("path_docs", 2)).alias("squared_path_docs"),
        *(F.sum(f"path_sum_{n}").alias(f"host_sum_{n}") for n, _ in labels),
        *(
            F.sum(F.pow(f"path_sum_{n}", 2) / col("path_docs")).alias(
                f"path_squares_{n}"
            )
            for n, _ in labels
        ),
    )
    sites = skew_join_groups(
        path_stats,
        host_stats.withColumn("group_size", col("paths")),
        "host",
        col("path"),
    )
    sum_cols = [f"{level}_sum_{n}" for level in ("host", "path") for n, _ in labels]
    sites = sites.select(
        "path",
        "host_docs",
        "path_docs",
        col("path_docs").alias("group_size"),
        *sum_cols,
    )

    output_cols = []
    for (n, label), prior in zip(
        labels, _estimate_site_priors(host_stats, len(labels)), strict=True
    ):
        rate = lit(prior.rate)
        for level, strength in (
            ("host", prior.host_strength),
            ("path", prior.path_strength),
        ):
            positives = col(f"{level}_sum_{n}") - col(f"own_{n}")
            num_other_docs = col(f"{level}_docs") - 1
            rate = (positives + strength * rate) / (num_other_docs + strength)
        output_cols += [
            rate.alias(f"{label}_prior"),
            _posterior(col(f"evidence_{n}"), rate).alias(f"{label}_score"),
        ]
    return skew_join_groups(docs, sites, "path", col("doc_id")).select(
        "doc_id", *output_cols
    )


def compute_quality_scores(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    unwanted: Sequence[str] = (),
) -> DataFrame:
    """Return one row per document with `doc_id`, each label's site `_prior` and posterior `_score`, and `keep`.

    `keep` is false if a desired label scores below 0.5 or an `unwanted` label, such as toxicity, scores
    above 0.5. Ties are kept, so a classifier trained without labels keeps every document. Null text is
    scored as empty text. A null host or path is treated as a regular site. Duplicate rows are each
    counted and returned. Other columns are ignored.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)
    texts = docs.select(
        "doc_id",
        "text",
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    )
    schema = pa.schema(dict.fromkeys(classifier.models, pa.float64()))
    evidence = with_text_columns(
        texts, lambda batch: broadcast_classifier.value.evidence(batch), schema
    )
    scores = compute_site_posteriors(evidence, classifier.base_rates)
    keep_condition = lit(True)
    for label in classifier.models:
        score = col(f"{label}_score")
        keep_condition &= (score <= 0.5) if label in unwanted else (score >= 0.5)
    return scores.withColumn("keep", keep_condition)


def filter_by_quality(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` has any row rejected by `compute_quality_scores`, preserving all columns."""
    return exclude_documents(docs, scores.filter("NOT keep"))
