import math
import random
from itertools import product
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditloom.llm import queries
from creditloom.llm.logistic import fit_logistic
from creditloom.llm.quality import (
    filter_by_quality,
    compute_quality_scores,
    extract_host_and_path,
    compute_site_posteriors,
)
from creditloom.llm.text_classifier import fit_text_classifier
from creditloom.llm.text_features import top_term_strengths
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, collect_by_key, records

EVIDENCE_SCHEMA = "doc_id string, host string, path string, good double"
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_high_confidence_documents(
    host: str | None, path: str | None, n_good: int, n_bad: int
) -> list[tuple]:
    return [(None, host, path, 30.0)] * n_good + [(None, host, path, -30.0)] * n_bad


def score_probe_documents(spark, rows) -> dict:
    scores = compute_site_posteriors(
        spark.createDataFrame(rows, EVIDENCE_SCHEMA).coalesce(2), {"good": 0.5}
    )
    return collect_by_key(scores.filter("doc_id IS NOT NULL"), "doc_id")


def test_sparse_sites_shrink_to_parent_prior_and_large_sites_keep_observed_rate(spark):
    sections = ("articles", "comments")
    rows = [
        *make_high_confidence_documents("fine", "articles", 950, 50),
        *make_high_confidence_documents("fine", "comments", 10, 90),
        *make_high_confidence_documents("spam", "articles", 20, 380),
        *make_high_confidence_documents("tiny", "articles", 0, 1),
        *make_high_confidence_documents(None, None, 100, 0),
        *(
            (f"{host}/{path}", host, path, 0.0)
            for host, path in product(["fine", "spam", "tiny"], sections)
        ),
        ("fine/new", "fine", "new", 0.0),
        ("unseen", "unseen", "articles", 0.0),
        ("nameless", None, None, 0.0),
        ("gem", "spam", "articles", 6.0),
    ]
    posteriors = score_probe_documents(spark, rows)
    scores = {doc_id: row["good_score"] for doc_id, row in posteriors.items()}
    assert scores["unseen"] == pytest.approx(1085 / len(rows), abs=1e-3)
    assert scores["fine/articles"] == pytest.approx(0.95, abs=0.01)
    assert scores["fine/new"] == pytest.approx(960 / 1100, abs=0.01)
    assert (
        scores["spam/articles"]
        < scores["fine/comments"]
        < 0.2
        < scores["tiny/articles"]
        < scores["tiny/comments"]
    )
    assert scores["tiny/comments"] < scores["unseen"] < scores["nameless"]
    prior = posteriors["gem"]["good_prior"]
    assert scores["gem"] == pytest.approx(
        prior * math.exp(6) / (prior * math.exp(6) + 1 - prior)
    )


def test_prior_strength_is_estimated_from_corpus(spark):
    rng = random.Random(0)
    rows = [
        *make_high_confidence_documents("probe", "old", 10, 0),
        ("probe", "probe", "new", 0.0),
    ]
    for host in range(600):
        rate = rng.betavariate(5, 5)
        n_good = sum(rng.random() < rate for _ in range(30))
        rows += make_high_confidence_documents(str(host), "only", n_good, 30 - n_good)
    assert score_probe_documents(spark, rows)["probe"]["good_prior"] == pytest.approx(
        (10 + 5) / (10 + 10), abs=0.03
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    dense = rng.normal(3, 2, (40_000, 2))
    flags = rng.random((40_000, 10)) < 0.1
    log_odds = -2 + dense @ [0.5, 0] + flags @ [2, -1.5, *[0] * 8]
    model = fit_logistic(
        dense,
        np.packbits(flags, axis=1),
        1.0 * (rng.logistic(size=40_000) < log_odds),
        1e-4,
    )
    assert [model.intercept, *model.dense, *model.flags] == pytest.approx(
        [-2, 0.5, 0, 2, -1.5, *[0] * 14], abs=0.12
    )


def test_top_term_strengths_are_sorted_and_zero_padded_per_text():
    row_indices = np.array([0, 0, 0, 0, 2, 2])
    strengths = np.array([1.0, 4.0, 2.0, 4.0, 0.0, 3.0])
    assert top_term_strengths(row_indices, strengths, 4).tolist() == [
        [4, 4, 2],
        [0, 0, 0],
        [3, 0, 0],
        [0, 0, 0],
    ]


def test_classifier_distinguishes_repeated_term_from_single_occurrence(spark):
    # Every text contains a synthetic toxic term: once in good texts, four times in bad ones.
    texts = [
        generate_text(n, 200 + n % 97) + " zork" * (1 if n % 4 else 4)
        for n in range(300)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(200)], LABEL_SCHEMA
    )
    docs = create_documents_df(spark, enumerate(texts))
    scores = compute_quality_scores(
        docs, fit_text_classifier(docs, labels), col("host"), col("path")
    )
    assert_rows_equal(filter_by_quality(docs, scores), docs.filter("doc_id % 4 > 0"))


def test_extracts_host_and_path_from_urls(spark):
    urls = spark.createDataFrame(
        zip(["https://A.example/news/1?x", "http://b.example", "no url", None]),
        "url string",
    )
    assert_rows_equal(
        urls.select(*extract_host_and_path(col("url"))),
        [("a.example", "news"), ("b.example", None), *[(None, None)] * 2],
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Simulate low-quality text with uppercase words and exclamation marks.
    texts = [
        (
            generate_text(n, 80)
            if n % 2
            else generate_text(n, 80).upper().replace(" ", "!! ")
        )
        for n in range(61)
    ]
    rows = [*build_edge_case_rows([generate_text(99, 200_000)]), *enumerate(texts, 100)]
    labels = [
        *((100 + n, n % 2) for n in range(40)),
        (100, 0),
        (101, 0),
        (None, 1),
        (0, 0),
        (3, None),
        (999, 0),
    ]
    docs = create_documents_df(spark, rows)
    classifier = fit_text_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA).withColumn("text", lit(0))
    )
    scores = compute_quality_scores(docs, classifier, col("host"), lit(None))
    assert [0 <= row["quality_score"] <= 1 for row in records(scores)] == [True] * len(
        rows
    )
    assert_rows_equal(
        filter_by_quality(docs, scores).filter("doc_id >= 100"),
        docs.filter("doc_id >= 100 AND doc_id % 2 = 1"),
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1)]), (build_edge_case_rows(), []), (build_edge_case_rows(), [(3, 1)])],
)
def test_keeps_all_documents_when_trained_without_negative_examples(
    spark, rows, labels
):
    docs = create_documents_df(spark, rows)
    classifier = fit_text_classifier(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert_rows_equal(
        filter_by_quality(
            docs, compute_quality_scores(docs, classifier, col("host"), col("path"))
        ),
        docs,
    )


def test_predictions_match_labels_on_held_out_sample_documents(spark, data_dir):
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    predictions = records(
        queries.classify_quality(docs, labels.filter("doc_id % 3 > 0")).join(
            labels, "doc_id"
        )
    )
    held_out = [row for row in predictions if row["doc_id"] % 3 == 0]
    assert (
        mean((row["quality_score"] >= 0.5) == row["quality"] for row in held_out)
        >= 0.98
    )
    assert (
        mean(row["keep"] for row in held_out if row["quality"] and not row["toxic"])
        >= 0.99
    )
    assert mean(row["keep"] for row in held_out if row["toxic"]) <= 0.05


@pytest.fixture(scope="module")
def judged_with_few_labels(spark, data_dir) -> list[dict]:
    docs, labels = (
        queries.read_corpus_table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    predictions = queries.classify_quality(docs, labels.filter("doc_id % 10 = 0"))
    return records(
        predictions.join(labels.filter("doc_id % 10 > 0 AND quality = 1"), "doc_id")
    )


def test_keeps_clean_documents_with_small_training_set(judged_with_few_labels):
    assert (
        mean(row["keep"] for row in judged_with_few_labels if not row["toxic"]) >= 0.99
    )


@pytest.mark.xfail(
    strict=True,
    reason="two of the languages have under five toxic examples among these labels",
)
def test_drops_most_toxic_documents_with_small_training_set(judged_with_few_labels):
    assert mean(row["keep"] for row in judged_with_few_labels if row["toxic"]) <= 0.2
