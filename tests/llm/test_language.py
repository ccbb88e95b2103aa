import math
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from creditloom.llm import queries
from creditloom.llm.language import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from creditloom.llm.string_kernel import Landmarks
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, collect_by_key, records

# Syllables used to generate text in three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku na ni nu to",
    "bb": "sch ung ein ber ö ge",
    "cc": "ция ов на ли ст",
}


def grams(text: str) -> set[str]:
    padded = f" {text.lower()} "
    return {
        padded[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(padded))
    }


def presence_kernel(left: str, right: str) -> float:
    a, b = grams(left), grams(right)
    return len(a & b) / math.sqrt(len(a) * len(b))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    edge_case_rows = [
        (None, generate_text(1, 30)),
        ("digits only", "123"),
        ("aa", None),
        *[rows[0]] * 30,
    ]
    return (
        spark.createDataFrame(rows + edge_case_rows, "lang string, text string")
        .withColumn("place", lit("extra"))
        .coalesce(2)
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks():
    train_texts = ["abc abd", "Bcd é", "xyz", "ab", "zzzzz y"]
    test_texts = ["abd xy", "", "É", "q"]
    train_kernel, test_kernel = (
        np.array([[presence_kernel(a, b) for b in train_texts] for a in texts])
        for texts in (train_texts, test_texts)
    )
    basis = Landmarks(pa.array(train_texts), 3)
    targets = np.eye(2)[[0, 0, 1, 0, 1]]
    assert basis.kernel(pa.array(test_texts)) == pytest.approx(test_kernel)
    functions = basis.ridge_regression(
        train_kernel @ train_kernel, train_kernel @ targets, 0.1
    )
    expected = test_kernel @ np.linalg.solve(train_kernel + 0.1 * np.eye(5), targets)
    assert functions.products(pa.array(test_texts)) == pytest.approx(expected)


def test_language_detection_handles_edge_case_rows(spark, labelled):
    model = fit_language_model(labelled, per_language=25, landmarks=12)
    rows = build_edge_case_rows(
        [
            generate_text(99, 5, SYLLABLES["bb"]),
            "1 " * 50_000 + generate_text(99, 300_000, SYLLABLES["cc"]),
        ]
    )
    predictions = records(with_language(create_documents_df(spark, rows), model))
    assert model.languages == list(SYLLABLES) and len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
    assert [row["lang_pred"] for row in predictions if row["doc_id"] in (13, 14)] == [
        "bb",
        "cc",
    ]


def test_filter_keeps_requested_languages_and_preserves_columns(spark, labelled):
    docs = create_documents_df(
        spark,
        enumerate(
            [
                None,
                "42",
                *(generate_text(77, 20, syllables) for syllables in SYLLABLES.values()),
            ]
        ),
    )
    model = fit_language_model(labelled)
    assert_rows_equal(filter_by_language(docs, model), docs.filter("doc_id >= 2"))
    assert_rows_equal(
        filter_by_language(docs, model, ["bb"]), docs.filter("doc_id = 3")
    )


def test_model_is_independent_of_partitioning(labelled):
    original, repartitioned = (
        fit_language_model(df, 20, 9).functions
        for df in (labelled, labelled.repartition(5))
    )
    assert original.values == pytest.approx(repartitioned.values)


def test_handles_empty_training_and_prediction_input(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert_rows_equal(
        with_language(create_documents_df(spark, [(1, "text")]), model).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )
    assert_rows_equal(
        filter_by_language(
            create_documents_df(spark, enumerate(["text", "1", None])), model
        ).select("doc_id"),
        [(0,)],
    )
    assert (
        filter_by_language(
            create_documents_df(spark, []), fit_language_model(labelled)
        ).collect()
        == []
    )


def test_language_accuracy_on_held_out_sample_documents(spark, larger_tables):
    ground_truth = collect_by_key(
        queries.read_corpus_table(spark, larger_tables), "doc_id"
    )
    predictions = collect_by_key(
        queries.predicted_languages(spark, larger_tables), "doc_id"
    )
    assert {doc_id: row["held_out"] for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ground_truth
    }
    assert (
        mean(
            row["lang_pred"] == ground_truth[doc_id]["lang"]
            for doc_id, row in predictions.items()
            if row["held_out"]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "crowd", [generate_text(0, 40, "ku zo wy pi"), "1234"], ids=["copies", "letterless"]
)
def test_heavily_duplicated_text_does_not_exclude_its_language_from_training_sample(
    spark, crowd
):
    rows = [(generate_text(seed, 40), "common") for seed in range(200)] + [
        (generate_text(seed, 40, "ku zo wy pi"), "rare") for seed in range(10)
    ]
    distinct_df = spark.createDataFrame(rows, "text string, lang string")
    docs = distinct_df.union(spark.range(200_000).select(lit(crowd), lit("rare")))
    model = fit_language_model(docs, per_language=20, landmarks=16)
    assert model.languages == ["common", "rare"]
    assert with_language(distinct_df, model).filter("lang_pred != lang").isEmpty()
