"""Language identification using one-vs-rest kernel ridge regression on character n-grams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    struct,
    xxhash64,
)

from creditloom.llm.string_kernel import GramMatrix, Landmarks
from creditloom.llm.tasks import map_batches, slices, sanitize_text, with_text_columns
from creditloom.storage.scratch import scratch_table

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SHORT_TEXT_CHARS = 20_000
_TEXTS_PER_TRAINING_TASK = 1000
_PREDICTION_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
_SUMS_SCHEMA = pa.schema({"sums": pa.binary()})


class LanguageModel(NamedTuple):
    """A classifier with one decision function per language. `functions` is None if there was no training data."""

    languages: list[str]
    functions: GramMatrix | None

    def predict(self, texts: pa.Array) -> dict:
        if self.functions is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        # Round so that results do not depend on the floating-point summation order within a block.
        raw_scores = self.functions.products(texts).round(9)
        positive_scores = np.maximum(raw_scores, 0)
        confidences = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), 1e-9
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(raw_scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            "score": pc.if_else(has_letter, confidences, 0.0),
        }


def _sample_training_data(
    labelled_df: DataFrame, text_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to `per_language` distinct texts per language, selected by text hash (the `draw` column).

    `text_counts` maps each language to its number of distinct texts.
    """
    rates_df = labelled_df.sparkSession.createDataFrame(
        pa.table(
            {
                "lang": list(text_counts),
                "rate": [2 * per_language / count for count in text_counts.values()],
            }
        )
    )
    sample_df = (
        labelled_df.join(broadcast(rates_df), "lang")
        .withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .filter("draw <= rate")
        .select("lang", "draw", "text")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return scratch_table(
        sample_df.withColumn("place", row_number)
        .filter(col("place") <= per_language)
        .drop("place")
    )


def _compute_normal_equations(
    sample_df: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Return the flattened matrix [K'K | K'Y] for the sample, computing partial sums on the executors."""
    broadcast_landmarks = sample_df.sparkSession.sparkContext.broadcast(landmarks)

    def compute_products(batch: pa.RecordBatch) -> np.ndarray:
        kernel = broadcast_landmarks.value.kernel(batch["text"])
        targets = np.eye(len(languages))[
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        ]
        return kernel.T @ np.hstack((kernel, targets))

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(
            compute_products(batch[rows])
            for batch in batches
            for rows in slices(batch["text"])
        )
        if isinstance(partial_sums, np.ndarray):
            yield pa.record_batch([[partial_sums.tobytes()]], _SUMS_SCHEMA)

    partitioned_df = sample_df.select("lang", "text").repartition(
        sample_df.count() // _TEXTS_PER_TRAINING_TASK + 1
    )
    return sum(
        np.frombuffer(row.sums)
        for row in map_batches(partitioned_df, sum_products, _SUMS_SCHEMA).collect()
    )


def fit_language_model(
    docs: DataFrame,
    per_language: int = 2000,
    landmarks: int = 256,
    max_gram: int = 4,
    penalty: float = 0.01,
) -> LanguageModel:
    """Train a classifier to predict `lang` from `text`. Other columns are ignored.

    The model is fitted on at most `per_language` distinct, untruncated texts per language. Of these,
    `landmarks` texts, balanced across languages, form the basis of the Nystroem approximation. To keep the
    model small, texts over 20,000 characters become landmarks only if there are too few shorter ones.
    Rows with a null `lang` or no letters are ignored, and duplicate texts have no effect.
    """
    texts_df = docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
    labelled_df = texts_df.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    text_counts = dict(
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(landmarks + 1)
    )
    if len(text_counts) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    sample_df = (
        _sample_training_data(labelled_df, text_counts, per_language)
        if text_counts
        else None
    )
    if sample_df is None or sample_df.isEmpty():
        return LanguageModel([], None)
    landmark_window = Window.partitionBy("lang").orderBy(
        greatest(length("text"), lit(_SHORT_TEXT_CHARS)), "draw"
    )
    landmark_rows = (
        sample_df.withColumn("place", F.row_number().over(landmark_window))
        .orderBy("place", "lang")
        .take(landmarks)
    )
    languages = sorted({row.lang for row in landmark_rows})
    basis = Landmarks(pa.array([row.text for row in landmark_rows]), max_gram)
    normal_equations = _compute_normal_equations(sample_df, basis, languages).reshape(
        len(landmark_rows), -1
    )
    return LanguageModel(
        languages,
        basis.ridge_regression(
            *np.hsplit(normal_equations, [len(landmark_rows)]), penalty
        ),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, computed from the full `text` in a single pass without a shuffle.

    The prediction is the language with the highest model output, with ties broken alphabetically. The
    score is that output's fraction of the sum of positive outputs. The result is `und` with score 0 if
    the text is null or has no letters, or if the model had no training data.

    All rows are preserved, including duplicates. Input columns are passed through unless overwritten
    by an output column of the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows classified as one of `languages` with a score of at least `min_score`, preserving all input columns.

    `languages` defaults to all of the model's languages. If it is omitted and the model has none,
    every text containing a letter is kept.
    """
    if languages is None and not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    predictions_df = with_language(docs.select("text", struct("*").alias("row")), model)
    is_target_language = col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return predictions_df.filter(
        is_target_language & (col("score") >= min_score)
    ).select("row.*")
