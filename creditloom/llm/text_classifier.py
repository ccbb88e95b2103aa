"""Document classifier training: logistic regression on a bounded sample of labelled texts.

Executors count the terms in the sample and reduce each text to a few hundred bytes: its shape features,
its top term strengths, and a presence bit for each significant term. Only these features are
collected to the driver for fitting.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    ln,
    try_divide,
    when,
    xxhash64,
)

from creditloom.llm.logistic import fit_logistic
from creditloom.llm.tasks import map_batches, slices, with_text_columns
from creditloom.llm.text_features import (
    SHAPE_FEATURES,
    STRONGEST_TERMS,
    TERM_BITS,
    LinearEvidence,
    TextClassifier,
    top_term_strengths,
    extract_text_features,
)
from creditloom.llm.words import unflatten_bytes, flatten_bytes
from creditloom.storage.scratch import scratch_table

_MAX_TERMS = 2048
# Minimum G statistic for selecting a term. About one term in 100,000 reaches it by chance.
_MIN_SIGNIFICANCE = 20
# Pseudo-count for smoothing a term's odds: this many extra texts, labelled at the base rate.
_PRIOR_TEXTS = 4
# Shape features skip the significance test, so a standard normal prior keeps them from overfitting small samples.
_PRECISIONS = np.repeat([1.0, 0.0], [SHAPE_FEATURES, STRONGEST_TERMS])
_TEXTS_PER_TASK = 5000
_COUNTS_BATCH_SIZE = 1 << 16
_FEATURES_SCHEMA = pa.schema({"terms": pa.binary(), "shape": pa.binary()})
_TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.int64(), "texts": pa.int32(), "positives": pa.int32()}
)
_EXAMPLES_SCHEMA = pa.schema(
    {"label": pa.bool_(), "dense": pa.binary(), "flags": pa.binary()}
)
_NO_EVIDENCE = LinearEvidence(
    np.empty(0, int),
    np.empty(0),
    np.empty(0),
    np.zeros(SHAPE_FEATURES + STRONGEST_TERMS),
    0,
)


def _rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    return pa.array(map(np.ndarray.tobytes, matrix), pa.binary())


def _bytes_as_rows(values: pa.Array) -> np.ndarray:
    return flatten_bytes(values)[0].reshape(len(values), -1)


def _compute_feature_columns(texts: pa.Array) -> dict:
    rows, terms, shapes = extract_text_features(texts)
    offsets = 4 * np.searchsorted(rows, np.arange(len(texts) + 1))
    return {
        "terms": unflatten_bytes(terms.astype(np.int32), offsets).cast(pa.binary()),
        "shape": _rows_as_bytes(shapes),
    }


def _iter_term_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each slice of the sample with parallel arrays of its row indices and term ids."""
    for batch in (
        full_batch[row_slice]
        for full_batch in batches
        for row_slice in slices(full_batch["terms"])
    ):
        data, offsets = flatten_bytes(batch["terms"])
        yield batch, np.repeat(np.arange(len(batch)), np.diff(offsets) // 4), data.view(
            np.int32
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled ids by hash and return the features and `targets` of their distinct texts."""
    targets = array(*(avg(col(name).cast("double")) >= 0.5 for name in label_columns))
    doc_labels = (
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(targets.alias("targets"))
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "targets")
        .distinct()
    )
    return scratch_table(
        with_text_columns(texts, _compute_feature_columns, _FEATURES_SCHEMA).drop(
            "text"
        )
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_counts, positive_counts = np.zeros((2, 1 << TERM_BITS), np.int32)
    for batch, rows, terms in _iter_term_batches(batches):
        np.add.at(doc_counts, terms, np.int32(1))
        np.add.at(positive_counts, terms, np.array(batch["label"], np.int32)[rows])
    terms = np.flatnonzero(doc_counts)
    yield from pa.table(
        [terms, doc_counts[terms], positive_counts[terms]], schema=_TERM_COUNTS_SCHEMA
    ).to_batches(_COUNTS_BATCH_SIZE)


def _entropy(positives: Column, total: Column) -> Column:
    """Return the total entropy, in nats, of `total` binary labels of which `positives` are positive."""
    return -sum(
        when(count > 0, count * ln(count / total)).otherwise(0)
        for count in (positives, total - positives)
    )


def _select_significant_terms(
    sample: DataFrame, positives: int, total: int
) -> pa.Table:
    """Return the `term` and `strength` of the terms most associated with the label by a G-test.

    `without_negative` and `without_positive` are leave-one-out strengths, omitting one such text with the term.
    """
    rate = positives / total

    def g_statistic(term_positives: Column, term_total: Column) -> Column:
        split_entropy = _entropy(term_positives, term_total) + _entropy(
            positives - term_positives, total - term_total
        )
        return F.round(2 * (_entropy(lit(positives), lit(total)) - split_entropy), 6)

    def term_strength(term_positives: Column, term_total: Column) -> Column:
        odds = try_divide(
            term_positives + _PRIOR_TEXTS * rate,
            term_total - term_positives + _PRIOR_TEXTS * (1 - rate),
        )
        log_odds_ratio = ln(odds * (1 - rate) / rate) * (1 if rate < 0.5 else -1)
        return when(
            (g_statistic(term_positives, term_total) >= _MIN_SIGNIFICANCE)
            & (log_odds_ratio > 0),
            log_odds_ratio,
        )

    partial_counts = map_batches(
        sample.select("label", "terms"), _count_terms, _TERM_COUNTS_SCHEMA
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("positives").alias("positives"), F.sum("texts").alias("texts")
    )
    term_positives = col("positives")
    term_total = col("texts")
    scored_terms = term_counts.withColumn("g", g_statistic(term_positives, term_total))
    significant_terms = (
        scored_terms.filter(col("g") >= _MIN_SIGNIFICANCE)
        .orderBy(desc("g"), "term")
        .limit(_MAX_TERMS)
    )
    strengths = significant_terms.select(
        "term",
        term_strength(term_positives, term_total).alias("strength"),
        term_strength(term_positives, term_total - 1).alias("without_negative"),
        term_strength(term_positives - 1, term_total - 1).alias("without_positive"),
    )
    return strengths.fillna(0.0).toArrow()


def _build_training_examples(
    sample: DataFrame, significant_terms: pa.Table
) -> pa.Table:
    """Return each text's label, `dense` features and bit-packed presence `flags` for the significant terms.

    Uses leave-one-out term strengths to avoid target leakage, which would make the model
    overweight them and generalize poorly to new texts.
    """
    term_ids = significant_terms["term"].to_numpy()
    loo_strengths = np.column_stack(
        (significant_terms["without_negative"], significant_terms["without_positive"])
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_to_column = np.full(1 << TERM_BITS, -1, np.int16)
        term_to_column[term_ids] = np.arange(len(term_ids))
        for batch, rows, terms in _iter_term_batches(batches):
            columns = term_to_column[terms]
            rows = rows[columns >= 0]
            columns = columns[columns >= 0]
            is_present = np.zeros((len(batch), len(term_ids)), bool)
            is_present[rows, columns] = True
            top_strengths = top_term_strengths(
                rows,
                loo_strengths[columns, np.array(batch["label"], int)[rows]],
                len(batch),
            )
            dense = np.hstack(
                (_bytes_as_rows(batch["shape"]).view(float), top_strengths)
            )
            flags = np.packbits(is_present, axis=1)
            yield pa.record_batch(
                [batch["label"], _rows_as_bytes(dense), _rows_as_bytes(flags)],
                _EXAMPLES_SCHEMA,
            )

    return map_batches(sample, build_examples, _EXAMPLES_SCHEMA).toArrow()


def _fit_evidence(sample: DataFrame, penalty: float) -> tuple[LinearEvidence, float]:
    """Return the fitted model and base rate for `label`. Unless both classes occur, the model scores every text 0."""
    total, positives = sample.agg(F.count("label"), count_if("label")).first()
    base_rate = (positives + 0.5) / (total + 1)
    if positives in (0, total):
        return _NO_EVIDENCE, base_rate

    sample = sample.filter("label IS NOT NULL").coalesce(total // _TEXTS_PER_TASK + 1)
    significant_terms = _select_significant_terms(sample, positives, total)
    examples = _build_training_examples(sample, significant_terms).sort_by(
        [(name, "ascending") for name in _EXAMPLES_SCHEMA.names]
    )
    dense, flags = (
        _bytes_as_rows(examples[name].combine_chunks()) for name in ("dense", "flags")
    )
    model = fit_logistic(
        dense.view(float),
        flags,
        np.array(examples["label"], float),
        penalty,
        _PRECISIONS,
    )
    bias = model.intercept - math.log(base_rate / (1 - base_rate))
    terms = significant_terms["term"].to_numpy()
    strengths = significant_terms["strength"].to_numpy()
    return (
        LinearEvidence(terms, model.flags[: len(terms)], strengths, model.dense, bias),
        base_rate,
    )


def fit_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_columns: Sequence[str] = ("quality",),
    max_training_rows: int = 20_000,
    penalty: float = 0.002,
) -> TextClassifier:
    """Fit one model per binary column of `labels` in `label_columns`, using the texts of `docs` joined on `doc_id`.

    Trains on the full texts of at most `max_training_rows` labelled documents, counting duplicate texts
    once. Null labels and ids are ignored. Multiple labels for an id are averaged, with ties resolved to 1.
    """
    sample = _sample_training_data(docs, labels, label_columns, max_training_rows)
    models = {}
    base_rates = {}
    for index, name in enumerate(label_columns):
        labelled = sample.select(
            col("targets")[index].alias("label"), *_FEATURES_SCHEMA.names
        )
        models[name], base_rates[name] = _fit_evidence(labelled, penalty)
    return TextClassifier(models, base_rates)
