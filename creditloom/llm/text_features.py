"""Executor-side extraction of hashed terms and shape features, and the linear classifier that scores them."""

import string
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from creditloom.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    flatten_bytes,
    leading_bytes,
    hash_rows,
    sorted_distinct,
)

TERM_BITS = 22

# Word prefixes of these byte lengths are also terms, so inflected forms can share a weight.
_STEM_BYTES = range(3, 9)
# A term repeated at least once per this many words (a "habit") adds a high-frequency feature under an XORed hash.
# This separates a text's frequent terms from those that any long text contains by chance.
_HABIT_WORDS = 250
_HABIT_FLIP = 0x155555
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (index for index, chars in enumerate(_BYTE_CLASSES, 1) if chr(byte) in chars), 0
    )
    for byte in range(256)
)
SHAPE_FEATURES = len(_BYTE_CLASSES) + 5
STRONGEST_TERMS = 3


class TextFeatures(NamedTuple):
    """Sorted (row index, hashed term) pairs as parallel arrays, plus one row of `shapes` per text."""

    rows: np.ndarray
    terms: np.ndarray
    shapes: np.ndarray


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    num_classes = len(_BYTE_CLASSES) + 1
    positions = np.flatnonzero(classes != 0)
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
    )
    counts = np.bincount(
        rows * num_classes + classes[positions], minlength=len(texts) * num_classes
    ).reshape(-1, num_classes)
    return counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]


def _hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - TERM_BITS)).view(np.int64)


def _with_habits(occurrences: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return the distinct (row, term) keys in `occurrences` plus an extra key per high-frequency term, all sorted."""
    occurrences.sort()
    run_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
    keys = occurrences[run_starts]
    counts = np.diff(run_starts, append=len(occurrences))
    is_frequent = (counts > 1) & (
        counts * _HABIT_WORDS >= word_counts[keys >> TERM_BITS]
    )
    return sorted_distinct(np.concatenate((keys, keys[is_frequent] ^ _HABIT_FLIP)))


def extract_text_features(
    texts: pa.Array, term_mask: np.ndarray | None = None
) -> TextFeatures:
    """Extract features from full texts, optionally keeping only `term_mask` terms and their high-frequency features."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    rows = words.owners
    word_lengths = np.diff(words.offsets) - 1
    word_counts = np.maximum(words.counts, 1)
    head, tail = leading_bytes(words.data, words.offsets[:-1], word_lengths, 16).T

    def build_term_keys(hashes: np.ndarray, min_bytes: int) -> np.ndarray:
        terms = _hashes_to_term_ids(hashes)
        is_long_enough = word_lengths >= min_bytes
        selected = np.flatnonzero(
            is_long_enough if term_mask is None else is_long_enough & term_mask[terms]
        )
        return rows[selected] << TERM_BITS | terms[selected]

    def duplicate_fraction(hashes: np.ndarray) -> np.ndarray:
        distinct_keys = sorted_distinct(rows << TERM_BITS | _hashes_to_term_ids(hashes))
        return (
            1
            - np.bincount(distinct_keys >> TERM_BITS, minlength=len(texts))
            / word_counts
        )

    word_hashes = hash_rows(tail, head)
    stem_keys = (
        build_term_keys(hash_rows(head << (64 - 8 * size), np.uint64(size)), size)
        for size in _STEM_BYTES
    )
    term_keys = _with_habits(
        np.concatenate([build_term_keys(word_hashes, 1), *stem_keys]), word_counts
    )
    previous_hashes = np.where(
        np.diff(rows, prepend=-1) == 0, np.roll(word_hashes, 1), 0
    )
    shapes = [
        np.sqrt(_byte_class_fractions(texts)),
        np.log(word_counts) / 10,
        np.log1p(np.bincount(rows, word_lengths, len(texts)) / word_counts),
        np.bincount(rows, word_lengths <= 3, len(texts)) / word_counts,
        duplicate_fraction(word_hashes),
        duplicate_fraction(hash_rows(previous_hashes, word_hashes)),
    ]
    return TextFeatures(
        term_keys >> TERM_BITS,
        term_keys & (1 << TERM_BITS) - 1,
        np.column_stack(shapes),
    )


def top_term_strengths(
    rows: np.ndarray, strengths: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return one row per text with its top `STRONGEST_TERMS` positive strengths, descending and zero-padded."""
    rows = rows[strengths > 0]
    strengths = strengths[strengths > 0]
    order = np.lexsort((-strengths, rows))
    rows, strengths = rows[order], strengths[order]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_strengths = np.zeros((num_texts, STRONGEST_TERMS))
    in_top_k = ranks < STRONGEST_TERMS
    top_strengths[rows[in_top_k], ranks[in_top_k]] = strengths[in_top_k]
    return top_strengths


class LinearEvidence(NamedTuple):
    """Linear log-likelihood ratio model: a bias plus weights for term presence, shape and top term strengths.

    A term's strength is how much it alone raises the log odds of the minority class. The weights for
    the top strengths are shared across all terms, so they also generalize to rare terms.
    """

    terms: np.ndarray
    term_weights: np.ndarray
    term_strengths: np.ndarray
    dense_weights: np.ndarray
    bias: float


class TextClassifier:
    """Scores texts with one model per label. `base_rates` holds each label's smoothed rate in the training sample."""

    def __init__(self, models: dict[str, LinearEvidence], base_rates: dict[str, float]):
        self.models = models
        self.base_rates = base_rates

    @cached_property
    def _is_needed(self) -> np.ndarray:
        """Boolean mask of the terms that have a weight, either directly or through their high-frequency feature."""
        term_mask = np.zeros(1 << TERM_BITS, bool)
        for model in self.models.values():
            term_mask[model.terms] = term_mask[model.terms ^ _HABIT_FLIP] = True
        return term_mask

    def evidence(self, texts: pa.Array) -> dict[str, np.ndarray]:
        rows, terms, shapes = extract_text_features(texts, self._is_needed)
        terms, inverse = np.unique(terms, return_inverse=True)
        scores = {}
        for label, model in self.models.items():
            _, term_indices, model_indices = np.intersect1d(
                terms, model.terms, assume_unique=True, return_indices=True
            )
            weights = np.bincount(
                term_indices, model.term_weights[model_indices], len(terms)
            )
            strengths = np.bincount(
                term_indices, model.term_strengths[model_indices], len(terms)
            )
            dense = np.hstack(
                (shapes, top_term_strengths(rows, strengths[inverse], len(texts)))
            )
            dense_scores = (dense * model.dense_weights).sum(axis=1)
            scores[label] = (
                model.bias
                + dense_scores
                + np.bincount(rows, weights[inverse], len(texts))
            )
        return scores
