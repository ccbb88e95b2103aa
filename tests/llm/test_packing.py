import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.packing import pack, assemble_sequences, tokenize_and_split
from creditloom.llm.packing_plan import (
    best_fit_decreasing,
    fit_repeats,
    generate_full_patterns,
    plan_packing,
)
from creditloom.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import create_documents_df, build_edge_case_rows, generate_text
from tests.support.compare import assert_rows_equal, records


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def count_contiguous_sequences(packed_rows: list[dict], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_least_squares_satisfies_optimality_conditions():
    histogram = np.array([0, *np.random.default_rng(0).integers(1, 50, 16)])
    patterns = generate_full_patterns(histogram, 3)
    assert (patterns.sum(axis=1) == 16).all()
    repeats = fit_repeats(patterns, histogram, np.zeros(len(patterns)), steps=5000)
    matrix = np.array(
        [np.bincount(pattern, minlength=17)[1:] for pattern in patterns]
    ).T
    gradient = matrix.T @ (
        (matrix @ repeats - histogram[1:]) * np.arange(1, 17) / histogram[1:]
    )
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-4
        and np.abs(gradient * repeats).max() < 1e-3
    )


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.bincount([4, 3, 3] * 600, minlength=11)
    assert sum(pattern.repeats for pattern in best_fit_decreasing(histogram)) == 700
    assert plan_packing(histogram, 3) == [(((4, 1), (3, 2)), 600)]


@pytest.mark.parametrize("pieces", [1, 30, 3000, 1_000_000])
def test_plan_covers_all_pieces_with_near_optimal_sequence_count(pieces):
    lengths = np.clip(
        np.random.default_rng(pieces).lognormal(4.5, 1, pieces).astype(int), 1, 512
    )
    plan = plan_packing(np.bincount(lengths, minlength=513), 8)
    packed_counts = Counter()
    for contents, repeats in plan:
        assert sum(length * count for length, count in contents) <= 512
        for length, count in contents:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(lengths.tolist())
    assert sum(pattern.repeats for pattern in plan) <= 1.003 * lengths.sum() / 512 + 2


@pytest.mark.parametrize("pieces", [300, 3000, 100_000])
def test_plan_is_no_worse_than_best_fit_on_uniformly_distributed_lengths(pieces):
    histogram = np.bincount(
        np.random.default_rng(pieces).integers(1, 4097, pieces), minlength=4097
    )
    fitted_plan = plan_packing(histogram, 8)
    greedy_plan = best_fit_decreasing(histogram)
    assert sum(pattern.repeats for pattern in fitted_plan) <= sum(
        pattern.repeats for pattern in greedy_plan
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = build_edge_case_rows(["the " * 63, "the " * 64, generate_text(1, 5000)])
    packed_df = pack(
        tokenize_and_split(
            create_documents_df(spark, rows),
            resolve_tokenizer_path(queries.WORD_TOKENIZER),
            64,
            1,
        ),
        64,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(rows, 64)
    )
    tokens_by_sequence = {
        row["sequence_id"]: row["token_ids"]
        for row in records(assemble_sequences(packed_df))
    }
    assert count_contiguous_sequences(records(packed_df), 64) == len(tokens_by_sequence)
    for row in records(packed_df):
        assert tokens_by_sequence[row["sequence_id"]][4 * row["offset"] :].startswith(
            row["token_ids"]
        )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).selectExpr(
        "id", "if(id % 3 > 0, 7, id % 50 + 1) AS length", "1 AS rank", "2 AS offset"
    )
    packed_df = pack(pieces, 50)
    count_contiguous_sequences(records(packed_df), 50)
    assert_rows_equal(pack(pieces.repartition(3), 50), packed_df)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.packing_layout(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack(spark.createDataFrame([(None,), (0,), (8,), (9,)], "length int"), 8)


def test_sample_documents_pack_within_one_sequence_of_lower_bound(spark, larger_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in records(queries.read_corpus_table(spark, larger_tables))
    ]
    pieces = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    packed_df = queries.packed_documents(spark, larger_tables)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces)
    assert (
        count_contiguous_sequences(records(packed_df), 4096)
        <= math.ceil(sum(piece[3] for piece in pieces) / 4096) + 1
    )
