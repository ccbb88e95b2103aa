from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, first

from creditloom.llm.fingerprints import estimate_similarity, compute_weighted_minhash
from creditloom.storage.scratch import scratch_table
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    build_edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_by_key

# Term frequencies for pairs of texts. In the first three pairs, the texts share all terms and differ only in weights.
WEIGHTS = [
    ([1], [4]),
    ([1, 2, 3, 40], [30, 2, 1, 10]),
    ([1] * 200 + [100], [2] * 200 + [10]),
    ([1] * 30 + [0] * 10, [0] * 10 + [1] * 30),
    ([5, 0], [0, 5]),
]


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                Counter(
                    {f"w{trial}x{n}": count for n, count in enumerate(counts)}
                ).elements()
            ),
        )
        for case, pair in enumerate(WEIGHTS)
        for trial in range(200)
        for side, counts in zip("ab", pair, strict=True)
    ]
    docs = spark.createDataFrame(rows, "pair int, trial int, side string, text string")
    fingerprints = compute_weighted_minhash(docs, ("pair", "trial", "side"))
    pairs = (
        fingerprints.groupBy("pair", "trial")
        .pivot("side", ["a", "b"])
        .agg(first("fingerprint"))
    )
    rates = pairs.select("pair", estimate_similarity(col("a"), col("b"))).collect()
    for case, (left, right) in enumerate(WEIGHTS):
        similarity = sum(map(min, left, right)) / sum(map(max, left, right))
        # With 12,800 samples, the standard error is below 0.0045.
        assert mean(
            rate for pair_id, rate in rates if pair_id == case
        ) == pytest.approx(similarity, abs=0.015)


def test_handles_edge_cases_and_duplicate_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *build_edge_case_rows(),
        (100, long_text),
        (101, long_text),
        (102, "words TWO"),
        (103, "two words two"),
    ]
    result = compute_weighted_minhash(scratch_table(create_documents_df(spark, rows)))
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    fingerprints = {
        doc_id: row["fingerprint"]
        for doc_id, row in collect_by_key(result, "doc_id").items()
    }
    assert set(fingerprints) == {doc_id for doc_id, _ in rows}
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {128}
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[100] == fingerprints[101]
    assert fingerprints[4] == fingerprints[102] != fingerprints[103]


def test_handles_empty_input_and_rejects_invalid_sample_count(spark):
    assert compute_weighted_minhash(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="multiple"):
        compute_weighted_minhash(create_documents_df(spark, []), samples=10)
