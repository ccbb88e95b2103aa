import random

import duckdb
import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.decontamination import decontaminate, with_benchmark_matches
from creditloom.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    alphanumeric_words,
    create_documents_df,
    get_executed_plan,
    build_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, records

ITEM_SCHEMA = "item_id bigint, text string"


def maximal_matches(text: str | None, items, window: int) -> list[tuple]:
    words, matches = alphanumeric_words(text), []
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                if (
                    start
                    and item_start
                    and words[start - 1] == item_words[item_start - 1]
                ):
                    continue
                length = 0
                while words[start + length : start + length + 1] == (
                    item_words[item_start + length :][:1] or None
                ):
                    length += 1
                if length >= min(window, len(item_words)):
                    matches.append(
                        (
                            start,
                            length,
                            "" if item_id is None else str(item_id),
                            item_start,
                        )
                    )
    return sorted(matches)


def test_suffixes_are_sorted_up_to_first_separator():
    word_ids = [*random.Random(0).choices([0, 1, 2], [1, 30, 10], k=2000), 0]
    order = SuffixArray(np.array(word_ids)).order.tolist()
    suffixes = [word_ids[start : word_ids.index(0, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        position for position, word_id in enumerate(word_ids) if word_id
    ]


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 22, 1 << 24), (200, 100)]
)
def test_finds_all_maximal_matches_regardless_of_shard_and_block_size(
    spark, shard_bytes, block_bytes
):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "B,", "c", "é"], k=rng.randint(0, 40)))
        for _ in range(50)
    ]
    rows = build_edge_case_rows(texts[:44])
    items = [
        *enumerate(texts[44:], 8),
        (2, "two WORDS"),
        (2, "two words"),
        (None, "one"),
        (3, None),
        (4, "spam " * 9),
    ]
    benchmark = spark.createDataFrame(items, ITEM_SCHEMA).coalesce(1)
    result = records(
        with_benchmark_matches(
            create_documents_df(spark, rows), benchmark, 5, shard_bytes, block_bytes
        )
    )
    assert len(result) == len(rows)
    for row in result:
        expected = maximal_matches(row["text"], items, 5)
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert row["n_words"] == len(alphanumeric_words(row["text"]))
        assert row["n_hit"] == len(
            {
                start + offset
                for start, length, _, _ in expected
                for offset in range(length)
            }
        )
        assert row["item_ids"] == tuple(sorted({match[2] for match in expected}))
        assert row["longest_match"] == max((match[1] for match in expected), default=0)


def test_long_and_repetitive_items_are_matched_in_full(spark):
    rows = [(0, generate_text(1, 50_000)), (1, "spam " * 50_000)]
    result = with_benchmark_matches(
        create_documents_df(spark, rows), spark.createDataFrame(rows, ITEM_SCHEMA)
    )
    expected = [(50_000, 50_000, 1), (50_000, 50_000, 2 * (50_000 - 10) + 1)]
    assert_rows_equal(
        result.selectExpr("longest_match", "n_hit", "size(matches)"), expected
    )


def test_removes_only_contaminated_documents(spark):
    item_words = generate_text(1, 30).split()
    nine_gram = " ".join(item_words[5:14])
    ten_gram = " ".join(item_words[5:15]).upper()
    rows = [
        (1, f"{generate_text(2, 100_000)} {ten_gram}"),
        (2, nine_gram),
        (3, " ".join(item_words[14:20])),
        (4, None),
        (4, None),
        (None, ten_gram),
    ]
    docs = create_documents_df(spark, rows).coalesce(1)
    clean_docs = decontaminate(
        docs, spark.createDataFrame([(0, " ".join(item_words))], ITEM_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        clean_docs.select("doc_id", "matches"),
        [(doc_id, "extra") for doc_id in (2, 3, 4, 4)],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(
            create_documents_df(spark, []),
            spark.createDataFrame([(0, "a")], ITEM_SCHEMA),
        ).collect()
        == []
    )
    docs = create_documents_df(spark, build_edge_case_rows())
    assert_rows_equal(decontaminate(docs, spark.createDataFrame([], ITEM_SCHEMA)), docs)


def test_contamination_query_matches_reference_sql_without_shuffle(
    spark, larger_tables
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{larger_tables}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    result = queries.benchmark_contamination(spark, larger_tables)
    assert "Exchange" not in get_executed_plan(result)
    assert any(row[5] for row in expected)
    assert_rows_equal(result, expected)
