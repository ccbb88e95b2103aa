from statistics import mean

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from creditloom.llm import queries
from creditloom.storage.scratch import scratch_table
from tests.llm.corpus import (
    alphanumeric_words,
    create_documents_df,
    build_edge_case_rows,
)
from tests.llm.test_packing import count_contiguous_sequences
from tests.llm.test_simhash import expected_groups
from tests.support.compare import assert_rows_equal, collect_by_key, records


def extract_ngrams(text: str) -> set[tuple]:
    words = alphanumeric_words(text)
    return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}


def test_each_stage_processes_previous_stage_output(spark, larger_tables):
    tables = [queries.read_corpus_table(spark, larger_tables)]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(scratch_table(stage(spark, tables[-1], larger_tables)))
    raw, high_quality, readable, deduped, clean = (
        collect_by_key(table, "doc_id") for table in tables[:-1]
    )
    assert (
        clean.items()
        <= deduped.items()
        <= readable.items()
        <= high_quality.items()
        <= raw.items()
    )

    labels = records(queries.read_corpus_table(spark, larger_tables, "labels"))
    assert (
        mean(row["doc_id"] in high_quality for row in labels if not row["quality"])
        <= 0.02
    )
    assert (
        mean(
            row["doc_id"] in readable
            for row in labels
            if row["quality"] and not row["toxic"]
        )
        >= 0.99
    )
    assert set(deduped) == {
        first_id
        for _, _, first_id in expected_groups(
            (doc_id, row["text"]) for doc_id, row in readable.items()
        )
    }
    items = records(queries.read_corpus_table(spark, larger_tables, "benchmark"))
    item_ngrams = set().union(*(extract_ngrams(item["text"]) for item in items))
    assert (
        set(clean)
        == {
            doc_id
            for doc_id, row in deduped.items()
            if not item_ngrams & extract_ngrams(row["text"])
        }
        != set(deduped)
    )
    assert {row["doc_id"] for row in records(tables[-1])} == set(clean)
    count_contiguous_sequences(records(tables[-1]), 4096)
    assert_rows_equal(corpus_pipeline.run(spark, larger_tables), tables[-1])


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_empty_input(spark, larger_tables, stage):
    is_even = col("doc_id") % 2 == 0
    docs = create_documents_df(spark, build_edge_case_rows()).withColumns(
        {"lang": when(is_even, "en"), "source": when(~is_even, "web")}
    )
    result = stage(spark, scratch_table(docs), larger_tables)
    if stage is corpus_pipeline.pack_sequences:
        assert_rows_equal(result.filter("piece = 0").select("doc_id"), docs)
    else:
        assert result.columns == docs.columns
        assert result.exceptAll(docs).isEmpty()
    assert stage(spark, scratch_table(docs.limit(0)), larger_tables).collect() == []
