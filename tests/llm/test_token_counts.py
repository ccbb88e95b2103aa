import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.pretokens import (
    CachingEncoder,
    PreTokenTable,
    resolve_tokenizer_path,
)
from creditloom.llm.token_counts import build_counter, with_token_counts
from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    build_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_rows_equal, records

FRAGMENTS = [
    *"ab Z'\n\t.,<|>10é́İ  漢😀\x00½क़≠",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "endoftext",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@cache
def encoders(name: str) -> tuple[CachingEncoder, Tokenizer]:
    """Return an encoder with a small cache to force frequent resets, and the reference tokenizer."""
    return CachingEncoder(
        resolve_tokenizer_path(name), cache_size=64
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_counts(rows) -> list[tuple]:
    tokenizer = encoders(queries.BYTE_TOKENIZER)[1]
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [
        token_ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_splits_plain_text_into_pre_tokens(name):
    unique_pre_tokens, indices, _ = encoders(name)[0].split(
        pa.array(["Größe 12, or 12!"])
    )
    assert [
        pre_token.decode() for pre_token in unique_pre_tokens.take(indices).to_pylist()
    ] == ["Größe", " 12", ",", " or", " 12", "!"]


def test_unsupported_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    token_ids, _ = CachingEncoder(f"{tmp_path}/other.json").encode(
        pa.array(["Hello, world!"])
    )
    assert (
        token_ids.tolist()
        == Tokenizer.from_file(f"{tmp_path}/other.json").encode("Hello, world!").ids
    )


def test_lookup_table_at_capacity_finds_only_inserted_keys():
    keys = [b"a", b"a\0", b"x" * 31, *(str(number).encode() for number in range(997))]
    table = PreTokenTable(len(keys))
    table.add(pa.array(keys))
    assert table.find(pa.array([*keys, b"a\0\0", b"x" * 32, b"997"])).tolist() == [
        *range(1000),
        -1,
        -1,
        -1,
    ]


@pytest.mark.parametrize("table_size", [0, 5, 1 << 16])
def test_edge_case_token_counts_are_independent_of_table_size(spark, table_size):
    rows = build_edge_case_rows([generate_text(1, 300_000 if table_size == 5 else 50)])
    docs = create_documents_df(spark, rows)
    counts_df = with_token_counts(
        docs,
        build_counter(docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER), table_size),
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"), reference_token_counts(rows)
    )


def test_lookup_table_holds_most_frequent_pre_tokens_across_partitions(spark):
    docs = spark.range(6, numPartitions=6).selectExpr(
        "concat(' all all', repeat(concat(' ', id), 3 + id)) AS text"
    )
    counter = build_counter(
        docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER), table_size=2
    )
    assert counter.table.find(pa.array([" all", " 5", " 4"])).tolist() == [0, 1, -1]


@pytest.mark.parametrize("partitions", [0, 2])
def test_handles_empty_input(spark, partitions):
    docs = create_documents_df(spark, []).limit(partitions)
    assert (
        with_token_counts(
            docs, build_counter(docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER))
        ).collect()
        == []
    )


def test_counts_sample_document_tokens_without_shuffle(spark, larger_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in records(queries.read_corpus_table(spark, larger_tables))
    ]
    result = queries.token_counts(spark, larger_tables)
    assert "Exchange" not in get_executed_plan(result)
    assert_rows_equal(
        result, [(*row, row[2] > 512) for row in reference_token_counts(rows)]
    )
