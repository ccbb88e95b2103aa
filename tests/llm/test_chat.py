"""Tests for chat formatting and loss masking. All conversations are synthetic."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, lit

from creditloom.llm import queries
from creditloom.llm.chat import (
    MARKERS,
    ChatCodec,
    audit_examples,
    format_conversations,
    parse,
    render,
    span_mask,
)
from creditloom.llm.pretokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_rows_equal, records

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*MARKERS, *"<[\\/ \né😀", "s>", "INST]", "<SYS>>", "<|endoftext|>", "ok"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["system", "user", "assistant", "assistant"]) | TEXTS, TEXTS
    ),
    max_size=5,
)


@cache
def codec(learn_end_marker: bool = False) -> ChatCodec:
    return ChatCodec(resolve_tokenizer_path(queries.BYTE_TOKENIZER), learn_end_marker)


def expected_training_example(turns, custom_codec: ChatCodec | None = None) -> dict:
    text, spans = render(turns)
    spans = pa.array(
        [spans], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    ids, mask = (
        np.array(column[0].values)
        for column in (custom_codec or codec()).encode(pa.array([text]), spans)
    )
    return {"text": text.decode(), "input_ids": ids, "loss_mask": mask}


def expected_audit(rows) -> list[tuple]:
    """Return each conversation's ID, turn count, transcript hash, and assistant text length and hash."""
    audit = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (pos is None, pos or 0, role or "", text or "")
            for cid, pos, role, text in rows
            if cid == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        replies = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript_hash, replies_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        audit.append((conv_id, len(turns), transcript_hash, len(replies), replies_hash))
    return audit


def test_template_escapes_only_its_own_markers():
    text, spans = render(
        [
            ("system", r"a\b <i>"),
            ("user", "[INST]"),
            ("assistant", r"<\/s>"),
            ("tool", "1"),
        ]
    )
    assert (
        text
        == rb"<s><<SYS>>a\b <i><</SYS>>[INST][\INST][/INST][REPLY]<\\/s></s>[ROLE]tool[/ROLE]1</s>"
    )
    assert [text[start:end] for start, end in spans] == [rb"<\\/s>"]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(TURNS)
def test_text_cannot_inject_turns_or_shift_loss_mask(turns):
    example = expected_training_example(turns)
    assert list(parse(example["text"])) == turns
    assert (
        example["input_ids"].tolist()
        == codec().encoder.tokenizer.encode(example["text"]).ids
    )
    target_texts = codec().learned_texts(example["input_ids"], example["loss_mask"])
    assert target_texts == [
        text for role, text in turns if role == "assistant" and text
    ]
    n_markers = 1 + sum(
        2 if role in ("system", "user", "assistant") else 3 for role, _ in turns
    )
    assert (
        np.count_nonzero(
            example["input_ids"]
            >= codec().encoder.tokenizer.token_to_id("<|endoftext|>")
        )
        == n_markers
    )


def test_span_mask_selects_overlapping_tokens():
    mask = span_mask(
        np.array([0, 2, 3, 7, 9, 12, 13]),
        starts=np.array([2, 5, 8, 11]),
        ends=np.array([3, 5, 10, 12]),
    )
    assert mask.tolist() == [False, True, False, True, True, False]


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        expected_training_example(
            [("assistant", "Two  words")],
            ChatCodec(resolve_tokenizer_path(queries.WORD_TOKENIZER)),
        )


def test_loss_mask_can_include_end_marker():
    example = expected_training_example(
        [("user", "hi"), ("assistant", "yes"), ("user", "and"), ("assistant", "")],
        codec(True),
    )
    assert codec(True).learned_texts(example["input_ids"], example["loss_mask"]) == [
        "yes</s>",
        "</s>",
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (n % 3, n // 2, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[3],
        (0, None, None, "last"),
        (0, 0, "assistant", "tie"),
        (None, 0, "assistant", generate_text(1, 100_000)),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["part", "cuts", "long_id"], lit("extra"))
    )
    examples = format_conversations(turns, codec())
    assert_rows_equal(
        examples.select("conv_id", "part"), [(0, 0), (1, 0), (2, 0), (None, 0)]
    )
    end_of_text_id = codec().encoder.tokenizer.token_to_id("<|endoftext|>")
    assert examples.filter(array_contains("input_ids", end_of_text_id)).isEmpty()
    assert_rows_equal(
        audit_examples(examples, codec()).drop("formatted_chars", "n_tokens"),
        expected_audit(rows),
    )
    assert (
        audit_examples(format_conversations(turns.limit(0), codec()), codec()).collect()
        == []
    )


def test_split_conversation_matches_unsplit_output(spark):
    rows = [
        (7, n**3, ("user", "assistant")[n % 2], generate_text(n, 20))
        for n in range(600)
    ]
    turns = spark.createDataFrame(
        [*rows, (7, None, "user", "bye"), (8, 0, "user", "short")], SCHEMA
    )
    unsplit_df = format_conversations(turns, codec())
    split_df = format_conversations(turns, codec(), part_bytes=8000)
    (expected,), parts = records(unsplit_df.filter("conv_id = 7")), records(
        split_df.filter("conv_id = 7").orderBy("part")
    )
    assert max(len(part["text"]) for part in parts) < 9000
    assert "".join(part["text"] for part in parts) == expected["text"]
    for column in ("input_ids", "loss_mask"):
        assert sum((part[column] for part in parts), ()) == expected[column]
    assert_rows_equal(
        audit_examples(split_df, codec()), audit_examples(unsplit_df, codec())
    )
