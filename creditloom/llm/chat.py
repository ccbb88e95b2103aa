"""Format conversations as training examples, each with rendered text, token ids and a loss mask.

A conversation is rendered as `<s>` followed by its turns:

    system      <<SYS>>text<</SYS>>
    user        [INST]text[/INST]
    assistant   [REPLY]text</s>
    any other   [ROLE]name[/ROLE]text</s>

Each marker is a single special token. Markers inside a text or role are escaped by inserting a backslash
after their first character, in addition to any backslashes already there. This prevents text from injecting
a turn and leaves all other text unchanged.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    percentile_approx,
    size,
)
from pyspark.sql.pandas.types import to_arrow_type

from creditloom.frames import get_shuffle_partitions
from creditloom.llm.pretokens import CachingEncoder
from creditloom.llm.tasks import (
    rows_to_batches,
    map_batches,
    sizes_to_offsets,
    rows_of,
    slices,
    sanitize_text,
)
from creditloom.llm.words import flatten_bytes
from creditloom.storage.scratch import broadcast_if_small, scratch_table

BEGIN = "<s>"
END = "</s>"
ROLE = "[ROLE]"
END_ROLE = "[/ROLE]"
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", END),
}
MARKERS = (
    BEGIN,
    ROLE,
    END_ROLE,
    *(marker for pair in ROLE_DELIMITERS.values() for marker in pair),
)

_MARKER = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_MARKER_START = re.compile(
    "|".join(
        rf"{re.escape(marker[0])}\\*(?={re.escape(marker[1:])})" for marker in MARKERS
    )
)
_ROLE_OF_OPENER = {opener: role for role, (opener, _) in ROLE_DELIMITERS.items()}
_TURN_OVERHEAD = 16
_QUANTILES = 4096
_PART_FIELDS = {"part": pa.int64(), "is_whole": pa.bool_(), "text": pa.string()}
_SPAN_FIELDS = {"spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))}
_TOKEN_FIELDS = {"input_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
_AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "n_tokens": pa.int64(),
}


class RenderedConversation(NamedTuple):
    """A UTF-8 encoded conversation with the start and end byte offsets of each assistant message."""

    text: bytes
    spans: list[tuple[int, int]]


def escape(text: str) -> str:
    return _MARKER_START.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _MARKER_START.sub(lambda match: match[0].removesuffix("\\"), text)


def render(
    turns: Iterable[tuple[str, str]], prefix: str = BEGIN
) -> RenderedConversation:
    """Render (role, text) pairs with the chat template."""
    segments = [prefix.encode()]
    offset = len(prefix)
    spans = []
    for role, text in turns:
        opener, closer = ROLE_DELIMITERS.get(role) or (
            ROLE + escape(role) + END_ROLE,
            END,
        )
        segments.append((opener + escape(text) + closer).encode())
        if role == "assistant":
            spans.append(
                (offset + len(opener), offset + len(segments[-1]) - len(closer))
            )
        offset += len(segments[-1])
    return RenderedConversation(b"".join(segments), spans)


def parse(text: str) -> Iterator[tuple[str, str]]:
    """Parse a rendered conversation back into the (role, text) pairs passed to `render`."""
    segments = _MARKER.split(text)
    for before, marker, after in zip(
        segments[::2], segments[1::2], segments[2::2], strict=False
    ):
        if marker == END_ROLE:
            yield unescape(before), unescape(after)
        elif marker in _ROLE_OF_OPENER:
            yield _ROLE_OF_OPENER[marker], unescape(after)


def span_mask(
    token_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the tokens that overlap any span, using two binary searches per span over the sorted offsets."""
    start_indices = np.searchsorted(token_offsets[1:], starts[starts < ends], "right")
    stop_indices = np.searchsorted(token_offsets[:-1], ends[starts < ends], "left")
    deltas = np.bincount(start_indices, minlength=len(token_offsets)) - np.bincount(
        stop_indices, minlength=len(token_offsets)
    )
    return np.cumsum(deltas[:-1]) > 0


class ChatCodec:
    """Encodes conversations with a byte-level `tokenizers` file and decodes the tokens selected by the loss mask.

    The markers are its only special tokens, so text cannot inject an end-of-document token either.
    """

    def __init__(self, tokenizer_path: str, learn_end_marker: bool = False):
        self.encoder = CachingEncoder(tokenizer_path, markers=MARKERS)
        self._learned_after_text = len(END) if learn_end_marker else 0
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self.encoder.tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int32)

    def encode(
        self, texts: pa.Array, spans: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the token ids and loss masks for rendered conversations."""
        ids, row_offsets = self.encoder.encode(texts)
        token_offsets, (_, text_offsets) = sizes_to_offsets(
            self._token_bytes[ids]
        ), flatten_bytes(texts)
        if not np.array_equal(token_offsets[row_offsets], text_offsets):
            raise ValueError("masks need a byte-level tokenizer that keeps every byte")
        base_offsets = np.repeat(text_offsets[:-1], spans.value_lengths())
        starts, ends = (
            bounds.to_numpy() + base_offsets for bounds in spans.flatten().flatten()
        )
        mask = span_mask(token_offsets, starts, ends + self._learned_after_text)
        return pa.ListArray.from_arrays(
            row_offsets, ids.astype(np.int32)
        ), pa.ListArray.from_arrays(row_offsets, mask)

    def learned_texts(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Decode and unescape each contiguous run of tokens selected by the loss mask."""
        run_bounds = np.flatnonzero(
            np.diff(loss_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        runs = (input_ids[start:stop].tolist() for start, stop in run_bounds)
        return [
            unescape(self.encoder.tokenizer.decode(run, skip_special_tokens=False))
            for run in runs
        ]


def _assign_conversation_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add `part` and `is_whole`, splitting conversations larger than `part_bytes` at turn number quantiles."""
    position = coalesce(col("turn").cast("double"), lit(math.inf))
    total_bytes = F.sum(octet_length("text") + octet_length("role") + _TURN_OVERHEAD)
    part_counts_df = turns_df.groupBy(col("conv_id").alias("long_id")).agg(
        ceil(total_bytes / part_bytes).alias("parts")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    oversized_df = turns_df.join(
        broadcast_if_small(scratch_table(part_counts_df.where("parts > 1"))),
        join_condition,
    )
    percentages = expr(
        f"array({', '.join(f'{step / _QUANTILES}D' for step in range(_QUANTILES))})"
    )
    quantiles_df = oversized_df.groupBy("long_id", "parts").agg(
        percentile_approx(position, percentages).alias("quantiles")
    )
    splits_expr = f"filter(quantiles, (cut, i) -> cut > quantiles[0] AND i % greatest({_QUANTILES} div parts, 1) = 0)"
    splits_df = scratch_table(
        quantiles_df.selectExpr("long_id", f"array_distinct({splits_expr}) AS cuts")
    )
    total_parts = splits_df.agg(F.sum(size("cuts") + 1)).first()[0] or 0
    part = coalesce(
        array_size(F.filter("cuts", lambda split: split <= position)), lit(0)
    ).cast("long")
    joined_df = turns_df.join(
        broadcast_if_small(splits_df, total_parts), join_condition, "left"
    )
    return joined_df.select(
        *turns_df.columns, part.alias("part"), col("cuts").isNull().alias("is_whole")
    )


def format_conversations(
    turns_df: DataFrame, codec: ChatCodec, part_bytes: int = 1 << 20
) -> DataFrame:
    """Build `text`, `input_ids` and `loss_mask` per conversation from rows of `conv_id`, `turn`, `role` and `text`.

    Each conversation is rendered in full and encoded once. The mask is true for exactly the assistant message
    tokens. Only conversations larger than `part_bytes` are split, at turn boundaries, into rows processed in
    parallel. These rows have `is_whole` set to false; concatenating them in `part` order gives the unsplit result.

    Turns are sorted by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept as separate
    turns. A null text or role is treated as empty, and all rows with a null `conv_id` form one conversation.
    Other columns are ignored.
    """
    spark = turns_df.sparkSession
    broadcast_codec = spark.sparkContext.broadcast(codec)
    base_fields = {
        "conv_id": to_arrow_type(turns_df.schema["conv_id"].dataType),
        **_PART_FIELDS,
    }
    schema = pa.schema(base_fields | _TOKEN_FIELDS)

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, part, is_whole), part_rows in groupby(
            rows, itemgetter("conv_id", "part", "is_whole")
        ):
            text, spans = render(
                map(itemgetter("role", "text"), part_rows), "" if part else BEGIN
            )
            yield {
                "conv_id": conv_id,
                "part": part,
                "is_whole": is_whole,
                "text": text,
                "spans": spans,
            }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_to_batches(
            render_parts(rows_of(batches)),
            pa.schema(base_fields | _SPAN_FIELDS),
            "text",
        ):
            token_cols = broadcast_codec.value.encode(batch["text"], batch["spans"])
            yield pa.record_batch(
                [*batch.drop_columns("spans").columns, *token_cols], schema
            )

    sanitized_df = turns_df.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = (
        _assign_conversation_parts(sanitized_df, part_bytes)
        .repartition(get_shuffle_partitions(spark), "conv_id", "part")
        .sortWithinPartitions("conv_id", "part", asc_nulls_last("turn"), "role", "text")
    )
    return map_batches(sorted_df, encode_batches, schema)


def _audit_conversation(conv_id: object, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter()
    for part in parts:
        turns = [f"{role}\n{text}\n" for role, text in parse(part["text"])]
        turns_hash.update("".join(turns).encode())
        loss_hash.update(part["learned"].encode())
        counts.update(n_turns=len(turns), formatted_chars=len(part["text"]))
        counts.update(n_tokens=part["n_tokens"], loss_chars=len(part["learned"]))
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_examples(examples_df: DataFrame, codec: ChatCodec) -> DataFrame:
    """Compute counts and checksums for validating formatted conversations against their source before training.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` (role, newline, text, newline per turn) from the text;
    `loss_chars` and `loss_sha256` from the tokens selected by the loss mask; `formatted_chars` and `n_tokens`.
    Unsplit conversations are audited map-side. Hashing is sequential, so the parts of a split conversation
    are streamed through a single task, one at a time.
    """
    broadcast_codec = examples_df.sparkSession.sparkContext.broadcast(codec)
    key_fields = {"conv_id": to_arrow_type(examples_df.schema["conv_id"].dataType)}
    schema = pa.schema(key_fields | _AUDIT_FIELDS)
    partial_schema = pa.schema(
        key_fields | _AUDIT_FIELDS | _PART_FIELDS | {"learned": pa.string()}
    )

    def audit_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in (
            input_batch[row_slice]
            for input_batch in batches
            for row_slice in slices(input_batch["text"])
        ):
            token_cols = (
                batch[name].to_numpy(zero_copy_only=False) for name in _TOKEN_FIELDS
            )
            for row, ids, mask in zip(
                batch.select(["conv_id", *_PART_FIELDS]).to_pylist(),
                *token_cols,
                strict=True,
            ):
                row |= {
                    "learned": "".join(broadcast_codec.value.learned_texts(ids, mask)),
                    "n_tokens": len(ids),
                }
                yield (
                    _audit_conversation(row["conv_id"], [row])
                    if row["is_whole"]
                    else row
                )

    def audit_final(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, is_audited), rows in groupby(
            rows_of(batches), lambda row: (row["conv_id"], row["text"] is None)
        ):
            yield from rows if is_audited else [_audit_conversation(conv_id, rows)]

    partial_df = map_batches(
        examples_df,
        lambda batches: rows_to_batches(audit_partial(batches), partial_schema, "text"),
        partial_schema,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_batches(audit_final(batches), schema, "turns_sha256"),
        schema,
    )
