"""Exact, shuffle-free token counting using a two-tier lookup."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.pretokens import KEY_BYTES, CachingEncoder, PreTokenTable
from creditloom.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    sizes_to_offsets,
    slices,
    sanitize_text,
    with_text_columns,
)
from creditloom.llm.words import flatten_bytes
from creditloom.storage.scratch import scratch_table

_COUNTS_SCHEMA = pa.schema({"n_bytes": pa.int64(), "n_tokens": pa.int64()})
_PRETOKEN_COUNTS_SCHEMA = pa.schema({"pretoken": pa.binary(), "uses": pa.int64()})
_SUMMARY_SCHEMA = pa.schema(
    {field.name: pa.list_(field.type) for field in _PRETOKEN_COUNTS_SCHEMA}
)
_SUMMARIES_PER_TASK = 256


class TwoTierCounter:
    """Counts tokens by looking up each pre-token in a fixed table of frequent ones, then in the worker's cache."""

    def __init__(self, encoder: CachingEncoder, frequent_pretokens: pa.Array):
        self.encoder = encoder
        self.table = PreTokenTable(len(frequent_pretokens))
        self.table.add(frequent_pretokens)
        self.lengths = encoder.tokenise(frequent_pretokens)[1].astype(np.int16)

    def count(self, texts: pa.Array) -> np.ndarray:
        pretokens, inverse, text_offsets = self.encoder.split(texts)
        table_indices = self.table.find(pretokens)
        is_miss = table_indices < 0
        lengths = np.empty(len(pretokens), np.int64)
        lengths[~is_miss] = self.lengths[table_indices[~is_miss]]
        lengths[is_miss] = (
            self.encoder.cached_ids(pretokens.filter(is_miss))
            .value_lengths()
            .to_numpy()
        )
        return np.diff(sizes_to_offsets(lengths[inverse])[text_offsets])


def _summarize_top_pretokens(
    partial_counts: Iterable[pa.Table], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the approximate `top_k` most frequent pre-tokens, pruning rare ones to bound memory."""

    def aggregate_top_k(counts: pa.Table) -> pa.Table:
        totals = (
            counts.group_by("pretoken", use_threads=False)
            .aggregate([("uses", "sum")])
            .rename_columns(_PRETOKEN_COUNTS_SCHEMA.names)
        )
        return totals.take(np.argsort(-totals["uses"].to_numpy())[:top_k])

    buffer = _PRETOKEN_COUNTS_SCHEMA.empty_table()
    for counts in partial_counts:
        buffer = pa.concat_tables([buffer, counts])
        if len(buffer) > 8 * top_k:
            buffer = aggregate_top_k(buffer)
    columns = [column.combine_chunks() for column in aggregate_top_k(buffer).columns]
    yield pa.record_batch(
        [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
        _SUMMARY_SCHEMA,
    )


def build_counter(
    docs: DataFrame, tokenizer_path: str, table_size: int = 1 << 16
) -> TwoTierCounter:
    """Build a counter from a `tokenizers` file and the `table_size` most frequent pre-tokens across all `docs`.

    Each task summarizes its texts in one row of bounded size. These rows are materialized and merged a few
    hundred at a time to avoid a shuffle. The lookup table takes about 45 bytes per entry. It only affects
    which tier serves a lookup, never the resulting count, so a counter can be reused across corpora.
    """
    encoder = CachingEncoder(tokenizer_path)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], 2 * SLICE_BYTES)
        ):
            pretokens, inverse, _ = broadcast_encoder.value.split(texts)
            counts = pa.table(
                [
                    pretokens.cast(pa.binary()),
                    np.bincount(inverse, minlength=len(pretokens)),
                ],
                schema=_PRETOKEN_COUNTS_SCHEMA,
            )
            yield counts.filter(np.diff(flatten_bytes(pretokens)[1]) < KEY_BYTES)

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        return _summarize_top_pretokens(
            (
                pa.table([cell.values for cell in row], schema=_PRETOKEN_COUNTS_SCHEMA)
                for row in rows
            ),
            table_size,
        )

    texts = docs.select(sanitize_text().alias("text"))
    summaries = scratch_table(
        map_batches(
            texts,
            lambda batches: _summarize_top_pretokens(
                count_pretokens(batches), table_size
            ),
            _SUMMARY_SCHEMA,
        )
    )
    while (num_summaries := summaries.count()) > 1:
        coalesced = summaries.coalesce(math.ceil(num_summaries / _SUMMARIES_PER_TASK))
        summaries = scratch_table(
            map_batches(coalesced, merge_summaries, _SUMMARY_SCHEMA)
        )
    return TwoTierCounter(
        encoder, summaries.toArrow()["pretoken"].combine_chunks().flatten()
    )


def with_token_counts(docs: DataFrame, counter: TwoTierCounter) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, matching the counter's tokenizer exactly.

    The counter's lookup table is broadcast. Pre-tokens missing from it are encoded and cached on each
    worker, so this takes a single pass with no shuffle.

    No BOS or EOS token is added, and a special token string inside a text counts as one token. Null
    and empty texts have zero bytes and tokens. All rows, including duplicates, are preserved with their
    other columns. Existing `n_bytes` and `n_tokens` columns are replaced.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def compute_counts(texts: pa.Array) -> dict:
        return {
            "n_bytes": np.diff(flatten_bytes(texts)[1]),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    return with_text_columns(docs, compute_counts, _COUNTS_SCHEMA, 2 * SLICE_BYTES)
