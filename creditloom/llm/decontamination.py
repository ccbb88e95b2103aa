"""Detect and remove training documents that overlap with a benchmark, using suffix arrays over the documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from creditloom.llm.suffix_array import BREAK, END, SuffixArray
from creditloom.llm.tasks import sanitize_text, with_text_columns
from creditloom.llm.words import NOT_ALPHANUMERIC, Words
from creditloom.storage.scratch import scratch_table

_MATCH_TYPE = pa.struct(
    {
        "doc_start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)

_WORDS_COVERED_SQL = """
    aggregate(
        matches,
        named_struct('words', 0L, 'reached', 0L),
        (so_far, m) -> named_struct(
            'words', so_far.words + greatest(m.doc_start + m.length - greatest(m.doc_start, so_far.reached), 0),
            'reached', greatest(m.doc_start + m.length, so_far.reached)),
        so_far -> so_far.words)
"""


class _BenchmarkBlock:
    """A block of benchmark items encoded as word IDs, reusable for searching any document shard."""

    def __init__(self, items: Sequence[Row], window: int):
        words = Words.split(
            pa.array([item.text for item in items], pa.string()), NOT_ALPHANUMERIC
        )
        encoded = words.to_arrow().dictionary_encode()
        self.item_ids = pa.array([item.item_id for item in items], pa.string())
        self.vocabulary = encoded.dictionary
        self.words = np.insert(encoded.indices.to_numpy() + 1, words.firsts[1:], END)
        self.firsts = words.firsts + np.arange(len(words.firsts))
        self.least = np.repeat(
            np.minimum(words.counts, window), words.counts + 1
        ).astype(np.int32)

    def search(self, texts: pa.Array) -> dict:
        """Build a suffix array over one shard of texts and return each text's word count and matches."""
        words = Words.split(texts, NOT_ALPHANUMERIC)
        word_ids = (
            pc.add(pc.index_in(words.to_arrow(), self.vocabulary), 1)
            .fill_null(BREAK)
            .to_numpy()
        )
        suffix_array = SuffixArray(np.insert(word_ids, words.firsts[1:], BREAK))
        doc_offsets = words.firsts + np.arange(len(words.firsts))

        hits = suffix_array.maximal_matches(self.words, self.least)
        block_pos, shard_pos, lengths = np.array(hits)[:, np.argsort(hits.shard_starts)]
        doc_idx = np.searchsorted(doc_offsets, shard_pos, "right") - 1
        item_idx = np.searchsorted(self.firsts, block_pos, "right") - 1
        fields = [
            shard_pos - doc_offsets[doc_idx],
            lengths,
            self.item_ids.take(item_idx),
            block_pos - self.firsts[item_idx],
        ]
        matches = pa.StructArray.from_arrays(fields, type=_MATCH_TYPE)
        match_offsets = np.searchsorted(shard_pos, doc_offsets)
        return {
            "n_words": words.counts,
            "matches": pa.ListArray.from_arrays(match_offsets, matches),
        }


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield benchmark items in one or more blocks of at most `block_bytes`. An oversized item gets its own block."""
    items_df = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    buffer, buffer_bytes = [], 0
    for item in items_df.selectExpr(
        "*", "octet_length(item_id) + octet_length(text) + 1 AS size"
    ).toLocalIterator():
        if buffer and buffer_bytes + item.size > block_bytes:
            yield _BenchmarkBlock(buffer, window)
            buffer, buffer_bytes = [], 0
        buffer.append(item)
        buffer_bytes += item.size
    yield _BenchmarkBlock(buffer, window)


def _find_block_matches(
    docs: DataFrame, block: _BenchmarkBlock, shard_bytes: int
) -> DataFrame:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
    return with_text_columns(
        docs,
        lambda texts: broadcast_block.value.search(texts),
        _SEARCH_RESULT_SCHEMA,
        shard_bytes,
    )


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 1 << 22,
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Add each document's exact word-sequence matches against `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased. A match
    must span at least `window` words, or the entire item if it is shorter. Adds these columns:

    - `matches`: all maximal matches, as structs of `doc_start`, `length`, `item_id` (as a string)
      and `item_start`, sorted by those fields. Lengths and zero-based offsets are measured in words.
    - `longest_match`, `n_words`, `n_hit` (words covered by any match) and the sorted, distinct `item_ids`.

    Each task builds a suffix array per `shard_bytes` of whole documents and binary-searches it for
    every benchmark suffix, so no text is shuffled. At most `block_bytes` of the benchmark are broadcast
    at once. Larger benchmarks take one pass per block, with results materialised between passes.

    Null texts and texts with no words never match, in either input. A null `item_id` is treated as an
    empty string, and duplicate items count once. All rows of `docs` are preserved, including duplicates.
    Input columns are passed through unless overwritten by an output column of the same name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    matches_df = _find_block_matches(docs, next(blocks), shard_bytes)
    for block in blocks:
        previous_df = scratch_table(matches_df).select("text", struct("*").alias("row"))
        merged_row = col("row").withField("matches", concat("row.matches", "matches"))
        matches_df = (
            _find_block_matches(previous_df, block, shard_bytes)
            .select(merged_row.alias("row"))
            .select("row.*")
        )
    return matches_df.withColumn("matches", sort_array("matches")).withColumns(
        {
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
            "n_hit": expr(_WORDS_COVERED_SQL),
            "item_ids": sort_array(array_distinct("matches.item_id")),
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents for which `with_benchmark_matches` finds a match, preserving all input columns."""
    matches_df = with_benchmark_matches(
        docs.select("text", struct("*").alias("row")), benchmark, window
    )
    return matches_df.filter("size(matches) = 0").select("row.*")
