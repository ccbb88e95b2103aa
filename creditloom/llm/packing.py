"""Pack tokenised documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from creditloom.frames import get_shuffle_partitions
from creditloom.llm.joins import PARTS_PER_PARTITION
from creditloom.llm.packing_plan import Pattern, plan_packing
from creditloom.llm.pretokens import CachingEncoder
from creditloom.llm.tasks import map_batches, sizes_to_offsets, slices, sanitize_text
from creditloom.llm.words import unflatten_bytes
from creditloom.storage.scratch import scratch_table

ID_TYPE = np.dtype("<u4")

_PIECE_FIELDS = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "token_ids": pa.binary(),
}
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_seq_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each full `text`, append `eos_token_id`, and split into pieces of at most `max_seq_length` tokens.

    Returns `doc_id`, `piece` (zero-based index), `start` (token offset within the document), `length` and
    `token_ids` (little-endian unsigned 32-bit integers). A null or empty text produces one piece containing
    only `eos_token_id`. Each row is treated as a separate document, even if its `doc_id` is null or
    duplicated. Other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        CachingEncoder(tokenizer_path)
    )
    schema = pa.schema(
        {"doc_id": to_arrow_type(docs.schema["doc_id"].dataType), **_PIECE_FIELDS}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_token_id).astype(ID_TYPE)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // max_seq_length)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        piece_offsets = np.append(
            offsets[doc_idx] + piece_idx * max_seq_length, len(ids)
        )
        token_ids = unflatten_bytes(ids, piece_offsets * ID_TYPE.itemsize)
        columns = [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * max_seq_length,
            np.diff(piece_offsets),
            token_ids,
        ]
        return pa.record_batch(columns, names=schema.names).cast(schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            tokenize_batch(batch[rows])
            for batch in batches
            for rows in slices(batch["text"])
        )

    return map_batches(
        docs.select("doc_id", sanitize_text().alias("text")), tokenize_partition, schema
    )


def _compute_length_histogram(pieces_df: DataFrame, max_seq_length: int) -> np.ndarray:
    length_col = when(
        col("length").between(1, max_seq_length), col("length")
    ).otherwise(0)
    histogram = np.zeros(max_seq_length + 1, np.int64)
    for length, count in pieces_df.groupBy(length_col).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {max_seq_length}"
        )
    return histogram


def _rank_within_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` among pieces of the same length. Frequent lengths are salted to avoid skew."""
    spark = pieces_df.sparkSession
    bucket_size = max(
        histogram.sum() // (PARTS_PER_PARTITION * get_shuffle_partitions(spark)), 1
    )
    num_buckets_df = spark.createDataFrame(
        pa.table(
            {"length": np.arange(len(histogram)), "parts": histogram // bucket_size + 1}
        )
    )
    salted_df = pieces_df.join(broadcast(num_buckets_df), "length").withColumn(
        "part", pmod("order", "parts")
    )
    # Safe to broadcast: at most one row per length plus a few per partition.
    bucket_sizes_df = salted_df.groupBy("length", "part").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    offsets_df = bucket_sizes_df.select("length", "part", bucket_offset.alias("before"))
    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "part").orderBy("order")) - 1
    )
    return salted_df.join(broadcast(offsets_df), ["length", "part"]).withColumn(
        "rank", col("before") + rank_in_bucket
    )


def _slots(plan: Sequence[Pattern]) -> pa.Table:
    """Build a lookup table mapping rank ranges to sequence positions, with one row per (pattern, length)."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for length_counts, num_sequences in plan:
        offset = 0
        for length, count in length_counts:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_sequences,
                    count,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_sequences
            offset += count * length
        next_sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def pack(
    pieces_df: DataFrame, max_seq_length: int, max_pattern_pieces: int = 8
) -> DataFrame:
    """Bin-pack rows by `length` into sequences of `max_seq_length` tokens, adding `sequence_id` and `offset`.

    Patterns of up to `max_pattern_pieces` lengths that exactly fill a sequence are fitted to the length
    histogram using non-negative least squares. Their repeat counts are rounded, and the remaining pieces
    are assigned by best-fit packing. Only the histogram is collected to the driver, and the broadcast
    plan has a few dozen rows per length regardless of the number of pieces.

    Sequences are numbered from 0 with no gaps. Pieces of equal length are assigned in row-hash order, so
    the result does not depend on partitioning. Each duplicate row gets its own position. Input columns
    are passed through, except that existing `sequence_id` and `offset` columns are overwritten.
    Raises ValueError if any length is null or not between 1 and `max_seq_length`.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    hashable_cols = [
        pieces_df[index]
        for index, (_, dtype) in enumerate(pieces_df.dtypes)
        if "map<" not in dtype
    ]
    staged_df = scratch_table(
        pieces_df.select(
            "length", xxhash64(*hashable_cols).alias("order"), struct("*").alias("row")
        )
    )
    histogram = _compute_length_histogram(staged_df, max_seq_length)
    slots_df = pieces_df.sparkSession.createDataFrame(
        _slots(plan_packing(histogram, max_pattern_pieces))
    )
    return (
        _rank_within_length(staged_df, histogram)
        .join(broadcast(slots_df), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `token_ids` and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
