"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, min_by, struct
from xxhash import xxh64_intdigest

from creditloom.llm.components import connected_components
from creditloom.llm.hamming_balls import BITS, build_hamming_edges
from creditloom.llm.joins import skew_join_groups, exclude_documents
from creditloom.llm.tasks import sizes_to_offsets, with_text_columns
from creditloom.llm.words import WHITE_SPACE, Words
from creditloom.storage.scratch import scratch_table

_SEED = 42
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, WHITE_SPACE)
    nonempty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - widths + 1
    offsets = sizes_to_offsets(shingle_counts)
    first_words = np.arange(offsets[-1]) + np.repeat(
        words.firsts[nonempty_rows] - offsets[:-1], shingle_counts
    )
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(words.data.tobytes().__getitem__, map(slice, starts.data, ends.data))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(first_words)
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets[:-1])
        fingerprints[nonempty_rows] |= (2 * bit_counts > shingle_counts).astype(
            np.int64
        ) << bit
    return fingerprints


def with_simhash(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit `fingerprint` column computed from the full `text`.

    Text is split on ASCII whitespace, with A to Z lower-cased. Every shingle of `shingle_words` words is
    hashed with XXH64, including duplicates; a shorter text is a single shingle. A bit is set if more than
    half the hashes set it, so a tie gives 0. Text that is null or has no words gets fingerprint 0.
    """
    return with_text_columns(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        _FINGERPRINT_SCHEMA,
    )


def find_fingerprint_components(
    fingerprinted: DataFrame, max_distance: int = 4
) -> DataFrame:
    """Assign each `doc_id` and `fingerprint` to a connected component of similar fingerprints.

    `component_id` is the component's smallest `doc_id` and `root` is its smallest fingerprint. Fingerprints
    are deduplicated first, so any number of exact duplicates becomes a single graph node.
    """
    docs = scratch_table(fingerprinted.select("doc_id", "fingerprint"))
    nodes = scratch_table(
        docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        build_hamming_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = scratch_table(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    components = (
        nodes_with_roots.groupBy("root")
        .agg(
            F.min("first_id").alias("component_id"),
            count("*").alias("group_size"),
            F.sum("copies").alias("docs"),
        )
        .filter("docs > 1")
    )
    component_lookup = (
        skew_join_groups(nodes_with_roots, components, "root", col("fingerprint"))
        .filter("docs IS NOT NULL")
        .select(
            "fingerprint", "root", "component_id", col("copies").alias("group_size")
        )
    )
    return skew_join_groups(
        docs, component_lookup, "fingerprint", col("doc_id")
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("root", "fingerprint").alias("root"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return one row per document with `doc_id`, `fingerprint` and `component_id`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`; the search is
    exact. `component_id` is the smallest `doc_id` in the connected component, including the document's own.
    Texts without words form one group. Duplicate rows are preserved. Rows with a null `doc_id` are grouped
    as usual, but `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    return find_fingerprint_components(
        with_simhash(docs, shingle_words), max_distance
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate group, preserving all columns.

    If several rows in a group share that id, or all ids are null, the row with the smallest text is kept.
    """
    groups = scratch_table(
        find_fingerprint_components(with_simhash(docs, shingle_words), max_distance)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), bool_or(is_canonical).alias("leads")
    )
    excluded_ids = scratch_table(id_stats.filter("rows > 1 OR NOT leads"))
    deduplicated = exclude_documents(docs, excluded_ids)
    ambiguous_ids = excluded_ids.filter("leads")
    if ambiguous_ids.isEmpty():
        return deduplicated

    # A non-unique `doc_id` cannot identify a row, so match these rows on fingerprint as well.
    ambiguous_docs = docs.join(
        ambiguous_ids, docs["doc_id"].eqNullSafe(ambiguous_ids["doc_id"]), "left_semi"
    )
    candidates = with_simhash(
        ambiguous_docs.select("doc_id", "text", struct("*").alias("row")), shingle_words
    )
    matched = candidates.join(
        groups.filter(is_canonical).drop("doc_id").distinct(), "fingerprint"
    )
    resolved = (
        matched.filter(is_canonical)
        .groupBy("root")
        .agg(min_by("row", struct("text")).alias("row"))
    )
    return deduplicated.union(resolved.select("row.*"))
