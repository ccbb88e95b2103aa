"""Build edges between 64-bit fingerprints within a Hamming radius, using a meet-in-the-middle search.

Two fingerprints are within a radius of each other if and only if some bit-flipped variant is within half
that radius of both. Each fingerprint is therefore expanded into all variants within half the radius,
and equal variants are grouped together. At radius 4, there are 2,081 variants per fingerprint.

Variants are bucketed by their lowest bits into *cells*, which serve as the shuffle key. A fingerprint's
variants in the same cell are shuffled as a single row, called a *bundle*, containing the fingerprint
and a `variant` with flips only in the lowest `depth` bits. After the shuffle, each bundle is expanded
by flipping the remaining bits.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from creditloom.frames import get_shuffle_partitions, union_all
from creditloom.llm.components import EDGE_SCHEMA, compute_local_star_edges
from creditloom.llm.tasks import map_batches
from creditloom.llm.words import sorted_distinct
from creditloom.storage.scratch import broadcast_if_small, scratch_table

BITS = 64
# Beyond this radius, each fingerprint has over half a million variants.
MAX_RADIUS = 6
_MAX_BITS_PER_SPLIT = 12
_VARIANTS_PER_SORT = 1 << 16
_HAMMING_DISTANCE_SQL = "bit_count(variant ^ fingerprint)"


@cache
def _generate_flip_masks(low: int, high: int, flips: int) -> np.ndarray:
    """Return all XOR masks with at most `flips` bits set in the range [`low`, `high`)."""
    bit_combinations = (
        bits
        for count in range(flips + 1)
        for bits in combinations(range(low, high), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _split_bundles(
    bundles_df: DataFrame, depth: int, new_depth: int, max_flips: int
) -> DataFrame:
    """Split bundles into finer cells keyed by the lowest `new_depth` bits."""
    masks_sql = ", ".join(
        f"{mask}L" for mask in _generate_flip_masks(depth, new_depth, max_flips)
    )
    return (
        bundles_df.selectExpr(
            "fingerprint", "variant", f"explode(array({masks_sql})) AS mask"
        )
        .selectExpr("fingerprint", "variant ^ mask AS variant")
        .filter(f"{_HAMMING_DISTANCE_SQL} <= {max_flips}")
        .selectExpr(
            "*",
            f"{new_depth} AS depth",
            f"shiftleft(variant, {BITS - new_depth}) AS cell",
        )
    )


def _build_variant_bundles(
    fingerprints: DataFrame, max_flips: int, cell_variants: int
) -> DataFrame:
    """Bundle all variants within `max_flips` bit flips, splitting cells with more than `cell_variants` variants.

    Cells skewed by clusters of near-duplicates are split further. Splitting stops at 64 bits, where a cell
    holds one distinct variant, shared only by the fingerprints within `max_flips` bits of it.
    """
    bundles_df = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS variant", "0 AS depth", "0L AS cell"
    )
    completed_dfs, depth = [], 0
    while depth < BITS:
        bundle_sizes = lit(
            [
                len(_generate_flip_masks(depth, BITS, max_flips - flips))
                for flips in range(max_flips + 1)
            ]
        )
        cell_sizes_df = bundles_df.groupBy("cell").agg(
            F.sum(bundle_sizes[expr(_HAMMING_DISTANCE_SQL)]).alias("load")
        )
        oversized_df = scratch_table(cell_sizes_df.filter(col("load") > cell_variants))
        num_oversized, max_cell_size = oversized_df.agg(
            F.count("*"), F.max("load")
        ).first()
        if not num_oversized:
            break
        hot_cells_df = broadcast_if_small(oversized_df.select("cell"), num_oversized)
        extra_bits = min(
            math.ceil(math.log2(max_cell_size / cell_variants)) + 1, _MAX_BITS_PER_SPLIT
        )
        # Variants in a cell that stays oversized after a split share most bits, so many more are needed to separate them.
        new_depth = min(
            depth
            + (_MAX_BITS_PER_SPLIT if 2 * num_oversized < 2**depth else extra_bits),
            BITS,
        )
        completed_dfs.append(bundles_df.join(hot_cells_df, "cell", "left_anti"))
        bundles_df, depth = (
            _split_bundles(
                bundles_df.join(hot_cells_df, "cell", "left_semi"),
                depth,
                new_depth,
                max_flips,
            ),
            new_depth,
        )
    return union_all([*completed_dfs, bundles_df])


def _find_edges_in_cells(bundles: pa.Table, radius: int, max_flips: int) -> pa.Table:
    """Expand bundles into variants and connect fingerprints that share a variant to the one nearest that variant."""
    fingerprints, base_variants, depths = (
        bundles[name].to_numpy() for name in ("fingerprint", "variant", "depth")
    )
    remaining_flips = max_flips - np.bitwise_count(
        (fingerprints ^ base_variants).view(np.uint64)
    )
    variants, source_rows = [], []
    for depth in np.unique(depths).tolist():
        for flips in range(max_flips + 1):
            rows = np.flatnonzero((depths == depth) & (remaining_flips == flips))
            masks = _generate_flip_masks(depth, BITS, flips)
            variants.append((base_variants[rows, None] ^ masks).ravel())
            source_rows.append(np.repeat(rows.astype(np.int32), len(masks)))
    variants = np.concatenate(variants)
    source_rows = np.concatenate(source_rows)

    order = np.argsort(variants)
    variants = variants[order]
    is_duplicate = np.append(False, variants[1:] == variants[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    variants = variants[is_shared]
    source_rows = source_rows[order[is_shared]].astype(np.int64)
    is_first = ~is_duplicate[is_shared]

    distances = np.bitwise_count(
        (fingerprints[source_rows] ^ variants).view(np.uint64)
    ).astype(np.int64)
    nearest_rows = (
        np.minimum.reduceat(distances << 32 | source_rows, np.flatnonzero(is_first))
        & 0xFFFFFFFF
    )
    candidate_pairs = sorted_distinct(
        nearest_rows[np.cumsum(is_first) - 1] << 32 | source_rows
    )
    left = fingerprints[candidate_pairs >> 32]
    right = fingerprints[candidate_pairs & 0xFFFFFFFF]
    within_radius = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
    return compute_local_star_edges(left[within_radius], right[within_radius])


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], max_flips: int
) -> Iterator[pa.Table]:
    """Rebatch cell-sorted bundles on cell boundaries, yielding large cells individually and combining small ones."""
    size_lookup = np.cumsum(
        [
            [math.comb(BITS - depth, flips) for flips in range(max_flips + 1)]
            for depth in range(BITS + 1)
        ],
        1,
    )
    buffer, last_cell = [], None
    for batch in batches:
        fingerprints, base_variants, depths, cells = (
            column.to_numpy() for column in batch.columns
        )
        is_new_cell = np.append(
            (depths[0], cells[0]) != last_cell,
            (np.diff(depths) != 0) | (cells[1:] != cells[:-1]),
        )
        bundle_sizes = size_lookup[
            depths,
            max_flips
            - np.bitwise_count((fingerprints ^ base_variants).view(np.uint64)),
        ]
        cell_starts = np.flatnonzero(is_new_cell)
        _, split_idx = np.unique(
            (np.cumsum(bundle_sizes) - bundle_sizes)[cell_starts] // _VARIANTS_PER_SORT,
            return_index=True,
        )
        offset = 0
        for start in cell_starts[split_idx].tolist():
            if buffer or start:
                yield pa.Table.from_batches([*buffer, batch[offset:start]])
            buffer, offset = [], start
        buffer.append(batch[offset:])
        last_cell = depths[-1], cells[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, cell_variants: int = 1 << 20
) -> DataFrame:
    """Return edges (`node`, `root`) with the same connected components as all pairs within Hamming distance `radius`.

    `fingerprints` must be a materialised table of distinct `fingerprint` values. Fingerprints that share
    a variant are connected to a single representative, which avoids generating all pairs in a large
    cluster. Each task holds about `cell_variants` variants in memory at a time.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the bit distance must lie between 0 and {MAX_RADIUS}")
    max_flips = (radius + 1) // 2

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bundles in _rebatch_by_cell(batches, max_flips):
            yield from _find_edges_in_cells(bundles, radius, max_flips).to_batches()

    partitioned_df = (
        _build_variant_bundles(fingerprints, max_flips, cell_variants)
        .select("fingerprint", "variant", "depth", "cell")
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), "depth", "cell")
        .sortWithinPartitions("cell", "depth")
    )
    return map_batches(partitioned_df, find_partition_edges, EDGE_SCHEMA).distinct()
