"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creditloom.llm.tasks import map_batches
from creditloom.storage.scratch import scratch_table

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def compute_local_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce edges to a star forest, with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table([nodes[is_leaf], nodes[roots[is_leaf]]], schema=EDGE_SCHEMA)


def _contract_edges(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Contract edges into stars within each partition, about `chunk_size` edges at a time."""

    def build_stars(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return compute_local_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        ).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield from build_stars(buffer)
                buffer = []
        if buffer:
            yield from build_stars(buffer)

    staged_df = scratch_table(edges_df.select(*EDGE_SCHEMA.names))
    return scratch_table(
        map_batches(
            staged_df.coalesce(staged_df.count() // chunk_size + 1),
            contract_partition,
            EDGE_SCHEMA,
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node that points to a root has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (id, has_root)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def _run_large_small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors (large-star), then its smaller ones (small-star), to its minimum neighbor."""

    def get_min_neighbors(df: DataFrame, join_key: str) -> DataFrame:
        return df.groupBy(col("node").alias(join_key)).agg(
            F.min("root").alias("smallest")
        )

    # Materialize first: Spark only splits partitions skewed by high-degree nodes when both join inputs are plain shuffles.
    min_neighbors_df = scratch_table(get_min_neighbors(edges_df, "root"))
    large_star_df = scratch_table(
        edges_df.join(min_neighbors_df, "root", "left").selectExpr(
            "node", "coalesce(smallest, root) AS root"
        )
    )
    small_star_df = large_star_df.join(
        scratch_table(get_min_neighbors(large_star_df, "node")), "node"
    )
    return small_star_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def connected_components(edges_df: DataFrame, chunk_size: int = 500_000) -> DataFrame:
    """Map each `node` to the smallest node in its component as `root`, omitting the roots themselves.

    Input edges are pairs of 64-bit `node` and `root` ids. Each iteration contracts edges within each partition,
    `chunk_size` at a time, then runs one large-star and one small-star step (Kiveris et al., 2014). The iteration
    count is logarithmic in component size, and each iteration is materialized in the shared scratch directory.
    """
    stars_df = _contract_edges(edges_df, chunk_size)
    while not _is_star_forest(stars_df):
        stars_df = _contract_edges(_run_large_small_star(stars_df), chunk_size)
    return stars_df
