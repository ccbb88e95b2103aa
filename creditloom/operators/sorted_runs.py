"""Executor-side array operations for computing exact quantiles from sorted runs.

A run holds the sorted values of one group and column in one block of rows. NumPy, like Spark, sorts NaN last.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# A run's sparse index samples one value out of this many.
INDEX_STRIDE = 256
BLOCK_ROWS = 130_000


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    block, row_count = [], 0
    for batch in batches:
        block.append(batch)
        if (row_count := row_count + len(batch)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(block)
            block, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(block)


def _iter_groups(block: pa.Table, keys: Sequence[str]) -> Iterator[pa.Table]:
    if not keys:
        yield block
        return
    indexed = block.select(keys).append_column("_row", [np.arange(len(block))])
    for row_indices in indexed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )["_row_list"]:
        yield block.take(row_indices.values)


def _lists(parts: Sequence[np.ndarray]) -> pa.Array:
    return pa.array(parts, pa.list_(pa.float64()))


def sort_into_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sorted run with its keys, `column`, `size`, sparse index (`marks`) and raw bytes (`run`)."""
    for group in (
        group for block in _iter_blocks(batches) for group in _iter_groups(block, keys)
    ):
        key_values = {key: group[key][:1].combine_chunks() for key in keys}
        for name in columns:
            if len(run := np.sort(group[name].drop_null().to_numpy())):
                metadata = {
                    "column": [name],
                    "size": [len(run)],
                    "marks": _lists([run[INDEX_STRIDE - 1 :: INDEX_STRIDE]]),
                }
                yield pa.record_batch(
                    {**key_values, **metadata, "run": [run.tobytes()]}
                )


def cut_at_brackets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice each run at its bracket bounds, yielding one row per run and `bracket`.

    `reached` counts the values at or below the lower bound. `inside` holds those strictly between the bounds.
    """
    for batch in filter(len, batches):
        start_offsets, slices = [], []
        for run_bytes, brackets in zip(
            batch["run"], batch["brackets"].to_pylist(), strict=True
        ):
            run = np.frombuffer(run_bytes.as_buffer())
            for bracket in brackets:
                start = (
                    0
                    if bracket["low"] is None
                    else np.searchsorted(run, bracket["low"], "right")
                )
                end = (
                    len(run)
                    if bracket["high"] is None
                    else np.searchsorted(run, bracket["high"])
                )
                start_offsets.append(int(start))
                slices.append(run[start:end])
        groups = batch["group"].take(batch["brackets"].value_parent_indices())
        brackets = batch["brackets"].flatten()
        yield pa.record_batch(
            {
                "group": groups,
                "bracket": brackets,
                "reached": start_offsets,
                "inside": _lists(slices),
            }
        )
