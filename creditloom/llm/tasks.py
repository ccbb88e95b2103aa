"""Helpers for running vectorized text processing on executors in size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.storage import files
from creditloom.storage.scratch import scratch_folder

SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_ROWS = 512
_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers, even if it is not installed on the executors.

    Also caps the Arrow batch size unless the session already sets a limit. With Spark's default, a batch
    of documents takes tens of megabytes, and the executor and its worker hold several copies of it.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(4 * SLICE_BYTES))
    )
    if spark.sparkContext in _shipped_to:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # If the package is not a directory, it was imported from an archive that `--py-files` already distributed.
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        zip_path = f"{scratch_folder(spark, package_dir.name)}.zip"
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _shipped_to.add(spark.sparkContext)


def sanitize_text(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most `max_bytes` each. A text over the limit gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def _release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, since the worker may now idle or run other tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_columns(
    docs: DataFrame,
    compute_columns: Callable[[pa.Array], dict],
    schema: pa.Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_columns` to null-free slices of the texts.

    Only `text` is sent to Python, and only once, regardless of downstream filters on the new columns.
    """
    ship_library(docs.sparkSession)

    @arrow_udf(from_arrow_schema(schema))
    def compute_from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts, slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    compute_columns(texts[row_slice]), schema
                ).to_struct_array()
        _release_memory()

    return docs.drop(*schema.names).select(
        "*", inline(array(compute_from_text(sanitize_text())))
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, shipping this library first and releasing memory afterwards."""
    ship_library(df.sparkSession)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        _release_memory()

    return df.mapInArrow(transform_partition, from_arrow_schema(schema))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, for inherently sequential work such as building a file."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, large_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches bounded by row count and the size of `large_column`. Inverse of `rows_of`."""
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += len(row.get(large_column) or "")
        if buffered_size >= SLICE_BYTES or len(buffer) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
