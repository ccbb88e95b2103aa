"""Batch and streaming readers for folders of JSON exports, and a writer that unpacks the archived exports table to files."""

import math
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from creditloom.sources.exports import load_exports, unopened_files
from creditloom.sources.large_exports import get_export_limit, load_large_exports
from creditloom.storage import files, listing
from creditloom.storage.scratch import checkpoint

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A file's ID and arrival time (epoch microseconds) may be encoded in its name or, for a part file, its folder's name.
_STAMPED_NAME = "id%d_received%d.json"
_STAMPED_NAME_PATTERN = r"[/=]id(-?[0-9]+)_received(-?[0-9]+)\.json(/part-[^/]+)?\z"

# Target task size. By default Spark assigns only a few dozen files per task, so task startup overhead dominates.
_FILES_PER_TASK = 1_000
_BYTES_PER_TASK = 128 * 2**20


def _file_identity_columns() -> list[Column]:
    file_id, micros = (
        regexp_extract("path", _STAMPED_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return [
        coalesce(file_id, xxhash64("path")).alias("file_id"),
        col("path").alias("file_name"),
        coalesce(timestamp_micros(micros), col("modificationTime")).alias(
            "received_at"
        ),
    ]


def _as_exports(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *_file_identity_columns(), col("content").cast("string").alias("body")
    )


def _as_file_references(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        *_file_identity_columns(), col("_metadata.file_path").alias("uri")
    )


def _load_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """Return layout rows for the files that Spark's reader skips: hidden JSON files and zero-byte files."""
    hidden, empty = listing.list_skipped_files(spark, path)
    shapes = {file: "hidden" for file in hidden if file.path.lower().endswith(".json")}
    shapes |= dict.fromkeys(empty, "malformed")
    rows = [
        {
            "path": file.path,
            "modificationTime": file.modified_millis,
            "shape": shapes[file],
        }
        for file in shapes
    ]
    schema = pa.schema(
        {
            "path": pa.string(),
            "modificationTime": pa.timestamp("ms", "UTC"),
            "shape": pa.string(),
        }
    )
    return unopened_files(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).select(
            *_file_identity_columns(), "shape"
        )
    )


def load_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load exports of any size from a file, folder or glob pattern, in the same format as `load_exports`.

    Unless they are encoded in the file name, the ID is a hash of the path and the arrival time is the
    modification time. JSON files that Spark skips because of their name are rejected as `hidden`.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    relation = files_df._jdf.queryExecution().analyzed().relation()
    num_tasks = max(
        len(relation.inputFiles()) / _FILES_PER_TASK,
        relation.sizeInBytes() / _BYTES_PER_TASK,
    )
    is_large = col("_metadata.file_size") > get_export_limit(spark)
    small_df = files_df.filter(~is_large).coalesce(
        max(spark.sparkContext.defaultParallelism, math.ceil(num_tasks))
    )
    loaded_df = load_exports(_as_exports(small_df)).unionByName(
        _load_skipped_files(spark, path), allowMissingColumns=True
    )
    large_df = _as_file_references(files_df.filter(is_large))
    return (
        loaded_df
        if large_df.isEmpty()
        else loaded_df.unionByName(load_large_exports(large_df, [path]))
    )


def watch_export_folder(
    spark: SparkSession, path: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream of the export files arriving in a folder, for use with `load_export_batch`.

    Files over the size limit have a `uri` instead of a body. The folder path is stored in that column's
    metadata, because files that Spark skips produce no rows and must be listed separately.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files_df = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).load(path)
    is_large = col("length") > get_export_limit(spark)
    small_df = _as_exports(files_df.filter(~is_large))
    large_df = _as_file_references(files_df.filter(is_large))
    return small_df.unionByName(large_df, allowMissingColumns=True).withMetadata(
        "uri", {"folder": path}
    )


def load_export_batch(
    batch_df: DataFrame, get_previously_rejected: Callable[[], DataFrame]
) -> DataFrame:
    """Load one micro-batch of an export stream, in the same format as `load_exports`.

    For a folder source, hidden and empty files are included unless `get_previously_rejected` returns them.
    """
    if "uri" not in batch_df.columns:
        return load_exports(batch_df)
    loaded_df = load_exports(batch_df.filter("uri IS NULL"))
    skipped_df = _load_skipped_files(
        batch_df.sparkSession, batch_df.schema["uri"].metadata["folder"]
    )
    if not skipped_df.isEmpty():
        unreported_df = skipped_df.join(
            get_previously_rejected(), "file_id", "left_anti"
        )
        loaded_df = loaded_df.unionByName(unreported_df, allowMissingColumns=True)
    large_df = checkpoint(batch_df.filter("uri IS NOT NULL").hint("rebalance"))
    # Safe to collect: bounded by the number of files in one micro-batch.
    paths = [files.literal(name) for (name,) in large_df.select("file_name").collect()]
    return (
        loaded_df.unionByName(load_large_exports(large_df, paths))
        if paths
        else loaded_df
    )


def unpack_exports(exports_df: DataFrame, folder: str) -> None:
    """Write a stored exports table to JSON files in parallel, preserving IDs and arrival times.

    Spark's writer creates one folder per export. That is slow on a mounted path, so tasks write files directly there.
    """
    spark = exports_df.sparkSession
    scheme, _, local_path = files.qualify_path(spark, folder).partition(":")
    files_df = exports_df.select(
        format_string(_STAMPED_NAME, "file_id", unix_micros("received_at")).alias(
            "name"
        ),
        coalesce("body", lit("")).alias("content"),
    )
    if scheme != "file":
        files_df.write.partitionBy("name").text(folder)
        return

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use one folder per partition so that Spark can list them in parallel.
        partition_dir = Path(local_path, f"part-{TaskContext.get().partitionId()}")
        partition_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it, so a failed or duplicate task leaves no truncated export.
        temp_path = partition_dir / f"_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"], strict=True):
                temp_path.write_bytes(content.as_buffer())
                temp_path.replace(partition_dir / name.as_py())
            yield batch.select(["name"])

    file_count = files_df.mapInArrow(write_files, "name string").count()
    files.write_text(spark, f"{folder}/_UNPACKED", f"{file_count}\n")
