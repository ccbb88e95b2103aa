"""Decode oversized JSON exports in bounded memory, with the same result as the in-memory decoder.

Spark's text reader streams each file through a single task as comma-delimited fragments. Records are
written to a scratch table as they are decoded, and later stages process them in parallel.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.session import settings_in_force
from creditloom.sources import export_stream, exports
from creditloom.sources.export_decoder import (
    as_text,
    build_record_batch,
    to_string_array,
)
from creditloom.sources.export_stream import StreamedExport
from creditloom.sources.field_names import ALIASES
from creditloom.storage.scratch import broadcast_if_small, checkpoint, scratch_table

cloudpickle.register_pickle_by_value(export_stream)

EXPORT_LIMIT_SETTING = "spark.creditloom.maxExportBytes"
# An export that is read whole is copied several times on the JVM heap.
DEFAULT_EXPORT_LIMIT = 32 * 2**20

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": 2**42,
    "spark.sql.files.openCostInBytes": 2**42,
}
_STREAMED_SCHEMA = pa.schema(
    [
        *exports.DECODED_SCHEMA,
        ("list_no", pa.int64()),
        ("since", pa.struct(dict.fromkeys(ALIASES, pa.int64()))),
    ]
)


def get_export_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes of one export that a task may hold in memory."""
    return int(spark.conf.get(EXPORT_LIMIT_SETTING, str(DEFAULT_EXPORT_LIMIT)))


def _decode_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Decode the large files at `paths` into a scratch table of records and layouts, with the URI hash as `file_id`."""

    def iter_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, bytes]]:
        for batch in batches:
            file_offsets = np.flatnonzero(np.diff(batch["file_id"].to_numpy())) + 1
            fragments_by_file = pa.ListArray.from_arrays(
                [0, *file_offsets, len(batch)], batch["piece"].cast(pa.binary())
            )
            for offset, chunk in zip(
                [0, *file_offsets], pc.binary_join(fragments_by_file, b","), strict=True
            ):
                yield batch["file_id"][offset].as_py(), batch["size"][
                    offset
                ].as_py(), chunk.as_py()

    def iter_file_content(
        file_chunks: Iterator[tuple], remaining_bytes: int
    ) -> Iterator[bytes]:
        separator = b""
        for _, _, chunk in file_chunks:
            yield separator + chunk
            remaining_bytes = remaining_bytes - len(separator) - len(chunk)
            separator = b","
        if remaining_bytes:
            raise ValueError(
                "the reader dropped a byte order mark or a last comma, and neither is JSON"
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_id, size), file_chunks in groupby(
            iter_chunks(batches), itemgetter(0, 1)
        ):
            export = StreamedExport(iter_file_content(file_chunks, size))
            for columns in export:
                raw_columns = {
                    target: to_string_array(columns.pop(target)) for target in ALIASES
                }
                key_columns = columns | {
                    "file_id": [file_id] * len(columns["record_no"])
                }
                yield build_record_batch(
                    raw_columns
                    | {
                        name: pa.array(x, pa.int64()) for name, x in key_columns.items()
                    },
                    _STREAMED_SCHEMA,
                )
            (shape, list_key, _), record_list = export.located, export.chosen
            layout = (
                shape,
                as_text(list_key),
                record_list.count,
                len(record_list.fields),
                record_list.sources,
            )
            file_metadata = {
                "file_id": file_id,
                "layout": layout,
                "list_no": record_list.number,
                "since": record_list.since,
            }
            yield pa.RecordBatch.from_pylist([file_metadata], _STREAMED_SCHEMA)

    with settings_in_force(spark, _ONE_TASK_PER_FILE):
        fragments_df = (
            spark.read.text(list(paths), lineSep=",", recursiveFileLookup=True)
            .selectExpr(
                "xxhash64(_metadata.file_path) AS file_id",
                "_metadata.file_size AS size",
                "value AS piece",
            )
            .where(col("size") > get_export_limit(spark))
            .withColumn("piece", col("piece").cast("binary"))
        )
        return scratch_table(
            fragments_df.mapInArrow(
                decode_partition, from_arrow_schema(_STREAMED_SCHEMA)
            )
        )


def load_large_exports(files_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Load the files in `files_df` (`uri`, `file_id`, `file_name`, `received_at`) from `paths`, like `load_exports`."""
    decoded_df = _decode_large_files(files_df.sparkSession, paths).withColumnRenamed(
        "file_id", "uri_hash"
    )
    file_lookup_df = files_df.select(
        xxhash64("uri").alias("uri_hash"),
        "file_id",
        "file_name",
        exports.default_raw_values(),
    )
    file_metadata_df = checkpoint(
        decoded_df.where("record_no IS NULL")
        .select("uri_hash", "list_no", "layout", "since")
        .join(file_lookup_df, "uri_hash")
    )
    raw_columns = [
        when(col("layout.sources")[target].isNull(), col("defaults")[target])
        .when(col("record_no") >= col("since")[target], decoded_df[target])
        .alias(target)
        for target in ALIASES
    ]
    records_df = (
        decoded_df.where("record_no IS NOT NULL")
        .drop("file_name", "layout", "since")
        .join(broadcast_if_small(file_metadata_df), ["uri_hash", "list_no"])
        .select("file_id", "record_no", *raw_columns)
    )
    layouts_df = file_metadata_df.select("file_id", "file_name", "layout")
    return exports.parse_raw_values(
        layouts_df.unionByName(records_df, allowMissingColumns=True)
    )
