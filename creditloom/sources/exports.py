"""Load whole JSON export documents in any supported shape and field naming convention.

Each document is decoded once into one layout row for the file and one row per record. Downstream steps
treat records as ordinary rows. Files too large for one task's memory are handled by `large_exports`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.frames import to_aliased_columns, with_columns_evaluated_once
from creditloom.functions.amounts import parse_amount
from creditloom.functions.times import MICROS_PER_SECOND, parse_time
from creditloom.sources import export_decoder, field_names
from creditloom.sources.export_decoder import (
    as_text,
    build_record_batch,
    extract_column,
    collect_field_names,
    locate_records,
    to_string_array,
)
from creditloom.sources.field_names import ALIASES, UNKNOWN, resolve_source_fields
from creditloom.sources.tables import IS_VALID_TRANSACTION, TRANSACTION_COLUMNS

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(export_decoder)
cloudpickle.register_pickle_by_value(field_names)

# A hidden file is one that Spark skips because its name or its folder's name starts with `_` or `.`.
REJECTED_SHAPES = ("malformed", "unsupported", "hidden")
SAMPLE_AMOUNTS = 5

_FILES_PER_BATCH = 1000
_RAW_FIELD_TYPES = dict.fromkeys(ALIASES, pa.string())
_LAYOUT = {
    "shape": pa.string(),
    "list_key": pa.string(),
    "record_count": pa.int64(),
    "field_count": pa.int64(),
    "sources": pa.struct(_RAW_FIELD_TYPES),
}
DECODED_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "layout": pa.struct(_LAYOUT),
        "record_no": pa.int64(),
        **_RAW_FIELD_TYPES,
    }
)


def default_raw_values() -> Column:
    """Build the `defaults` struct: the raw string used for each standard field that a file has no source for."""
    received_seconds = (
        unix_micros("received_at").cast("decimal(19, 0)") / MICROS_PER_SECOND
    ).cast("decimal(19, 6)")
    defaults = {
        **dict.fromkeys(ALIASES, lit(UNKNOWN)),
        "amount": lit("0"),
        "timestamp": received_seconds.cast("string"),
    }
    return struct(*to_aliased_columns(defaults)).alias("defaults")


def _decode(exports_df: DataFrame, with_records: bool) -> DataFrame:
    """Decode each file into a `layout` row and, if `with_records` is set, one row of raw strings per record."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_rows = batch.drop_columns("body").to_pylist()
        record_counts = []
        raw_values = {target: [] for target in ALIASES}
        for file_row, body in zip(file_rows, batch["body"], strict=True):
            shape, list_key, records = locate_records(body.as_py())
            fields = collect_field_names(records)
            sources = resolve_source_fields(list(fields))
            file_row["layout"] = (
                shape,
                as_text(list_key),
                len(records),
                len(fields),
                sources,
            )
            record_counts.append(len(records))
            for target, values in raw_values.items():
                values.extend(
                    extract_column(
                        records, sources[target], file_row["defaults"][target]
                    )
                    if with_records
                    else ()
                )
        yield pa.RecordBatch.from_pylist(file_rows, DECODED_SCHEMA)
        if with_records:
            file_indices = np.repeat(np.arange(len(batch)), record_counts)
            record_numbers = (
                np.arange(1, len(file_indices) + 1)
                - (np.cumsum(record_counts) - record_counts)[file_indices]
            )
            key_columns = {
                "file_id": batch["file_id"].take(file_indices),
                "record_no": pa.array(record_numbers),
            }
            yield build_record_batch(
                key_columns
                | {
                    target: to_string_array(values)
                    for target, values in raw_values.items()
                },
                DECODED_SCHEMA,
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                yield from decode_batch(batch.slice(start, _FILES_PER_BATCH))

    documents_df = exports_df.select(
        "file_id", "file_name", col("body").cast("binary"), default_raw_values()
    )
    return documents_df.mapInArrow(decode_partition, from_arrow_schema(DECODED_SCHEMA))


def parse_raw_values(decoded_df: DataFrame) -> DataFrame:
    """Parse the raw strings of decoded records into the standard transaction columns."""
    timestamped_df = with_columns_evaluated_once(
        decoded_df, {"ts": parse_time(col("timestamp"))}
    ).drop("timestamp")
    return timestamped_df.withColumnRenamed("user", "wallet").withColumn(
        "amount", parse_amount(col("amount"))
    )


def unopened_files(files_df: DataFrame) -> DataFrame:
    """Build zero-record layout rows from each file's `file_id`, `file_name` and `shape`."""
    null_sources = lit(None).cast(from_arrow_schema(pa.schema(_RAW_FIELD_TYPES)))
    layout = struct("shape", lit(None), lit(0), lit(0), null_sources).cast(
        from_arrow_schema(pa.schema(_LAYOUT))
    )
    return files_df.select("file_id", "file_name", layout.alias("layout"))


def _layouts(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("record_no IS NULL").select(
        "file_id", "file_name", "layout.*"
    )


def file_shapes(exports_df: DataFrame) -> DataFrame:
    """Return each file's `shape`, the `list_key` that holds its records, and its record count."""
    return _layouts(_decode(exports_df, with_records=False)).select(
        "file_id", "shape", "list_key", "record_count"
    )


def column_mapping(exports_df: DataFrame) -> DataFrame:
    """Return the source of each standard field for every file with records, or null where a default applies."""
    layouts_df = _layouts(_decode(exports_df, with_records=False)).where(
        "record_count > 0"
    )
    return layouts_df.select("file_id", "sources.*").unpivot(
        "file_id", list(ALIASES), "target", "source_field"
    )


def load_exports(exports_df: DataFrame) -> DataFrame:
    """Decode and parse a table or stream of exports, for use with `export_transactions` and `load_report`.

    If a field is missing from an entire file, the amount defaults to 0, the timestamp to the file's
    arrival time, and string fields to 'unknown'.
    """
    return parse_raw_values(_decode(exports_df, with_records=True))


def export_transactions(loaded_df: DataFrame) -> DataFrame:
    """Return the valid standard transactions in loaded exports; `file_id` and `record_no` break timestamp ties."""
    return loaded_df.select("file_id", "record_no", *TRANSACTION_COLUMNS).where(
        IS_VALID_TRANSACTION
    )


def load_report(loaded_df: DataFrame) -> DataFrame:
    """Report each file's status, its input, removed and output row counts, and its first amounts.

    Expects materialised, loaded exports. The status is `loaded`, or the reason the file produced no
    transactions. `defaulted_fields` lists the fields that have no source in the file.
    """
    valid_df = export_transactions(loaded_df)
    counts_df = valid_df.groupBy("file_id").agg(
        *to_aliased_columns(
            {"rows_out": "count(*)", "wallets": "count(DISTINCT wallet)"}
        )
    )
    samples_df = (
        valid_df.withColumn(
            "place",
            row_number().over(Window.partitionBy("file_id").orderBy("record_no")),
        )
        .where(col("place") <= SAMPLE_AMOUNTS)
        .groupBy("file_id")
        .agg(sort_array(collect_list(struct("place", "amount"))).alias("sample"))
    )
    status = (
        when(col("shape").isin(*REJECTED_SHAPES), col("shape"))
        .when(col("rows_out") == 0, "empty")
        .otherwise("loaded")
    )
    defaulted_fields = [
        when(col("sources")[target].isNull() & (col("record_count") > 0), target)
        for target in ALIASES
    ]
    file_stats_df = (
        _layouts(loaded_df)
        .join(counts_df, "file_id", "left")
        .join(samples_df, "file_id", "left")
        .fillna(0)
    )
    return file_stats_df.select(
        "file_id",
        "file_name",
        status.alias("status"),
        col("record_count").alias("rows_in"),
        "field_count",
        (col("record_count") - col("rows_out")).alias("rows_removed"),
        "rows_out",
        "wallets",
        coalesce("sample.amount", array()).alias("first_amounts"),
        array_compact(array(*defaulted_fields)).alias("defaulted_fields"),
    )


def rejected_files(loaded_df: DataFrame) -> DataFrame:
    """Return the files that produced no transactions, with the reason: malformed, unsupported, hidden or empty."""
    return (
        load_report(loaded_df)
        .where("status != 'loaded'")
        .selectExpr("file_id", "file_name", "status AS reason")
    )
