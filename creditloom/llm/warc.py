"""Read and write web pages as sharded, deduplicated WARC archives that are byte-identical across runs.

All I/O goes through Spark's built-in readers and writers, so any file system Spark supports works,
and task retries after an executor loss do not duplicate output.
"""

import gzip
import hashlib
import json
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    sha2,
    struct,
    substring,
    timestamp_add,
    translate,
    unhex,
    unix_micros,
    xxhash64,
)

from creditloom.concurrency import run_concurrently
from creditloom.frames import create_empty_dataframe
from creditloom.llm.joins import skew_join_groups
from creditloom.llm.tasks import (
    rows_to_batches,
    map_batches,
    rows_of,
    ship_library,
    sanitize_text,
)
from creditloom.llm.warc_records import (
    BLANK_LINE,
    Capture,
    DamagedArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from creditloom.storage import files
from creditloom.storage.scratch import scratch_table
from creditloom.storage.versions import VersionedFolder

MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string, first_uri string, last_uri string"

_MANIFEST = "manifest"
_FILE_PATTERN = "*.warc.gz"
_HEADER_BYTES = 500
_MAX_SHARDS = 16_384
_MAX_SAMPLES = 16 * _MAX_SHARDS
_MAX_SAMPLES_PER_SHARD = 1024
_SORT_KEY_URL_BYTES = 100
# On an object store a rename is a copy, which takes seconds for a large file.
_MAX_CONCURRENT_RENAMES = 32
# Spark's text writer appends a separator to every row. A small gzip member always ends in a zero byte,
# so members are written without that byte and the separator restores it.
_SEPARATOR = "\0"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_CAPTURE_KEY_COLUMNS = ("sort_key", "page_id", "url", "date", "content")
_OUTPUT_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "value": pa.binary()}
)
_PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)


def _prepare_captures(pages: DataFrame, fetched_at: Column) -> DataFrame:
    """Normalize pages and add a `content` hash and a short `sort_key` built from the URL prefix, id and hash."""
    micros = coalesce(unix_micros(fetched_at.cast("timestamp")), lit(0))
    utc_timestamp = timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        nullif(sanitize_text("url"), lit("")).alias("url"),
        concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z")).alias(
            "date"
        ),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    url_prefix = substring(sanitize_text("url").cast("binary"), 1, _SORT_KEY_URL_BYTES)
    id_bytes = unhex(lpad(F.hex(coalesce("page_id", lit(0))), 18, "0"))
    hashed = captures.withColumn("content", unhex(sha2("payload", 256)))
    return hashed.withColumn(
        "sort_key", concat(url_prefix, id_bytes, substring("content", 1, 4))
    )


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the sort keys that split the pages into ranges of roughly equal size.

    Sampling is deterministic, unlike Spark's range partitioner, which draws a new sample on every run.
    Shards grow beyond `shard_bytes` when needed to keep the sample size bounded.
    """
    total_bytes = index.agg(F.sum("weight")).first()[0] or 0
    shard_bytes = max(shard_bytes, total_bytes / _MAX_SHARDS)
    bytes_per_sample = math.ceil(
        max(shard_bytes / _MAX_SAMPLES_PER_SHARD, total_bytes / _MAX_SAMPLES)
    )
    is_sampled = (
        xxhash64(*_CAPTURE_KEY_COLUMNS) / 2.0**64 + 0.5
    ) * bytes_per_sample < col("weight")
    estimated_bytes = F.sum(greatest("weight", lit(bytes_per_sample))).alias("bytes")
    keys, sizes = (
        index.filter(is_sampled)
        .groupBy("sort_key")
        .agg(estimated_bytes)
        .toArrow()
        .sort_by("sort_key")
        .columns
    )
    _, shard_starts = np.unique(
        (np.cumsum(sizes) - sizes) // shard_bytes, return_index=True
    )
    return keys.take(shard_starts[1:]).to_pylist()


def _build_revisit_references(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Map each capture with a duplicated payload to the `original` capture that stores it in full."""
    eligible = index.filter(col("payload_bytes") >= min_revisit_bytes)
    originals = eligible.groupBy("content").agg(
        F.max(struct(*Capture._fields)).alias("original"),
        count("*").alias("group_size"),
    )
    joined = skew_join_groups(
        eligible, originals.filter("group_size > 1"), "content", col("sort_key")
    )
    return joined.filter("original IS NOT NULL").select(
        *_CAPTURE_KEY_COLUMNS, "original"
    )


def _iter_shard_records(rows: Iterable[dict]) -> Iterator[tuple[Capture, bytes]]:
    """Build WARC records from sorted rows, where each page follows its revisit reference row, if any."""
    for _, group in groupby(rows, itemgetter(*_CAPTURE_KEY_COLUMNS)):
        original, duplicate_index = None, 0
        for row in group:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            capture = Capture(row["page_id"], row["url"], row["date"])
            is_original = capture == original and not duplicate_index
            yield capture, build_page_record(
                capture,
                row["payload"],
                None if is_original else original,
                duplicate_index,
            )
            duplicate_index += 1


class _ArchiveFile:
    """Builds the output rows and the manifest entry for one archive file."""

    def __init__(self, shard: int, file_number: int, first_capture: Capture):
        self.name = f"pages-{shard:05d}-{file_number:05d}.warc.gz"
        self.number = file_number
        self.first = self.last = first_capture
        self.records = self.size = 0
        self._hash = hashlib.sha256()

    def add(self, capture: Capture, gzip_member: bytes) -> dict:
        row = {"file": self.name, "position": self.size, "value": gzip_member[:-1]}
        self.last = capture
        self.records += 1
        self.size += len(gzip_member)
        self._hash.update(gzip_member)
        return row

    def manifest_row(self) -> dict:
        entry = {
            "file": self.name,
            "records": self.records,
            "bytes": self.size,
            "sha256": self._hash.hexdigest(),
            "first_uri": self.first.uri,
            "last_uri": self.last.uri,
        }
        return {"file": _MANIFEST, "position": 0, "value": json.dumps(entry).encode()}


def _member(record: bytes) -> bytes:
    """Gzip a record on its own, ensuring the result ends in a zero byte (as any member under 16 MB already does)."""
    gzip_member = gzip.compress(record, 6, mtime=0)
    return gzip_member + _EMPTY_MEMBER if gzip_member[-1] else gzip_member


def _iter_shard_file_rows(
    shard: int, rows: Iterable[dict], max_file_bytes: int
) -> Iterator[dict]:
    file = None
    for capture, record in _iter_shard_records(rows):
        gzip_member = _member(record)
        if file is None or file.size + len(gzip_member) > max_file_bytes:
            if file:
                yield file.manifest_row()
            file = _ArchiveFile(shard, file.number + 1 if file else 0, capture)
            yield file.add(capture, _member(build_warcinfo_record(file.name, capture)))
        yield file.add(capture, gzip_member)
    if file:
        yield file.manifest_row()


def _stage_files(
    df: DataFrame, boundaries: list[bytes], max_file_bytes: int, staging_path: str
) -> None:
    """Range-partition and sort the rows into shards, then write each file under a temporary name."""
    spark = df.sparkSession
    ship_library(spark)
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(broadcast_boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(rows_of(batches), itemgetter("shard")):
            yield from rows_to_batches(
                _iter_shard_file_rows(shard, shard_rows, max_file_bytes),
                _OUTPUT_SCHEMA,
                "value",
            )

    sorted_df = (
        df.withColumn("shard", assign_shard("sort_key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions(*_CAPTURE_KEY_COLUMNS, col("original").isNull())
    )
    output_df = map_batches(
        sorted_df, serialize_shards, _OUTPUT_SCHEMA
    ).sortWithinPartitions("file", "position")
    writer = output_df.select("file", col("value").cast("string")).write.partitionBy(
        "file"
    )
    writer.option("maxRecordsPerFile", 0).text(
        staging_path, compression="none", lineSep=_SEPARATOR
    )


def _commit(spark: SparkSession, staging_path: str, folder: str) -> None:
    """Rename the staged files to their final paths, then write the manifest."""
    entries = create_empty_dataframe(spark, MANIFEST_SCHEMA)
    if files.exists(spark, f"{staging_path}/file={_MANIFEST}"):
        entries = spark.read.json(
            f"{staging_path}/file={_MANIFEST}",
            MANIFEST_SCHEMA,
            encoding="UTF-8",
            lineSep=_SEPARATOR,
        )
    manifest = entries.repartition(1).sortWithinPartitions("file")

    def rename_staged_file(file_name: str) -> None:
        (staged_file,) = files.glob(spark, f"{staging_path}/file={file_name}/part-*")
        files.rename(spark, staged_file, f"{folder}/{file_name}")

    file_names = (row.file for row in manifest.select("file").toLocalIterator())
    while batch := list(islice(file_names, _MAX_CONCURRENT_RENAMES)):
        run_concurrently(spark, rename_staged_file, batch)
    manifest.write.json(f"{folder}/{_MANIFEST}")
    files.remove(spark, staging_path)


def write_archive(
    pages: DataFrame,
    path: str,
    fetched_at: Column | None = None,
    shard_bytes: int = 1 << 32,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
) -> str:
    """Write one record per (`page_id`, `url`, `html`) row to a new version under `path` and return its folder.

    Records are sorted by URL (first 100 bytes) and id into shards of about `shard_bytes` uncompressed.
    Each is a gzip member with newly generated headers and digests. A shard rolls over to a new file, starting
    with a warcinfo record, before exceeding `max_file_bytes`; an oversized record gets its own file. The
    version is committed only after all files are staged, renamed and listed in `manifest`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest `page_id`
    (then URL and date, nulls lowest) becomes the response, and all others, including duplicates of that row,
    become revisits. Only hashes are grouped; payloads are shuffled once, by URL, however many are identical.

    A null `html` becomes an empty payload, a null or empty `url` becomes `about:blank`, a null `page_id` is
    omitted from the header, and `fetched_at` defaults to the Unix epoch. Spaces and control characters in URLs
    are percent-encoded. Other columns are ignored. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    captures = _prepare_captures(pages, lit(None) if fetched_at is None else fetched_at)
    index = scratch_table(
        captures.select(
            *_CAPTURE_KEY_COLUMNS, length("payload").cast("long").alias("payload_bytes")
        ).withColumn("weight", col("payload_bytes") + _HEADER_BYTES)
    )
    combined_df = captures.unionByName(
        _build_revisit_references(index, min_revisit_bytes), allowMissingColumns=True
    )
    with VersionedFolder(spark, path).new_version(label="warc") as folder:
        staging_path = f"{folder}/staging"
        _stage_files(
            combined_df,
            _compute_shard_boundaries(index, shard_bytes),
            max_file_bytes,
            staging_path,
        )
        _commit(spark, staging_path, folder)
    return folder


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(f"{folder}/{_MANIFEST}", MANIFEST_SCHEMA)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from all `*.warc.gz` files in a folder, verifying their digests.

    Each file is streamed by one task. A revisit has a null `payload` but carries the original's length and digest.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, chunks in groupby(rows_of(batches), itemgetter("file")):
            pages = read_pages(chunk["value"] + BLANK_LINE for chunk in chunks)
            yield from rows_to_batches(
                (page | {"file": file_name} for page in pages), _PAGES_SCHEMA, "payload"
            )

    raw_df = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter=_FILE_PATTERN
    )
    return map_batches(
        raw_df.selectExpr("_metadata.file_name AS file", "binary(value) AS value"),
        parse_files,
        _PAGES_SCHEMA,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed archive under `path`, validating file names and sizes against its manifest."""
    folder = VersionedFolder(spark, path).latest().path
    archive_files = spark.read.load(folder, "binaryFile", pathGlobFilter=_FILE_PATTERN)
    sizes = archive_files.selectExpr("_metadata.file_name AS file", "length")
    if (
        mismatch := sizes.join(read_manifest(spark, folder), "file", "full")
        .filter("NOT length <=> bytes")
        .head()
    ):
        raise DamagedArchiveError(
            f"{mismatch.file} has {mismatch.length} bytes, but the manifest lists {mismatch.bytes}"
        )
    return read_warc_files(spark, folder)
