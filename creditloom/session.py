"""Spark session configuration tuned for these jobs.

The library gives the same results in any session. These settings only affect performance and housekeeping.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a high-volume wallet, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams read many small files; the default open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default codegen cache holds, forcing a full recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Limit Arrow batches by row count only, for narrow rows. With any lower byte limit, Spark recomputes
# the batch size after every row, which takes longer than filling the batch.
ROW_LIMITED_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        # With Spark's default of 200 partitions, a local stream would commit 200 state stores per micro-batch.
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
