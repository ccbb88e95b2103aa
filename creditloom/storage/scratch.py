"""Materialise intermediate results in the cluster's shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from creditloom.errors import CreditloomError
from creditloom.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Broadcast threshold in rows, for tables with a few narrow columns.
MAX_BROADCAST_ROWS = 500_000

_folders_in_scope: ContextVar[list[str]] = ContextVar("folders_in_scope")


def _shared_folder(spark: SparkSession) -> str:
    """The application's own folder below `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        files.qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise CreditloomError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="creditloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new folder in shared storage."""
    return f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` and truncate its lineage, preserving partitioning and row order."""
    _shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (tracked_folders := _folders_in_scope.get(None)) is not None:
        tracked_folders.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet. Prefer this to a checkpoint when later reads benefit from column pruning."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder)
    _folders_in_scope.get([]).append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables and checkpoints created in this scope. Write out all results before exiting."""
    tracked_folders: list[str] = []
    token = _folders_in_scope.set(tracked_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in tracked_folders:
            files.remove(spark, folder)


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised, narrow DataFrame within the row threshold; larger ones are shuffled."""
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows
