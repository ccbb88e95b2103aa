"""Read any job's output table by path, detecting the table type from its layout metadata."""

import json

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.ingest import TransactionTable
from creditloom.storage import files
from creditloom.storage.keyed import HistoryTable, UpsertTable
from creditloom.storage.tables import (
    LAYOUT_FILE,
    AppendTable,
    PartitionedTable,
    SnapshotTable,
)

_TABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        AppendTable,
        HistoryTable,
        PartitionedTable,
        TransactionTable,
        UpsertTable,
    )
}


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    snapshot_table = SnapshotTable(spark, path)
    layout_path = f"{snapshot_table.latest().path}/{LAYOUT_FILE}"
    if not files.exists(spark, layout_path):
        return snapshot_table.read()
    layout = json.loads(files.read_text(spark, layout_path))
    return _TABLE_CLASSES[layout.pop("kind")](spark, path, **layout).read()
