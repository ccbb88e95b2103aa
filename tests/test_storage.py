import random

import pytest

from creditloom.errors import NoDataError
from creditloom.storage import files
from creditloom.storage.scratch import (
    checkpoint,
    scratch_folder,
    scratch_scope,
    scratch_table,
)
from creditloom.storage.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.support.compare import assert_rows_equal

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_snapshot_replace_is_atomic(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(NoDataError):
        table.read()
    table.replace(rows([("old", 1)]))
    with pytest.raises(InterruptedError), table.new_version() as version_dir:
        rows([("half written", 2)]).write.parquet(version_dir)
        raise InterruptedError
    assert_rows_equal(table.read(), [("old", 1)])
    table.replace(rows([("new", 3)]))
    assert_rows_equal(table.read(), [("new", 3)])
    assert_rows_equal(table.read(0), [("old", 1)])


def test_snapshot_replace_preserves_unrelated_files(spark, tmp_path, rows):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    SnapshotTable(spark, str(tmp_path)).replace(rows([("a", 1)]))
    assert notes_path.read_text() == "keep me"


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(rows([("a", 1)]), batch=0)
    table.append(rows([("a", 1)]), batch=5)
    assert_rows_equal(table.append(rows([("repeated batch", 9)]), batch=5), [("a", 1)])
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])
    assert_rows_equal(table.read(before=5), [("a", 1)])


def test_write_overwrites_only_partitions_present_in_input(spark, tmp_path, rows):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "key")
    table.replace_partitions(rows([("a", 1), ("b", 2), ("b", 3)]))
    table.replace_partitions(rows([("b", 4), ("c", 5)]))
    assert_rows_equal(table.read(), [("a", 1), ("b", 4), ("c", 5)])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "test")
    second_path = scratch_folder(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in first_path


def test_scratch_scope_cleans_up_only_its_own_tables_and_checkpoints(spark, rows):
    existing_df = scratch_table(rows([("before", 1)]))
    checkpoint_glob = f"{spark.sparkContext.getCheckpointDir()}/*"
    existing_paths = set(files.glob(spark, checkpoint_glob))
    with scratch_scope(spark):
        checkpoint(scratch_table(rows([("inside", 2)])))
        assert len(set(files.glob(spark, checkpoint_glob)) - existing_paths) == 2
    assert set(files.glob(spark, checkpoint_glob)) <= existing_paths
    assert_rows_equal(existing_df, [("before", 1)])
