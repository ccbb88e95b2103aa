"""Parquet tables that are overwritten or appended to, one committed version at a time.

Tables written in batches use the batch ID as the version number. An already committed batch is
skipped, so it is safe to retry a batch that failed between two of its writes.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.frames import create_empty_dataframe, union_all
from creditloom.storage import files
from creditloom.storage.versions import Version, VersionedFolder

LAYOUT_FILE = "_layout.json"
_REPLACED_FILE = "_replaced"


class Table(VersionedFolder):
    def _describe(self, folder: str, **init_args) -> None:
        """Save the table type and constructor arguments so readers can open it without the writing job."""
        files.write_text(
            self.spark,
            f"{folder}/{LAYOUT_FILE}",
            json.dumps({"kind": type(self).__name__, **init_args}),
        )


class SnapshotTable(Table):
    """A table that is fully overwritten by each write."""

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write `df` as a new snapshot and return a DataFrame that reads it back."""
        with self.new_version(number) as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        return self.spark.read.parquet(
            (self.latest() if number is None else self.version(number)).path
        )


class PartitionedTable(Table):
    """A table that supports overwriting individual partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.partition_column = partition_column

    def replace(self, df: DataFrame) -> None:
        self._write(df, "full", ())

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence = ()
    ) -> None:
        """Overwrite the partitions present in `df`, plus those in `partition_values` even if they get no rows."""
        self._write(df, "partitions", partition_values)

    def _write(self, df: DataFrame, label: str, partition_values: Sequence) -> None:
        # Unlike a repartition, a rebalance splits a skewed partition across many tasks.
        rebalanced_df = df.hint("rebalance", self.partition_column)
        with self.new_version(label=label) as folder:
            rebalanced_df.write.partitionBy(self.partition_column).parquet(folder)
            partition_names = "\n".join(
                f"{self.partition_column}={value}" for value in partition_values
            )
            files.write_text(self.spark, f"{folder}/{_REPLACED_FILE}", partition_names)
            self._describe(
                folder, schema=self.schema, partition_column=self.partition_column
            )

    def read(self) -> DataFrame:
        dfs = [create_empty_dataframe(self.spark, self.schema)]
        replaced = set()
        for version in self.newest_first():
            paths = files.glob(self.spark, f"{version.path}/{self.partition_column}=*")
            partitions = {path.rpartition("/")[2]: path for path in paths}
            live_paths = [
                path for name, path in partitions.items() if name not in replaced
            ]
            if live_paths:
                dfs.append(
                    self.spark.read.schema(self.schema)
                    .option("basePath", version.path)
                    .parquet(*live_paths)
                )
            if version.label == "full":
                break
            replaced.update(
                partitions,
                files.read_text(
                    self.spark, f"{version.path}/{_REPLACED_FILE}"
                ).splitlines(),
            )
        return union_all(dfs)


class AppendTable(Table):
    """An append-only table of numbered batches, for output that later batches do not read."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Append `df` unless the batch is already committed, and return the batch's stored rows."""
        if not self.has_reached(batch):
            with self.new_version(batch, "rows") as folder:
                df.write.parquet(folder)
                self._describe(folder, schema=self.schema)
        return self._read([self.version(batch)])

    def read(self, before: int | None = None) -> DataFrame:
        return self._read(
            [
                version
                for version in self.versions()
                if before is None or version.number < before
            ]
        )

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )
