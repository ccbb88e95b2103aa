"""Jobs that ingest raw input into a standardised transaction table."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if, expr, when
from pyspark.sql.types import StructType

from creditloom.errors import NoDataError
from creditloom.frames import to_aliased_columns
from creditloom.sources import events, exports, feed, history
from creditloom.sources.export_folder import load_export_folder
from creditloom.sources.field_names import ALIASES, resolve_source_fields
from creditloom.sources.tables import IS_VALID_TRANSACTION, read_validated
from creditloom.storage import files
from creditloom.storage.scratch import scratch_table
from creditloom.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

_COUNTS_FILE = "_counts.json"


@dataclass(frozen=True)
class LoadCounts:
    rows_in: int
    rows_out: int

    @property
    def rows_removed(self) -> int:
        return self.rows_in - self.rows_out


class LoadResult(NamedTuple):
    transactions: DataFrame
    counts: LoadCounts


def _summarise_load(report: DataFrame, report_path: str) -> LoadCounts:
    """Log warnings for rejected files and defaulted fields, and return the total row counts."""
    rejection_reasons = (*exports.REJECTED_SHAPES, "empty")
    metrics = {
        **{name: f"coalesce(sum({name}), 0)" for name in ("rows_in", "rows_out")},
        **{reason: count_if(col("status") == reason) for reason in rejection_reasons},
        **{
            target: count_if(array_contains("defaulted_fields", target))
            for target in ALIASES
        },
    }
    summary = report.agg(*to_aliased_columns(metrics)).first()
    for reason in rejection_reasons:
        if summary[reason]:
            log.warning(
                "Refused %d files as %s; see %s", summary[reason], reason, report_path
            )
    for target in ALIASES:
        if summary[target]:
            log.warning(
                "%d files have no field for '%s'; it is filled with its default",
                summary[target],
                target,
            )
    return LoadCounts(summary["rows_in"], summary["rows_out"])


class TransactionTable(SnapshotTable):
    """A table of standardised transactions, stored with the row counts of each load."""

    def store(
        self,
        transactions: DataFrame,
        rows_in: int,
        version: int | None,
        allow_empty: bool = False,
    ) -> LoadResult:
        """Overwrite the table. Unless `allow_empty` is set, an empty load fails and keeps the previous version."""
        observation = Observation()
        with self.new_version(version) as folder:
            transactions.observe(observation, count("*").alias("rows")).write.parquet(
                folder
            )
            self._count(
                folder, LoadCounts(rows_in, observation.get["rows"]), allow_empty
            )
        return self.loaded(transactions.schema)

    def store_exports(
        self, exports_df: DataFrame, report_table: SnapshotTable, version: int | None
    ) -> LoadResult:
        """Overwrite this table with the transactions in `exports_df`, and `report_table` with the per-file report.

        File metadata rows are written alongside the transactions, so the exports are decoded and written only once.
        """
        is_file_row = col("record_no").isNull()
        filtered_df = exports_df.filter(is_file_row | expr(IS_VALID_TRANSACTION))
        with self.new_version(version) as folder:
            row_kind = when(is_file_row, "file").otherwise("transaction")
            filtered_df.withColumn("kind", row_kind).write.partitionBy("kind").parquet(
                folder
            )
            report = report_table.replace(
                exports.load_report(
                    self.spark.read.schema(filtered_df.schema).parquet(folder)
                )
            )
            self._count(
                folder, _summarise_load(report, report_table.path), allow_empty=False
            )
        return self.loaded(filtered_df.schema)

    def _count(self, folder: str, counts: LoadCounts, allow_empty: bool) -> None:
        log.info(
            "Read %d rows: removed %d, kept %d",
            counts.rows_in,
            counts.rows_removed,
            counts.rows_out,
        )
        if counts.rows_out == 0 and not allow_empty:
            raise NoDataError(f"no valid transaction among {counts.rows_in} rows")
        files.write_text(
            self.spark, f"{folder}/{_COUNTS_FILE}", json.dumps(asdict(counts))
        )
        self._describe(folder)

    def read(
        self, version: int | None = None, schema: StructType | None = None
    ) -> DataFrame:
        folder = (self.latest() if version is None else self.version(version)).path
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if files.exists(self.spark, partition_path := f"{folder}/kind=transaction"):
            return exports.export_transactions(reader.parquet(partition_path))
        return reader.parquet(folder)

    def loaded(self, schema: StructType | None = None) -> LoadResult:
        counts = json.loads(
            files.read_text(self.spark, f"{self.latest().path}/{_COUNTS_FILE}")
        )
        return LoadResult(self.read(schema=schema), LoadCounts(**counts))


def transaction_table(spark: SparkSession, output: str) -> TransactionTable:
    return TransactionTable(spark, f"{output}/transactions")


def ingest_history(
    spark: SparkSession, table: str, output: str, version: int | None = None
) -> LoadResult:
    """Validate and clean the raw transaction table, and write it to `output/transactions`."""
    raw_df = read_validated(spark, table, "wallet_txns")
    return transaction_table(spark, output).store(
        history.clean_history(raw_df), raw_df.count(), version
    )


def quarantine_history(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Write the full raw rows rejected by cleaning, with their rejection reasons, to `output/quarantine`."""
    rejected_df = history.rejected_history(read_validated(spark, table, "wallet_txns"))
    return SnapshotTable(spark, f"{output}/quarantine").replace(rejected_df)


def ingest_events(
    source: DataFrame,
    output: str,
    keep: Sequence[str] = (),
    version: int | None = None,
    allow_empty: bool = False,
) -> LoadResult:
    """Load a table with aliased column names into `output/transactions`, passing through the `keep` columns."""
    for target, column in resolve_source_fields(source.columns).items():
        if column is None:
            log.warning("No column feeds '%s'; it is filled with its default", target)
        elif column != target:
            log.info("Column '%s' feeds '%s'", column, target)
    transactions = events.standardise_events(source, keep)
    return transaction_table(source.sparkSession, output).store(
        transactions, source.count(), version, allow_empty
    )


def ingest_exports(
    spark: SparkSession, path: str, output: str, version: int | None = None
) -> LoadResult:
    """Load a JSON file, or a folder of JSON files, into `output/transactions`.

    `output/load_report` lists the status of every file. For rejected files, the status is the rejection reason.
    """
    report_table = SnapshotTable(spark, f"{output}/load_report")
    return transaction_table(spark, output).store_exports(
        load_export_folder(spark, path), report_table, version
    )


def validate_messages(messages: DataFrame, output: str) -> DataFrame:
    """Return every feed message with its validation result, and write rejected messages to `output/quarantine`."""
    parsed_df = scratch_table(feed.parse_messages(messages))
    SnapshotTable(messages.sparkSession, f"{output}/quarantine").replace(
        feed.refused_messages(parsed_df)
    )
    return parsed_df.drop("payload")
