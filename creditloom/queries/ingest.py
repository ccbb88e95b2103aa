"""Loading, validating and auditing raw input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.functions.times import parse_time, classify_time_format
from creditloom.plans import ingest
from creditloom.plans.ledger import Ledger
from creditloom.queries.inputs import home_transactions, unpack_archived_exports
from creditloom.sources import exports, feed, history
from creditloom.sources.tables import TRANSACTION_COLUMNS, read_table, table_path
from creditloom.storage.scratch import scratch_folder, scratch_table


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the raw history and write the standardised table used for features and scoring."""
    output_dir = scratch_folder(spark, "ingest")
    return ingest.ingest_history(
        spark, table_path(tables_dir, "wallet_txns"), output_dir
    ).transactions


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation, each with its rejection reason."""
    rejected = ingest.quarantine_history(
        spark, table_path(tables_dir, "wallet_txns"), scratch_folder(spark, "ingest")
    )
    return rejected.select(
        "txn_id", "user_wallet", "action_name", "epoch_seconds", "stored_at", "reason"
    )


def amount_conversion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return transactions whose amount is zeroed, is altered or overflows during lenient parsing."""
    return history.suspect_amounts(read_table(spark, tables_dir, "wallet_txns"))


def daily_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count input, rejected, duplicate and late-arriving rows per ingestion date."""
    return history.daily_load_health(read_table(spark, tables_dir, "wallet_txns"))


def export_file_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the shape, record location and record count of each JSON export."""
    return exports.file_shapes(read_table(spark, tables_dir, "export_files"))


def export_column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each export's source-to-target field mapping, including fields that use a default."""
    return exports.column_mapping(read_table(spark, tables_dir, "export_files"))


def export_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the load report for each export."""
    loaded = scratch_table(
        exports.load_exports(read_table(spark, tables_dir, "export_files"))
    )
    return exports.load_report(loaded).drop("file_name", "defaulted_fields")


def load_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the exports to JSON files and load them into one standardised transaction table."""
    output_dir = scratch_folder(spark, "ingest")
    return ingest.ingest_exports(
        spark, unpack_archived_exports(spark, tables_dir), output_dir
    ).transactions


def load_protocol_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load other protocols' events into a standardised transaction table by resolving column aliases."""
    events = read_table(spark, tables_dir, "protocol_events")
    output_dir = scratch_folder(spark, "ingest")
    return ingest.ingest_events(
        events, output_dir, keep=("event_id", "protocol"), allow_empty=True
    ).transactions


def normalise_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each event's timestamp string and classify its format."""
    event_times = (
        read_table(spark, tables_dir, "protocol_events")
        .select("event_id", "block_time")
        .distinct()
    )
    raw_time = col("block_time")
    parsed = event_times.withColumn("ts", parse_time(raw_time))
    return parsed.select(
        "event_id", classify_time_format(raw_time, col("ts")).alias("time_form"), "ts"
    )


def parse_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each feed message's validation status and transaction, and quarantine rejected messages."""
    parsed = ingest.validate_messages(
        read_table(spark, tables_dir, "feed_messages"), scratch_folder(spark, "feed")
    )
    return parsed.select("msg_id", "txn_id", "status", *TRANSACTION_COLUMNS)


def upsert_feed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected transactions into the stored history, without duplicates."""
    output_dir = scratch_folder(spark, "feed")
    ledger = Ledger(spark, f"{output_dir}/transactions")
    ledger.start_from(home_transactions(spark, tables_dir))
    parsed = ingest.validate_messages(
        read_table(spark, tables_dir, "feed_messages"), output_dir
    )
    ledger.merge(feed.accepted_messages(parsed), ledger.next_number())
    return ledger.outcomes()
