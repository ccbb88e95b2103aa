"""Running totals in Spark's state store, with fixed-size state and map-side aggregation for busy wallets."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from creditloom.frames import BYTES_PER_TASK, get_shuffle_partitions
from creditloom.functions.numbers import finite_or_zero
from creditloom.functions.times import utc_date
from creditloom.operators.features import feature_columns, feature_schema
from creditloom.operators.totals import (
    ACTIONS,
    BASIC_TOTALS,
    basic_totals,
    row_aggregates,
)
from creditloom.session import settings_in_force
from creditloom.sources.history import clean_history
from creditloom.storage.keyed import UpsertTable
from creditloom.streaming.job import StreamJob

# Approximate number of transactions aggregated per state store partition.
ROWS_PER_STATE_PARTITION = 1_500_000

_WRITE_BUFFER_SETTING = "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB"
_SMALL_WRITE_BUFFER_MB = "16"

_DAILY_COUNT_COLUMNS = ("transactions", *ACTIONS)

# Features that can be derived from the basic totals alone.
RUNNING_FEATURES = (
    "total_transactions",
    "days_active",
    "avg_daily_transactions",
    "total_volume",
    "avg_transaction_size",
    "deposit_ratio",
    "borrow_ratio",
    "repay_ratio",
    "deposit_to_borrow_ratio",
    "repay_to_borrow_ratio",
    "liquidation_count",
    "liquidation_frequency",
)


class StreamingAggregation(StreamJob):
    """Aggregates a stream and upserts the groups updated by each batch.

    A task holds all of a batch's groups for one state partition, and Spark fixes the partition count
    when the job first starts. `expected_rows`, an estimate of the total number of transactions, raises
    that count above the session default so a large history gets more partitions rather than larger ones.
    """

    keeps_state = True

    def __init__(self, spark: SparkSession, folder: str, expected_rows: int = 0):
        super().__init__(spark, folder)
        self.expected_rows = expected_rows

    def apply_batch(self, rows: DataFrame, batch: int) -> None:
        self.table.upsert(rows, batch, row_count=rows.count())

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Read the backlog in small splits, since a task holds the totals of all groups in its split."""
        with settings_in_force(
            stream.sparkSession, {"spark.sql.files.maxPartitionBytes": BYTES_PER_TASK}
        ):
            return super().catch_up(stream)

    def _state_settings(self) -> dict[str, str | int]:
        settings = super()._state_settings()
        num_partitions = math.ceil(self.expected_rows / ROWS_PER_STATE_PARTITION)
        if num_partitions <= get_shuffle_partitions(self.spark):
            return settings
        # Default to a small write buffer, since each partition retains its own between batches.
        write_buffer_mb = self.spark.conf.get(
            _WRITE_BUFFER_SETTING, _SMALL_WRITE_BUFFER_MB
        )
        return settings | {
            "spark.sql.shuffle.partitions": num_partitions,
            _WRITE_BUFFER_SETTING: write_buffer_mb,
        }


class DailyActivity(StreamingAggregation):
    """Aggregates volume and transaction counts by action for each wallet and UTC day."""

    def __init__(self, spark: SparkSession, folder: str, expected_rows: int = 0):
        super().__init__(spark, folder, expected_rows)
        count_fields = ", ".join(f"{name} bigint" for name in _DAILY_COUNT_COLUMNS)
        schema = f"wallet string, activity_date date, {count_fields}, volume double"
        self.table = UpsertTable(
            spark, f"{folder}/daily_activity", schema, ["wallet", "activity_date"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        agg_exprs = row_aggregates(
            {name: BASIC_TOTALS[name] for name in (*_DAILY_COUNT_COLUMNS, "volume")}
        )
        daily_df = (
            clean_history(stream)
            .groupBy("wallet", utc_date(col("ts")).alias("activity_date"))
            .agg(*agg_exprs)
        )
        return daily_df.withColumn("volume", expr(finite_or_zero("volume")))


class RunningFeatures(StreamingAggregation):
    """Incrementally updates each wallet's `RUNNING_FEATURES` without rereading its history."""

    def __init__(self, spark: SparkSession, folder: str, expected_rows: int = 0):
        super().__init__(spark, folder, expected_rows)
        schema = f"wallet string, first_ts timestamp, last_ts timestamp, {feature_schema(RUNNING_FEATURES)}"
        self.table = UpsertTable(
            spark, f"{folder}/running_features", schema, ["wallet"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        wallet_totals = basic_totals(clean_history(stream))
        return wallet_totals.select(
            "wallet", "first_ts", "last_ts", *feature_columns(RUNNING_FEATURES)
        )
