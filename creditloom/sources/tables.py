"""Readers and required schemas for the input tables, and the standard transaction schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from creditloom.errors import SchemaError

# Every source is converted to these columns, plus a source-specific ID that breaks timestamp ties.
TRANSACTION_SCHEMA = (
    "wallet string, action string, reserve string, amount double, ts timestamp"
)
TRANSACTION_COLUMNS = ("wallet", "action", "reserve", "amount", "ts")
IS_VALID_TRANSACTION = "wallet IS NOT NULL AND action IS NOT NULL AND ts IS NOT NULL"

TABLE_SCHEMAS = {
    "wallet_txns": (
        "txn_id bigint, user_wallet string, action_name string, epoch_seconds bigint, "
        "action_data struct<amount: string, asset_symbol: string>, stored_at timestamp"
    ),
    "export_files": "file_id bigint, file_name string, received_at timestamp, body string",
    "feed_messages": "msg_id bigint, txn_id bigint, received_at timestamp, payload string",
    "protocol_events": "event_id bigint, protocol string",
    "score_runs": "run_id bigint, run_at timestamp, analysis_json string",
    "run_scores": "run_id bigint, wallet string, filed_score int",
    "reserve_assets": "asset_symbol string, unit_decimals int",
    "loan_terms": "min_score bigint, rate_spread_bps int, collateral_pct int, may_borrow boolean",
    "report_templates": "template_name string, body string",
}


def leaf_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    """Flatten a schema into a mapping from dotted field name to data type for all non-struct fields."""
    leaves = {}
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaves |= leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            leaves[prefix + field.name] = field.dataType
    return leaves


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    type_families = (IntegralType, (TimestampType, TimestampNTZType))
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in type_families
    )


def table_path(tables_dir: str, table_name: str) -> str:
    return f"{tables_dir}/{table_name}.parquet"


def read_validated(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet table at `path` and validate it against the required schema for `table_name`.

    Integers are cast to the expected width, and timestamps without a time zone are interpreted as UTC.
    """
    df = spark.read.parquet(path)
    actual_types = leaf_types(df.schema)
    expected_types = leaf_types(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    mismatches = {
        column: data_type
        for column, data_type in expected_types.items()
        if actual_types.get(column) != data_type
    }
    errors = [
        f"{column} is {actual_types[column].simpleString() if column in actual_types else 'missing'}, expected {data_type.simpleString()}"
        for column, data_type in mismatches.items()
        if not _is_compatible_type(actual_types.get(column), data_type)
    ]
    if errors:
        raise SchemaError(f"{path}: {'; '.join(errors)}")
    if TimestampType() in mismatches.values():
        # A cast would apply the session time zone; reading with an explicit schema preserves the stored value.
        timestamp_types = {
            column: data_type
            for column, data_type in mismatches.items()
            if data_type == TimestampType()
        }
        schema = StructType(
            [
                StructField(field.name, timestamp_types.get(field.name, field.dataType))
                for field in df.schema
            ]
        )
        df = spark.read.schema(schema).parquet(path)
    return df.withColumns(
        {column: df[column].cast(data_type) for column, data_type in mismatches.items()}
    )


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return read_validated(spark, table_path(tables_dir, table_name), table_name)


def watch_table(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Return a stream of the Parquet files arriving in a folder, using the schema for `table_name`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
