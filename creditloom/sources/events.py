"""Schema mapping for transaction tables with non-standard column names, such as other protocols' events."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, unix_seconds, when
from pyspark.sql.types import AtomicType, DataType, NumericType, TimestampType

from creditloom.frames import with_columns_evaluated_once
from creditloom.functions.amounts import parse_amount, to_tokens
from creditloom.functions.times import from_epoch_seconds, in_epoch_range, parse_time
from creditloom.sources.field_names import UNKNOWN, resolve_source_fields
from creditloom.sources.tables import IS_VALID_TRANSACTION, leaf_types


def _text(source: str, data_type: DataType | None) -> Column:
    """Cast a column to string. Complex types and missing nested fields become null."""
    return (col(source) if isinstance(data_type, AtomicType) else lit(None)).cast(
        "string"
    )


def _to_timestamp(source: str, data_type: DataType | None) -> Column:
    if isinstance(data_type, TimestampType):
        return when(in_epoch_range(unix_seconds(source)), col(source))
    if isinstance(data_type, NumericType):
        return from_epoch_seconds(col(source).try_cast("decimal(16,6)"))
    return parse_time(_text(source, data_type))


def _to_amount(source: str, data_type: DataType | None) -> Column:
    # Casting a large number to string would produce scientific notation, which the lenient parser misreads.
    if isinstance(data_type, NumericType):
        return to_tokens(nanvl(F.abs(col(source).cast("double")), lit(0.0)))
    return parse_amount(_text(source, data_type))


def standardise_events(
    events: DataFrame, keep: Sequence[str] = (), now: datetime | None = None
) -> DataFrame:
    """Map a table with known column aliases to the standard transaction schema, dropping invalid rows.

    Nulls in the resolved column are never filled from another alias. If a field has no source column,
    it defaults to 0 for the amount, `now` for the timestamp, and 'unknown' for strings.
    """
    source_fields = resolve_source_fields(events.columns)
    field_types = leaf_types(events.schema)

    def map_field(
        target: str, convert: Callable[[str, DataType | None], Column], default: object
    ) -> Column:
        source = source_fields[target]
        return convert(source, field_types.get(source)) if source else lit(default)

    return (
        with_columns_evaluated_once(
            events,
            {
                "_ts": map_field(
                    "timestamp", _to_timestamp, now or datetime.now(timezone.utc)
                )
            },
        )
        .select(
            *keep,
            map_field("user", _text, UNKNOWN).alias("wallet"),
            map_field("action", _text, UNKNOWN).alias("action"),
            map_field("reserve", _text, UNKNOWN).alias("reserve"),
            map_field("amount", _to_amount, 0.0).alias("amount"),
            col("_ts").alias("ts"),
        )
        .filter(IS_VALID_TRANSACTION)
    )


def protocol_transactions(protocol_events: DataFrame) -> DataFrame:
    """Convert other protocols' events to standardised transactions, keeping `event_id` and `protocol`."""
    return standardise_events(protocol_events, keep=("event_id", "protocol"))
