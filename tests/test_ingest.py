import logging
from decimal import Decimal

import pytest

from creditloom.errors import NoDataError, SchemaError
from creditloom.plans import ingest
from creditloom.queries import ingest as queries
from creditloom.queries.sql import render_statement
from creditloom.sources.events import standardise_events
from creditloom.sources.field_names import resolve_source_fields
from creditloom.sources.tables import read_table, table_path
from creditloom.storage.scratch import checkpoint
from creditloom.storage.tables import SnapshotTable
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.support.tables import T0, make_txn, utc, write_table


@pytest.mark.parametrize(
    "query",
    [
        queries.clean_transactions,
        queries.rejected_transactions,
        queries.amount_conversion_audit,
        queries.daily_ingest_summary,
        queries.normalise_timestamps,
        queries.load_protocol_events,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


def test_ingest_without_valid_rows_fails_and_preserves_existing_table(
    spark, tmp_path, caplog
):
    valid_dir = write_table(
        tmp_path / "good",
        "wallet_txns",
        [make_txn(1, "w", "deposit", T0), make_txn(2, None, "deposit", T0)],
    )
    invalid_dir = write_table(
        tmp_path / "bad", "wallet_txns", [make_txn(3, "w", None, T0)]
    )
    output_dir = str(tmp_path / "output")
    with caplog.at_level(logging.INFO, "creditloom"):
        ingest.ingest_history(spark, table_path(valid_dir, "wallet_txns"), output_dir)
    assert "Read 2 rows: removed 1, kept 1" in caplog.text
    with pytest.raises(NoDataError):
        ingest.ingest_history(spark, table_path(invalid_dir, "wallet_txns"), output_dir)
    load_result = ingest.transaction_table(spark, output_dir).loaded()
    assert load_result.counts == ingest.LoadCounts(rows_in=2, rows_out=1)
    assert_rows_equal(load_result.transactions.select("txn_id"), [(1,)])


def test_schema_error_lists_mismatched_and_missing_columns(spark, tables, tmp_path):
    path = str(tmp_path / "table")
    raw_df = read_table(spark, tables, "wallet_txns")
    raw_df.drop("action_data").withColumn(
        "epoch_seconds", raw_df.epoch_seconds.cast("string")
    ).write.parquet(path)
    with pytest.raises(
        SchemaError,
        match="epoch_seconds is string, expected bigint; action_data.amount is missing",
    ):
        ingest.ingest_history(spark, path, str(tmp_path / "output"))


def test_read_table_casts_narrower_integers_and_timestamp_ntz(spark, tmp_path):
    runs_df = spark.sql(
        "SELECT 1 AS run_id, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS run_at, '' AS analysis_json"
    )
    runs_df.write.parquet(table_path(str(tmp_path), "score_runs"))
    result_df = read_table(spark, str(tmp_path), "score_runs")
    assert result_df.dtypes[:2] == [("run_id", "bigint"), ("run_at", "timestamp")]
    assert_rows_equal(result_df, [(1, utc(2024, 3, 10, 2, 30), "")])


def test_quarantine_preserves_all_source_columns(spark, tables, tmp_path):
    rejected_df = ingest.quarantine_history(
        spark, table_path(tables, "wallet_txns"), str(tmp_path)
    )
    assert rejected_df.columns == [
        *read_table(spark, tables, "wallet_txns").columns,
        "reason",
    ]


@pytest.mark.parametrize(
    ("columns", "target", "source"),
    [
        (["TO", "address"], "user", "TO"),
        (["address", "user"], "user", "user"),
        (["user", "userWallet"], "user", "userWallet"),
        (["Action"], "action", None),
        (["amount", "actionData"], "amount", "actionData.amount"),
    ],
)
def test_source_field_resolution_precedence(columns, target, source):
    assert resolve_source_fields(columns)[target] == source


def test_missing_nested_field_is_null(spark):
    events_df = spark.sql(
        "SELECT 'w' AS userWallet, 0 AS time, 'flat' AS reserve, struct('5' AS amount) AS actionData"
    )
    assert_rows_equal(
        standardise_events(events_df), [("w", "unknown", None, 5e-18, utc(1970, 1, 1))]
    )


def test_missing_columns_use_default_values(spark):
    events_df = spark.createDataFrame([("w",), (None,)], "Wallet string")
    assert_rows_equal(
        standardise_events(events_df, now=utc(2024, 5, 1)),
        [("w", "unknown", "unknown", 0.0, utc(2024, 5, 1))],
    )


@pytest.mark.parametrize(
    ("schema", "amount", "time"),
    [
        ("value double, time double", 2e21, float(T0)),
        ("value decimal(38, 0), time bigint", Decimal(-2 * 10**21), T0),
        ("value string, time timestamp", "2" + "0" * 21, utc(2021, 1, 1)),
        ("value string, time date", "2" + "0" * 21, utc(2021, 1, 1).date()),
    ],
)
def test_typed_column_values_are_preserved(spark, schema, amount, time):
    events_df = spark.createDataFrame([(7, amount, time)], f"account int, {schema}")
    assert_rows_equal(
        standardise_events(events_df),
        [("7", "unknown", "unknown", 2000.0, utc(2021, 1, 1))],
    )


def test_message_validation_matches_reference_implementation(spark, tables):
    messages = brute_force.read_rows(tables, "feed_messages")
    expected = [
        (row["msg_id"], row["txn_id"], *brute_force.validate_message(row["payload"]))
        for row in messages
    ]
    assert_rows_equal(queries.parse_feed_messages(spark, tables), expected)


def test_rejected_messages_are_quarantined_with_payload(spark, tables, tmp_path):
    ingest.validate_messages(read_table(spark, tables, "feed_messages"), str(tmp_path))
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("msg_id", "payload", "reason"),
        brute_force.refused_messages(tables),
    )


def test_upserts_feed_transactions_into_history(spark, tables):
    _, history_rows = run_sql(tables, render_statement("distinct_transactions"))
    assert_rows_equal(
        queries.upsert_feed_transactions(spark, tables),
        brute_force.expected_merged_transactions(tables, history_rows),
    )
