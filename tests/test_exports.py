import os

import pytest

from creditloom.errors import NoDataError
from creditloom.plans.ingest import ingest_exports, transaction_table
from creditloom.queries import ingest as queries
from creditloom.sources.export_decoder import locate_records
from creditloom.sources.export_folder import load_export_folder, unpack_exports
from creditloom.sources.exports import export_transactions, load_exports
from creditloom.sources.tables import TABLE_SCHEMAS, read_table
from creditloom.storage.tables import SnapshotTable
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.odd_rows import make_json_record
from tests.support.tables import T0, utc


def test_detects_export_file_shapes(spark, tables):
    expected = [
        (export.file_id, export.shape, export.list_key, len(export.records))
        for export in brute_force.exports(tables)
    ]
    assert_rows_equal(queries.export_file_shapes(spark, tables), expected)


@pytest.mark.parametrize(
    ("body", "shape", "list_key", "records"),
    [
        (b'[{"a": 1e21}, 3]', "list", None, [{"a": "1e21"}]),
        (b'{"data": [{}], "transactions": []}', "transactions", "transactions", []),
        (b'{"rows": [], "data": [{}]}', "data", "data", [{}]),
        (
            b'{"meta": 1, "zz": [{"a": 1.50}], "aa": []}',
            "first_list",
            "zz",
            [{"a": "1.50"}],
        ),
        (b'{"a": null}', "single", None, [{"a": None}]),
        (b'{"data": null, "rows": [{}]}', "unsupported", None, []),
        (b'"\xff"', "malformed", None, []),
        pytest.param(b"[" * 1_000_000, "malformed", None, [], id="endless nesting"),
    ],
)
def test_locates_records_for_each_shape(body, shape, list_key, records):
    assert locate_records(body) == (shape, list_key, records)


def test_large_export_with_unpaired_surrogates_loads_all_records(spark):
    body = "[" + ",".join([make_json_record("half \ud800 a pair")] * 25_000) + "]"
    export_df = spark.createDataFrame(
        [(1, "large.json", utc(2024, 1, 1), body)], TABLE_SCHEMAS["export_files"]
    )
    transactions_df = export_transactions(load_exports(export_df))
    assert_rows_equal(
        transactions_df.selectExpr("max(wallet)", "count(DISTINCT record_no)"),
        [("half ? a pair", 25_000)],
    )


def test_column_mapping(spark, tables):
    expected = [
        (export.file_id, *mapping)
        for export in brute_force.exports(tables)
        if export.records
        for mapping in export.sources.items()
    ]
    assert_rows_equal(queries.export_column_mapping(spark, tables), expected)


def test_load_summary(spark, tables):
    assert_rows_equal(
        queries.export_load_summary(spark, tables),
        [export.summary() for export in brute_force.exports(tables)],
    )


def test_transactions_round_trip_through_export_files(spark, tables):
    assert_rows_equal(
        queries.load_export_files(spark, tables),
        brute_force.expected_export_transactions(tables),
    )


def test_directory_ingest_skips_and_reports_rejected_files(spark, tmp_path, caplog):
    input_dir = tmp_path / "in box"
    (input_dir / "nested" / "_old").mkdir(parents=True)
    # Synthetic files; cut.json is deliberately truncated.
    contents_by_path = {
        "nested/bare.json": '{"userWallet": "w"}',
        "cut.json": make_json_record()[:-5],
        "no bytes.json": "",
        "scalar.json": "3",
        "none.json": "[]",
        "_x.json": make_json_record(),
        "nested/_old/kept.json": make_json_record(),
        "_SUCCESS": "",
    }
    for relative_path, body in contents_by_path.items():
        (input_dir / relative_path).write_text(body)
        os.utime(input_dir / relative_path, (T0, T0))

    load_result = ingest_exports(spark, str(input_dir), str(tmp_path / "output"))

    assert_rows_equal(
        load_result.transactions.drop("file_id"),
        [(1, "w", "unknown", "unknown", 0.0, utc(2021, 1, 1))],
    )
    report_df = SnapshotTable(spark, f"{tmp_path}/output/load_report").read()
    assert_rows_equal(
        report_df.selectExpr("substring_index(file_name, '/', -1)", "status"),
        [
            ("bare.json", "loaded"),
            ("cut.json", "malformed"),
            ("no bytes.json", "malformed"),
            ("scalar.json", "unsupported"),
            ("none.json", "empty"),
            ("_x.json", "hidden"),
            ("kept.json", "hidden"),
        ],
    )
    assert "Refused 2 files as malformed" in caplog.text
    assert "1 files have no field for 'timestamp'" in caplog.text


def test_ingest_fails_when_file_has_no_valid_transactions(spark, tmp_path):
    (tmp_path / "export.json").write_text(make_json_record(wallet=None))
    with pytest.raises(NoDataError):
        ingest_exports(spark, str(tmp_path / "export.json"), str(tmp_path / "output"))
    assert transaction_table(spark, str(tmp_path / "output")).versions() == []


def test_unpacks_exports_to_hadoop_only_filesystem(spark, tables, hadoop_only):
    unpack_exports(read_table(spark, tables, "export_files"), f"{hadoop_only}/exports")
    loaded_exports = load_export_folder(spark, f"{hadoop_only}/exports")
    assert_rows_equal(
        export_transactions(loaded_exports),
        brute_force.expected_export_transactions(tables),
    )
