import time
from pathlib import Path

import pytest

from creditloom.cli import main
from creditloom.plans import publishing, reporting
from creditloom.plans.refresh import FeatureRefresh
from creditloom.sources.tables import read_table, table_path
from creditloom.streaming.totals import RunningFeatures
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.odd_rows import make_json_record
from tests.support.tables import DAY, ONE_TOKEN, T0, make_txn, utc, write_table

pytestmark = pytest.mark.usefixtures("spark")

DEPOSIT = make_json_record(actionData={"amount": ONE_TOKEN, "assetSymbol": "DAI"})


def test_archive_reports_and_loan_terms_use_scoring_run_output(
    spark, tables, tmp_path, capsys
):
    output_dir = tmp_path / "output"
    post_run_times = []
    for action in ("deposit", "liquidationcall"):
        history_dir = write_table(
            tmp_path / action, "wallet_txns", [make_txn(1, "w", action, T0)]
        )
        assert (
            main(
                [
                    "score",
                    history_dir,
                    str(output_dir),
                    "--format=history",
                    "--refiner=none",
                ]
            )
            == 0
        )
        post_run_times.append(int(time.time()) + 1)
    current_run_dir = (output_dir / "CURRENT_RUN").read_text().strip()
    assert_rows_equal(
        publishing.read_ranked_scores(spark, current_run_dir), [("w", 322)]
    )

    assert (
        main(
            [
                "report-archive",
                str(output_dir),
                table_path(tables, "report_templates"),
                f"{tmp_path}/reports",
            ]
        )
        == 0
    )
    assert (
        f"Wrote {2 * len(brute_force.read_rows(tables, 'report_templates'))} reports"
        in capsys.readouterr().out
    )

    borrows = [
        make_txn(i, "w", "borrow", epoch_seconds)
        for i, epoch_seconds in enumerate([T0, *post_run_times])
    ]
    input_dir = write_table(tmp_path / "inbox", "wallet_txns", borrows)
    assert (
        main(
            [
                "stream",
                "borrow-terms",
                input_dir,
                f"{tmp_path}/job",
                "--tables",
                tables,
                "--runs",
                str(output_dir),
            ]
        )
        == 0
    )
    assert main(["export", f"{tmp_path}/job/decisions", f"{tmp_path}/decided"]) == 0
    decisions_df = spark.read.parquet(f"{tmp_path}/decided").select(
        "txn_id", "run_id", "filed_score"
    )
    assert_rows_equal(decisions_df, [(0, None, None), (1, 0, 492), (2, 1, 322)])


def test_refresh_updates_features_for_each_batch(spark, tmp_path):
    for day in (1, 2):
        batch_dir = write_table(
            tmp_path / str(day),
            "wallet_txns",
            [make_txn(day, "w", "deposit", T0 + day * DAY)],
        )
        assert (
            main(
                [
                    "refresh",
                    batch_dir,
                    f"{tmp_path}/job",
                    f"--batch-date=2024-03-0{day}",
                ]
            )
            == 0
        )
    assert_rows_equal(
        FeatureRefresh(spark, f"{tmp_path}/job")
        .features.read()
        .select("refreshes", "days_active"),
        [(2, 2)],
    )


def test_backfill_processes_only_selected_months(tmp_path, capsys):
    rows = [make_txn(i, "w", "deposit", T0 + 31 * i * DAY) for i in range(3)]
    history_dir = write_table(tmp_path / "history", "wallet_txns", rows)
    assert (
        main(
            [
                "backfill",
                history_dir,
                f"{tmp_path}/scores",
                "--month=2021-02",
                "--month=2021-03",
            ]
        )
        == 0
    )
    assert "2 scores on file" in capsys.readouterr().out


def test_borrow_by_unscored_wallet_has_no_loan_terms(spark, tables, tmp_path):
    input_dir = write_table(
        tmp_path / "inbox", "wallet_txns", [make_txn(1, "never scored", "borrow", T0)]
    )
    assert (
        main(
            ["stream", "borrow-terms", input_dir, f"{tmp_path}/job", "--tables", tables]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/job/decisions/*").select(
            "txn_id", "may_borrow"
        ),
        [(1, None)],
    )


@pytest.mark.parametrize(
    "command", [["score", "missing.json", "output"], ["report", "output"]]
)
def test_missing_input_returns_nonzero_exit_code(tmp_path, caplog, command):
    assert main([command[0], *(f"{tmp_path}/{name}" for name in command[1:])]) == 1
    assert str(tmp_path) in caplog.text


def test_report_archive_writes_one_report_per_run_and_template(
    spark, tables, tmp_path, capsys
):
    archive_dir = f"{tmp_path}/archive"
    reporting.write_archive(
        read_table(spark, tables, "score_runs"),
        read_table(spark, tables, "run_scores"),
        archive_dir,
    )
    assert (
        main(
            [
                "report-archive",
                archive_dir,
                table_path(tables, "report_templates"),
                f"{tmp_path}/reports",
            ]
        )
        == 0
    )
    expected_count = len(brute_force.runs(tables)) * len(
        brute_force.read_rows(tables, "report_templates")
    )
    assert f"Wrote {expected_count} reports" in capsys.readouterr().out


def test_stream_processes_available_data_and_terminates(spark, tmp_path):
    input_dir = write_table(
        tmp_path / "inbox", "wallet_txns", [make_txn(1, "w", "deposit", T0)]
    )
    assert main(["stream", "running-features", input_dir, f"{tmp_path}/job"]) == 0
    assert_rows_equal(
        RunningFeatures(spark, f"{tmp_path}/job")
        .result()
        .select("wallet", "total_volume"),
        [("w", 1.0)],
    )
    assert (
        main(
            [
                "export",
                f"{tmp_path}/job/running_features",
                f"{tmp_path}/plain",
                "--format=csv",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.csv(f"{tmp_path}/plain", header=True).select(
            "wallet", "total_volume"
        ),
        [("w", "1.0")],
    )


def test_query_command_prints_or_writes_result(spark, tables, tmp_path, capsys):
    assert main(["query", "dataset_overview", tables]) == 0
    assert "total_wallets" in capsys.readouterr().out
    assert (
        main(["query", "dataset_overview", tables, "--output", f"{tmp_path}/overview"])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/overview"), tables, "dataset_overview"
    )
