from datetime import date

import pytest
from pyspark.sql.functions import coalesce, lit

from creditloom.plans.refresh import (
    CurrentScores,
    FeatureRefresh,
    backfill_monthly_scores,
)
from creditloom.queries import history as queries
from creditloom.queries.inputs import home_transactions
from creditloom.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.reads import counted_reads
from tests.support.stops import Stopped, stop
from tests.support.tables import DAY, T0, make_txn, utc, write_table

ORDERED_QUERIES = [
    (queries.monthly_score_backfill, "monthly_scores"),
    (queries.score_before_each_borrow, "score_before_each_borrow"),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        *ORDERED_QUERIES,
        (queries.liquidation_backtest, "liquidation_backtest"),
        (queries.score_discrimination, "score_discrimination"),
        (queries.incremental_feature_refresh, "refreshed_features"),
        (queries.upsert_current_scores, "current_scores"),
        (queries.score_range_migration, "score_range_migration"),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)


@pytest.mark.parametrize(("query", "sql"), ORDERED_QUERIES)
def test_query_matches_reference_sql_with_sliced_wallets(
    spark, tables, tiny_groups, query, sql
):
    assert_matches_sql(query(spark, tables), tables, sql)


def test_score_range_migration_with_sliced_wallets(spark, larger_tables, tiny_groups):
    assert_matches_sql(
        queries.score_range_migration(spark, larger_tables),
        larger_tables,
        "score_range_migration",
    )


def test_refresh_resumes_after_failure_and_rewrites_only_affected_wallets(
    spark, tmp_path, monkeypatch
):
    january = utc(2024, 1, 31, 23, 59)
    february = utc(2024, 2, 1)
    rows = [
        make_txn(1, "busy", "deposit", T0, stored_at=january),
        make_txn(3, "busy", "repay", T0 + 2 * DAY, stored_at=january),
        make_txn(4, "idle", "deposit", T0, stored_at=january),
        make_txn(2, "busy", "borrow", T0 + DAY, stored_at=february),
    ]
    raw_df = read_table(
        spark, write_table(tmp_path, "wallet_txns", rows), "wallet_txns"
    )
    failing_job = FeatureRefresh(spark, f"{tmp_path}/job")
    failing_job.apply_batch(
        raw_df.filter(raw_df.stored_at == january), date(2024, 1, 1)
    )
    monkeypatch.setattr(failing_job.features, "upsert", stop)
    with pytest.raises(Stopped):
        failing_job.apply_by_month(raw_df)

    job = FeatureRefresh(spark, f"{tmp_path}/job")
    for out_of_order_date in (date(2023, 12, 1), date(2024, 3, 1)):
        with pytest.raises(ValueError, match="batch of 2024-02-01"):
            job.apply_batch(raw_df, out_of_order_date)
    job.apply_by_month(raw_df)
    stored_df = job.apply_by_month(raw_df).select(
        "wallet", "refreshes", "total_transactions", "healthy_patterns"
    )

    assert_rows_equal(stored_df, [("busy", 2, 3, 1.0), ("idle", 1, 1, 0.0)])
    assert_rows_equal(
        spark.read.parquet(job.features.latest().path).select("wallet"), [("busy",)]
    )


def test_backfill_overwrites_only_requested_month(spark, tmp_path):
    rows = [make_txn(n, "w", "deposit", T0 + 31 * n * DAY) for n in range(3)]
    transactions_df = home_transactions(
        spark, write_table(tmp_path, "wallet_txns", rows)
    )
    backfill_monthly_scores(transactions_df, f"{tmp_path}/history")
    stored_df = backfill_monthly_scores(
        transactions_df.union(transactions_df),
        f"{tmp_path}/history",
        [date(2021, 2, 1)],
    )
    expected = [(date(2021, 1, 1), 1), (date(2021, 2, 1), 4), (date(2021, 3, 1), 3)]
    assert_rows_equal(stored_df.select("month_start", "transactions_to_date"), expected)


def test_backfill_clears_months_with_no_rows(spark, tmp_path):
    rows = [make_txn(n, "w", "deposit", T0 + 31 * n * DAY) for n in range(3)]
    transactions_df = home_transactions(
        spark, write_table(tmp_path, "wallet_txns", rows)
    )
    path = f"{tmp_path}/history"
    backfill_monthly_scores(transactions_df, path)
    stored_df = backfill_monthly_scores(
        transactions_df.filter("txn_id != 1"), path, [date(2021, 2, 1)]
    )
    assert_rows_equal(
        stored_df.select("month_start"), [(date(2021, 1, 1),), (date(2021, 3, 1),)]
    )
    stored_df = backfill_monthly_scores(transactions_df.filter("txn_id = 0"), path)
    assert_rows_equal(stored_df.select("month_start"), [(date(2021, 1, 1),)])


def test_new_rows_for_processed_month_require_new_batch_date(spark, tmp_path):
    rows = [
        make_txn(n, "w", "deposit", T0 + n, stored_at=utc(2024, 1, 5 + n))
        for n in range(5)
    ]
    raw_df = read_table(
        spark, write_table(tmp_path, "wallet_txns", rows), "wallet_txns"
    )
    job = FeatureRefresh(spark, f"{tmp_path}/job")
    job.apply_by_month(raw_df.filter("txn_id < 2"))
    with pytest.raises(ValueError, match="with other rows"):
        job.apply_by_month(raw_df.filter("txn_id > 2"))
    job.apply_batch(raw_df.filter("txn_id >= 2"), date(2024, 1, 9))
    assert_rows_equal(job.features.read().select("total_transactions"), [(5,)])


def test_score_merge_is_idempotent_and_independent_of_batching(spark, tables, tmp_path):
    scores_df = read_table(spark, tables, "run_scores")
    runs_df = read_table(spark, tables, "score_runs")
    is_high_score = coalesce(scores_df.filed_score >= 400, lit(False))
    job = CurrentScores(spark, str(tmp_path))
    for batch_filter in (is_high_score, ~is_high_score, is_high_score):
        job.merge(scores_df.filter(batch_filter), runs_df)
    assert_matches_sql(
        job.scores.read().drop("previous_run_id", "previous_run_at"),
        tables,
        "current_scores",
    )
    expected_reasons = [
        ("unknown_run",),
        ("no_wallet",),
        ("no_score",),
        ("score_out_of_range",),
    ]
    assert_rows_equal(
        job.quarantine.read().select("reason").distinct(), expected_reasons
    )


def test_single_wallet_refresh_reads_small_fraction_of_history(spark, tmp_path):
    def create_raw_df(name: str, rows):
        return read_table(
            spark, write_table(tmp_path / name, "wallet_txns", rows), "wallet_txns"
        )

    row_count = 100_000
    job = FeatureRefresh(spark, f"{tmp_path}/job")
    job.apply_batch(
        create_raw_df(
            "first",
            [
                make_txn(n, f"w{n % 20_000}", "deposit", T0 + n)
                for n in range(row_count)
            ],
        ),
        date(2024, 1, 1),
    )
    with counted_reads(spark) as metrics:
        job.apply_batch(
            create_raw_df("second", [make_txn(row_count, "w7", "borrow", T0 + DAY)]),
            date(2024, 1, 2),
        )
    assert 0 < metrics.records < 0.05 * row_count
    assert_rows_equal(
        job.features.read()
        .filter("refreshes = 2")
        .select("wallet", "total_transactions"),
        [("w7", 6)],
    )
