import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id
from creditloom.operators.features import wallet_features
from creditloom.operators.signals import HEALTHY_CYCLE
from creditloom.queries.sql import render_statement
from creditloom.sources.tables import read_table, watch_table
from creditloom.streaming import totals
from creditloom.streaming.bursts import BurstSessions
from creditloom.streaming.sequences import LiveCycles, LiveRuleScores
from creditloom.streaming.totals import DailyActivity, RunningFeatures
from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    score_in_sql,
)
from tests.support.reads import counted_reads
from tests.support.stops import Stopped, stop
from tests.support.tables import DAY, T0, make_daily_history, make_txn, utc, write_table


def run_with_injected_failures(job_factory, tables_dir: str, work_dir: Path):
    """Run a job on randomly ordered input in two micro-batches, injecting two failures into the second.

    The job first fails just before its final write, then just after it, before Spark commits the batch.
    """
    job = job_factory(f"{work_dir}/job")
    table = pq.read_table(f"{tables_dir}/{job.input_name}.parquet")
    shuffled = table.take(random.Random(7).sample(range(len(table)), len(table)))
    (work_dir / "inbox").mkdir()
    stream_df = watch_table(job.spark, f"{work_dir}/inbox", job.input_name)

    pq.write_table(
        shuffled[: len(table) * 4 // 5], work_dir / "inbox" / "early.parquet"
    )
    job.catch_up(stream_df)
    pq.write_table(shuffled[len(table) * 4 // 5 :], work_dir / "inbox" / "late.parquet")

    def apply_batch_then_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise Stopped

    pre_write_failure_job = job_factory(f"{work_dir}/job")
    post_write_failure_job = job_factory(f"{work_dir}/job")
    pre_write_failure_job.table.new_version, post_write_failure_job.apply_batch = (
        stop,
        apply_batch_then_fail,
    )
    for failing_job in (pre_write_failure_job, post_write_failure_job):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            failing_job.catch_up(stream_df)
    restarted_job = job_factory(f"{work_dir}/job")
    restarted_job.catch_up(stream_df)
    return restarted_job


def process_next_batch(job, work_dir: Path, *rows: dict):
    """Write a batch of transactions to the input directory, process it and return the job's result."""
    write_table(work_dir / "inbox" / str(rows[0]["txn_id"]), "wallet_txns", rows)
    return job.catch_up(watch_table(job.spark, f"{work_dir}/inbox/*", "wallet_txns"))


def expected_feed_wallet_scores(tables_dir: str) -> list[dict]:
    """Compute rule scores over the merged history for wallets with at least one feed transaction."""
    merged_rows = brute_force.expected_merged_transactions(
        tables_dir, run_sql(tables_dir, render_statement("distinct_transactions"))[1]
    )
    feed_wallets = {row[1] for row in merged_rows if row[6] != "kept"}
    return score_in_sql([row[:6] for row in merged_rows if row[1] in feed_wallets])


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (DailyActivity, "daily_activity"),
        (RunningFeatures, "running_features"),
        (BurstSessions, "burst_sessions"),
        (LiveRuleScores, "segmented_rule_scores"),
        (LiveCycles, "healthy_cycles"),
    ],
)
def test_stream_matches_sql_with_out_of_order_rows_failures_and_sliced_wallets(
    spark, tables, tmp_path, tiny_groups, kind, sql
):
    assert_matches_sql(
        run_with_injected_failures(
            lambda job_dir: kind(spark, job_dir), tables, tmp_path
        ).result(),
        tables,
        sql,
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = BurstSessions(spark, f"{tmp_path}/job")
    sessions_df = process_next_batch(
        job,
        tmp_path,
        *(
            make_txn(second, "w", "deposit", T0 + second)
            for second in (0, 10, 310, 320)
        ),
    )
    assert_rows_equal(
        sessions_df.select("transactions", "unique_actions"), [(2, 1), (2, 1)]
    )
    merged_df = process_next_batch(job, tmp_path, make_txn(11, "w", "borrow", T0 + 11))
    assert_rows_equal(merged_df.select("transactions", "unique_actions"), [(5, 2)])


def test_late_rows_complete_then_invalidate_multi_month_cycle(spark, tmp_path):
    job = LiveCycles(spark, f"{tmp_path}/job")
    assert (
        process_next_batch(
            job,
            tmp_path,
            make_txn(1, "w", "deposit", T0),
            make_txn(2, "w", "repay", T0 + 90 * DAY),
        ).count()
        == 0
    )
    assert (
        process_next_batch(
            job, tmp_path, make_txn(3, "w", "borrow", T0 + 60 * DAY)
        ).count()
        == 1
    )
    assert (
        process_next_batch(
            job, tmp_path, make_txn(4, "w", "transfer", T0 + 30 * DAY)
        ).count()
        == 0
    )


@pytest.mark.parametrize("kind", [LiveRuleScores, LiveCycles, BurstSessions])
def test_single_row_batch_reads_small_fraction_of_history(spark, tmp_path, kind):
    wallet_count, row_count = 20_000, 100_000
    job = kind(spark, f"{tmp_path}/job")
    process_next_batch(
        job,
        tmp_path,
        *(
            make_txn(
                n, f"w{n % wallet_count}", HEALTHY_CYCLE[n // wallet_count % 3], T0 + n
            )
            for n in range(row_count)
        ),
    )
    with counted_reads(spark) as metrics:
        process_next_batch(job, tmp_path, make_txn(row_count, "w7", "repay", T0 + 8))
    assert 0 < metrics.records < 0.05 * row_count


def rows_shuffled_per_transaction(job, work_dir: Path) -> float:
    with counted_reads(job.spark) as metrics:
        process_next_batch(job, work_dir, *make_daily_history(6000))
    return metrics.shuffled / 6000


def test_cycle_detection_does_not_store_amounts_or_reserves(spark, tmp_path):
    job = LiveCycles(spark, f"{tmp_path}/job")
    assert process_next_batch(job, tmp_path, *make_daily_history(300)).count() == 100
    stored_df = spark.read.parquet(job.history.transactions.latest().path)
    assert stored_df.count() == 300
    assert not {"amount", "reserve"} & set(stored_df.columns)


@pytest.mark.parametrize(
    ("kind", "groups"), [(DailyActivity, 600), (RunningFeatures, 100)]
)
def test_state_partition_count_scales_with_history_and_survives_restart(
    spark, tmp_path, monkeypatch, kind, groups
):
    monkeypatch.setattr(totals, "ROWS_PER_STATE_PARTITION", 50)
    assert (
        process_next_batch(
            kind(spark, f"{tmp_path}/job", expected_rows=600),
            tmp_path,
            *make_daily_history(600),
        ).count()
        == groups
    )
    assert (
        process_next_batch(
            kind(spark, f"{tmp_path}/job"), tmp_path, make_txn(600, "w7", "repay", T0)
        ).count()
        == groups
    )
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{tmp_path}/job/checkpoint"
    )
    assert (
        state_metadata_df.first()["numPartitions"],
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == (12, "8")


def test_backlog_is_aggregated_in_small_input_splits(spark, tmp_path, monkeypatch):
    backlog_table = pq.read_table(
        f"{write_table(tmp_path, 'wallet_txns', make_daily_history(6000))}/wallet_txns.parquet"
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        backlog_table, tmp_path / "inbox" / "backlog.parquet", row_group_size=500
    )
    monkeypatch.setattr(
        totals,
        "BYTES_PER_TASK",
        (tmp_path / "inbox" / "backlog.parquet").stat().st_size // 4,
    )
    stream_df = watch_table(spark, f"{tmp_path}/inbox", "wallet_txns")
    keyed_by_partition_df = stream_df.withColumn(
        "user_wallet", spark_partition_id().cast("string")
    )
    features_df = RunningFeatures(spark, f"{tmp_path}/job").catch_up(
        keyed_by_partition_df
    )
    partition_sizes = [row["total_transactions"] for row in features_df.collect()]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) <= 2500
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
