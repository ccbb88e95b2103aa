"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from creditloom import frames
from creditloom.operators.features import wallet_features
from creditloom.operators.rules import rule_scores
from creditloom.operators.score_history import scores_before_borrows
from creditloom.queries import features, history, ingest, scores
from creditloom.queries.inputs import home_transactions
from creditloom.sources.exports import export_transactions, load_exports
from creditloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, name_pattern: str) -> int:
    return len(re.findall(rf"(?m)^\(\d+\) \w*(?:{name_pattern})", plan))


def test_wallet_features_use_one_scan_and_one_shuffle(spark, tables, plan_of):
    plan = plan_of(wallet_features(home_transactions(spark, tables)))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 1)
    assert count_operators(plan, "Expand|Join|Python|ObjectHashAggregate") == 0
    assert "LessThanOrEqual(epoch_seconds,9223372036)" in plan
    assert "memo" not in plan


def test_rule_scores_skip_medians_and_rolling_stddev(spark, tables, plan_of):
    plan = plan_of(scores.rule_scores(spark, tables))
    assert count_operators(plan, "Exchange") == 1
    assert not re.search("collect_|percentile|amount_before", plan)


@pytest.mark.parametrize(
    "query",
    [
        features.wallet_activity_features,
        features.wallet_action_mix,
        features.wallet_calendar_features,
    ],
)
def test_order_independent_features_do_not_sort_or_read_amounts(
    spark, tables, plan_of, query
):
    plan = plan_of(query(spark, tables))
    assert count_operators(plan, "Sort|Window|Expand") == 0
    assert "action_data" not in plan


def test_exports_are_decoded_once_without_shuffle(spark, tables, plan_of):
    plan = plan_of(
        export_transactions(load_exports(read_table(spark, tables, "export_files")))
    )
    assert (count_operators(plan, "MapInArrow"), count_operators(plan, "Exchange")) == (
        1,
        0,
    )


def test_pre_borrow_scoring_uses_one_scan_and_one_shuffle(spark, tables, plan_of):
    plan = plan_of(history.score_before_each_borrow(spark, tables))
    assert (
        count_operators(plan, "Scan"),
        count_operators(plan, "Exchange"),
        count_operators(plan, "Join"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "operator", [wallet_features, rule_scores, scores_before_borrows]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tables, capsys, operator):
    result_df = operator(home_transactions(spark, tables))
    result_df.collect()
    result_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_pre_borrow_scoring_avoids_cross_joins_for_sliced_wallets(
    spark, tables, tiny_groups, plan_of
):
    plan = plan_of(history.score_before_each_borrow(spark, tables))
    assert count_operators(plan, "Cartesian|NestedLoop") == 0
    assert re.search(r"hashpartitioning\(wallet#\d+, _slice#", plan)


@pytest.mark.parametrize("operator", [wallet_features, scores_before_borrows])
def test_slicing_scans_source_three_times(spark, tables, tiny_groups, operator):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    transactions_df = home_transactions(spark, tables)
    operator(transactions_df.mapInArrow(count_rows, transactions_df.schema)).collect()
    assert rows_read.value == 3 * transactions_df.count()


def test_pre_borrow_scoring_scales_partitions_with_transaction_count(
    spark, larger_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 200)
    plan = plan_of(history.score_before_each_borrow(spark, larger_tables))
    (num_partitions,) = re.findall(
        r"hashpartitioning\(wallet#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        50 < home_transactions(spark, larger_tables).count() / int(num_partitions) < 800
    )


def test_ingest_summary_groups_ids_in_bounded_partitions(
    spark, tables, plan_of, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    plan = plan_of(ingest.daily_ingest_summary(spark, tables))
    num_partitions = frames.estimate_num_partitions(
        read_table(spark, tables, "wallet_txns").count()
    )
    assert (
        plan.count(f", {num_partitions}), REPARTITION_BY_NUM"),
        count_operators(plan, "Expand"),
    ) == (2, 0)


def test_regexp_replace_runs_only_on_amounts_with_invalid_characters(
    spark, tables, plan_of
):
    plan = plan_of(home_transactions(spark, tables))
    assert plan.count("ELSE regexp_replace(") == plan.count("regexp_replace(") == 1
