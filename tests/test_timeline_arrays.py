import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import udf

from creditloom.operators import timeline_arrays
from creditloom.operators.features import wallet_features
from creditloom.operators.ordered_groups import GROUP_LIMIT_SETTING
from creditloom.queries.inputs import home_transactions
from creditloom.session import settings_in_force
from creditloom.sources.tables import TRANSACTION_SCHEMA
from tests.support.compare import assert_matches_sql, assert_rows_equal

CONTENT_COLUMNS = ("action", "reserve", "amount")


@pytest.fixture
def many_transactions(monkeypatch):
    monkeypatch.setattr(timeline_arrays, "MANY_TRANSACTIONS", 0)


@pytest.fixture(scope="module")
def odd_transactions(spark):
    # Synthetic edge cases: tied timestamps around the epoch, nulls in every column except wallet, and extreme amounts.
    rng = random.Random(5)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        None,
        *(
            epoch + timedelta(seconds=x)
            for x in (-400_000, -1.5, 0, 299, 599, 90_000, 2_000_000)
        ),
    ]
    actions = [
        None,
        "deposit",
        "borrow",
        "repay",
        "redeemunderlying",
        "liquidationcall",
        "Dépôt",
    ]
    rows = []
    for wallet in range(300):
        amounts = [
            0.0,
            0.1,
            7.25,
            rng.random(),
            rng.choice([1.0, None, math.nan, math.inf, 1e200, -3.0]),
        ]
        for _ in range(rng.choice([1, 2, 5, 6, 40])):
            rows.append(
                (
                    f"w{wallet}",
                    *map(
                        rng.choice, (actions, [None, "DAI", "dai"], amounts, timestamps)
                    ),
                )
            )
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_large_table_features_use_one_shuffle_and_no_window(
    spark, tables, many_transactions, capsys
):
    features_df = wallet_features(home_transactions(spark, tables))
    features_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Window"), plan.count("Sort")) == (
        1,
        0,
        0,
    )
    assert_matches_sql(features_df, tables, "wallet_features")


def test_large_table_features_support_sliced_wallets(
    spark, tables, many_transactions, tiny_groups
):
    assert_matches_sql(
        wallet_features(home_transactions(spark, tables)), tables, "wallet_features"
    )


def test_array_and_window_implementations_match_on_edge_cases(
    odd_transactions, monkeypatch
):
    window_df = wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS)
    monkeypatch.setattr(timeline_arrays, "MANY_TRANSACTIONS", 0)
    array_df = wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS)
    assert array_df.dtypes == window_df.dtypes
    assert_rows_equal(array_df, list(map(tuple, window_df.collect())))


def test_array_and_window_implementations_match_on_custom_features(
    odd_transactions, monkeypatch, capsys
):
    custom_features = {
        "longest_gap": "max(gap_micros)",
        "rapid_repays": "avg(int(is_rapid)) FILTER (WHERE action = 'repay')",
        "days_with_repeats": "count(DISTINCT day) FILTER (WHERE repeats_action OR ends_cycle)",
        "typical_steadiness": "median(rolling_std)",
    }
    window_df = wallet_features(
        odd_transactions, tie_break=CONTENT_COLUMNS, added=custom_features
    )
    monkeypatch.setattr(timeline_arrays, "MANY_TRANSACTIONS", 0)
    array_df = wallet_features(
        odd_transactions, tie_break=CONTENT_COLUMNS, added=custom_features
    )
    array_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert_rows_equal(array_df, list(map(tuple, window_df.collect())))


def test_chunking_does_not_split_wallets(
    odd_transactions, many_transactions, monkeypatch
):
    expected = sorted(
        wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS).collect()
    )
    monkeypatch.setattr(timeline_arrays, "CHUNK_ROWS", 25)
    assert (
        sorted(wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS).collect())
        == expected
    )


def create_skewed_transactions_df(spark, epoch_seconds_expr: str):
    # Synthetic skewed data: two high-volume wallets, plus 50 wallets with eight transactions each.
    return spark.range(1200, numPartitions=2).selectExpr(
        "id AS txn_id",
        "if(id < 800, concat('busy', id % 2), concat('w', id % 50)) AS wallet",
        "array('deposit', 'borrow', 'repay')[pmod(hash(id), 3)] AS action",
        "array('DAI', 'WETH', NULL)[pmod(hash(id, 1), 3)] AS reserve",
        "double(pmod(hash(id, 2), 1000)) AS amount",
        f"timestamp_seconds({epoch_seconds_expr}) AS ts",
    )


def test_large_skewed_table_converts_each_amount_once(
    spark, many_transactions, tiny_groups
):
    conversion_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def convert(amount):
        conversion_count.add(1)
        return amount

    original_conf = spark.conf.getAll
    transactions_df = create_skewed_transactions_df(spark, "id * 100").withColumn(
        "amount", convert("amount")
    )
    assert len(wallet_features(transactions_df).collect()) == 52
    assert conversion_count.value == 1200
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("seconds", "limit"),
    [("pmod(hash(id, 3), 300) * 4000", 100), ("nullif(id * id, 0)", 8), ("id % 3", 30)],
    ids=["tied times", "slices shorter than a run", "floods within an instant"],
)
def test_sliced_and_unsliced_features_match_on_skewed_wallets(
    spark, monkeypatch, seconds, limit
):
    transactions_df = create_skewed_transactions_df(spark, seconds)
    unsliced_df = wallet_features(transactions_df)
    monkeypatch.setattr(timeline_arrays, "MANY_TRANSACTIONS", 0)
    with settings_in_force(spark, {GROUP_LIMIT_SETTING: limit}):
        sliced_df = wallet_features(transactions_df)
    assert sliced_df.dtypes == unsliced_df.dtypes
    assert_rows_equal(sliced_df, unsliced_df)


def test_sliced_array_and_window_implementations_match_on_edge_cases(
    spark, odd_transactions, monkeypatch
):
    with settings_in_force(spark, {GROUP_LIMIT_SETTING: 30}):
        window_df = wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS)
        monkeypatch.setattr(timeline_arrays, "MANY_TRANSACTIONS", 0)
        assert_rows_equal(
            wallet_features(odd_transactions, tie_break=CONTENT_COLUMNS), window_df
        )
