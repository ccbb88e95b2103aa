import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditloom.errors import SchemaError
from creditloom.operators.features import FEATURES, feature_names, wallet_features
from creditloom.operators.rules import with_rule_score
from creditloom.queries import features as queries
from creditloom.queries.inputs import home_transactions
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_by_key
from tests.support.tables import DAY, T0, make_txn, write_table

EXAMPLE_TRANSACTIONS = [
    ("A", "deposit", T0, "2000000000000000000", "DAI"),
    ("A", "borrow", T0 + 100, "1000000000000000000", "USDC"),
    ("A", "repay", T0 + 200, "500000000000000000", "USDC"),
    ("A", "deposit", T0 + DAY, "3000000000000000000", "DAI"),
    ("A", "deposit", T0 + 2 * DAY, "1000000000000000000", "WETH"),
    ("A", "redeemunderlying", T0 + 5 * DAY + 3600, "1000000000000000000", "DAI"),
    ("A", "liquidationcall", T0 + 9 * DAY, "4000000000000000000", "WETH"),
    ("B", "deposit", T0 + DAY // 2, "1000000000000000000", "DAI"),
    ("C", "deposit", T0 + 3 * DAY, "-5000000000000000000", "DAI"),
    ("C", "borrow", T0 + 3 * DAY, "1.2.3", None),
    ("D", "borrow", T0, "1000000000000000000", "DAI"),
    ("D", None, T0 + 1, "1000000000000000000", "DAI"),
    ("E", "deposit", T0 + DAY - 1, "1000000000000000000", None),
    ("E", "borrow", T0 + DAY + 1, "", None),
]
# Each tuple holds the expected values for wallets A to E.
EXPECTED_FEATURES = {
    "total_transactions": (7, 1, 2, 1, 2),
    "unique_actions": (5, 1, 2, 1, 2),
    "days_active": (10, 1, 1, 1, 1),
    "avg_daily_transactions": (0.7, 1, 2, 1, 2),
    "total_volume": (12.5, 1, 5, 1, 1),
    "avg_transaction_size": (1.785714286, 1, 2.5, 1, 0.5),
    "median_transaction_size": (1, 1, 2.5, 1, 0.5),
    "volume_std": (1.286375491, 0, 3.535533906, 0, 0.7071067812),
    "volume_coefficient_variation": (0.7203702752, 0, 1.414213562, 0, 1.414213562),
    "deposit_ratio": (3 / 7, 1, 0.5, 0, 0.5),
    "borrow_ratio": (1 / 7, 0, 0.5, 1, 0.5),
    "repay_ratio": (1 / 7, 0, 0, 0, 0),
    "redeem_ratio": (1 / 7, 0, 0, 0, 0),
    "liquidation_ratio": (1 / 7, 0, 0, 0, 0),
    "deposit_to_borrow_ratio": (6, 1e10, 5e10, 0, 1e10),
    "repay_to_borrow_ratio": (0.5, 0, 0, 0, 0),
    "net_position": (5.5, 1, 5, -1, 1),
    "unique_reserves": (3, 1, 1, 1, 0),
    "reserve_concentration": (3 / 7, 1, 0.5, 1, 0),
    "unique_hours": (2, 1, 1, 1, 2),
    "unique_days_of_week": (4, 1, 1, 1, 2),
    "weekend_ratio": (3 / 7, 0, 0, 0, 0.5),
    "avg_interval_hours": (36, 0, 0, 0, 2 / 3600),
    "median_interval_hours": (23.97222222, 0, 0, 0, 2 / 3600),
    "interval_std": (39.3124356, 0, 0, 0, 0),
    "very_short_intervals": (1 / 3, 0, 1, 0, 1),
    "consecutive_same_actions": (1 / 6, 0, 0, 0, 0),
    "healthy_patterns": (0.2, 0, 0, 0, 0),
    "liquidation_count": (1, 0, 0, 0, 0),
    "liquidation_frequency": (0.1, 0, 0, 0, 0),
    "activity_consistency": (0.361123435, 0, 0, 0, 0),
    "volume_consistency": (0.4621602788, 0.5, 0.5, 0.5, 0.5),
    "base_score": (577.8422558, 491.6666667, 441.6666667, 331.6666667, 441.6666667),
}


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    rows = [make_txn(txn_id, *row) for txn_id, row in enumerate(EXAMPLE_TRANSACTIONS)]
    return home_transactions(
        spark,
        write_table(tmp_path_factory.mktemp("example"), "wallet_txns", rows[::-1]),
    )


def test_features_and_rule_score_match_worked_example(worked_example):
    features_by_wallet = collect_by_key(
        with_rule_score(wallet_features(worked_example))
    )
    assert list(EXPECTED_FEATURES) == [*FEATURES, "base_score"]
    for name, expected in EXPECTED_FEATURES.items():
        assert tuple(
            features_by_wallet[wallet][name] for wallet in "ABCDE"
        ) == pytest.approx(expected, rel=1e-8), name


@pytest.mark.parametrize(
    "query",
    [
        queries.wallet_features,
        queries.wallet_activity_features,
        queries.wallet_volume_features,
        queries.wallet_action_mix,
        queries.wallet_position_features,
        queries.wallet_reserve_features,
        queries.wallet_calendar_features,
        queries.wallet_interval_features,
        queries.wallet_sequence_features,
        queries.wallet_activity_consistency,
        queries.wallet_volume_consistency,
        queries.wallet_reserve_positions,
        queries.transaction_evidence,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


@pytest.mark.parametrize(
    "query",
    [
        queries.wallet_features,
        queries.wallet_volume_features,
        queries.transaction_evidence,
    ],
)
def test_query_matches_reference_sql_when_wallet_groups_are_split(
    spark, tables, tiny_groups, query
):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


def test_features_do_not_depend_on_row_order_or_partitioning(spark, tables):
    shuffled_df = (
        home_transactions(spark, tables)
        .repartition(7)
        .sortWithinPartitions(F.hash("txn_id"))
    )
    assert_matches_sql(wallet_features(shuffled_df), tables, "wallet_features")


def test_stddev_handles_amounts_whose_squares_overflow(spark, tmp_path):
    raw_amounts = ["1", "7" * 200, "5", "3" * 300, "0"]
    rows = [
        make_txn(i, "w", "deposit", T0 + i, amount)
        for i, amount in enumerate(raw_amounts)
    ]
    data_dir = write_table(tmp_path, "wallet_txns", rows)
    expected_stddev = statistics.stdev(float(amount) / 1e18 for amount in raw_amounts)
    assert_rows_equal(
        queries.wallet_volume_features(spark, data_dir).select("volume_std"),
        [(expected_stddev,)],
    )
    assert_rows_equal(
        queries.transaction_evidence(spark, data_dir).select("rolling_std"),
        [(None,)] * 4 + [(expected_stddev,)],
    )


def test_custom_features_can_use_signals_and_are_cleaned_like_builtin_features(
    worked_example,
):
    custom_features = {
        "largest": F.max("amount"),
        "longest_gap": "max(gap_micros) / 1e6",
    }
    features_df = wallet_features(worked_example, names=[], added=custom_features)
    assert_rows_equal(
        features_df.filter("wallet < 'C'"),
        [("A", 4.0, 4.0 * DAY - 3600), ("B", 1.0, 0.0)],
    )


def test_custom_feature_cannot_override_builtin_feature(worked_example):
    with pytest.raises(SchemaError, match="days_active"):
        wallet_features(worked_example, added={"days_active": "count(*)"})


def test_feature_table_must_be_complete_and_numeric(worked_example):
    features_df = wallet_features(worked_example)
    assert feature_names(features_df.withColumn("more", lit(1))) == [*FEATURES, "more"]
    with pytest.raises(SchemaError, match="lacks net_position"):
        feature_names(features_df.drop("net_position"))
    with pytest.raises(SchemaError, match="numeric: note"):
        feature_names(features_df.withColumn("note", lit("text")))
