import pytest

from creditloom.operators.rules import RULE_FEATURES, top_bot_wallets, with_rule_score
from creditloom.queries import scores as queries
from tests.support.compare import assert_matches_sql, assert_rows_equal

RESCORING_QUERIES = [
    queries.token_unit_rule_scores,
    queries.deduplicated_rule_scores,
    queries.multi_protocol_rule_scores,
]


@pytest.mark.parametrize(
    "query",
    [
        queries.rule_scores,
        queries.rule_score_rewards,
        queries.rule_score_penalties,
        queries.score_reasons,
        queries.top_bot_wallets,
        queries.debt_by_loan_terms,
        *RESCORING_QUERIES,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


@pytest.mark.parametrize("query", RESCORING_QUERIES)
def test_query_matches_reference_sql_with_sliced_wallets(
    spark, tables, tiny_groups, query
):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


def test_scores_round_half_to_even_despite_floating_point_error(spark):
    # With all other features set to 0, the score is 480 + 80 * activity_consistency.
    expected_scores = {
        480.5: 480,
        481.5: 482,
        480.5 + 1e-10: 480,
        481.5 - 1e-10: 482,
        480.500001: 481,
        -5.0: 0,
    }
    rows = [(raw_score, (raw_score - 480) / 80) for raw_score in expected_scores]
    features_df = spark.createDataFrame(
        rows, "target double, activity_consistency double"
    )
    zero_exprs = [
        f"0D AS {name}" for name in RULE_FEATURES if name != "activity_consistency"
    ]
    assert_rows_equal(
        with_rule_score(features_df.selectExpr("*", *zero_exprs)).select(
            "target", "rule_score"
        ),
        expected_scores.items(),
    )


def test_bots_are_ranked_by_exact_fractions(spark):
    # The two ratios are equal in double precision, which would rank the larger wallet first.
    n = 10**11
    totals_df = spark.createDataFrame(
        [("smaller", n + 1, 0, n + 1), ("larger", n + 2, 0, n + 2)],
        "wallet string, repeats bigint, rapid_gaps bigint, transactions bigint",
    )
    scores_df = totals_df.selectExpr(
        "*",
        "0D AS consecutive_same_actions",
        "0D AS very_short_intervals",
        "0 AS rule_score",
    )
    assert_rows_equal(
        top_bot_wallets(scores_df).select("bot_rank", "wallet"),
        [(1, "smaller"), (2, "larger")],
    )
