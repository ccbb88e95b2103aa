import csv
import json
from itertools import product

import pytest

from creditloom.errors import NoDataError
from creditloom.operators import analysis
from creditloom.operators.features import FEATURES
from creditloom.plans import publishing
from creditloom.queries import analysis as queries
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.odd_rows import EDGE_CASE_WALLETS


def create_scored_wallets_df(spark, scores):
    """Create a DataFrame with one row per score and every feature column set to that score."""
    scores_df = spark.createDataFrame([(score,) for score in scores], "score int")
    return scores_df.selectExpr(
        "score", *(f"double(score) AS {name}" for name in FEATURES)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.score_stats,
        queries.score_distribution,
        queries.low_score_profile,
        queries.high_score_profile,
        queries.score_histogram,
        queries.score_by_days_active,
        queries.score_by_liquidation_count,
        queries.score_range_profiles,
        queries.feature_score_correlations,
        queries.dataset_overview,
    ],
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), tables, query.__name__)


def test_ranked_scores_round_trip_through_csv(spark, tables):
    assert_matches_sql(
        queries.publish_ranked_scores(spark, tables), tables, "ranked_scores"
    )


def test_analysis_round_trips_through_json(spark, tables):
    assert_matches_sql(
        queries.publish_score_analysis(spark, tables), tables, "score_analysis"
    )


def test_score_files_are_standard_csv_sorted_by_score_descending(spark, tmp_path):
    scores = [(wallet, 100 * (i % 4)) for i, wallet in enumerate(EDGE_CASE_WALLETS)]
    publishing.write_ranked_scores(
        spark.createDataFrame(scores, publishing.SCORES_SCHEMA), str(tmp_path)
    )
    written_rows = []
    for path in sorted(tmp_path.glob("scores/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert header == ["wallet", "final_score"]
        written_rows += [(wallet, int(score)) for wallet, score in rows]
    assert written_rows == sorted(scores, key=lambda row: (-row[1], row[0]))


def test_arbitrary_wallet_strings_round_trip_through_csv(spark, tmp_path):
    alphabet = '",\\\n\r\t\0\ufeff #a'
    scores = [
        ("".join(chars), 1)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    ]
    scores.append(("long " * 100_000, 2))
    published_df = publishing.publish_ranked_scores(
        spark.createDataFrame(scores, publishing.SCORES_SCHEMA), str(tmp_path)
    )
    assert_rows_equal(published_df, scores)


def test_analysis_of_single_middle_segment_wallet(spark, tmp_path):
    publishing.write_analysis(
        create_scored_wallets_df(spark, [450]), "score", str(tmp_path)
    )
    document = json.loads((tmp_path / publishing.ANALYSIS_FILE).read_text())
    assert list(document) == ["score_stats", "score_distribution"]
    assert repr(document["score_stats"]) == repr(
        {"mean": 450.0, "median": 450.0, "std": None, "min": 450, "max": 450}
    )
    assert list(document["score_distribution"].values()) == [
        0,
        0,
        0,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert publishing.read_analysis(spark, str(tmp_path)).count() == 15


def test_histogram_of_identical_scores_spans_unit_range(spark):
    expected = [
        (i, 449.5 + i / 20, 449.5 + (i + 1) / 20, 2 if i == 10 else 0)
        for i in range(20)
    ]
    assert_rows_equal(
        analysis.score_histogram(create_scored_wallets_df(spark, [450, 450]), "score"),
        expected,
    )


def test_correlations_handle_extreme_and_constant_features(spark):
    wallets_df = create_scored_wallets_df(spark, [100, 200, 400]).selectExpr(
        "score", "-1e297 * score AS huge", "0.1D AS constant"
    )
    correlations_df = analysis.score_correlations(
        wallets_df, "score", ["huge", "constant"]
    )
    assert_rows_equal(correlations_df, [("huge", -1.0), ("constant", None)])


def test_reports_on_empty_input(spark, tmp_path):
    empty_df = create_scored_wallets_df(spark, [])
    assert_rows_equal(
        analysis.score_stats(empty_df, "score"), [(0, None, None, None, None, None)]
    )
    assert_rows_equal(
        analysis.score_distribution(empty_df, "score").select("wallets", "percentage"),
        [(0, 0.0)] * 10,
    )
    assert_rows_equal(
        analysis.score_correlations(empty_df, "score", FEATURES),
        [(name, None) for name in FEATURES],
    )
    assert_rows_equal(
        analysis.segment_profile(empty_df, "score", analysis.LOW_SEGMENT), []
    )
    assert_rows_equal(analysis.score_histogram(empty_df, "score"), [])
    with pytest.raises(NoDataError):
        publishing.publish_analysis(empty_df, "score", str(tmp_path))
