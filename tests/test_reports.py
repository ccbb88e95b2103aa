import json

from creditloom.functions.score_ranges import RANGE_NAMES
from creditloom.operators import reports
from creditloom.queries import reports as queries
from creditloom.sources.tables import TABLE_SCHEMAS, read_table
from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import utc


def test_placeholder_values(spark, tables):
    expected = [
        (run.run_id, *value)
        for run in brute_force.runs(tables)
        for value in run.values().items()
    ]
    assert_rows_equal(queries.report_values(spark, tables), expected)


def test_class_table(spark, tables):
    expected = [
        (run.run_id, name, *row)
        for run in brute_force.runs(tables)
        for name, row in run.classes().items()
    ]
    assert_rows_equal(queries.report_class_table(spark, tables), expected)


def test_renders_reports_from_archive_files(spark, tables):
    expected = [
        (run.run_id, template["template_name"], run.report(template["body"]))
        for run in brute_force.runs(tables)
        for template in brute_force.read_rows(tables, "report_templates")
    ]
    assert_rows_equal(queries.render_run_reports(spark, tables), expected)


def test_lists_runs_with_missing_or_unreadable_analysis(spark, tables):
    readable_run_ids = {run.run_id for run in brute_force.runs(tables)}
    expected = [
        (
            row["run_id"],
            row["run_at"],
            "missing" if row["analysis_json"] is None else "unreadable",
        )
        for row in brute_force.read_rows(tables, "score_runs")
        if row["run_id"] not in readable_run_ids
    ]
    assert_rows_equal(
        reports.unreadable_runs(read_table(spark, tables, "score_runs")), expected
    )


def test_rendered_report_matches_expected_text(spark):
    analysis = {
        "score_stats": {
            "mean": 506.84501000857875,
            "median": 492.0,
            "std": 123.02129310425762,
            "min": 0,
            "max": 771,
        },
        "score_distribution": dict(
            zip(RANGE_NAMES, [27, 50, 101, 242, 1544, 619, 770, 144, 0, 0], strict=True)
        ),
        "high_score_behavior": {
            "avg_deposit_to_borrow_ratio": 650358688402.8848,
            "avg_healthy_patterns": 0.050525,
        },
    }
    template = (
        "[GENERATED_ON]: [STATS_MEAN_SCORE], [STATS_MEDIAN_SCORE], [STATS_STD_DEV], [STATS_SCORE_RANGE]\n"
        "| 400-500 | [TBF] | [TBF]% | Average |\n"
        "[LOW_SCORE_COUNT] [HIGH_SCORE_DEPOSIT_RATIO] [HIGH_SCORE_HEALTHY_PATTERNS] [UNKNOWN]"
    )
    run = (1, utc(2024, 3, 10, 2, 30), json.dumps(analysis))
    score_runs_df = spark.createDataFrame([run], TABLE_SCHEMAS["score_runs"])
    readable_runs_df = reports.readable_runs(
        score_runs_df, spark.range(3497).selectExpr("1L AS run_id")
    )
    rendered_df = reports.render_reports(
        readable_runs_df,
        spark.createDataFrame([("t", template)], TABLE_SCHEMAS["report_templates"]),
    )
    assert rendered_df.first()["report"] == (
        "2024-03-10 02:30:00: 506.8, 492, 123.0, 0 - 771\n"
        "| 400-500     | 1544  | 44.2%      | Average        |\n"
        "N/A 650,358,688,403 5.1% [UNKNOWN]"
    )
