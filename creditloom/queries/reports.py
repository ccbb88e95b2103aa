"""Reports on archived scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import reports
from creditloom.plans import reporting
from creditloom.sources.tables import read_table
from creditloom.storage.scratch import scratch_folder


def _readable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    score_runs, run_scores = (
        read_table(spark, tables_dir, name) for name in ("score_runs", "run_scores")
    )
    return reports.readable_runs(score_runs, run_scores)


def report_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the formatted value of every report placeholder for each run."""
    return reports.placeholder_values(_readable_runs(spark, tables_dir))


def report_class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the report's score range table for each run."""
    return reports.class_table(_readable_runs(spark, tables_dir))


def render_run_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the runs as CSV and JSON, then render every template for each archived run."""
    output_dir = scratch_folder(spark, "reporting")
    score_runs, run_scores, templates = (
        read_table(spark, tables_dir, name)
        for name in ("score_runs", "run_scores", "report_templates")
    )
    reporting.write_archive(score_runs, run_scores, f"{output_dir}/archive")
    return reporting.report_archive(
        spark, f"{output_dir}/archive", templates, f"{output_dir}/reports"
    )
