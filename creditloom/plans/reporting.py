"""Jobs that render Markdown reports for the latest scoring run or an archive of runs."""

import json
import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.functions.score_ranges import CLASSIFICATIONS, RANGE_NAMES
from creditloom.functions.times import utc_date
from creditloom.operators import reports
from creditloom.plans import publishing, scoring
from creditloom.sources.tables import TABLE_SCHEMAS
from creditloom.storage import files
from creditloom.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


def write_archive(
    score_runs: DataFrame, run_scores: DataFrame, archive_dir: str
) -> None:
    """Write runs to a new archive directory, with scores as CSV and analyses as JSON Lines."""
    scores = run_scores.select("run_id", "wallet", "filed_score")
    scores.write.options(**publishing.CSV_OPTIONS).csv(f"{archive_dir}/scores")
    score_runs.select("run_id", "run_at", "analysis_json").write.json(
        f"{archive_dir}/analyses"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read `score_runs` and `run_scores` from an archive directory or a scoring job's output directory."""
    job = scoring.ScoringJob(spark, archive_dir)
    if job.published.next_number():
        return job.archive()
    score_runs = spark.read.schema(TABLE_SCHEMAS["score_runs"]).json(
        f"{archive_dir}/analyses"
    )
    run_scores = (
        spark.read.schema(TABLE_SCHEMAS["run_scores"])
        .options(**publishing.CSV_OPTIONS)
        .csv(f"{archive_dir}/scores")
    )
    return score_runs, run_scores


def report_archive(
    spark: SparkSession, archive_dir: str, templates: DataFrame, output_dir: str
) -> DataFrame:
    """Render every template for every archived run, and return the saved reports.

    The new version of `output_dir` contains `reports`, sorted within each file by run and template, and
    `unreadable_runs`, which lists the skipped runs.
    """
    score_runs, run_scores = read_archive(spark, archive_dir)
    rendered = reports.render_reports(
        reports.readable_runs(score_runs, run_scores), templates
    )
    with VersionedFolder(spark, output_dir).new_version() as version_dir:
        reports.unreadable_runs(score_runs).write.parquet(
            f"{version_dir}/unreadable_runs"
        )
        rendered.sortWithinPartitions("run_id", "template_name").write.parquet(
            f"{version_dir}/reports"
        )
    if skipped_count := spark.read.parquet(f"{version_dir}/unreadable_runs").count():
        log.warning(
            "%d runs have no readable analysis; see %s/unreadable_runs",
            skipped_count,
            version_dir,
        )
    return spark.read.schema(rendered.schema).parquet(f"{version_dir}/reports")


def default_template() -> str:
    range_lines = [
        f"| {name} | {reports.TO_BE_FILLED} | {reports.TO_BE_FILLED} | {classification} |"
        for name, classification in zip(RANGE_NAMES, CLASSIFICATIONS, strict=True)
    ]
    template = (
        resources.files(__package__)
        .joinpath("report_template.md")
        .read_text(encoding="utf-8")
    )
    return template.replace("[RANGE_LINES]", "\n".join(range_lines))


def _run_placeholder_values(spark: SparkSession, run_dir: str) -> dict[str, str]:
    """Return the placeholder values that are available for published runs but not archived ones."""
    overview = spark.read.parquet(f"{run_dir}/{scoring.OVERVIEW_FOLDER}")
    overview = overview.withColumns(
        {name: utc_date(col(name)) for name in ("first_ts", "last_ts")}
    ).first()
    top_features = json.loads(
        files.read_text(spark, f"{run_dir}/{scoring.TOP_FEATURES_FILE}")
    )
    ranking = [
        f"{rank}. `{name}` ({importance:.1%})"
        for rank, (name, importance) in enumerate(top_features.items(), 1)
    ]
    return {
        "OVERVIEW_TXN_PERIOD": f"{overview['first_ts']} to {overview['last_ts']}",
        "OVERVIEW_TOTAL_TXNS": str(overview["total_transactions"]),
        "OVERVIEW_AVG_TXNS": f"{overview['avg_transactions_per_wallet']:.1f}",
        "TOP_FEATURES": "\n".join(ranking) or "No refining model was used.",
    }


def report_latest_run(
    spark: SparkSession, output_dir: str, template: str | None = None
) -> str:
    """Write the report for the latest run published in a scoring job's `output_dir`, and return its path."""
    run = scoring.ScoringJob(spark, output_dir).published.latest()
    analysis_path = f"{run.path}/{publishing.ANALYSIS_FILE}"
    run_columns = {
        "run_id": lit(run.number),
        "run_at": lit(files.modified_at(spark, analysis_path)),
    }
    analysis = (
        spark.read.text(analysis_path, wholetext=True)
        .toDF("analysis_json")
        .withColumns(run_columns)
    )
    runs = reports.readable_runs(
        analysis,
        publishing.read_ranked_scores(spark, run.path).withColumns(run_columns),
    )
    templates = spark.createDataFrame(
        [("report", template or default_template())], TABLE_SCHEMAS["report_templates"]
    )
    report = reports.render_reports(
        runs, templates, _run_placeholder_values(spark, run.path)
    ).first()["report"]
    with VersionedFolder(spark, f"{output_dir}/reports").new_version() as version_dir:
        files.write_text(spark, f"{version_dir}/report.md", report)
    return f"{version_dir}/report.md"
