"""Writers and readers for the output files of a scoring run."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from creditloom.concurrency import run_concurrently
from creditloom.errors import NoDataError
from creditloom.operators import analysis
from creditloom.storage import files
from creditloom.storage.versions import VersionedFolder

SCORES_FOLDER = "scores"
ANALYSIS_FILE = "analysis.json"
CHARTS_FOLDER = "charts"

SCORES_SCHEMA = "wallet string, final_score int"
# These options round-trip any wallet string, including surrounding whitespace, quotes, commas and line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which the reader then drops when it is next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

ANALYSIS_SCHEMA = ", ".join(
    f"{section} struct<{', '.join(f'`{metric}`: double' for metric in metrics)}>"
    for section, metrics in analysis.DOCUMENT_KEYS.items()
)


def write_ranked_scores(scores: DataFrame, folder: str) -> None:
    """Write materialised `scores` as CSV files, sorted by descending score when read in filename order."""
    # The secondary sort on wallet splits a very common score across files and makes reruns deterministic.
    ranked = scores.select("wallet", "final_score").orderBy(
        desc("final_score"), "wallet"
    )
    ranked.write.options(**CSV_OPTIONS).csv(f"{folder}/{SCORES_FOLDER}")


def read_ranked_scores(spark: SparkSession, *folders: str) -> DataFrame:
    reader = spark.read.schema(SCORES_SCHEMA).options(**CSV_OPTIONS)
    scores = reader.csv([f"{folder}/{SCORES_FOLDER}" for folder in folders])
    # The CSV reader parses empty strings as null. Published wallets are never null, so restore the empty string.
    return scores.fillna({"wallet": ""})


def write_analysis(scores: DataFrame, score_column: str, folder: str) -> None:
    """Write the statistics, distribution and segments of `scores` as one JSON document."""
    row = analysis.analysis_document(scores, score_column).first()
    if row is None:
        raise NoDataError("there is no wallet to analyse")
    sections = {
        name: metrics
        for name, metrics in row.asDict(recursive=True).items()
        if metrics is not None
    }
    files.write_text(
        scores.sparkSession, f"{folder}/{ANALYSIS_FILE}", json.dumps(sections, indent=2)
    )


def read_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Read an analysis document as one row per metric: `section`, `metric` and `metric_value`."""
    reader = spark.read.schema(ANALYSIS_SCHEMA).options(multiLine=True, mode="FAILFAST")
    metric_structs = [
        struct(
            col(section).isNotNull().alias("is_present"),
            lit(section).alias("section"),
            lit(metric).alias("metric"),
            col(section)[metric].alias("metric_value"),
        )
        for section, metrics in analysis.DOCUMENT_KEYS.items()
        for metric in metrics
    ]
    document = reader.json(f"{folder}/{ANALYSIS_FILE}")
    return (
        document.select(inline(array(*metric_structs)))
        .filter("is_present")
        .drop("is_present")
    )


def write_chart_data(scores: DataFrame, score_column: str, folder: str) -> None:
    """Write CSV data for the histogram, the score range bar chart and both scatter plots of materialised `scores`."""
    charts = {
        "histogram": analysis.score_histogram(scores, score_column),
        "ranges": analysis.score_distribution(scores, score_column),
        "days_active": analysis.score_scatter(scores, score_column, "days_active"),
        "liquidation_count": analysis.score_scatter(
            scores, score_column, "liquidation_count"
        ),
    }

    def write_chart(name: str) -> None:
        charts[name].write.csv(f"{folder}/{CHARTS_FOLDER}/{name}", header=True)

    run_concurrently(scores.sparkSession, write_chart, list(charts))


def publish_ranked_scores(scores: DataFrame, output: str) -> DataFrame:
    """Publish the ranked scores as a new version of `output`, and read them back."""
    with VersionedFolder(scores.sparkSession, output).new_version() as folder:
        write_ranked_scores(scores, folder)
    return read_ranked_scores(scores.sparkSession, folder)


def publish_analysis(scores: DataFrame, score_column: str, output: str) -> DataFrame:
    """Publish the analysis document as a new version of `output`, and read it back."""
    with VersionedFolder(scores.sparkSession, output).new_version() as folder:
        write_analysis(scores, score_column, folder)
    return read_analysis(scores.sparkSession, folder)
