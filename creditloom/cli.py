"""Score wallets, keep scores current and write reports from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from creditloom.errors import CreditloomError
from creditloom.models.refiner import REFINER_KINDS
from creditloom.models.scoring import DEFAULT_SETTINGS, ModelSettings
from creditloom.plans import reporting
from creditloom.plans.publishing import CSV_OPTIONS
from creditloom.plans.reading import read_current_rows
from creditloom.plans.refresh import FeatureRefresh, backfill_monthly_scores
from creditloom.plans.scoring import ScoringJob
from creditloom.queries.catalogue import QUERIES
from creditloom.session import build_session
from creditloom.sources.export_folder import watch_export_folder
from creditloom.sources.history import clean_history
from creditloom.sources.tables import read_validated, read_table, watch_table
from creditloom.storage import files
from creditloom.streaming.bursts import BurstSessions
from creditloom.streaming.ingest import ExportIngest, FeedIngest, ReplayFilter
from creditloom.streaming.job import StreamJob
from creditloom.streaming.risk_engine import (
    BorrowTerms,
    LiveModelScores,
    RefittingModelScores,
)
from creditloom.streaming.sequences import LiveCycles, LiveRuleScores
from creditloom.streaming.totals import DailyActivity, RunningFeatures

log = logging.getLogger("creditloom")

AddCommand = Callable[..., argparse.ArgumentParser]

# Streaming jobs whose only input is the source stream.
PLAIN_STREAMS = {
    "exports": ExportIngest,
    "feed": FeedIngest,
    "drop-replays": ReplayFilter,
    "daily-activity": DailyActivity,
    "running-features": RunningFeatures,
    "rule-scores": LiveRuleScores,
    "bursts": BurstSessions,
    "cycles": LiveCycles,
}


def _read_transaction_history(spark: SparkSession, table_path: str) -> DataFrame:
    return clean_history(read_validated(spark, table_path, "wallet_txns"))


def _parse_feature_arg(text: str) -> tuple[str, str]:
    name, _, agg_expr = text.partition("=")
    if not name.isidentifier() or not agg_expr:
        raise argparse.ArgumentTypeError(f"expected NAME=AGGREGATE, not {text!r}")
    return name, agg_expr


def _parse_month_arg(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _add_score_command(add: AddCommand) -> None:
    parser = add(
        "score", help="score every wallet; a stopped run resumes when started again"
    )
    parser.set_defaults(run=_run_score)
    parser.add_argument("input", help="a file, folder or pattern of transactions")
    parser.add_argument(
        "output", help="the folder for stages, models and published runs"
    )
    parser.add_argument(
        "--format",
        choices=("exports", "history", "json-lines", "csv", "parquet", "orc"),
        default="exports",
        help="whole JSON documents (default), the raw history table, or a table with recognisable column names",
    )
    parser.add_argument(
        "--models",
        help="the `models` folder of an earlier run, to score with instead of fitting",
    )
    parser.add_argument(
        "--refiner", choices=(*REFINER_KINDS, "none"), default=DEFAULT_SETTINGS.refiner
    )
    parser.add_argument(
        "--contamination",
        type=float,
        default=DEFAULT_SETTINGS.contamination,
        help="the share to flag",
    )
    parser.add_argument(
        "--approximate-scaling",
        action="store_true",
        help="take quartiles from a one-pass sketch",
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    parser.add_argument(
        "--feature",
        type=_parse_feature_arg,
        action="append",
        default=[],
        metavar="NAME=AGGREGATE",
        help="add a feature in SQL",
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = ModelSettings(
        refiner=None if args.refiner == "none" else args.refiner,
        contamination=args.contamination,
        exact_scaling=not args.approximate_scaling,
        seed=args.seed,
    )
    job = ScoringJob(spark, args.output, settings, dict(args.feature), args.models)
    if args.format == "exports":
        run_dir = job.score_exports(args.input)
    elif args.format == "history":
        run_dir = job.score_history(args.input)
    else:
        events_df = spark.read.load(
            args.input,
            args.format.removesuffix("-lines"),
            header=True,
            primitivesAsString=True,
        )
        run_dir = job.score_events(events_df, job.describe_input(args.input))
    summary = job.summary().first()
    print(
        f"Scored {summary.wallets} wallets: mean {summary.mean_score:.1f}, {summary.min_score} to {summary.max_score}"
    )
    print(run_dir)


def _add_refresh_command(add: AddCommand) -> None:
    parser = add(
        "refresh",
        help="update the stored features and rule scores of the wallets that new rows touch",
    )
    parser.set_defaults(run=_run_refresh)
    parser.add_argument("input", help="new rows of the raw history table")
    parser.add_argument("output", help="the folder for the stored history and features")
    parser.add_argument(
        "--batch-date",
        type=date.fromisoformat,
        help="take the input as the one batch of this day; without it, each whole month of arrival is a batch",
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    job = FeatureRefresh(spark, args.output)
    raw_df = read_validated(spark, args.input, "wallet_txns")
    if args.batch_date:
        job.apply_batch(raw_df, args.batch_date)
    else:
        job.apply_by_month(raw_df)
    print(f"{job.features.read().count()} wallets are current")


def _add_backfill_command(add: AddCommand) -> None:
    parser = add(
        "backfill",
        help="store each wallet's rule score at the end of every month in which it was active",
    )
    parser.set_defaults(run=_run_backfill)
    parser.add_argument("input", help="the raw history table")
    parser.add_argument("output", help="the folder for the score history")
    parser.add_argument(
        "--month",
        type=_parse_month_arg,
        action="append",
        metavar="YYYY-MM",
        help="replace only this month",
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"{backfill_monthly_scores(_read_transaction_history(spark, args.input), args.output, args.month).count()} scores on file"
    )


def _add_report_command(add: AddCommand) -> None:
    parser = add("report", help="write the Markdown report of the latest scoring run")
    parser.set_defaults(run=_run_report)
    parser.add_argument("output", help="the output folder of the scoring run")
    parser.add_argument(
        "--template", help="a Markdown template to use instead of the built-in one"
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        reporting.report_latest_run(
            spark, args.output, args.template and files.read_text(spark, args.template)
        )
    )


def _add_report_archive_command(add: AddCommand) -> None:
    parser = add(
        "report-archive", help="render every template for every run of an archive"
    )
    parser.set_defaults(run=_run_report_archive)
    parser.add_argument(
        "archive",
        help="the output of scoring runs, or `scores` as CSV beside `analyses` as JSON",
    )
    parser.add_argument(
        "templates", help="a Parquet table of `template_name` and `body`"
    )
    parser.add_argument("output", help="the folder for the reports")


def _run_report_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    templates_df = read_validated(spark, args.templates, "report_templates")
    print(
        f"Wrote {reporting.report_archive(spark, args.archive, templates_df, args.output).count()} reports"
    )


def _add_stream_command(add: AddCommand) -> None:
    parser = add(
        "stream", help="keep a table current from the files that arrive in a folder"
    )
    parser.set_defaults(run=_run_stream)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    job_parsers = {}
    for name, job_cls in {
        **PLAIN_STREAMS,
        "model-scores": LiveModelScores,
        "borrow-terms": BorrowTerms,
    }.items():
        job_parser = job_parsers[name] = subparsers.add_parser(
            name, help=job_cls.__doc__.splitlines()[0]
        )
        job_parser.add_argument("input", help="the folder to watch")
        job_parser.add_argument(
            "output", help="the folder for the job's checkpoint and tables"
        )
        job_parser.add_argument(
            "--interval",
            help="keep running, with a batch every interval, such as '1 minute'",
        )
    job_parsers["model-scores"].add_argument(
        "--history", required=True, help="the raw history table to start from"
    )
    job_parsers["model-scores"].add_argument(
        "--refit-every",
        type=float,
        metavar="HOURS",
        help="refit the models this often, by the messages' arrival times",
    )
    job_parsers["borrow-terms"].add_argument(
        "--tables",
        required=True,
        help="the folder with the Parquet tables loan_terms, score_runs and run_scores",
    )
    job_parsers["borrow-terms"].add_argument(
        "--runs", help="the output of scoring runs, in place of the last two tables"
    )


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.job in PLAIN_STREAMS:
        return PLAIN_STREAMS[args.job](spark, args.output)
    if args.job == "borrow-terms":
        if args.runs:
            archive_dfs = reporting.read_archive(spark, args.runs)
        else:
            archive_dfs = (
                read_table(spark, args.tables, name)
                for name in ("score_runs", "run_scores")
            )
        return BorrowTerms(
            spark,
            args.output,
            *archive_dfs,
            read_table(spark, args.tables, "loan_terms"),
        )
    if args.refit_every is None:
        job = LiveModelScores(spark, args.output)
    else:
        job = RefittingModelScores(
            spark, args.output, timedelta(hours=args.refit_every)
        )
    job.prepare(_read_transaction_history(spark, args.history))
    return job


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_stream_job(spark, args)
    if isinstance(job, ExportIngest):
        stream_df = watch_export_folder(spark, args.input)
    else:
        stream_df = watch_table(spark, args.input, job.input_name)
    job.start(stream_df, args.interval).awaitTermination()


def _add_export_command(add: AddCommand) -> None:
    parser = add(
        "export", help="write the current rows of any job's table as plain files"
    )
    parser.set_defaults(run=_run_export)
    parser.add_argument(
        "table", help="the table's folder, such as live/scores or out/scored_wallets"
    )
    parser.add_argument("output", help="a new folder for the rows")
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json", "orc"), default="parquet"
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    options = CSV_OPTIONS if args.format == "csv" else {}
    read_current_rows(spark, args.table).write.save(args.output, args.format, **options)


def _add_query_command(add: AddCommand) -> None:
    parser = add(
        "query",
        help="run one named query over a folder of tables",
        epilog="\n".join(
            f"{name}: {query_func.__doc__}" for name, query_func in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=_run_query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "tables", help="the folder that holds each input as NAME.parquet"
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="creditloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    job_commands = (
        _add_score_command,
        _add_refresh_command,
        _add_backfill_command,
        _add_stream_command,
    )
    for add_command in (
        *job_commands,
        _add_report_command,
        _add_report_archive_command,
        _add_export_command,
        _add_query_command,
    ):
        add_command(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (CreditloomError, PySparkException, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
