"""Command-line interface for running batch jobs, streaming jobs and named reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.classifiers import MAX_TREE_ROWS
from tablewright.plans.bills.reports import run_tip_summary
from tablewright.plans.catalog import find_queries
from tablewright.plans.credit.encoding import run_model_matrix
from tablewright.plans.credit.risk import run_credit_risk
from tablewright.plans.feeds.movies import run_genre_indicators
from tablewright.plans.feeds.pages import run_bank_closings
from tablewright.plans.macro.figures import run_long_format
from tablewright.plans.passengers.exploration import run_exploration
from tablewright.plans.purchases.history import run_cohort_activity
from tablewright.plans.purchases.log import analyze_log_folder, run_log_ingest
from tablewright.plans.readings.timeline import run_utc_timeline
from tablewright.plans.stocks.calendars import run_moving_averages
from tablewright.plans.stocks.returns import run_index_fit
from tablewright.session import build_session
from tablewright.sources.outputs import QUARANTINE, OutputFolder
from tablewright.sources.tables import read_csv_table, read_input
from tablewright.sources.text import read_files, read_lines
from tablewright.streaming.jobs import FileStreamSource
from tablewright.streaming.purchases import count_rows_per_customer, keep_customer_days
from tablewright.streaming.sensors import keep_sensor_sums

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Jobs that read typed tables: command -> (job, input table names).
TABLE_JOBS = {
    "tip-summary": (run_tip_summary, ["bills"]),
    "index-fit": (run_index_fit, ["stock_closes", "index_closes"]),
    "moving-averages": (run_moving_averages, ["stock_closes"]),
    "macro-long-format": (run_long_format, ["macro_quarters"]),
    "explore-passengers": (run_exploration, ["passengers"]),
    "cohort-activity": (run_cohort_activity, ["purchases"]),
    "utc-timeline": (run_utc_timeline, ["readings"]),
}
# Jobs that read raw files: command -> (job, reader).
FILE_JOBS = {
    "load-purchase-log": (run_log_ingest, read_lines),
    "movie-genres": (run_genre_indicators, read_lines),
    "bank-closings": (run_bank_closings, read_files),
}
STREAMING_JOBS = {
    "stream-customer-counts": count_rows_per_customer,
    "stream-customer-days": keep_customer_days,
    "stream-sensor-sums": keep_sensor_sums,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {_get_help_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = build_session(f"tablewright {args.command}", args.master)
    try:
        args.run(spark, args).show()
    except (AnalysisException, FileExistsError) as error:
        # These are usage errors: a missing path or column, or an output directory already in use.
        raise SystemExit(f"tablewright: {str(error).splitlines()[0]}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tablewright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the reports that 'report' can run.")

    def add_command(
        name: str, summary: str, handler: Callable, *inputs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for input_name in inputs:
            subparser.add_argument(input_name)
        subparser.add_argument("output", help="folder to write to")
        subparser.set_defaults(run=handler)
        return subparser

    def add_format_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )

    add_command(
        "report", "Run a report on a folder of tables.", _run_report, "name", "data_dir"
    )
    analysis_parser = add_command(
        "purchase-analysis",
        _get_help_summary(analyze_log_folder),
        _run_analysis,
        "logs",
    )
    analysis_parser.add_argument(
        "--as-of", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    risk_parser = add_command(
        "credit-risk", _get_help_summary(run_credit_risk), _run_credit_risk, "records"
    )
    add_format_option(risk_parser)
    risk_parser.add_argument(
        "--max-tree-rows",
        type=int,
        default=MAX_TREE_ROWS,
        help="most rows for an unpruned tree",
    )
    add_command(
        "model-matrix",
        _get_help_summary(run_model_matrix),
        _run_model_matrix,
        "records",
    )
    for name, (job, tables) in TABLE_JOBS.items():
        subparser = add_command(name, _get_help_summary(job), _run_table_job, *tables)
        add_format_option(subparser)
        subparser.add_argument(
            "--infer-types", action="store_true", help="ignore the declared types"
        )
        subparser.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether CSV fields may hold line ends, which takes one task per file",
        )
    for name, (job, _) in FILE_JOBS.items():
        add_command(name, _get_help_summary(job), _run_file_job, "files")
    for name, job in STREAMING_JOBS.items():
        subparser = add_command(
            name, _get_help_summary(job), _run_streaming_job, "arrivals"
        )
        subparser.add_argument(
            "--every", metavar="INTERVAL", help="keep watching, e.g. '1 minute'"
        )
    return parser


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "'")


def _run_report(spark: SparkSession, args: Arguments) -> DataFrame:
    queries = find_queries()
    if args.name not in queries:
        raise SystemExit(
            f"tablewright: no report {args.name!r}; see 'tablewright list'"
        )
    return OutputFolder(args.output).write(
        args.name, queries[args.name](spark, args.data_dir)
    )


def _run_analysis(spark: SparkSession, args: Arguments) -> DataFrame:
    return analyze_log_folder(spark, args.logs, args.as_of, args.output)


def _run_credit_risk(spark: SparkSession, args: Arguments) -> DataFrame:
    source = args.records if args.format == "csv" else spark.read.parquet(args.records)
    return run_credit_risk(spark, source, OutputFolder(args.output), args.max_tree_rows)


def _run_model_matrix(spark: SparkSession, args: Arguments) -> DataFrame:
    return run_model_matrix(spark.read.parquet(args.records), OutputFolder(args.output))


def _run_table_job(spark: SparkSession, args: Arguments) -> DataFrame:
    job, tables = TABLE_JOBS[args.command]
    output = OutputFolder(args.output)

    def read_table(table: str) -> DataFrame:
        path = getattr(args, table)
        if args.format == "parquet":
            return read_input(spark, path, table)
        valid_df, rejected_df = read_csv_table(
            spark, path, table, infer_types=args.infer_types, multi_line=args.multi_line
        )
        quarantine_table = f"{QUARANTINE}/{table}"
        if rejected_count := output.write(quarantine_table, rejected_df).count():
            logger.warning(
                "%d records were rejected; see %s",
                rejected_count,
                output.path(quarantine_table),
            )
        return valid_df

    return job(*map(read_table, tables), output)


def _run_file_job(spark: SparkSession, args: Arguments) -> DataFrame:
    job, reader = FILE_JOBS[args.command]
    return job(reader(spark, args.files), OutputFolder(args.output))


def _run_streaming_job(spark: SparkSession, args: Arguments) -> DataFrame:
    source = FileStreamSource(args.arrivals, interval=args.every)
    return STREAMING_JOBS[args.command](spark, source, args.output).finish()
