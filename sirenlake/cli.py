"""Emergency dispatch analytics on Apache Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from sirenlake.models.response import SlowResponseModel
from sirenlake.operators.headers import describe_columns, normalize_column_names
from sirenlake.operators.profiling import blank_profile
from sirenlake.plans.cleaning.jobs import RESPONSE_REPORTS, SavedCleanTable
from sirenlake.plans.exports.jobs import (
    clean_csv_folder,
    clean_csv_folder_by_name,
    report_on_raw_folder,
)
from sirenlake.plans.registry import TOPICS, all_queries, get_topic_queries
from sirenlake.schema import FEED_SCHEMA, INCIDENT_SCHEMA
from sirenlake.session import build_session
from sirenlake.sources.catalog import register_raw_folder, use_database
from sirenlake.sources.csv_exports import read_csv_by_header
from sirenlake.sources.landing import landing_report
from sirenlake.sources.parquet import read_parquet
from sirenlake.sources.upload import list_folder, upload_files
from sirenlake.streaming.alerts import OverdueAlertsJob
from sirenlake.streaming.bursts import CallBurstsJob
from sirenlake.streaming.cleaning import CleaningJob, FolderLoadJob, watch_csv_folder
from sirenlake.streaming.incidents import CurrentIncidentsJob
from sirenlake.streaming.ingest import FeedHealthJob, IngestJob, PredictionJob
from sirenlake.streaming.outcomes import PredictionOutcomesJob
from sirenlake.streaming.sources import (
    default_batch_bytes,
    replay_feed,
    stream_kafka,
    stream_parquet,
)
from sirenlake.streaming.summary import ResponseSummaryJob
from sirenlake.streaming.windows import HourlyCountsJob, SlidingSlowRateJob

STREAM_JOBS = {
    "cleaning": CleaningJob,
    "folder-load": FolderLoadJob,
    "ingest": IngestJob,
    "health": FeedHealthJob,
    "incidents": CurrentIncidentsJob,
    "counts": HourlyCountsJob,
    "slow-rate": SlidingSlowRateJob,
    "bursts": CallBurstsJob,
    "alerts": OverdueAlertsJob,
    "predictions": PredictionJob,
    "outcomes": PredictionOutcomesJob,
    "summary": ResponseSummaryJob,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sirenlake").setLevel(logging.INFO)
    args.run(args)


def _list_queries(args: Namespace) -> None:
    """List the available queries by topic."""
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:34}{query.__doc__.splitlines()[0]}")


def _run_query(args: Namespace) -> None:
    """Run a query against a directory of input tables."""
    query = all_queries()[args.name]
    if args.output and "output_dir" not in signature(query).parameters:
        raise SystemExit(f"{args.name} keeps no tables; use --save to store its result")
    result_df = query(
        _create_session(args), args.tables, *([args.output] if args.output else [])
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df, args)


def _inspect_exports(args: Namespace) -> None:
    """Profile CSV exports: show their files, columns, first rows and blank counts."""
    spark = _create_session(args)
    records_df = normalize_column_names(
        read_csv_by_header(spark, args.path, quoted_lines=True)
    )
    for df in (
        landing_report(spark, args.path),
        describe_columns(records_df),
        records_df,
    ):
        _show(df, args)
    blank_profile(records_df).show(vertical=True)


def _land_files(args: Namespace) -> None:
    """Copy files unmodified into the raw directory and list its contents."""
    spark = _create_session(args)
    upload_files(spark, args.source, args.raw)
    _show(list_folder(spark, args.raw).orderBy("file_name"), args)


def _files(args: Namespace) -> None:
    """List the files in a directory and their sizes without reading them."""
    _show(list_folder(_create_session(args), args.folder).orderBy("file_name"), args)


def _clean_exports(args: Namespace) -> None:
    """Build the clean table and its reports from a directory of CSV exports."""
    spark = _create_session(args)
    if args.by_name:
        reports = [clean_csv_folder_by_name(spark, args.raw, args.output).layouts]
    else:
        reports = clean_csv_folder(spark, args.raw, args.output).reports.values()
    for df in map(spark.sql, args.sql) if args.sql else reports:
        _show(df, args)


def _run_reports(args: Namespace) -> None:
    """Run response reports or SQL on a saved clean table without rebuilding it."""
    table = SavedCleanTable(_create_session(args), args.table)
    table.overview()
    for name in args.name or ([] if args.sql else RESPONSE_REPORTS):
        _show(table.report(name), args)
    for statement in args.sql or []:
        _show(table.sql(statement), args)


def _run_warehouse_reports(args: Namespace) -> None:
    """Register a raw directory as the `incidents` table and run standard reports or SQL on it."""
    spark = _create_session(args)
    if not args.sql:
        _show(report_on_raw_folder(spark, args.raw, args.database), args)
        return
    use_database(spark, args.database)
    register_raw_folder(spark, args.raw)
    for statement in args.sql:
        _show(spark.sql(statement), args)


def _run_stream_job(args: Namespace) -> None:
    """Run a streaming job, resuming from the checkpoint in its output directory."""
    job_cls = STREAM_JOBS[args.job]
    if (job_cls in (PredictionJob, PredictionOutcomesJob)) != bool(args.model):
        raise SystemExit(
            "--model goes with the predictions and outcomes jobs, and only with them"
        )
    if (job_cls is ResponseSummaryJob) != bool(args.history):
        raise SystemExit("--history goes with the summary job, and only with it")
    reads_feed = job_cls not in (CleaningJob, FolderLoadJob)
    if args.kafka and not reads_feed:
        raise SystemExit(f"the {args.job} job reads a folder, not the broker")

    spark = _create_session(args)
    model_args = [SlowResponseModel.load(spark, args.model)] if args.model else []
    job = job_cls(spark, args.output, *model_args)
    if args.history and not job.has_history():
        job.load_history(read_parquet(spark, INCIDENT_SCHEMA, args.history))

    if args.every:
        job.supervise(
            job.start(_read_stream_source(spark, args), processingTime=args.every)
        )
    elif reads_feed and args.source:
        replay_feed(job, args.source)
    else:
        job.drain(_read_stream_source(spark, args))
    _show(job.read(), args)


def _read_stream_source(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return stream_kafka(spark, dict(option.split("=", 1) for option in args.kafka))
    if STREAM_JOBS[args.job] is FolderLoadJob:
        return watch_csv_folder(spark, args.source)
    schema = INCIDENT_SCHEMA if STREAM_JOBS[args.job] is CleaningJob else FEED_SCHEMA
    return stream_parquet(spark, schema, args.source, default_batch_bytes(spark))


def _create_session(args: Namespace) -> SparkSession:
    return build_session(f"sirenlake {args.command}", args.master)


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False, vertical=args.vertical)


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    common.add_argument(
        "--rows", type=int, default=200, help="most rows to print of a result"
    )
    common.add_argument(
        "--vertical", action="store_true", help="print one line per value"
    )

    parser = ArgumentParser("sirenlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME", help="see `list`")
    query.add_argument("--tables", required=True, help="folder with the input tables")
    query.add_argument("--output", help="folder for the tables that the query keeps")
    query.add_argument("--save", help="write the result to this new Parquet folder")

    add_command("inspect", _inspect_exports).add_argument(
        "path", help="a CSV file or a folder of them"
    )

    land = add_command("land", _land_files)
    land.add_argument("source", help="a file or a folder of them")
    land.add_argument("--raw", required=True, help="the lake's raw folder")

    add_command("files", _files).add_argument("folder", help="any existing folder")

    clean = add_command("clean", _clean_exports)
    clean.add_argument("--raw", required=True, help="folder with the CSV exports")
    clean.add_argument(
        "--output", required=True, help="folder for the table and the reports"
    )
    clean.add_argument(
        "--sql", action="append", help="statement on the view clean_incidents"
    )
    clean.add_argument(
        "--by-name", action="store_true", help="find columns by each file's header"
    )

    report = add_command("report", _run_reports)
    report.add_argument("table", help="folder of the clean table")
    report.add_argument(
        "--name", action="append", choices=RESPONSE_REPORTS, help="one report"
    )
    report.add_argument(
        "--sql", action="append", help="statement on the view incidents"
    )

    warehouse = add_command("warehouse", _run_warehouse_reports)
    warehouse.add_argument("--raw", required=True, help="folder with the CSV exports")
    warehouse.add_argument("--database", required=True, help="catalog database to use")
    warehouse.add_argument(
        "--sql", action="append", help="statement on the table incidents"
    )

    stream = add_command("stream", _run_stream_job)
    stream.add_argument("job", choices=STREAM_JOBS)
    source_group = stream.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder to watch")
    source_group.add_argument(
        "--kafka", action="append", metavar="KEY=VALUE", help="connector option"
    )
    stream.add_argument(
        "--output", required=True, help="folder for tables and checkpoint"
    )
    stream.add_argument("--model", help="folder of a saved classifier")
    stream.add_argument("--history", help="raw incidents that the summary starts from")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )
    return parser
