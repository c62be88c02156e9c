"""Batch jobs that process a directory of raw CSV exports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, expr, when

from sirenlake.concurrency import map_concurrently
from sirenlake.functions.names import normalize_header
from sirenlake.operators import cleaning, response
from sirenlake.operators.profiling import blank_counts
from sirenlake.operators.reconciliation import reconcile_readers
from sirenlake.operators.volume import standard_reports
from sirenlake.plans.cleaning.jobs import publish_clean_table
from sirenlake.schema import INCIDENT_COLUMNS
from sirenlake.session import smoke_check
from sirenlake.sources.catalog import register_raw_folder, use_database
from sirenlake.sources.csv_exports import (
    NamedRecords,
    read_csv_by_name,
    read_csv_records,
)
from sirenlake.sources.delimited import split_lines
from sirenlake.sources.parquet import read_parquet, verify_count
from sirenlake.sources.splits import read_lines, drop_header_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRun:
    """The outputs and observed metrics of :func:`clean_csv_folder`."""

    table: DataFrame
    headers: set[tuple[str, ...]]
    blank_counts: dict[str, int | None]
    row_counts: dict[str, int]
    reports: dict[str, DataFrame]


def clean_csv_folder(spark: SparkSession, raw_dir: str, output_dir: str) -> CleaningRun:
    """Build the clean table and its three response reports from the CSV files in ``raw_dir``.

    Overwrites ``clean`` and ``reports/<name>`` in ``output_dir``. The files are parsed once:
    header names, blank counts and row counts are observed while the table is being written, and
    the reports read that table.
    """
    smoke_check(spark)
    records = read_csv_records(spark, [raw_dir])
    header_obs = Observation()
    blank_obs = Observation()
    row_obs = Observation()
    layouts = collect_set(when(col("is_header"), array(*INCIDENT_COLUMNS))).alias(
        "layouts"
    )
    raw = drop_header_rows(records.observe(header_obs, layouts)).drop("file_name")
    parsed = cleaning.with_response_seconds(
        raw.observe(blank_obs, *blank_counts(INCIDENT_COLUMNS))
    )
    valid = parsed.observe(row_obs, *cleaning.funnel_counts()).where(
        cleaning.is_clean()
    )
    table = publish_clean_table(cleaning.with_features(valid), f"{output_dir}/clean")
    verify_count("clean rows", expected=row_obs.get["clean_rows"], found=table.rows)

    run = CleaningRun(
        table=table.frame,
        headers={
            tuple(normalize_header(name or "") for name in row)
            for row in header_obs.get["layouts"]
        },
        blank_counts=blank_obs.get,
        row_counts=row_obs.get,
        reports=_write_reports(table.frame, f"{output_dir}/reports"),
    )
    for names in sorted(run.headers):
        if mismatches := {
            n: e for n, e in zip(names, INCIDENT_COLUMNS) if n.lower() != e
        }:
            log.warning("header names read by position instead: %s", mismatches)
    log.info("blank values per column: %s", run.blank_counts)
    log.info("rows before, during and after cleaning: %s", run.row_counts)
    return run


def clean_csv_folder_by_name(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> NamedRecords:
    """Clean CSV files with differing layouts, resolving each file's columns by header name.

    The clean rows, with their ``file_name``, overwrite ``clean`` in ``output_dir``. Each file's
    missing, unknown and duplicate header names overwrite ``reports/layouts``.
    """
    records, layouts = read_csv_by_name(spark, raw_dir)
    table = publish_clean_table(cleaning.clean(records), f"{output_dir}/clean")
    path = f"{output_dir}/reports/layouts"
    layout_obs = Observation()
    mismatch_count = expr(
        "count_if(size(concat(absent, unknown, doubled)) > 0) AS files"
    )
    layouts.observe(layout_obs, mismatch_count).write.mode("overwrite").parquet(path)
    log.info(
        "%d clean rows; %d headers deviate, see %s",
        table.rows,
        layout_obs.get["files"],
        path,
    )
    return NamedRecords(table.frame, read_parquet(spark, layouts.schema, path))


def report_on_raw_folder(
    spark: SparkSession, raw_dir: str, database: str, database_dir: str | None = None
) -> DataFrame:
    """Register ``raw_dir`` as ``incidents`` in ``database`` and run the five standard reports."""
    use_database(spark, database, database_dir)
    return standard_reports(register_raw_folder(spark, raw_dir))


def reconcile_raw_folder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare quote-aware CSV parsing with plain delimiter splitting for each file."""
    text_rows = split_lines(read_lines(spark, [raw_dir]))
    return reconcile_readers(read_csv_records(spark, [raw_dir]), text_rows)


def _write_reports(clean: DataFrame, reports_dir: str) -> dict[str, DataFrame]:
    reports = {
        "response_by_borough": response.by_borough(clean),
        "response_by_hour": response.by_hour(clean),
        "label_balance": response.label_balance(clean),
    }

    def write_report(name: str) -> DataFrame:
        reports[name].write.mode("overwrite").parquet(f"{reports_dir}/{name}")
        return read_parquet(
            clean.sparkSession, reports[name].schema, f"{reports_dir}/{name}"
        )

    return dict(
        zip(reports, map_concurrently(clean.sparkSession, write_report, reports))
    )
