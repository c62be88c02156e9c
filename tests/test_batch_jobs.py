"""Test batch job side effects: written output, catalog registration and verification checks."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sirenlake.plans.cleaning import jobs as cleaning_jobs
from sirenlake.plans.cleaning.queries import clean_incidents, query_saved_clean_table
from sirenlake.plans.exports.jobs import clean_csv_folder, report_on_raw_folder
from sirenlake.plans.exports.queries import csv_simple_scan
from sirenlake.schema import INCIDENT_COLUMNS
from sirenlake.sources import parquet
from sirenlake.sources.catalog import register_raw_folder, use_database
from sirenlake.sources.parquet import VerificationError
from tests.awkward_city import csv_text
from tests.records import make_export_lines, make_dataframe, make_incident, write_tables

HEADER = [" CAD_EVNT_ID ", '"CREATE_DATE"', *INCIDENT_COLUMNS[2:-1], "LON"]

RECORDS = [
    make_incident(1, response=600),
    make_incident(2, response=601, latitude=" "),
    make_incident(3, response=7200),
    make_incident(4, arrivd_ts=""),
    make_incident(5, boro_nm=""),
]


@pytest.fixture
def raw_dir(tmp_path):
    folder = tmp_path / "raw files"
    folder.mkdir()
    (folder / "export.csv").write_text(
        csv_text([HEADER, *(list(r.values()) for r in RECORDS)])
    )
    return folder


def test_cleaning_job_reports_metrics_for_each_step(spark, raw_dir, tmp_path):
    for _ in range(2):
        run = clean_csv_folder(spark, str(raw_dir), f"{tmp_path}/out")

    assert run.headers == {
        ("CAD_EVNT_ID", "CREATE_DATE", *INCIDENT_COLUMNS[2:-1], "LON")
    }
    assert run.blank_counts == dict.fromkeys(INCIDENT_COLUMNS, 0) | {
        "boro_nm": 1,
        "arrivd_ts": 1,
        "latitude": 1,
    }
    assert run.row_counts == {
        "before_rows": 5,
        "after_rows": 4,
        "dropped_rows": 1,
        "timestamped_rows": 3,
        "clean_rows": 2,
    }
    assert run.reports["response_by_borough"].collect() == [("NORTH", 2, 10.01, 1)]
    assert run.reports["response_by_hour"].collect() == [(0, 2, 10.01, 50.0)]
    assert sorted(run.reports["label_balance"].collect()) == [(0, 1), (1, 1)]
    assert run.table.count() == spark.table("clean_incidents").count() == 2


def test_warehouse_job_registers_raw_folder_as_external_table(spark, raw_dir, tmp_path):
    before = {path: path.read_bytes() for path in raw_dir.iterdir()}
    try:
        first, second = (
            sorted(report_on_raw_folder(spark, str(raw_dir), "city").collect())
            for _ in range(2)
        )
        assert first == second
        assert ("quality", "all", "null_borough", 1) in first
        assert spark.catalog.currentDatabase() == "city"
        assert spark.catalog.getTable("city.incidents_lines").tableType == "EXTERNAL"
        assert spark.table("incidents").dtypes == [
            (name, "string") for name in INCIDENT_COLUMNS
        ]
        assert (
            spark.sql("SELECT count(*) FROM incidents WHERE BORO_NM = ''").first()[0]
            == 1
        )

        with pytest.raises(ValueError, match="is bound to"):
            report_on_raw_folder(spark, str(tmp_path), "city")
    finally:
        spark.sql("USE default")
        spark.sql("DROP DATABASE city CASCADE")
    assert {path: path.read_bytes() for path in raw_dir.iterdir()} == before


def test_another_session_sees_new_files_in_registered_folder(spark, tmp_path):
    raw_path = tmp_path / "raw [1] `50%`"
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    other_session.conf.set("spark.sql.files.openCostInBytes", 0)

    def count_by_borough():
        return Counter(
            row[0]
            for row in other_session.sql("SELECT boro_nm FROM town.incidents").collect()
        )

    try:
        use_database(spark, "town")
        register_raw_folder(spark, str(raw_path))
        assert count_by_borough() == {}
        (raw_path / "1.csv").write_text(",,,,,header\n" + ",,,,,NORTH\n" * 200 + "\n")
        assert count_by_borough() == {"NORTH": 200, None: 1}
        (raw_path / "2.csv").write_text("\n,,,,,header\n,,,,,\n")
        (raw_path / "3.csv").write_text(",,,,,header\n")
        assert count_by_borough() == {"NORTH": 200, None: 1, "header": 1, "": 1}
        catalog_columns = other_session.catalog.listColumns("town.incidents")
        assert tuple(column.name for column in catalog_columns) == INCIDENT_COLUMNS
    finally:
        spark.sql("USE default")
        spark.sql("DROP DATABASE town CASCADE")
    assert len(list(raw_path.iterdir())) == 3


def test_saved_clean_table_is_queryable_without_source_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cleaning_jobs.SavedCleanTable(spark, f"{tmp_path}/clean")
    tables_dir = write_tables(tmp_path / "tables", raw_incidents=RECORDS)
    metrics = sorted(
        query_saved_clean_table(spark, tables_dir, str(tmp_path)).collect()
    )
    saved_files = sorted((tmp_path / "clean").iterdir())
    assert ("borough", "NORTH", "avg_response_mins", 10.01) in metrics
    assert (
        sorted(query_saved_clean_table(spark, "absent", str(tmp_path)).collect())
        == metrics
    )
    assert sorted((tmp_path / "clean").iterdir()) == saved_files

    table = cleaning_jobs.SavedCleanTable(spark.newSession(), f"{tmp_path}/clean")
    assert table.sql("SELECT count(*), sum(slow_response) FROM incidents").first() == (
        3,
        1,
    )


def test_simple_scan_parses_plain_csv_exports(spark, tmp_path):
    rows = [
        tuple(make_incident(event_id, typ_desc="A, B").values())
        for event_id in range(6)
    ]
    lines = [
        *make_export_lines(1, csv_text([INCIDENT_COLUMNS, *rows[:4], []])),
        *make_export_lines(2, csv_text([INCIDENT_COLUMNS, *rows[4:], rows[0][:2]])),
        *make_export_lines(3, csv_text([INCIDENT_COLUMNS])),
    ]
    scanned_df = csv_simple_scan(spark, write_tables(tmp_path, export_lines=lines))
    assert scanned_df.dtypes == [(name, "string") for name in INCIDENT_COLUMNS]
    assert scanned_df.count() == 7
    assert set(scanned_df.collect()) == {*rows, (*rows[0][:2], *[None] * 16)}


def test_rerun_fully_overwrites_clean_table(spark, awkward_tables, tmp_path):
    clean_incidents(spark, awkward_tables, f"{tmp_path}/out")
    small_tables_dir = write_tables(tmp_path / "tables", raw_incidents=RECORDS)
    clean_df = clean_incidents(spark, small_tables_dir, f"{tmp_path}/out")
    # Parquet keeps the '' borough of record 5, which a CSV reader turns into null.
    for df in (clean_df, spark.table("clean_incidents")):
        assert sorted(row.cad_evnt_id for row in df.collect()) == ["1", "2", "5"]


def test_write_verification_detects_missing_rows(spark, tmp_path, monkeypatch):
    original_read = parquet.read_parquet
    monkeypatch.setattr(
        parquet, "read_parquet", lambda *args: original_read(*args).where("id > 0")
    )
    with pytest.raises(VerificationError, match="expected 5, found 4"):
        parquet.write_verified(spark.range(5), f"{tmp_path}/table")


def test_detects_mismatch_between_cleaning_rules_and_rejection_reasons(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cleaning_jobs, "rejection_reason", lambda: lit("everything"))
    with pytest.raises(VerificationError, match="kept and rejected"):
        cleaning_jobs.write_quarantine(
            make_dataframe(spark, "raw_incidents", RECORDS), f"{tmp_path}/q"
        )
