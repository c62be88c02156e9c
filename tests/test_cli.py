import pytest

from sirenlake.cli import main
from sirenlake.plans.registry import all_queries
from sirenlake.sources.filesystem import total_size
from sirenlake.sources.tables import table_path
from sirenlake.streaming.windows import HourlyCountsJob
from tests.comparison import assert_matches_spec

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == list(all_queries())
    assert all(len(words) > 3 for words in entries)


def test_end_to_end_from_landing_to_sql(spark, awkward_tables, tmp_path, capsys):
    def run_cli(*args):
        main(args)
        return capsys.readouterr().out

    lake_dir = str(tmp_path)
    raw_dir = f"{tmp_path}/raw"
    landing_output = run_cli(
        "query", "land_raw_files", "--tables", awkward_tables, "--output", lake_dir
    )
    assert "size_bytes" in landing_output
    assert "-3.csv" in run_cli("land", f"{raw_dir}/-3.csv", "--raw", f"{tmp_path}/copy")
    assert "CAD_EVNT_ID" in run_cli(
        "inspect", f"{raw_dir}/-3.csv", "--rows", "2", "--vertical"
    )
    assert "avg_response_mins" in run_cli(
        "clean", "--raw", raw_dir, "--output", lake_dir
    )
    assert "5000000000.csv" in run_cli("files", raw_dir)
    assert "doubled" in run_cli(
        "clean", "--by-name", "--raw", raw_dir, "--output", lake_dir
    )
    assert "slow_pct" in run_cli("report", f"{lake_dir}/clean", "--name", "hour")
    assert "seven" in run_cli(
        "report", f"{lake_dir}/clean", "--sql", "SELECT 7 seven FROM incidents"
    )
    spark.catalog.dropTempView("incidents")

    statement = "SELECT count(*) AS landed_rows FROM incidents"
    sql_output = run_cli(
        "warehouse", "--raw", raw_dir, "--database", "from_cli", "--sql", statement
    )
    assert "landed_rows" in sql_output
    spark.sql("USE default")


def test_streaming_job_processes_backlog_and_prints_table(
    awkward_tables, tmp_path, capsys
):
    feed_path = table_path(awkward_tables, "incident_feed")
    main(["stream", "health", "--source", feed_path, "--output", str(tmp_path)])
    assert "deliveries" in capsys.readouterr().out


def test_unsorted_source_is_sorted_for_order_sensitive_job(
    spark, awkward_tables, tmp_path, monkeypatch
):
    feed_df = spark.read.parquet(table_path(awkward_tables, "incident_feed"))
    feed_df.repartition(3).write.parquet(f"{tmp_path}/feed")
    batch_bytes = total_size(spark, f"{tmp_path}/feed") // 3
    monkeypatch.setattr(
        "sirenlake.streaming.sources.default_batch_bytes", lambda _: batch_bytes
    )
    main(
        [
            "stream",
            "counts",
            "--source",
            f"{tmp_path}/feed",
            "--output",
            f"{tmp_path}/job",
        ]
    )
    counts_df = HourlyCountsJob(spark, f"{tmp_path}/job").read()
    assert_matches_spec(counts_df, "stream_hourly_borough_counts", awkward_tables)


@pytest.mark.parametrize(
    "command",
    [
        "query label_balance --tables t --output o",
        "stream predictions --source s --output o",
        "stream summary --source s --output o",
        "stream cleaning --kafka subscribe=calls --output o",
    ],
)
def test_rejects_invalid_option_combinations(command):
    with pytest.raises(SystemExit):
        main(command.split())
