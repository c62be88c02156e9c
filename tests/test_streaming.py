"""Test that streaming results are independent of batch sizes, restarts and crashes. Payloads are synthetic."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.concurrency import map_concurrently
from sirenlake.models.dataset import build_classification_examples
from sirenlake.models.response import SlowResponseModel
from sirenlake.operators.cleaning import clean
from sirenlake.operators.messages import decode
from sirenlake.plans.live import queries
from sirenlake.schema import FEED_SCHEMA, INCIDENT_SCHEMA
from sirenlake.sources.tables import read_raw_incidents, table_path
from sirenlake.streaming import sinks
from sirenlake.streaming.alerts import OverdueAlertsJob
from sirenlake.streaming.bursts import CallBurstsJob
from sirenlake.streaming.cleaning import CleaningJob, FolderLoadJob
from sirenlake.streaming.incidents import CurrentIncidentsJob
from sirenlake.streaming.ingest import FeedHealthJob, IngestJob, PredictionJob
from sirenlake.streaming.job import PARTITIONS_SETTING, LateDataError
from sirenlake.streaming.sources import feed_from_kafka, replay_feed, stream_parquet
from sirenlake.streaming.summary import ResponseSummaryJob
from sirenlake.streaming.windows import HourlyCountsJob, SlidingSlowRateJob
from tests.comparison import assert_matches_spec, assert_same_table, spec_rows
from tests.records import (
    make_arrow_table,
    timestamp_at,
    make_dataframe,
    make_incident,
    make_message,
    format_timestamp,
)

HOUR = 3600

JOBS = {
    "stream_hourly_borough_counts": HourlyCountsJob,
    "stream_sliding_slow_rate": SlidingSlowRateJob,
    "stream_repeat_call_bursts": CallBurstsJob,
    "stream_overdue_alerts": OverdueAlertsJob,
    "stream_feed_ingest": IngestJob,
    "stream_feed_health": FeedHealthJob,
    "stream_incident_upsert": CurrentIncidentsJob,
    "stream_response_summary": ResponseSummaryJob,
}


class StreamingJobHarness:
    """Feeds rows to a streaming job one file at a time, restarting the job for each file."""

    def __init__(self, spark, folder: Path, job_class, *job_args, schema=FEED_SCHEMA):
        self.inbox = folder / "in box"
        self.inbox.mkdir()
        self.source = lambda: stream_parquet(spark, schema, str(self.inbox))
        self.job = lambda: job_class(spark, str(folder / "the job"), *job_args)

    def put(self, rows):
        table = (
            make_arrow_table("incident_feed", rows) if isinstance(rows, list) else rows
        )
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def run(self):
        return self.job().drain(self.source())

    def deliver(self, rows):
        self.put(rows)
        return self.run()

    def result(self):
        return sorted(
            tuple(row.values()) for row in self.job().read().toArrow().to_pylist()
        )


def slices(table, num_slices):
    slice_size = -(-table.num_rows // num_slices)
    return [
        table.slice(start, slice_size) for start in range(0, table.num_rows, slice_size)
    ]


def delete_superseded_folders(table):
    for folder in table.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))


def inject_crash_after_first_write(job):
    for table in vars(job).values():
        if isinstance(table, sinks._Table):
            method_name = "append" if isinstance(table, sinks.DayTable) else "_write"

            def write_and_crash(*args, write=getattr(table, method_name)):
                write(*args)
                raise OSError("crashed")

            setattr(table, method_name, write_and_crash)
    return job


@pytest.fixture(scope="module")
def troubled_runs(spark, awkward_tables, tmp_path_factory):
    """Return a future for each job's result after five batches, with a restart per batch and two crashes."""
    feed = pq.read_table(table_path(awkward_tables, "incident_feed"))

    def run_with_crashes(name, folder):
        harness = StreamingJobHarness(spark, folder, JOBS[name])
        if name == "stream_response_summary":
            harness.job().load_history(read_raw_incidents(spark, awkward_tables))
        input_feed = (
            feed.sort_by("received_at") if JOBS[name].needs_broker_order else feed
        )
        for batch_index, rows in enumerate(slices(input_feed, 5)):
            harness.put(rows)
            if batch_index in (0, 2):
                with pytest.raises(StreamingQueryException, match="crashed"):
                    inject_crash_after_first_write(harness.job()).drain(
                        harness.source()
                    )
            harness.run()
            if name == "stream_overdue_alerts":
                harness.job().finish()
        return harness.job().read()

    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(run_with_crashes, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_batches_restarts_and_crashes_do_not_change_the_result(
    troubled_runs, awkward_tables, name
):
    assert_matches_spec(troubled_runs[name].result(), name, awkward_tables)


def test_unordered_archive_is_replayed_in_time_ordered_batches(
    spark, awkward_tables, tmp_path
):
    archive_path = table_path(awkward_tables, "incident_feed")
    for _ in range(2):
        job = HourlyCountsJob(spark, str(tmp_path))
        replay_feed(
            job, archive_path, batch_bytes=Path(archive_path).stat().st_size // 4
        )
        assert_matches_spec(job.read(), "stream_hourly_borough_counts", awkward_tables)
    assert job.counts.latest_batch() >= 4


@pytest.mark.parametrize("batch_bytes", [2000, None])
def test_new_archive_files_are_processed_exactly_once(spark, tmp_path, batch_bytes):
    def replay_and_count(name, count_expr):
        (tmp_path / name).mkdir()
        harness = StreamingJobHarness(spark, tmp_path / name, JOBS[name])
        for event_ids in (range(50), range(50, 100)):
            harness.put(
                [
                    make_message(n, n * 600 + 700, make_incident(n, n * 600))
                    for n in reversed(event_ids)
                ]
            )
            replay_feed(harness.job(), str(harness.inbox), batch_bytes)
        return harness.job().read().selectExpr(f"sum({count_expr})").first()[0]

    job_measures = zip(JOBS, ["incidents", "responses / 4", "incidents", "1"])
    assert (
        map_concurrently(spark, lambda pair: replay_and_count(*pair), job_measures)
        == [100] * 4
    )


def test_late_data_error_for_closed_windows_persists_across_restarts(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, HourlyCountsJob)
    harness.deliver([make_message(1, 50 * HOUR, make_incident(1, entered=50 * HOUR))])
    harness.put([make_message(2, 0, make_incident(2))])
    for _ in range(2):
        with pytest.raises(LateDataError, match="out of the order"):
            harness.run()


def test_small_archive_uses_fewer_state_partitions(
    spark, configure, awkward_tables, tmp_path
):
    configure(PARTITIONS_SETTING, 5000)
    job = HourlyCountsJob(spark, str(tmp_path))
    replay_feed(job, table_path(awkward_tables, "incident_feed"))
    state_stores = list(Path(job.checkpoint_dir).glob("state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert spark.conf.get(PARTITIONS_SETTING) == "5000"


def test_order_independent_job_reads_archive_without_staging(
    spark, awkward_tables, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, CurrentIncidentsJob)
    for rows in slices(pq.read_table(table_path(awkward_tables, "incident_feed")), 3):
        harness.put(rows)
    job = harness.job()
    replay_feed(job, str(harness.inbox), batch_bytes=1)
    assert_matches_spec(job.read(), "stream_incident_upsert", awkward_tables)
    assert job.incidents.latest_batch() == 2
    assert not Path(job.output_dir, "replay").exists()


def test_each_dispatch_is_predicted_once(spark, awkward_tables, tmp_path):
    model = SlowResponseModel.fit(
        build_classification_examples(clean(read_raw_incidents(spark, awkward_tables)))
    )
    archive_path = table_path(awkward_tables, "incident_feed")
    single_run_job = PredictionJob(spark, f"{tmp_path}/at once", model)
    replay_feed(single_run_job, archive_path)

    harness = StreamingJobHarness(spark, tmp_path, PredictionJob, model)
    for rows in slices(pq.read_table(archive_path), 3):
        harness.deliver(rows)
    predictions = harness.job().read().toArrow()
    assert_same_table(predictions, single_run_job.read().toArrow())
    assert len(predictions["msg_id"].unique()) == predictions.num_rows > 0


def test_outcomes_join_to_predictions_and_restart_does_not_retrain(
    spark, awkward_tables, tmp_path
):
    tables_dir = tmp_path / "tables"
    (feed_dir := Path(table_path(tables_dir, "incident_feed"))).mkdir(parents=True)
    history_path = Path(
        shutil.copy(table_path(awkward_tables, "raw_incidents"), tables_dir)
    )
    for batch_index, rows in enumerate(
        slices(pq.read_table(f"{awkward_tables}/{feed_dir.name}"), 2)
    ):
        pq.write_table(rows, feed_dir / f"{batch_index}.parquet")
        predictions, matches = map_concurrently(
            spark,
            lambda query: query(spark, str(tables_dir), str(tmp_path))
            .toArrow()
            .to_pylist(),
            [queries.stream_slow_prediction, queries.stream_prediction_outcomes],
        )
        history_path.unlink(missing_ok=True)

    predictions_by_msg_id = {row["msg_id"]: row for row in predictions}
    first_predictions = {}
    outcomes = {}
    messages = spec_rows("usable_messages", awkward_tables)
    for row in sorted(messages, key=itemgetter("received_at", "msg_id")):
        dispatch_key = row["cad_evnt_id"], row["dispatched_at"]
        if row["msg_id"] in predictions_by_msg_id:
            first_predictions.setdefault(
                dispatch_key, predictions_by_msg_id[row["msg_id"]]
            )
        if 0 < (row["seconds"] or 0) < 7200:
            outcomes[dispatch_key] = row["seconds"]
    assert len(matches) == len(first_predictions.keys() & outcomes.keys()) > 0
    for row in matches:
        dispatch_key = row["cad_evnt_id"], row["dispatched_at"].replace(tzinfo=None)
        get_prediction = itemgetter("msg_id", "boro_nm", "probability", "prediction")
        assert get_prediction(row) == pytest.approx(
            get_prediction(first_predictions[dispatch_key]), abs=1e-6
        )
        assert row["response_seconds"] == outcomes[dispatch_key]
        assert row["slow_response"] == (outcomes[dispatch_key] > 600)
    daily_accuracy = pq.read_table(tmp_path / "outcomes" / "daily_accuracy").to_pylist()
    correct_count = sum(row["prediction"] == row["slow_response"] for row in matches)
    assert sum(
        day["matches"] * day["accuracy"] for day in daily_accuracy
    ) == pytest.approx(correct_count)


def test_cleaning_resumes_after_uncommitted_batch(spark, awkward_tables, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, CleaningJob, schema=INCIDENT_SCHEMA)
    first, second, third = slices(
        pq.read_table(table_path(awkward_tables, "raw_incidents")), 3
    )
    harness.deliver(first)
    harness.deliver(second)
    for commit_file in Path(harness.job().checkpoint_dir, "commits").glob("*1*"):
        commit_file.unlink()
    harness.deliver(third)
    assert_matches_spec(harness.job().read(), "clean_incidents", awkward_tables)


def test_redelivered_files_are_not_reloaded(spark, awkward_tables, tmp_path):
    for _ in range(2):
        load_log = queries.stream_csv_folder(spark, awkward_tables, str(tmp_path))
    assert_matches_spec(load_log, "stream_csv_folder", awkward_tables)
    clean_df = FolderLoadJob(spark, f"{tmp_path}/folder_load").clean_table.read()
    assert_matches_spec(clean_df, "csv_to_clean_table", awkward_tables)


def test_closed_windows_are_evicted_from_state_without_dropping_on_time_messages(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, HourlyCountsJob)
    harness.deliver(
        [make_message(1, 3 * HOUR - 1, make_incident(1, entered=5 * HOUR - 1))]
    )
    harness.deliver([make_message(2, 3 * HOUR - 1, make_incident(2, entered=HOUR - 1))])
    query = harness.deliver(
        [make_message(3, 50 * HOUR, make_incident(3, entered=50 * HOUR))]
    )
    assert harness.result() == [
        (timestamp_at(hour * HOUR), "NORTH", 1) for hour in (0, 4, 50)
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_alerts_are_raised_when_due_and_only_once(spark, tmp_path):
    def make_dispatch(event_id, entered=0):
        return make_incident(event_id, entered, arrivd_ts=None, closng_ts=None)

    harness = StreamingJobHarness(spark, tmp_path, OverdueAlertsJob)
    harness.deliver(
        [
            make_message(1, 1, make_dispatch("late")),
            make_message(2, 2, make_dispatch("in time")),
        ]
    )
    harness.deliver([make_message(3, 600, make_incident("in time"))])
    assert harness.result() == []

    overdue_alert = ("late", timestamp_at(0), "NORTH", timestamp_at(600))
    harness.deliver([make_message(4, 700, "ping")])
    assert harness.result() == [overdue_alert]

    day = 24 * HOUR
    closing_messages = [
        make_message(5, day, make_incident("late")),
        make_message(6, day, make_incident("in time")),
    ]
    harness.deliver(
        [*closing_messages, make_message(7, day, make_dispatch("unfinished", day))]
    )
    assert harness.result() == [overdue_alert]

    harness.job().finish()
    harness.job().finish()
    harness.deliver([make_message(8, 2 * day, make_dispatch("unfinished", day))])
    assert harness.result() == [
        overdue_alert,
        ("unfinished", timestamp_at(day), "NORTH", timestamp_at(day + 600)),
    ]
    assert [
        row.change for row in spark.read.parquet(harness.job().alerts.path).collect()
    ] == [1, 1]


def test_late_arriving_call_merges_two_bursts(spark, tmp_path):
    def make_call(event_id, entered, received=None):
        return make_message(
            event_id,
            received or entered,
            make_incident(event_id, add_ts=format_timestamp(entered)),
        )

    harness = StreamingJobHarness(spark, tmp_path, CallBurstsJob)
    harness.deliver(
        [make_call(1, 0), make_call(2, 100), make_call(3, 3700), make_call(4, 3800)]
    )
    assert [row[2:] for row in harness.result()] == [
        (timestamp_at(0), timestamp_at(100), 2),
        (timestamp_at(3700), timestamp_at(3800), 2),
    ]

    harness.deliver([make_call(5, 1900, received=1900 + 2 * HOUR)])
    harness.deliver([make_call(6, 9 * HOUR)])
    assert [row[2:] for row in harness.result()] == [
        (timestamp_at(0), timestamp_at(3800), 5)
    ]


def test_long_running_burst_is_not_rewritten_and_has_exact_distinct_count(
    spark, tmp_path
):
    def make_calls(msg_ids):
        return [
            make_message(n, n * 600, make_incident(n % 100, entered=n * 600))
            for n in msg_ids
        ]

    harness = StreamingJobHarness(spark, tmp_path, CallBurstsJob)
    harness.deliver(make_calls(range(60)))
    harness.deliver(make_calls(range(60, 160)))
    expected_burst = ("5000", "5000", timestamp_at(0), timestamp_at(159 * 600), 100)
    assert harness.result() == [expected_burst]

    harness.deliver(make_calls([300]))
    assert spark.read.parquet(f"{harness.job().bursts.path}/batch=2").count() == 1
    assert harness.result() == [expected_burst]


def test_upsert_table_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks.UpsertTable, "FOLD_FACTOR", 2)
    table = sinks.UpsertTable(
        spark, str(tmp_path), "id long, hits long", sinks.sum_by_keys("id")
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        table.upsert(spark.range(batch_id + 1).selectExpr("id", "1L AS hits"), batch_id)
        delete_superseded_folders(table)
        assert dict(table.read().collect()) == {
            n: batch_id + 1 - n for n in range(batch_id + 1)
        }
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=7",
        "batch=8",
    }
    assert {path.name for path in tmp_path.iterdir()} == {"batch=7", "batch=8"}


def test_ledger_lookup_file_count_stays_constant_as_batches_accumulate(spark, tmp_path):
    def make_ledger_df(*minutes):
        return spark.createDataFrame(
            [(n, timestamp_at(n * 60)) for n in minutes], ledger.schema
        ).coalesce(1)

    ledger = sinks.Ledger(
        spark, str(tmp_path), "id long, received_at timestamp", "received_at"
    )
    for batch_id in range(19):
        ledger.upsert(make_ledger_df(batch_id), batch_id)
        if batch_id in (2, 7, 14, 18):
            delete_superseded_folders(ledger)
            recent_df = ledger.stored_around(
                make_ledger_df(batch_id, batch_id + 1), batch_id + 1
            )
            assert [row.id for row in recent_df.collect()] == [batch_id]
            assert len(recent_df.inputFiles()) == 1
    full_range_df = ledger.stored_around(make_ledger_df(0, 600), 19)
    assert (full_range_df.count(), len(full_range_df.inputFiles())) == (19, 5)


def test_payload_decoding_matches_strict_json_parser(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_expected(payload):
        try:
            record = json.loads(payload, parse_constant=reject_constant)
        except (TypeError, ValueError):
            record = None
        if not isinstance(record, dict):
            return "malformed", None, None
        status = "ok" if (record.get("cad_evnt_id") or "").strip(" ") else "no_id"
        return status, record.get("cad_evnt_id"), record.get("boro_nm")

    full_payload = (
        r'{"x":[1.5,{"y":null}],"cad_evnt_id":"7","boro_nm":" \"é\n🚨","z":true}'
    )
    suffixes = [
        "",
        " \n",
        "x",
        "}",
        "]",
        ",",
        "{}",
        ",{}",
        ',{"cad_evnt_id":"1"}]',
        "//",
        "\0",
    ]
    payloads = [
        *(full_payload[:length] for length in range(len(full_payload))),
        *(full_payload + suffix for suffix in suffixes),
        *(
            None,
            "null",
            "7",
            '"text"',
            "[]",
            f"[{full_payload}]",
            "{}",
            f"﻿{full_payload}",
        ),
        *(
            "{'cad_evnt_id':'7'}",
            '{cad_evnt_id:"7"}',
            '{"cad_evnt_id":"7",}',
            '{"x":NaN}',
        ),
        *('{"x":01}', '{"x":"\t"}', r'{"x":"\q"}', '{"CAD_EVNT_ID":"7","boro_nm":""}'),
        *('{"cad_evnt_id":"  "}', r'{"cad_evnt_id":"\t"}', r'{"cad_evnt_id":"7"}'),
    ]
    feed_df = make_dataframe(
        spark, "incident_feed", [make_message(1, 0, payload) for payload in payloads]
    )
    decoded = (
        decode(feed_df).select("payload", "status", "cad_evnt_id", "boro_nm").collect()
    )
    assert {row[0]: row[1:] for row in decoded} == {
        payload: parse_expected(payload) for payload in payloads
    }


def test_kafka_records_are_converted_to_feed_schema(spark):
    kafka_df = spark.createDataFrame(
        [(0, 5, timestamp_at(0), "é".encode()), (1, 5, timestamp_at(0), None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    feed_df = feed_from_kafka(kafka_df)
    assert feed_df.schema == FEED_SCHEMA
    assert feed_df.select("msg_id", "payload").collect() == [
        (5, "é"),
        (2**48 + 5, None),
    ]
