"""Queries that replay a stored table through a streaming job and return its final output.

Checkpoints are stored under ``output_dir``, so reusing that folder resumes the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.models.response import SlowResponseModel
from sirenlake.operators.cleaning import clean
from sirenlake.operators.messages import decode, reported_stage
from sirenlake.plans.live.jobs import publish_feed
from sirenlake.plans.prediction.jobs import deploy_classifier
from sirenlake.schema import INCIDENT_SCHEMA
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.landing import land_files, with_file_ids, with_file_names
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_raw_incidents, read_table, table_path
from sirenlake.streaming.alerts import OverdueAlertsJob
from sirenlake.streaming.bursts import CallBurstsJob
from sirenlake.streaming.cleaning import CleaningJob, FolderLoadJob, watch_csv_folder
from sirenlake.streaming.incidents import CurrentIncidentsJob
from sirenlake.streaming.ingest import FeedHealthJob, IngestJob, PredictionJob
from sirenlake.streaming.job import StreamJob
from sirenlake.streaming.outcomes import PredictionOutcomesJob
from sirenlake.streaming.sources import default_batch_bytes, replay_feed, stream_parquet
from sirenlake.streaming.summary import ResponseSummaryJob
from sirenlake.streaming.windows import HourlyCountsJob, SlidingSlowRateJob


def publish_history_feed(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert stored incidents to feed messages so streaming jobs can replay historical data.

    The feed is written as ``incident_feed``, so ``output_dir`` can be reused as ``tables_dir``.
    """
    feed_dir = table_path(output_dir or scratch_folder(spark), "incident_feed")
    feed_df = publish_feed(read_raw_incidents(spark, tables_dir), feed_dir).feed
    stage = reported_stage().alias("stage")
    return decode(feed_df).select(
        "msg_id", "received_at", stage, *INCIDENT_SCHEMA.names
    )


def stream_clean_incidents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and label a stream of incidents, appending them to the clean table."""
    job = CleaningJob(spark, _job_dir(spark, output_dir, "cleaning"))
    raw_path = table_path(tables_dir, "raw_incidents")
    job.drain(
        stream_parquet(spark, INCIDENT_SCHEMA, raw_path, default_batch_bytes(spark))
    )
    return job.read()


def stream_csv_folder(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each CSV file exactly once as it lands in a watched folder, and return the load log.

    The files are delivered in two batches, and the job is stopped and restarted between them.
    """
    job = FolderLoadJob(spark, _job_dir(spark, output_dir, "folder_load"))
    incoming_dir = f"{job.output_dir}/incoming"
    watched_dir = f"{job.output_dir}/raw"
    land_files(
        with_file_names(read_table(spark, tables_dir, "export_lines")), incoming_dir
    )
    fs = FileSystem(spark, watched_dir)
    fs.make_folder(watched_dir)
    exports = fs.find(incoming_dir, "*.csv")
    for batch in (exports[: len(exports) // 2], exports[len(exports) // 2 :]):
        for export in batch:
            fs.replace(export.path, f"{watched_dir}/{export.name}")
        job.drain(watch_csv_folder(spark, watched_dir))
    return with_file_ids(job.read())


def stream_feed_ingest(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode broker messages, deduplicating redeliveries and quarantining invalid messages."""
    return _replay_and_read(
        IngestJob(spark, _job_dir(spark, output_dir, "ingest")), tables_dir
    )


def stream_feed_health(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count redelivered, invalid and incomplete messages per hour."""
    return _replay_and_read(
        FeedHealthJob(spark, _job_dir(spark, output_dir, "health")), tables_dir
    )


def stream_incident_upsert(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each incident's current record, handling late, duplicate and out-of-order messages."""
    return _replay_and_read(
        CurrentIncidentsJob(spark, _job_dir(spark, output_dir, "incidents")), tables_dir
    )


def stream_hourly_borough_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count new incidents per borough and hour of entry, dropping late messages."""
    return _replay_and_read(
        HourlyCountsJob(spark, _job_dir(spark, output_dir, "counts")), tables_dir
    )


def stream_sliding_slow_rate(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute mean response time and slow rate per borough (1-hour window, 15-minute slide)."""
    return _replay_and_read(
        SlidingSlowRateJob(spark, _job_dir(spark, output_dir, "slow_rate")), tables_dir
    )


def stream_repeat_call_bursts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of calls from the same location as they arrive."""
    return _replay_and_read(
        CallBurstsJob(spark, _job_dir(spark, output_dir, "bursts")), tables_dir
    )


def stream_overdue_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a dispatch has no arrival or closing message within ten minutes."""
    job = OverdueAlertsJob(spark, _job_dir(spark, output_dir, "alerts"))
    replay_feed(job, table_path(tables_dir, "incident_feed"))
    job.finish()
    return job.read()


def stream_slow_prediction(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict slow responses from dispatch messages using a model trained on historical data."""
    job_dir = _job_dir(spark, output_dir, "predictions")
    return _replay_and_read(
        PredictionJob(
            spark, job_dir, _load_or_train_classifier(spark, tables_dir, job_dir)
        ),
        tables_dir,
    )


def stream_prediction_outcomes(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each streaming prediction to its subsequent arrival and publish daily accuracy."""
    job_dir = _job_dir(spark, output_dir, "outcomes")
    job = PredictionOutcomesJob(
        spark, job_dir, _load_or_train_classifier(spark, tables_dir, job_dir)
    )
    matched_df = _replay_and_read(job, tables_dir)
    job.publish_daily_accuracy()
    return matched_df


def stream_response_summary(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain response metrics per borough and hour across historical and streaming data."""
    job = ResponseSummaryJob(spark, _job_dir(spark, output_dir, "summary"))
    if not job.has_history():
        job.load_history(read_raw_incidents(spark, tables_dir))
    return _replay_and_read(job, tables_dir)


def _load_or_train_classifier(
    spark: SparkSession, tables_dir: str, job_dir: str
) -> SlowResponseModel:
    """Load the job's saved classifier, or train one on historical data on the first run."""
    model_dir = f"{job_dir}/model"
    if SlowResponseModel.is_saved(spark, model_dir):
        return SlowResponseModel.load(spark, model_dir)
    return deploy_classifier(clean(read_raw_incidents(spark, tables_dir)), model_dir)


def _job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    return f"{output_dir or scratch_folder(spark)}/{job_name}"


def _replay_and_read(job: StreamJob, tables_dir: str) -> DataFrame:
    replay_feed(job, table_path(tables_dir, "incident_feed"))
    return job.read()
