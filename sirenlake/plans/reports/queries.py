"""Reports over ``raw_incidents``. Response time reports clean the rows on the fly."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import response, sketches, survival, trends, volume, workload
from sirenlake.operators.adjustment import mix_adjusted_response
from sirenlake.operators.cleaning import clean
from sirenlake.sources.tables import read_raw_incidents


def incidents_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw records per borough."""
    return volume.count_by(read_raw_incidents(spark, tables_dir), "boro_nm")


def top_incident_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten most frequent incident types."""
    return volume.most_frequent(read_raw_incidents(spark, tables_dir), "typ_desc")


def incidents_by_hour_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the raw records by the first two characters of their time string."""
    return volume.count_by_hour_prefix(read_raw_incidents(spark, tables_dir))


def volume_surge_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag days when a borough's call volume spikes above its trailing four-week baseline."""
    return trends.detect_volume_surges(read_raw_incidents(spark, tables_dir))


def response_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report clean incident count, mean response time and slow responses per borough."""
    return response.by_borough(clean(read_raw_incidents(spark, tables_dir)))


def response_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, mean response time and slow-response percentage by hour of day."""
    return response.by_hour(clean(read_raw_incidents(spark, tables_dir)))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the incidents in each class of the slow-response label."""
    return response.label_balance(clean(read_raw_incidents(spark, tables_dir)))


def response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact median and tail response times per borough to expose skew the mean hides."""
    return response.percentiles(clean(read_raw_incidents(spark, tables_dir)))


def approx_response_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate median and tail response times per incident type."""
    return sketches.approx_percentiles(clean(read_raw_incidents(spark, tables_dir)))


def response_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the cumulative distribution of response times in minutes per borough."""
    return response.histogram(clean(read_raw_incidents(spark, tables_dir)))


def arrival_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the cumulative arrival rate by minute, treating missing arrivals as censored."""
    return survival.arrival_curve(read_raw_incidents(spark, tables_dir))


def slowest_types_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five incident types with the longest mean response time in each borough."""
    return response.slowest_types(clean(read_raw_incidents(spark, tables_dir)))


def night_weekend_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate response metrics by borough, night and weekend, including all subtotals."""
    return response.cube(clean(read_raw_incidents(spark, tables_dir)))


def daily_response_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day response metrics per borough."""
    return trends.daily_response(clean(read_raw_incidents(spark, tables_dir)))


def precinct_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank precincts by monthly slow-response rate and include the previous month's rate."""
    return trends.monthly_slow_ranking(clean(read_raw_incidents(spark, tables_dir)))


def adjusted_precinct_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare precinct response times, adjusted for incident type mix."""
    return mix_adjusted_response(clean(read_raw_incidents(spark, tables_dir)))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report call volume and response metrics by weekday and hour, for shift planning."""
    return workload.weekday_hour_profile(read_raw_incidents(spark, tables_dir))


def stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break incident duration down into queue, travel and on-scene time, per priority."""
    return workload.stage_durations(read_raw_incidents(spark, tables_dir))


def hourly_open_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the backlog of concurrently open incidents per borough and hour."""
    return workload.hourly_backlog(read_raw_incidents(spark, tables_dir))


def precinct_load_at_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each clean incident with its precinct's pre-dispatch load and response metrics."""
    return workload.load_at_dispatch(read_raw_incidents(spark, tables_dir))
