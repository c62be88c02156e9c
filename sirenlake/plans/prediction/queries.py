"""Machine learning queries over ``raw_incidents``. Models are saved to ``<output_dir>/model``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sirenlake.models import dataset, evaluation
from sirenlake.models.drift import monthly_drift
from sirenlake.models.explanation import feature_effects
from sirenlake.models.forecast import forecast_hourly_volume
from sirenlake.models.response import ResponseMinutesModel
from sirenlake.models.selection import cross_validate
from sirenlake.operators.cleaning import clean
from sirenlake.plans.prediction.jobs import deploy_classifier, train_classifier
from sirenlake.schema import EVENT_ID, FEATURE_COLUMNS
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import read_raw_incidents

# Monday of the last full week of data, which is used to backtest the forecast.
BACKTEST_CUTOFF = date(2024, 3, 25)


def encode_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the clean incidents and index categorical features using only the training set."""
    return dataset.index_categories(clean(read_raw_incidents(spark, tables_dir)))


def baseline_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts each incident type's historical slow-response rate."""
    return evaluation.baseline_metrics(clean(read_raw_incidents(spark, tables_dir)))


def slow_response_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the slow-response classifier, and score the held-out incidents."""
    clean_df = clean(read_raw_incidents(spark, tables_dir))
    run = train_classifier(clean_df)
    run.model.save(_model_dir(spark, output_dir))
    run.report()
    test_df = clean_df.where(dataset.is_test())
    return run.model.score(test_df.select(EVENT_ID, *FEATURE_COLUMNS, "slow_response"))


def slow_response_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the classifier's true and false positives at each alert threshold, and its AUC."""
    run = train_classifier(clean(read_raw_incidents(spark, tables_dir)))
    return evaluation.threshold_counts(run.test_outcomes())


def slow_response_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed slow-response rates per borough."""
    run = train_classifier(clean(read_raw_incidents(spark, tables_dir)))
    return evaluation.calibration(run.test_outcomes("boro_nm"), "boro_nm")


def slow_response_model_selection(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate linear and tree classifiers on the training set and save the best model."""
    clean_df = clean(read_raw_incidents(spark, tables_dir))
    cv_result = cross_validate(clean_df.where(~dataset.is_test()))
    cv_result.model.save(_model_dir(spark, output_dir))
    return cv_result.leaderboard


def slow_response_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain which features, boroughs, types and hours drive the classifier's predictions."""
    return feature_effects(
        train_classifier(clean(read_raw_incidents(spark, tables_dir))).model
    )


def score_unarrived_incidents(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deploy the classifier and score dispatches with no arrival, which response reports omit."""
    raw_df = read_raw_incidents(spark, tables_dir)
    model = deploy_classifier(clean(raw_df), _model_dir(spark, output_dir))
    return model.score(
        dataset.awaiting_arrival(raw_df).select(EVENT_ID, *FEATURE_COLUMNS)
    )


def response_minutes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the response time in minutes for the held-out incidents."""
    clean_df = clean(read_raw_incidents(spark, tables_dir))
    model = ResponseMinutesModel.fit(
        dataset.build_regression_examples(clean_df.where(~dataset.is_test()))
    )
    test_df = clean_df.where(dataset.is_test())
    return model.score(test_df.select(EVENT_ID, *FEATURE_COLUMNS, "response_time_mins"))


def monthly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure month-over-month feature and label drift to help decide when to retrain."""
    return monthly_drift(clean(read_raw_incidents(spark, tables_dir)))


def hourly_volume_forecast(
    spark: SparkSession, tables_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast one week of hourly call volume per borough, with actuals for comparison."""
    return forecast_hourly_volume(read_raw_incidents(spark, tables_dir), cutoff)


def _model_dir(spark: SparkSession, output_dir: str | None) -> str:
    return f"{output_dir or scratch_folder(spark)}/model"
