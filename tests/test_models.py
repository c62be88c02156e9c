"""Evaluate models on held-out incidents and check their metrics against brute-force results."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial
from math import exp
from random import Random
from statistics import fmean
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import avg, col, when

from sirenlake.concurrency import map_concurrently
from sirenlake.models.dataset import (
    is_test,
    build_regression_examples,
    build_classification_examples,
)
from sirenlake.models.evaluation import quality
from sirenlake.models.forecast import forecast_hourly_volume
from sirenlake.models.response import (
    ResponseMinutesModel,
    SlowResponseModel,
    logistic_regression,
)
from sirenlake.models.selection import Candidate, cross_validate
from sirenlake.operators.cleaning import clean
from sirenlake.plans.live.queries import stream_slow_prediction
from sirenlake.plans.prediction import queries
from sirenlake.plans.prediction.jobs import train_classifier
from sirenlake.schema import FEATURE_COLUMNS
from sirenlake.sources.scratch import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from sirenlake.sources.tables import read_raw_incidents
from tests.comparison import spec_rows
from tests.records import make_dataframe, make_incident

HOUR = 3600
DAY = 24 * HOUR


def compute_pairwise_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def count_by_columns(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)


def assert_scored_by(model, scored_df):
    rescored_df = model.score(
        scored_df.withColumnsRenamed({"probability": "given", "prediction": "flag"})
    )
    for row in rescored_df.collect():
        assert row.given == pytest.approx(row.probability, abs=1e-6)
        assert row.flag == int(row.given > 0.5)


@pytest.fixture(scope="module", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory):
    """Return the classifier query results and saved model. Each query trains independently."""
    output_dir = str(tmp_path_factory.mktemp("model"))
    queries_by_name = {
        "held_out": partial(queries.slow_response_model, output_dir=output_dir),
        "evaluation": queries.slow_response_evaluation,
        "calibration": queries.slow_response_calibration,
        "importance": queries.slow_response_feature_importance,
        "unarrived": queries.score_unarrived_incidents,
        "live": stream_slow_prediction,
    }
    result_dfs = map_concurrently(
        spark, lambda query: query(spark, tables), queries_by_name.values()
    )
    saved_model = SlowResponseModel.load(spark, f"{output_dir}/model")
    return SimpleNamespace(
        **dict(zip(queries_by_name, result_dfs)), saved_model=saved_model
    )


@pytest.fixture(scope="module")
def held_out(results):
    return results.held_out.collect()


def test_evaluation_metrics_match_held_out_predictions(results, held_out):
    slow = [row.probability for row in held_out if row.slow_response]
    fast = [row.probability for row in held_out if not row.slow_response]
    auc = pytest.approx(
        compute_pairwise_auc(slow + fast, [1] * len(slow) + [0] * len(fast))
    )

    def count_above(scores, threshold_pct):
        return sum(score > threshold_pct / 100 for score in scores)

    assert results.evaluation.collect() == [
        (
            threshold_pct,
            len(slow),
            len(fast),
            count_above(slow, threshold_pct),
            count_above(fast, threshold_pct),
            auc,
        )
        for threshold_pct in range(5, 100, 5)
    ]


def test_calibration_bins_match_held_out_predictions(results, held_out):
    bins = defaultdict(list)
    for row in held_out:
        bins[row.boro_nm, min(int(row.probability * 10), 9) * 10].append(row)

    calibration = results.calibration.collect()
    assert sorted(row[:2] for row in calibration) == sorted(bins)
    for row in calibration:
        bin_rows = bins[row[:2]]
        assert row.incidents == len(bin_rows)
        assert row.predicted_share == pytest.approx(
            fmean(r.probability for r in bin_rows)
        )
        assert row.slow_share == pytest.approx(fmean(r.slow_response for r in bin_rows))


def test_auc_handles_tied_and_extreme_scores(spark):
    rng = Random(1)
    scores = rng.choices([0.0, 0.25, 0.2500001, 0.2500002, 0.5, 1.0], k=300)
    labels = [int(rng.random() < 0.2 + score / 2) for score in scores]
    outcomes_df = spark.createDataFrame(
        [(score, label, 1 - label) for score, label in zip(scores, labels)],
        ["probability", "slow", "fast"],
    )
    assert quality(outcomes_df).first().auc == pytest.approx(
        compute_pairwise_auc(scores, labels)
    )
    assert quality(outcomes_df.where("slow = 1")).first().auc is None


def test_streaming_dispatch_scores_match_batch_model(tables, results):
    expected = [
        row
        for row in spec_rows("usable_messages", tables)
        if row["has_keys"]
        and row["dispatched_at"]
        and not (row["arrivd_ts"] or row["closng_ts"])
    ]
    columns = ("msg_id", "cad_evnt_id", *FEATURE_COLUMNS)
    assert count_by_columns(results.live.collect(), *columns) == count_by_columns(
        expected, *columns
    )
    assert_scored_by(results.saved_model, results.live)


def test_held_out_labels_do_not_leak_into_training(spark, awkward_tables):
    incidents_df = clean(read_raw_incidents(spark, awkward_tables))
    flipped_label = when(is_test(), 1 - col("slow_response")).otherwise(
        col("slow_response")
    )
    flipped_model = train_classifier(
        incidents_df.withColumn("slow_response", flipped_label).repartition(3)
    ).model
    assert_scored_by(
        flipped_model, train_classifier(incidents_df).model.score(incidents_df)
    )


@pytest.mark.parametrize("responses", [[], [60], [900] * 30])
def test_classifier_scores_unseen_and_null_features(spark, responses):
    train_df = make_dataframe(
        spark, "raw_incidents", [make_incident(response=r) for r in responses]
    )
    unseen_incident = make_incident(
        typ_desc="NEW", boro_nm="", incident_date="?", incident_time=None
    )
    model = SlowResponseModel.fit(build_classification_examples(clean(train_df)))
    (row,) = model.score(
        clean(make_dataframe(spark, "raw_incidents", [unseen_incident]))
    ).collect()
    assert 0 < row.probability < 1


def test_log_odds_effects_reproduce_predictions(results, held_out):
    rows = results.importance.collect()
    effects = {(row.feature, row.value): row.log_odds_effect for row in rows}
    for scored_row in held_out:
        features = {name: scored_row[name] for name in FEATURE_COLUMNS}
        features["type_family"] = (
            scored_row.typ_desc.partition(":")[0].strip(" ").upper()
        )
        log_odds = results.saved_model.classifier.intercept + sum(
            effects.get((name, None if value is None else str(value)), 0)
            for name, value in features.items()
        )
        assert 1 / (1 + exp(-log_odds)) == pytest.approx(
            scored_row.probability, abs=1e-6
        )
    assert sum(row.value_importance for row in rows) == pytest.approx(1)


def test_incident_type_has_highest_feature_importance(spark, sample_tables):
    top_row = queries.slow_response_feature_importance(spark, sample_tables).first()
    assert top_row.feature in ("typ_desc", "type_family")


def test_cross_validation_selects_random_forest_when_features_interact(spark, tmp_path):
    cases = [("A", "X", 900)] * 3 + [("A", "Y", 60), ("B", "X", 60), ("B", "Y", 900)]
    records = [
        make_incident(
            incident_id, boro_nm=borough, typ_desc=incident_type, response=response
        )
        for incident_id, (borough, incident_type, response) in enumerate(cases * 40)
    ]
    incidents_df = clean(make_dataframe(spark, "raw_incidents", records))
    forest = RandomForestClassifier(
        weightCol="weight", bootstrap=False, featureSubsetStrategy="all"
    )
    candidates = [
        Candidate("linear", "", logistic_regression()),
        Candidate("forest", "", forest),
    ]

    selection = cross_validate(incidents_df, candidates, folds=2)
    assert selection.leaderboard.first().model == "forest"
    selection.model.save(str(tmp_path))
    for model in (selection.model, SlowResponseModel.load(spark, str(tmp_path))):
        assert model.score(incidents_df).where("prediction <> slow_response").isEmpty()


@pytest.mark.parametrize(
    ("types", "broadcast_limit"), [(125_000, DEFAULT_BROADCAST_LIMIT), (12_000, 1000)]
)
def test_models_learn_rare_types_at_high_cardinality(
    spark, configure, types, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    # Each type has four training rows and one held-out row. Odd-numbered types are slow.
    incidents_df = spark.range(5 * types).selectExpr(
        "string(id) AS cad_evnt_id",
        "string(id DIV 5) AS typ_desc",
        "int(id DIV 5 % 2) AS slow_response",
        "2 + 15 * slow_response + pmod(xxhash64(id), 300) / 100 AS response_time_mins",
        *(f"'NORTH' AS {name}" for name in ("boro_nm", "disp_ts")),
        *(f"1 AS {name}" for name in FEATURE_COLUMNS[2:]),
    )
    run = train_classifier(incidents_df)
    assert (
        run.model.encoding.codes.where("category = 'typ_desc' AND value >= ''").count()
        == types
    )
    metrics = run.report()
    assert metrics["auc"] > 0.99
    assert metrics["brier"] < 0.01

    train_df = incidents_df.where(~is_test())
    means_df = train_df.groupBy("typ_desc").agg(avg("response_time_mins").alias("mean"))
    scored_df = ResponseMinutesModel.fit(build_regression_examples(train_df)).score(
        incidents_df.where(is_test())
    )
    mse_exprs = (
        f"avg(pow({column} - response_time_mins, 2))"
        for column in ("predicted_mins", "mean")
    )
    model_mse, baseline_mse = (
        scored_df.join(means_df, "typ_desc").selectExpr(*mse_exprs).first()
    )
    assert model_mse <= 1.05 * baseline_mse


def test_forecast_ignores_future_data_and_historical_spikes(spark):
    def run_forecast(records):
        forecast_df = forecast_hourly_volume(
            make_dataframe(spark, "raw_incidents", records), date(2024, 2, 5)
        )
        return [
            row[0]
            for row in forecast_df.orderBy("hour_start")
            .select("forecast_calls")
            .collect()
        ]

    baseline = [make_incident(entered=hour * HOUR) for hour in range(35 * 24)]
    future_calls = [
        make_incident(entered=35 * DAY),
        make_incident(entered=36 * DAY, boro_nm="NEW"),
    ] * 50
    assert run_forecast(baseline + future_calls) == pytest.approx([1] * 168)

    spike_calls = [
        make_incident(entered=30 * DAY + hour * HOUR) for hour in range(24)
    ] * 20
    date_outliers = [make_incident(incident_date="01/01/2000")]
    assert sum(run_forecast(baseline + spike_calls + date_outliers)) == pytest.approx(
        168, rel=0.03
    )

    duplicates = [make_incident(entered=20 * DAY)] * 500
    assert run_forecast(baseline + duplicates) == pytest.approx([1] * 168, rel=0.15)


@pytest.mark.parametrize("days", [range(-3, 0), range(-120, -56), range(-400, -300)])
def test_forecast_handles_short_or_stale_history(spark, days):
    calls = [
        make_incident(entered=day * DAY + hour * HOUR)
        for day in days
        for hour in range(24)
    ] * 4
    sparse_calls = [
        make_incident(entered=(days[0] - offset) * DAY) for offset in range(1, 9)
    ]
    raw_df = make_dataframe(spark, "raw_incidents", calls + sparse_calls)
    forecast_rows = (
        forecast_hourly_volume(raw_df, date(2024, 1, 1)).orderBy("hour_start").collect()
    )
    day_totals = np.reshape([row.forecast_calls for row in forecast_rows], (7, 24)).sum(
        axis=1
    )
    assert day_totals == pytest.approx([96] * 7, rel=0.05)
