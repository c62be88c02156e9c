"""Classifier and hyperparameter selection by cross-validation."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from sirenlake.concurrency import map_concurrently
from sirenlake.models.dataset import build_classification_examples
from sirenlake.models.evaluation import aggregate_outcomes, quality
from sirenlake.models.response import (
    SlowResponseModel,
    TrainingSet,
    logistic_regression,
    with_probability,
)
from sirenlake.schema import EVENT_ID
from sirenlake.sources.scratch import stage


class Candidate(NamedTuple):
    model: str
    settings: str
    learner: Estimator


class SelectionResult(NamedTuple):
    """The ranked candidates and the best model, refitted on all training rows."""

    leaderboard: DataFrame
    model: SlowResponseModel


def default_candidates() -> list[Candidate]:
    tree_params = {"weightCol": "weight", "minWeightFractionPerNode": 0.005, "seed": 1}
    # Each example aggregates many incidents, so subsample features instead of bootstrapping rows.
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=6, bootstrap=False, **tree_params
    )
    return [
        Candidate("logistic_regression", "penalty=0.0001", logistic_regression(0.0001)),
        Candidate("logistic_regression", "penalty=0.1", logistic_regression(0.1)),
        Candidate(
            "decision_tree",
            "depth=4",
            DecisionTreeClassifier(maxDepth=4, **tree_params),
        ),
        Candidate(
            "decision_tree",
            "depth=7",
            DecisionTreeClassifier(maxDepth=7, **tree_params),
        ),
        Candidate("random_forest", "trees=20, depth=6", forest),
    ]


def cross_validate(
    training_df: DataFrame,
    candidates: Sequence[Candidate] | None = None,
    folds: int = 3,
) -> SelectionResult:
    """Rank the candidates by their mean validation AUC and refit the best.

    Folds are assigned by event ID, so duplicate records of an incident stay in the same fold. The
    encoding is refitted for each fold to avoid leaking the validation labels.
    """
    spark = training_df.sparkSession
    candidates = candidates or default_candidates()
    fold_expr = pmod(xxhash64(EVENT_ID), lit(folds)).alias("fold")
    examples = build_classification_examples(training_df, fold_expr)

    def prepare_split(fold: int) -> tuple[DataFrame, DataFrame]:
        training = TrainingSet.from_examples(
            examples.where(col("fold") != fold), "logit"
        )
        validation = training.encoding.transform(examples.where(col("fold") == fold))
        return (
            training.vectors,
            stage(validation.select("fold", "codes", "label", "weight")).frame,
        )

    def validate(trial: tuple[Candidate, tuple[DataFrame, DataFrame]]) -> DataFrame:
        candidate, (training, validation) = trial
        scored = with_probability(candidate.learner.copy().fit(training), validation)
        return scored.withColumns(
            {"model": lit(candidate.model), "settings": lit(candidate.settings)}
        )

    splits = map_concurrently(spark, prepare_split, range(folds))
    scored = reduce(
        DataFrame.union, map_concurrently(spark, validate, product(candidates, splits))
    )
    leaderboard = stage(_build_leaderboard(scored)).frame

    best = leaderboard.where("is_best").select("model", "settings").first()
    estimators = {(entry.model, entry.settings): entry.learner for entry in candidates}
    # With no training rows the leaderboard is empty, so fall back to the first candidate.
    model = SlowResponseModel.fit(
        examples, estimators[best] if best else candidates[0].learner
    )
    return SelectionResult(leaderboard.orderBy("model_rank"), model)


def _build_leaderboard(scored: DataFrame) -> DataFrame:
    trial_keys = ("model", "settings", "fold")
    sort_key = "struct(mean_auc IS NULL, -mean_auc, mean_brier, struct(*) AS candidate)"
    return (
        quality(aggregate_outcomes(scored, *trial_keys), *trial_keys)
        .groupBy("model", "settings")
        .agg(
            count("*").cast("int").alias("folds"),
            avg("auc").alias("mean_auc"),
            stddev_pop("auc").alias("auc_sd"),
            avg("brier").alias("mean_brier"),
        )
        .selectExpr(f"sort_array(collect_list({sort_key})).candidate AS best_first")
        .select(posexplode("best_first").alias("place", "candidate"))
        .selectExpr("candidate.*", "place + 1 AS model_rank", "place = 0 AS is_best")
    )
