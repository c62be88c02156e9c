"""Training jobs for the slow-response classifier."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sirenlake.models.dataset import is_test, build_classification_examples
from sirenlake.models.evaluation import aggregate_outcomes, quality
from sirenlake.models.response import SlowResponseModel

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingRun:
    """A trained classifier and the test examples held out from its training."""

    model: SlowResponseModel
    held_out: DataFrame

    def test_outcomes(self, *features: str) -> DataFrame:
        """Count slow and fast test incidents by predicted probability and any ``features``."""
        return aggregate_outcomes(self.model.score(self.held_out), *features)

    def report(self) -> dict[str, float | None]:
        """Log and return the ROC AUC, Brier score and accuracy on the test set."""
        metrics = quality(self.test_outcomes()).first().asDict()
        log.info("slow-response classifier on held-out incidents: %s", metrics)
        return metrics


def train_classifier(clean_df: DataFrame) -> TrainingRun:
    """Split the clean table by event id and fit on the training set, scanning the table once."""
    examples_df = build_classification_examples(clean_df, is_test().alias("is_test"))
    model = SlowResponseModel.fit(examples_df.where("NOT is_test"))
    return TrainingRun(model, held_out=examples_df.where("is_test"))


def deploy_classifier(clean_df: DataFrame, model_dir: str) -> SlowResponseModel:
    """Train and save the classifier, then reload it to return the model that scoring jobs use."""
    SlowResponseModel.fit(
        build_classification_examples(clean_df.where(~is_test()))
    ).save(model_dir)
    return SlowResponseModel.load(clean_df.sparkSession, model_dir)
