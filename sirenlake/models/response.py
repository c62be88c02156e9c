"""Slow-response classification and response-time regression models."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, least, lit

from sirenlake.functions.formats import MINUTE
from sirenlake.functions.response import IMPLAUSIBLE_SECONDS
from sirenlake.models.encoding import CATEGORIES, Link, TargetEncoding
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.scratch import stage

ALERT_THRESHOLD = 0.5

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class TrainingSet:
    """Training data (``features``, ``label`` and ``weight``) and the encoding fitted on it."""

    encoding: TargetEncoding
    vectors: DataFrame

    @classmethod
    def from_examples(cls, examples: DataFrame, link: Link) -> "TrainingSet":
        # Add two half-weight rows, labelled 0 and 1, as a weak prior so that a model can be
        # fitted even if the input is empty or all incidents have the same label.
        prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "0.5D AS weight", "0D AS variance"
        )
        examples = examples.unionByName(prior, allowMissingColumns=True)
        encoding = TargetEncoding.fit(examples, link)
        encoded = encoding.transform(examples, is_training=True)
        return cls(
            encoding, stage(encoded.select(_feature_vector(), "label", "weight")).frame
        )


def logistic_regression(reg_param: float = 1e-4) -> Estimator:
    return LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4)


def with_probability(classifier: Model, encoded: DataFrame) -> DataFrame:
    """Replace ``codes`` with the predicted ``probability`` of the positive class."""
    if isinstance(classifier, LogisticRegressionModel):
        probability = 1 / (1 + exp(-_linear_score(classifier)))
        return encoded.withColumn("probability", probability).drop("codes")

    # Copy the model to drop its training summary, which cannot be serialized to the executors.
    scored = classifier.copy().transform(encoded.select("*", _feature_vector()))
    keep_cols = [name for name in encoded.columns if name != "codes"]
    return scored.select(
        *keep_cols, vector_to_array(col("probability"))[1].alias("probability")
    )


@dataclass(frozen=True)
class SlowResponseModel:
    """A slow-response classifier and its target encoding."""

    encoding: TargetEncoding
    classifier: Model

    @classmethod
    def fit(
        cls, examples: DataFrame, estimator: Estimator | None = None
    ) -> "SlowResponseModel":
        """Train on the output of :func:`~sirenlake.models.dataset.build_classification_examples`.

        ``estimator`` defaults to logistic regression.
        """
        training = TrainingSet.from_examples(examples, "logit")
        return cls(
            training.encoding,
            (estimator or logistic_regression()).fit(training.vectors),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a slow response and the 0/1 ``prediction``, both non-null."""
        scored = with_probability(self.classifier, self.encoding.transform(df))
        return scored.withColumn(
            "prediction", expr(f"int(probability > {ALERT_THRESHOLD})")
        )

    def save(self, path: str) -> None:
        self.encoding.save(f"{path}/encoding")
        PipelineModel([self.classifier]).write().overwrite().save(f"{path}/classifier")
        FileSystem(self.encoding.codes.sparkSession, path).publish_text(
            f"{path}/{_SUCCESS_MARKER}", ""
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains the success marker of a completed save."""
        return FileSystem(spark, path).exists(f"{path}/{_SUCCESS_MARKER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SlowResponseModel":
        (classifier,) = PipelineModel.load(f"{path}/classifier").stages
        return cls(TargetEncoding.load(spark, f"{path}/encoding"), classifier)


@dataclass(frozen=True)
class ResponseMinutesModel:
    """A log-linear model of response minutes with multiplicative type, borough and time effects."""

    encoding: TargetEncoding
    regression: Model

    @classmethod
    def fit(cls, examples: DataFrame) -> "ResponseMinutesModel":
        """Train on the output of :func:`~sirenlake.models.dataset.build_regression_examples`."""
        training = TrainingSet.from_examples(examples, "log")
        estimator = GeneralizedLinearRegression(
            family="poisson", link="log", weightCol="weight", regParam=1e-4, tol=1e-4
        )
        return cls(training.encoding, estimator.fit(training.vectors))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_mins``, capped at the upper bound for plausible response times."""
        minutes = exp(_linear_score(self.regression))
        capped_mins = least(minutes, lit(IMPLAUSIBLE_SECONDS / MINUTE))
        return (
            self.encoding.transform(df)
            .withColumn("predicted_mins", capped_mins)
            .drop("codes")
        )


def _feature_vector() -> Column:
    """Convert ``codes`` to an MLlib vector, declaring its size to avoid a job to infer it."""
    metadata = {"ml_attr": {"num_attrs": len(CATEGORIES)}}
    return array_to_vector(col("codes")).alias("features", metadata=metadata)


def _linear_score(model: Model) -> Column:
    """Build the linear predictor on ``codes`` in SQL, which unlike ``transform`` uses codegen."""
    coefficients = enumerate(model.coefficients.toArray().tolist())
    terms = " + ".join(
        f"{coefficient!r}D * codes[{index}]" for index, coefficient in coefficients
    )
    return expr(f"{model.intercept!r}D + {terms}")
