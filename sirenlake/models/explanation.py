"""Feature effects and importances for the linear classifier."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, expr, lit

from sirenlake.models.encoding import CATEGORIES
from sirenlake.models.response import SlowResponseModel


def feature_effects(model: SlowResponseModel) -> DataFrame:
    """Return the effect of each feature value seen in training, by descending importance.

    The model's log-odds are its intercept plus one ``log_odds_effect`` per feature, so these
    effects explain every prediction exactly. ``value_importance`` is the value's share of all
    absolute effects over the training incidents, and ``feature_importance`` sums it per feature.
    """
    if not isinstance(model.classifier, LogisticRegressionModel):
        raise TypeError(
            "only a logistic regression decomposes into one effect per value"
        )

    coefficients = _constant_map(
        zip(CATEGORIES, model.classifier.coefficients.toArray().tolist())
    )
    effects = model.encoding.codes.select(
        col("category").alias("feature"),
        "value",
        col("weight").cast("long").alias("incidents"),
        col("mean_label").alias("slow_share"),
        (coefficients[col("category")] * col("code")).alias("log_odds_effect"),
    )
    weighted_effect = expr("incidents * abs(log_odds_effect)")
    feature_totals = dict(
        effects.groupBy("feature").agg(F.sum(weighted_effect)).collect()
    )
    grand_total = sum(feature_totals.values()) or 1.0
    shares = _constant_map(
        (name, total / grand_total) for name, total in feature_totals.items()
    )
    return (
        effects.withColumn("value_importance", weighted_effect / grand_total)
        .withColumn("feature_importance", shares[col("feature")])
        .orderBy(
            desc("feature_importance"), "feature", desc("value_importance"), "value"
        )
    )


def _constant_map(pairs: Iterable[tuple[str, float]]) -> Column:
    return create_map(*(lit(item) for pair in pairs for item in pair))
