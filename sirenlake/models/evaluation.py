"""Exact evaluation metrics for a binary classifier.

Scores are passed as *outcomes*: rows with a predicted ``probability`` and the counts of ``slow``
(positive) and ``fast`` (negative) incidents with that score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, floor, lit, try_divide

from sirenlake.models.dataset import is_test
from sirenlake.sources.scratch import stage

THRESHOLD_PERCENTS = list(range(5, 100, 5))

_PROBABILITY_BANDS = 1024
_SPLIT_SIZE_COLUMNS = ("train_rows", "test_rows")


def aggregate_outcomes(scored_examples: DataFrame, *keys: str) -> DataFrame:
    """Aggregate scored examples into slow and fast counts per ``keys`` and probability."""
    return scored_examples.groupBy(*keys, "probability").agg(
        expr("sum(if(label = 1, weight, 0)) AS slow"),
        expr("sum(if(label = 0, weight, 0)) AS fast"),
    )


def quality(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compute ``auc``, ``brier`` and ``accuracy`` per ``keys``. Undefined metrics are null.

    ROC AUC is the fraction of slow-fast pairs in which the slow incident scores higher, with ties
    counted as half. Pairs are counted with cumulative sums, first within 1,024 probability bands
    and then across bands, to avoid sorting all scores in a single task.
    """
    band_window = Window.partitionBy(*keys, "band").orderBy("probability")
    ties_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives_below = (
        F.sum("fast").over(band_window) - F.sum("fast").over(ties_window) / 2
    )
    band_stats = (
        outcomes.withColumn("band", floor(col("probability") * _PROBABILITY_BANDS))
        .withColumn("beaten", negatives_below)
        .groupBy(*keys, "band")
        .agg(
            expr("double(sum(slow)) AS slow"),
            expr("double(sum(fast)) AS fast"),
            expr("sum(slow * beaten) AS wins"),
            expr(
                "sum(slow * pow(1 - probability, 2) + fast * pow(probability, 2)) AS error"
            ),
            expr("sum(if(probability > 0.5, slow, fast)) AS correct"),
        )
    )
    cross_band_concordant = """aggregate(
        sort_array(collect_list(struct(band, slow, fast))),
        struct(0D AS wins, 0D AS fast),
        (below, this) ->
            struct(below.wins + this.slow * below.fast AS wins, below.fast + this.fast AS fast)
    ).wins"""
    return band_stats.groupBy(*keys).agg(
        expr(
            f"try_divide(sum(wins) + {cross_band_concordant}, sum(slow) * sum(fast)) AS auc"
        ),
        expr("try_divide(sum(error), sum(slow + fast)) AS brier"),
        expr("try_divide(sum(correct), sum(slow + fast)) AS accuracy"),
    )


def threshold_counts(outcomes: DataFrame) -> DataFrame:
    """Return class counts and true/false positives per alert threshold, plus the overall AUC."""
    outcomes = stage(outcomes).frame
    zero_row = outcomes.sparkSession.sql(
        "SELECT 0D AS probability, 0L AS slow, 0L AS fast"
    )
    above_threshold = "probability > threshold_pct / 100"
    return (
        outcomes.unionByName(zero_row)
        .withColumn("threshold_pct", explode(lit(THRESHOLD_PERCENTS)))
        .groupBy("threshold_pct")
        .agg(
            expr("sum(slow) AS slow_rows"),
            expr("sum(fast) AS fast_rows"),
            expr(f"sum(if({above_threshold}, slow, 0)) AS true_positives"),
            expr(f"sum(if({above_threshold}, fast, 0)) AS false_positives"),
        )
        .withColumn("auc", quality(outcomes).select("auc").scalar())
        .orderBy("threshold_pct")
    )


def calibration(outcomes: DataFrame, *keys: str) -> DataFrame:
    """Compare predicted and observed slow rates per ``keys`` in 10 equal-width probability bins."""
    probability_bin = expr("int(least(floor(probability * 10), 9) * 10) AS from_pct")
    return outcomes.groupBy(*keys, probability_bin).agg(
        expr("sum(slow + fast) AS incidents"),
        expr("sum(probability * (slow + fast)) / sum(slow + fast) AS predicted_share"),
        expr("sum(slow) / sum(slow + fast) AS slow_share"),
    )


def baseline_metrics(clean: DataFrame, key: str = "typ_desc") -> DataFrame:
    """Evaluate a baseline that predicts each type's slow-response rate in the training set.

    Returns one row with the split sizes and the :func:`quality` metrics on the test set. Types
    unseen in training fall back to the overall rate.
    """
    counts = stage(
        clean.withColumn("is_test", is_test())
        .groupBy(key)
        .agg(
            expr("count_if(NOT is_test) AS trained"),
            expr("count_if(NOT is_test AND slow_response = 1) AS trained_slow"),
            expr("count_if(is_test AND slow_response = 1) AS slow"),
            expr("count_if(is_test AND slow_response = 0) AS fast"),
        )
        .drop(key),
        train_rows=expr("coalesce(sum(trained), 0)"),
        test_rows=expr("coalesce(sum(slow + fast), 0)"),
        share=expr("try_divide(sum(trained_slow), sum(trained))"),
    )
    probability = coalesce(
        try_divide("trained_slow", "trained"), lit(counts.totals["share"])
    )
    outcomes = counts.frame.withColumn("probability", probability).where(
        "probability IS NOT NULL"
    )
    sizes = (
        lit(counts.totals[name]).cast("long").alias(name)
        for name in _SPLIT_SIZE_COLUMNS
    )
    return quality(outcomes).select(*sizes, "*")
