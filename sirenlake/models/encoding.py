"""Target encoding: represent each categorical value by its mean training label.

Every value seen in training has a code. Incident types include free text, so their cardinality is
unbounded and the codes stay in a DataFrame. Means of rare values are shrunk towards the global
mean, with the smoothing strength estimated from each category's label variance (Micci-Barreca,
2001). Training examples are encoded out-of-fold to prevent target leakage.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when, xxhash64
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sirenlake.models.dataset import ENCODING_FOLDS, MAX_INDEXED_VALUES
from sirenlake.schema import FEATURE_COLUMNS
from sirenlake.sources.parquet import read_parquet
from sirenlake.sources.scratch import fits_broadcast, stage

Link = Literal["logit", "log"]

# Features to encode. The type family (text before the colon) is a fallback for rare and new types.
CATEGORIES = {
    **{name: f"string({name})" for name in FEATURE_COLUMNS},
    "type_family": "upper(trim(substring_index(typ_desc, ':', 1)))",
}

# These have at most 25 values each (integers or null), so their codes are inlined as map literals.
_CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "is_night", "is_weekend")

# Minimum pseudo-count at the global mean added to each value, which keeps every code finite.
_MIN_SMOOTHING = {"logit": 1.0, "log": 1e-9}
_BYTES_PER_CODE = 32

_CODES_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("value", StringType()),
        StructField("weight", DoubleType()),
        StructField("mean_label", DoubleType()),
        StructField("code", DoubleType()),
    ]
)


@dataclass(frozen=True)
class TargetEncoding:
    """A fitted target encoding. Codes are relative to the global mean, so unseen values get 0."""

    codes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, link: Link) -> "TargetEncoding":
        """Fit on rows with features, ``label``, ``variance``, ``weight`` and ``coding_fold``."""
        stack_args = ", ".join(f"'{name}', {expr}" for name, expr in CATEGORIES.items())
        fold_aggs = ", ".join(
            f"struct(sum(if(coding_fold = {fold}, weight, 0)) AS weight,"
            f" sum(if(coding_fold = {fold}, weight * label, 0)) AS total)"
            for fold in range(ENCODING_FOLDS)
        )
        stats = stage(
            examples.selectExpr(
                "*", f"stack({len(CATEGORIES)}, {stack_args}) AS (category, value)"
            )
            .groupBy("category", "value")
            .agg(
                F.expr("double(sum(weight)) AS weight"),
                F.expr("sum(weight * label) AS total"),
                F.expr("sum(weight * (label * label + variance)) AS squares"),
                F.expr(f"array({fold_aggs}) AS folds"),
            ),
            rows=F.expr(f"sum(weight) / {len(CATEGORIES)}"),
            mean=F.expr("sum(total) / sum(weight)"),
            squares=F.expr(f"sum(squares) / {len(CATEGORIES)}"),
            **{name: _variance_sums(name) for name in CATEGORIES},
        )
        smoothing = ", ".join(
            f"'{name}', {max(_estimate_smoothing(stats.totals, name), _MIN_SMOOTHING[link])!r}D"
            for name in CATEGORIES
        )
        global_mean = f"{stats.totals['mean']!r}D"

        def build_code_sql(total: str, weight: str) -> str:
            smoothed = f"(if({weight} > 0, {total}, 0) + added * {global_mean}) / ({weight} + added)"
            return f"{_apply_link(smoothed, link)} - {_apply_link(global_mean, link)}"

        out_of_fold_code = build_code_sql("total - fold.total", "weight - fold.weight")
        return cls(
            stats.frame.withColumn(
                "added", F.expr(f"map({smoothing})[category]")
            ).selectExpr(
                "category",
                "value",
                "weight",
                "total / weight AS mean_label",
                f"{build_code_sql('total', 'weight')} AS code",
                f"transform(folds, fold -> {out_of_fold_code}) AS fold_codes",
            )
        )

    def transform(self, df: DataFrame, is_training: bool = False) -> DataFrame:
        """Add the array ``codes``, with one code per category.

        Set ``is_training`` for the rows passed to :meth:`fit` to encode them out-of-fold.
        """
        encoded, codes = df, []
        for name in CATEGORIES:
            if name in _CALENDAR_FEATURES:
                entries = (
                    f"{key}, {code!r}D" for key, code in self._summary[name].entries
                )
                codes.append(f"map({', '.join(entries)})[coalesce({name}, -1)]")
            else:
                encoded = self._look_up(
                    encoded, name, "fold_codes" if is_training else "code"
                )
                codes.append(
                    f"get({name}_code, coding_fold)" if is_training else f"{name}_code"
                )
        array_args = ", ".join(f"coalesce({code}, 0D)" for code in codes)
        return encoded.select(*df.columns, F.expr(f"array({array_args}) AS codes"))

    def save(self, path: str) -> None:
        self.codes.select(*_CODES_SCHEMA.names).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoding":
        return cls(read_parquet(spark, _CODES_SCHEMA, path))

    @cached_property
    def _summary(self) -> dict[str, Row]:
        """Per-category cardinality (``values``), row count (``rows``) and calendar ``entries``."""
        entry = f"if(category IN {_CALENDAR_FEATURES}, struct(coalesce(int(value), -1), code), NULL)"
        summary = self.codes.groupBy("category").agg(
            F.expr("count(*) AS values"),
            F.expr("sum(weight) AS rows"),
            F.expr(f"collect_list({entry}) AS entries"),
        )
        return {row.category: row for row in summary.collect()}

    def _look_up(self, df: DataFrame, category: str, code_col: str) -> DataFrame:
        """Look up ``code_col`` for each row's value and add it as ``<category>_code``."""
        summary = self._summary[category]
        output_col = f"{category}_code"
        lookup = self.codes.where(col("category") == category)
        join_key = F.expr(f"xxhash64({CATEGORIES[category]})")

        def project(codes: DataFrame, alias: str) -> DataFrame:
            return codes.selectExpr(
                "xxhash64(value) AS coded_value", f"{code_col} AS {alias}"
            )

        def join(left: DataFrame, right: DataFrame, key: Column) -> DataFrame:
            return left.join(right, key == col("coded_value"), "left").drop(
                "coded_value"
            )

        codes_per_value = 1 if code_col == "code" else ENCODING_FOLDS
        if fits_broadcast(
            df.sparkSession, summary.values * codes_per_value * _BYTES_PER_CODE
        ):
            return join(df, broadcast(project(lookup, output_col)), join_key)

        # At most MAX_INDEXED_VALUES values can be this frequent, so broadcast their codes. Rows
        # that match then get a salted join key to avoid skew in the shuffle join for rare values.
        is_frequent = col("weight") >= summary.rows / MAX_INDEXED_VALUES
        partial = join(
            df, broadcast(project(lookup.where(is_frequent), output_col)), join_key
        )
        salted_key = when(col(output_col).isNull(), join_key).otherwise(
            xxhash64(*df.columns)
        )
        encoded = join(
            partial,
            project(lookup.where(~is_frequent), "rare_code").hint("merge"),
            salted_key,
        )
        return encoded.withColumn(output_col, coalesce(output_col, "rare_code")).drop(
            "rare_code"
        )


def _variance_sums(category: str) -> Column:
    terms = "1", "total * total / weight", "weight * weight"
    sums = (f"sum(if(category = '{category}', {term}, 0D))" for term in terms)
    return F.expr(f"array({', '.join(sums)})")


def _estimate_smoothing(totals: dict, category: str) -> float:
    """Estimate the ratio of within-value to between-value label variance using one-way ANOVA."""
    num_rows, (num_values, group_squares, squared_weights) = (
        totals["rows"],
        totals[category],
    )
    if not 1 < num_values < num_rows:
        return num_rows
    within_var = max(totals["squares"] - group_squares, 0) / (num_rows - num_values)
    excess_squares = (
        group_squares - num_rows * totals["mean"] ** 2 - (num_values - 1) * within_var
    )
    between_var = excess_squares / (num_rows - squared_weights / num_rows)
    return min(within_var / between_var, num_rows) if between_var > 0 else num_rows


def _apply_link(mean: str, link: Link) -> str:
    return f"ln({mean} / (1 - {mean}))" if link == "logit" else f"ln({mean})"
