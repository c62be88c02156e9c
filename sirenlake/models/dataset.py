"""Train/test split and preparation of model input datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, var_pop

from sirenlake.functions.formats import is_timestamp
from sirenlake.functions.missing import is_empty
from sirenlake.functions.response import minutes_to_hundredths
from sirenlake.operators.cleaning import has_keys, with_calendar_features
from sirenlake.operators.ranking import with_row_number
from sirenlake.schema import EVENT_ID, FEATURE_COLUMNS
from sirenlake.sources.scratch import StagedFrame, stage, stage_table

# Maximum number of frequent values to broadcast when a category's full lookup table is too large.
MAX_INDEXED_VALUES = 10_000

# Number of folds for out-of-fold target encoding.
ENCODING_FOLDS = 5

_INDEXED_COLUMNS = {"boro_nm": "boro_index", "typ_desc": "type_index"}


def is_test() -> Column:
    """Flag event IDs ending in 0 or 5, keeping all records of an incident in the same split."""
    return expr(f"coalesce(right({EVENT_ID}, 1) IN ('0', '5'), false)")


def build_classification_examples(clean: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate incidents by features and binary ``label``, with the row count as ``weight``.

    All features are categorical, so aggregation loses no training information and the result
    barely grows with the input. It is checkpointed because training reads it repeatedly.
    """
    label = col("slow_response").cast("double").alias("label")
    grouped = clean.groupBy(*extra_keys, _encoding_fold(), *FEATURE_COLUMNS, label)
    return stage(
        grouped.agg(count("*").alias("weight"), lit(0.0).alias("variance"))
    ).frame


def build_regression_examples(clean: DataFrame) -> DataFrame:
    """Aggregate response minutes by features into their mean (``label``) and ``variance``."""
    examples = clean.groupBy(_encoding_fold(), *FEATURE_COLUMNS).agg(
        (F.sum(minutes_to_hundredths()) / (100 * count("*"))).alias("label"),
        count("*").alias("weight"),
        var_pop("response_time_mins").alias("variance"),
    )
    return stage(examples).frame


def _encoding_fold() -> Column:
    return expr(
        f"int(pmod(xxhash64(disp_ts, {EVENT_ID}), {ENCODING_FOLDS})) AS coding_fold"
    )


def awaiting_arrival(raw: DataFrame) -> DataFrame:
    """Return records with a valid dispatch time and no arrival time, adding the model features."""
    is_dispatched = has_keys() & is_timestamp("disp_ts")
    return with_calendar_features(raw.where(is_empty("arrivd_ts") & is_dispatched))


def index_categories(clean: DataFrame) -> DataFrame:
    """Return each incident's ID, ``is_test``, features and label, plus borough and type indexes.

    Indexes start at 0 and are ordered by descending training frequency, then by value. Values
    unseen in training get the next unused index. Free-text incident types have too high a
    cardinality to collect to the driver, so the mapping stays in a DataFrame.
    """
    incidents = stage_table(
        clean.select(
            EVENT_ID, is_test().alias("is_test"), *FEATURE_COLUMNS, "slow_response"
        )
    ).frame
    counts = (
        incidents.where("NOT is_test")
        .unpivot([], list(_INDEXED_COLUMNS), "feature", "value")
        .groupBy("feature", "value")
        .count()
    )
    indexes = with_row_number(counts, "feature", [desc("count"), "value"], "index")

    indexed = incidents
    for feature, index_col in _INDEXED_COLUMNS.items():
        feature_indexes = indexes.where(col("feature") == feature)
        lookup = stage(feature_indexes.select(col("value").alias(feature), "index"))
        index = coalesce("index", lit(lookup.rows)).cast("int")
        indexed = (
            _look_up(indexed, lookup, feature)
            .withColumn(index_col, index)
            .drop("index")
        )
    return indexed.select(*incidents.columns, *_INDEXED_COLUMNS.values())


def _look_up(df: DataFrame, lookup: StagedFrame, key: str) -> DataFrame:
    """Add each row's ``index``. If the lookup is large, only rows with rare values are shuffled."""
    if lookup.join_hint() == "broadcast":
        return df.join(lookup.for_join(), key, "left")
    frequent = stage(lookup.frame.where(col("index") < MAX_INDEXED_VALUES))
    rare_df = df.join(frequent.for_join(key), key, "left_anti").join(
        lookup.for_join(), key, "left"
    )
    return df.join(frequent.for_join(), key).unionByName(rare_df)
