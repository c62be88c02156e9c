"""Helpers to avoid evaluating expensive expressions more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but let downstream filters reuse the computed values.

    Predicate pushdown through a projection inlines the projected expression at every reference
    in the filter, so a range check on a parsed timestamp parses it three times. The output of a
    single-row generator is not inlined. The generator stays within whole-stage code generation,
    and filters on other columns are still pushed down to the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
