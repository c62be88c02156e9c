"""Data-quality profiles. Each takes one pass and works on any table with suitable columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
)

from sirenlake.functions.formats import is_date, is_grid_value, is_time, is_timestamp
from sirenlake.functions.missing import is_blank, is_empty
from sirenlake.functions.names import quoted

# Maps each scorecard measure to the column it checks.
SCORECARD_COLUMNS = {
    "null_borough": "boro_nm",
    "null_type": "typ_desc",
    "null_arrival": "arrivd_ts",
    "null_dispatch": "disp_ts",
}

# Maps each code column to the name column that should be functionally dependent on it.
CODE_TO_NAME_COLUMNS = {"nypd_pct_cd": "boro_nm", "radio_code": "typ_desc"}

FORMAT_CHECKS = {
    "create_date": is_date,
    "incident_date": is_date,
    "incident_time": is_time,
    "add_ts": is_timestamp,
    "disp_ts": is_timestamp,
    "arrivd_ts": is_timestamp,
    "closng_ts": is_timestamp,
    "geo_cd_x": is_grid_value,
    "geo_cd_y": is_grid_value,
}


def blank_counts(columns: Sequence[str]) -> list[Column]:
    """Build a blank-count aggregate per column, aliased to its name and null on empty input."""
    return [F.sum(is_blank(name).cast("int")).alias(name) for name in columns]


def blank_profile(df: DataFrame) -> DataFrame:
    """Return one row with the count of null, empty or all-space values in each column."""
    return df.agg(*blank_counts(df.columns))


def scorecard(
    df: DataFrame, measures: Mapping[str, str] = SCORECARD_COLUMNS
) -> DataFrame:
    """Return one row with ``total_rows`` and the count of null or ``''`` values per measure."""
    empty_counts = (
        F.sum(is_empty(name).cast("int")).alias(label)
        for label, name in measures.items()
    )
    return df.agg(count("*").alias("total_rows"), *empty_counts)


def arrival_coverage(raw: DataFrame, key: str = "boro_nm") -> DataFrame:
    """Count rows with and without an arrival time per non-empty ``key``, largest group first."""
    is_arrival_missing = is_empty("arrivd_ts")
    return (
        raw.where(~is_empty(key))
        .groupBy(key)
        .agg(
            count("*").alias("total_incidents"),
            count_if(~is_arrival_missing).alias("has_arrival"),
            count_if(is_arrival_missing).alias("missing_arrival"),
        )
        .orderBy(desc("total_incidents"), key)
    )


def format_validity(
    df: DataFrame, checks: Mapping[str, Callable[[str], Column]] = FORMAT_CHECKS
) -> DataFrame:
    """Count the null, blank, valid and invalid values in each checked column."""

    def build_counts(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            expr(f"count_if({quoted(name)} IS NULL) AS null_rows"),
            count_if(is_blank(name)).alias("unfilled_rows"),
            count_if(checks[name](name)).alias("valid_rows"),
        )

    column_stats = array(*map(build_counts, checks))
    return (
        df.agg(count("*").alias("total_rows"), column_stats.alias("columns"))
        .selectExpr("total_rows", "inline(columns)")
        .selectExpr(
            "column_name",
            "null_rows",
            "unfilled_rows - null_rows AS blank_rows",
            "valid_rows",
            "total_rows - unfilled_rows - valid_rows AS invalid_rows",
        )
    )


def code_name_conflicts(
    df: DataFrame, code_to_name: Mapping[str, str] = CODE_TO_NAME_COLUMNS
) -> DataFrame:
    """Return the most frequent name and the conflicting row count per code column and code.

    Rows with a blank code or name are excluded. Ties go to the name that sorts first.
    """
    code_name_pairs = (
        struct(
            lit(code).alias("checked_column"),
            col(code).alias("code"),
            col(name).alias("name"),
        )
        for code, name in code_to_name.items()
    )
    return (
        df.select(inline(array(*code_name_pairs)))
        .groupBy("checked_column", "code", "name")
        .agg(count("*").alias("rows"))
        .where(~is_blank("code") & ~is_blank("name"))
        .groupBy("checked_column", "code")
        .agg(
            expr("min(struct(-rows, name)).name AS usual_name"),
            expr("count(*) AS name_count"),
            expr("sum(rows) AS row_count"),
            expr("sum(rows) - max(rows) AS conflicting_rows"),
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return the ordinal, type, null and empty counts and maximum length of each string column."""
    column_stats = (
        struct(
            lit(field.name.lower()).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            expr("count(*) AS total_rows"),
            expr(f"count_if({quoted(field.name)} IS NULL) AS null_rows"),
            expr(f"count_if({quoted(field.name)} = '') AS empty_rows"),
            expr(f"max(length({quoted(field.name)})) AS max_length"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
