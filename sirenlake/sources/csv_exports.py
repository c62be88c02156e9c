"""Quote-aware readers for CSV exports.

Exports follow RFC 4180: quoted fields may contain commas, line breaks and escaped quotes. Empty and
missing fields are null, extra fields are dropped, empty lines are skipped and nothing is trimmed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    lower,
    map_keys,
    posexplode,
    sort_array,
    transform,
)

from sirenlake.functions.csv_text import parse_field, split_raw_fields, unquote
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.literals import array_literal
from sirenlake.functions.names import normalize_header_column
from sirenlake.schema import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from sirenlake.sources.csv_records import read_record_texts
from sirenlake.sources.filesystem import literal_path, total_size
from sirenlake.sources.scratch import fits_broadcast, stage
from sirenlake.sources.splits import drop_header_rows

# Spark's options for the RFC 4180 dialect.
RFC_4180 = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true"}

_BYTES_PER_POSITION = 8


class NamedRecords(NamedTuple):
    """Parsed records and each file's missing, unknown and duplicate header names.

    ``layouts`` lists these names in its ``absent``, ``unknown`` and ``doubled`` columns.
    """

    records: DataFrame
    layouts: DataFrame


def read_csv_exports(
    spark: SparkSession, folder: str, columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Read ``file_name`` and ``columns`` for every record in the folder, excluding header rows."""
    return drop_header_rows(read_csv_records(spark, [folder], columns))


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Read each record's ``file_name``, ``is_header`` and ``columns``, resolved by position."""
    records_df = read_record_texts(spark, paths)
    fields_df = evaluate_once(
        records_df, fields=split_raw_fields("record", len(columns))
    )
    return fields_df.select(
        "file_name", "is_header", *_extract_column_values(columns, "{}")
    )


def read_csv_by_name(
    spark: SparkSession, folder: str, columns: Sequence[str] = INCIDENT_COLUMNS
) -> NamedRecords:
    """Read each record's ``file_name`` and ``columns``, resolved by name from its file's header.

    Header names are normalized and matched case-insensitively. Duplicate names resolve to the first
    occurrence, unknown fields are dropped, and missing columns are null for the whole file.
    """
    records_df = evaluate_once(
        read_record_texts(spark, [folder]), fields=split_raw_fields("record")
    )
    expected_names = array_literal([name.lower() for name in columns], "string")
    layouts = stage(
        records_df.where("is_header")
        .select("file_name", posexplode("fields").alias("place", "field"))
        .groupBy(
            "file_name", lower(normalize_header_column(unquote("field"))).alias("name")
        )
        .agg(F.min("place").alias("place"), count("*").alias("uses"))
        .groupBy("file_name")
        .agg(
            F.expr("map_from_entries(collect_list(struct(name, place))) AS found"),
            F.expr("sort_array(collect_list(if(uses > 1, name, NULL))) AS doubled"),
        )
        .select(
            "file_name",
            transform(expected_names, lambda name: col("found")[name]).alias("places"),
            array_except(expected_names, map_keys("found")).alias("absent"),
            sort_array(array_except(map_keys("found"), expected_names)).alias(
                "unknown"
            ),
            "doubled",
        )
    )
    size_bytes = (
        layouts.column_bytes["file_name"]
        + layouts.rows * len(columns) * _BYTES_PER_POSITION
    )
    positions_df = layouts.frame.select("file_name", "places")
    joined_df = drop_header_rows(records_df).join(
        positions_df.hint(
            "broadcast" if fits_broadcast(spark, size_bytes) else "merge"
        ),
        "file_name",
    )
    parsed_df = joined_df.select(
        "file_name", *_extract_column_values(columns, "places[{}]")
    )
    return NamedRecords(parsed_df, layouts.frame.drop("places"))


def read_csv_by_header(
    spark: SparkSession, path: str, quoted_lines: bool = False
) -> DataFrame:
    """Read exports of unknown schema as strings, taking column names from one file's header.

    The default is Spark's own dialect with one record per line, which is fast but splits records
    at quoted line breaks. ``quoted_lines`` switches to RFC 4180, limiting parallelism to one task
    per file. An empty folder falls back to ``INCIDENT_SCHEMA``.
    """
    reader = spark.read.options(header=True, **(RFC_4180 if quoted_lines else {}))
    if not total_size(spark, path):
        reader = reader.schema(INCIDENT_SCHEMA)
    return reader.csv(literal_path(path))


def _extract_column_values(columns: Sequence[str], index_template: str) -> list[Column]:
    """Build expressions that parse each column's value from the ``fields`` array.

    ``index_template`` is formatted with the column's position to produce the SQL array index.
    """
    field_exprs = (
        f"get(fields, {index_template.format(i)})" for i in range(len(columns))
    )
    return [parse_field(expr).alias(name) for expr, name in zip(field_exprs, columns)]
