"""Schema inspection and CSV header validation."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lit,
    lower,
    posexplode,
    zeroifnull,
)

from sirenlake.functions.csv_text import (
    MAX_RECORD_BYTES,
    closes_multiline_record,
    opens_multiline_record,
    split_raw_fields,
    unquote,
)
from sirenlake.functions.names import normalize_header, normalize_header_column
from sirenlake.schema import INCIDENT_COLUMNS
from sirenlake.sources.scratch import stage


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace and quotes from column names, raising ``ValueError`` on a collision."""
    names = [normalize_header(name) for name in df.columns]
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"column names collide once tidied: {', '.join(duplicates)}")
    return df.toDF(*names)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return ``ordinal``, ``column_name``, ``data_type`` and ``is_nullable`` for each column."""
    return df.sparkSession.createDataFrame(
        [
            (ordinal, field.name, field.dataType.simpleString(), field.nullable)
            for ordinal, field in enumerate(df.schema, start=1)
        ],
        "ordinal int, column_name string, data_type string, is_nullable boolean",
    )


def header_schema(
    lines: DataFrame, expected: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Parse each file's header into one row per field.

    ``lines`` must have ``file_id``, ``line_no`` and ``line_text``. ``as_expected`` is true if the
    normalized name matches the expected name at that position, and ``collides`` is true if the
    name is duplicated in the header. Both checks are case-insensitive.
    """
    actual_name = lower("column_name")
    expected_name = get(lit([name.lower() for name in expected]), "place")
    return (
        _header_records(lines)
        .select(
            "file_id", posexplode(split_raw_fields("header")).alias("place", "field")
        )
        .withColumn("raw_name", unquote("field"))
        .withColumn("column_name", normalize_header_column(col("raw_name")))
        .select(
            "file_id",
            (col("place") + 1).alias("ordinal"),
            "raw_name",
            "column_name",
            lit("string").alias("data_type"),
            lit(True).alias("is_nullable"),
            actual_name.eqNullSafe(expected_name).alias("as_expected"),
            (F.count("*").over(Window.partitionBy("file_id", actual_name)) > 1).alias(
                "collides"
            ),
        )
    )


def _header_records(lines: DataFrame) -> DataFrame:
    """Return the first record of each file as ``header``.

    First lines are located from the line numbers alone, so the scan can skip most of the text.
    More is read only if a first line ends inside a quoted field, to extend the header to the line
    with the closing quote. If there is no such line, or the record would exceed
    ``MAX_RECORD_BYTES``, the header falls back to the first line.
    """
    first_line_numbers = stage(
        lines.groupBy("file_id").agg(F.min("line_no").alias("line_no")),
        latest=zeroifnull(F.max("line_no")),
    )
    first_lines = stage(
        lines.where(col("line_no") <= first_line_numbers.totals["latest"])
        .join(first_line_numbers.for_join(), ["file_id", "line_no"])
        .selectExpr("file_id", "line_no AS first_no", "line_text AS header")
        .withColumn("runs_on", opens_multiline_record("header")),
        running_on=count_if("runs_on"),
    )
    if not first_lines.totals["running_on"]:
        return first_lines.frame

    header_ends = stage(
        lines.where(closes_multiline_record("line_text"))
        .join(first_lines.for_join("file_id", "first_no", "runs_on"), "file_id")
        .where("runs_on AND line_no > first_no")
        .groupBy("file_id")
        .agg(F.min("line_no").alias("last_no"))
    )
    header_lines = stage(
        lines.join(header_ends.for_join(), "file_id").where("line_no <= last_no")
    ).frame
    sizes = header_lines.groupBy("file_id").agg(
        expr("sum(octet_length(line_text) + 1) - 1 AS size")
    )
    multiline_headers = (
        header_lines.join(
            stage(sizes.where(col("size") <= MAX_RECORD_BYTES)).for_join(), "file_id"
        )
        .groupBy("file_id")
        .agg(
            expr(
                r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY line_no) AS long_header"
            )
        )
    )
    return first_lines.frame.join(multiline_headers, "file_id", "left").selectExpr(
        "file_id", "coalesce(long_header, header) AS header"
    )
