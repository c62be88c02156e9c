"""Read export files as the warehouse does: comma-delimited text with no quote handling.

Quotes stay in the values, a quoted comma shifts the later columns and a quoted line break starts
a new row. Empty fields are ``''``, missing fields are null and extra fields are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.names import quoted
from sirenlake.schema import INCIDENT_COLUMNS
from sirenlake.sources.splits import read_lines, drop_header_rows


def read_delimited(
    spark: SparkSession, folder: str, columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Read a folder into ``file_name`` and ``columns``, skipping each file's first line."""
    return drop_header_rows(split_lines(read_lines(spark, [folder]), columns))


def split_lines(
    lines_df: DataFrame, columns: Sequence[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Split each line on every comma and return ``file_name``, ``is_header`` and ``columns``."""
    fields = split("line_text", ",", len(columns) + 1)
    return evaluate_once(lines_df, pieces=fields).selectExpr(
        "file_name",
        "line_no = 0 AS is_header",
        *(
            f"get(pieces, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
    )
