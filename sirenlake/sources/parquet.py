"""Read and write plain Parquet tables, verifying row counts after each write."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from sirenlake.sources.filesystem import literal_path


class VerificationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


class WrittenTable(NamedTuple):
    frame: DataFrame
    rows: int


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, root: str | None = None
) -> DataFrame:
    """Read ``paths`` with an explicit schema, which avoids a schema inference job.

    Return an empty DataFrame if there are no paths. ``root`` is the base path for partition
    discovery.
    """
    if not paths:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_cols).limit(0)
    reader = spark.read.schema(schema)
    if root:
        reader = reader.option("basePath", root)
    return reader.parquet(*map(literal_path, paths))


def write_verified(frame: DataFrame, path: str) -> WrittenTable:
    """Overwrite the table at ``path``, read it back and verify the row count.

    Rows are counted as they are written, so the input is computed only once.
    """
    observation = Observation()
    frame.observe(observation, expr("count(*) AS rows")).write.mode(
        "overwrite"
    ).parquet(path)
    written_df = read_parquet(frame.sparkSession, frame.schema, path)
    row_count = written_df.count()
    verify_count(f"rows in {path}", expected=observation.get["rows"], found=row_count)
    return WrittenTable(written_df, row_count)


def verify_count(label: str, expected: int, found: int) -> None:
    if expected != found:
        raise VerificationError(f"{label}: expected {expected:,}, found {found:,}")
