"""Register a raw folder in the catalog so that it can be queried with SQL."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.functions.names import quoted
from sirenlake.schema import INCIDENT_COLUMNS
from sirenlake.sources.filesystem import FileSystem, literal_path

# Read the path rather than the table so every query gets a fresh file listing. The header is in
# each file's first split, so only those splits need row numbers; the others avoid the shuffle.
_VIEW = r"""
SELECT {columns}
FROM (
    SELECT {pieces}, row_number() OVER (PARTITION BY file_path ORDER BY position) AS line_no
    FROM (
        SELECT _metadata.file_path, monotonically_increasing_id() AS position, {split}
        FROM text.{folder} WITH (lineSep = '\n')
        WHERE _metadata.file_block_start = 0
    )
)
WHERE line_no > 1
UNION ALL
SELECT {pieces}
FROM (SELECT {split} FROM text.{folder} WITH (lineSep = '\n') WHERE _metadata.file_block_start > 0)
"""


def use_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist and set it as the current database."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location:
        spark.sql(f"{statement} LOCATION :location", {"location": location})
    else:
        spark.sql(statement)
    spark.sql(f"USE {quoted(database)}")


def register_raw_folder(
    spark: SparkSession, raw_dir: str, name: str = "incidents"
) -> DataFrame:
    """Register the raw folder as a view with the 18 string columns, ignoring CSV quoting.

    Creates the external text table ``<name>_lines`` in the current database if it does not exist.
    ``name`` is a permanent view in the same database that skips each file's header line and splits
    the remaining lines on commas. Any session sharing the catalog can query it and sees the files
    present at query time. Dropping the table or the view does not delete the files.
    """
    fs = FileSystem(spark, raw_dir)
    location = fs.qualified(raw_dir)
    fs.make_folder(location)
    database = quoted(spark.catalog.currentDatabase())
    table = f"{database}.{quoted(f'{name}_lines')}"
    # Disable __globPaths__ so Spark does not interpret the location as a glob pattern.
    spark.sql(
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {table} (line_text STRING)"
        r" USING text OPTIONS (lineSep '\n', __globPaths__ false) LOCATION :location",
        {"location": location},
    )
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESC EXTENDED {table}").collect()
    }
    if fs.qualified(details["Location"]) != location:
        raise ValueError(
            f"{table} is bound to {details['Location']}, not to {location}"
        )

    field_exprs = (
        f"get(pieces, {i}) AS {column}" for i, column in enumerate(INCIDENT_COLUMNS)
    )
    query = _VIEW.format(
        columns=", ".join(INCIDENT_COLUMNS),
        pieces=", ".join(field_exprs),
        split=f"split(value, ',', {len(INCIDENT_COLUMNS) + 1}) AS pieces",
        folder=quoted(literal_path(location)),
    )
    view = f"{database}.{quoted(name)}"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
    return spark.table(view)
