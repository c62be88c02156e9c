"""Write the clean and quarantine tables, and query the saved clean table."""

import logging

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from sirenlake.operators import response
from sirenlake.operators.cleaning import (
    is_clean,
    rejection_reason,
    with_response_seconds,
)
from sirenlake.operators.measures import unpivot_measures
from sirenlake.schema import CLEAN_SCHEMA
from sirenlake.sources.filesystem import FileSystem, literal_path
from sirenlake.sources.parquet import WrittenTable, verify_count, write_verified

log = logging.getLogger(__name__)

RESPONSE_REPORTS = {
    "borough": response.by_borough,
    "hour": response.by_hour,
    "label": response.label_balance,
}
PREVIEW_ROWS = 5
CLEAN_VIEW = "clean_incidents"


def publish_clean_table(
    clean: DataFrame, path: str, view: str = CLEAN_VIEW
) -> WrittenTable:
    """Overwrite and verify the clean table, and register it as a SQL view."""
    table = write_verified(clean, path)
    table.frame.createOrReplaceTempView(view)
    return table


def write_quarantine(raw: DataFrame, path: str) -> WrittenTable:
    """Overwrite the quarantine table with the rejected rows and their rejection ``reason``.

    Input and clean rows are counted in the same pass to verify that clean + rejected = input.
    """
    observation = Observation()
    observed = with_response_seconds(raw).observe(
        observation, F.count("*").alias("rows"), count_if(is_clean()).alias("kept")
    )
    with_reason = observed.select(*raw.columns, rejection_reason().alias("reason"))
    table = write_verified(with_reason.where("reason IS NOT NULL"), path)
    counts = observation.get
    verify_count(
        "kept and rejected rows", counts["rows"], found=counts["kept"] + table.rows
    )
    return table


class SavedCleanTable:
    """Read-only access to a saved clean table. Raises ``FileNotFoundError`` if it is missing."""

    def __init__(self, spark: SparkSession, path: str):
        if not FileSystem(spark, path).exists(path):
            raise FileNotFoundError(f"there is no clean table in {path}")
        self.rows = spark.read.parquet(literal_path(path)).select(*CLEAN_SCHEMA.names)

    def overview(self) -> tuple[int, list[Row]]:
        """Log and return the row count and a few untruncated preview rows."""
        count = self.rows.count()
        preview = self.rows.take(PREVIEW_ROWS)
        log.info("the clean table has %d rows, among them %s", count, preview)
        return count, preview

    def report(self, name: str) -> DataFrame:
        return RESPONSE_REPORTS[name](self.rows)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement with the table registered as the ``incidents`` temp view."""
        self.rows.createOrReplaceTempView("incidents")
        return self.rows.sparkSession.sql(statement)

    def standing_figures(self) -> DataFrame:
        """Return the row count and all reports in long format.

        The columns are ``report``, ``group_key``, ``measure`` and ``amount``.
        """
        total = self.rows.groupBy().count()
        metrics = unpivot_measures(
            "table", total, lit("all"), {"count": "double(count)"}
        )
        for name in RESPONSE_REPORTS:
            key, *measures = (report := self.report(name)).columns
            group_key = expr(f"coalesce(string({key}), 'unknown')")
            measure_exprs = {measure: f"double({measure})" for measure in measures}
            metrics = metrics.union(
                unpivot_measures(name, report, group_key, measure_exprs)
            )
        return metrics
