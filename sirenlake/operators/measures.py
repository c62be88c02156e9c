"""Unpivoting reports with different schemas into a common long format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def unpivot_measures(
    report_name: str, df: DataFrame, key: Column, measures: dict[str, str]
) -> DataFrame:
    """Unpivot a report into rows of ``report``, ``group_key``, ``measure`` and ``amount``.

    ``measures`` maps each measure name to the SQL expression for its amount.
    """
    entries = ", ".join(f"'{measure}', {expr}" for measure, expr in measures.items())
    return df.select(
        lit(report_name).alias("report"),
        key.alias("group_key"),
        F.expr(f"explode(map({entries})) AS (measure, amount)"),
    )
