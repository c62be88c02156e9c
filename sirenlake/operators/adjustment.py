"""Case-mix adjustment for comparing groups that handle different mixes of incident types.

Response minutes are modelled as a group *level* (the overall mean plus the group effect) plus an
incident type effect. The two are fitted alternately (backfitting). Incidents are scanned once; the
iterations run on *cells*, which are pre-aggregated totals per group and type.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_list, expr, lit, struct

from sirenlake.functions.literals import array_literal
from sirenlake.functions.missing import is_blank
from sirenlake.operators.response import response_totals
from sirenlake.sources.scratch import StagedFrame, stage

MAX_INLINE_GROUPS = 2000


def mix_adjusted_response(
    clean: DataFrame,
    key: str = "nypd_pct_cd",
    mix_col: str = "typ_desc",
    iterations: int = 10,
    max_inline_groups: int = MAX_INLINE_GROUPS,
) -> DataFrame:
    """Return mean response minutes per non-blank ``key``, raw and adjusted for ``mix_col``."""
    cells = stage(
        response_totals(clean.where(~is_blank(key)), key, mix_col).selectExpr(
            f"{key} AS grp",
            f"{mix_col} AS kind",
            "incidents",
            "hundredths / 100 AS minutes",
        )
    ).frame
    groups = stage(
        cells.groupBy("grp").agg(
            F.sum("incidents").alias("incidents"), F.sum("minutes").alias("minutes")
        ),
        mean=expr("coalesce(sum(minutes) / sum(incidents), 0)"),
    )
    fit = _fit_inline if 0 < groups.rows <= max_inline_groups else _fit_by_joins
    return fit(cells, groups, iterations).selectExpr(
        f"grp AS {key}",
        "incidents",
        "minutes / incidents AS avg_response_mins",
        "level AS adjusted_mins",
    )


def _fit_inline(cells: DataFrame, groups: StagedFrame, iterations: int) -> DataFrame:
    """Backfit a small set of groups, inlining the levels so each iteration is one aggregation."""
    names, incidents, minutes = zip(*groups.frame.collect())
    group_index = (
        array_position(array_literal(names, "string"), col("grp")).cast("int") - 1
    )
    type_totals = stage(
        cells.groupBy("kind")
        .agg(
            collect_list(struct(group_index.alias("place"), "incidents")).alias(
                "cells"
            ),
            F.sum("incidents").alias("kind_incidents"),
            F.sum("minutes").alias("kind_minutes"),
        )
        .drop("kind")
    ).frame

    expected = "aggregate(cells, 0D, (total, cell) -> total + cell.incidents * levels[cell.place])"
    levels = [groups.totals["mean"]] * len(names)
    for _ in range(iterations):
        effect_totals = (
            type_totals.withColumn("levels", array_literal(levels, "double"))
            .selectExpr(
                "cells", f"(kind_minutes - {expected}) / kind_incidents AS effect"
            )
            .selectExpr("effect", "inline(cells)")
            .groupBy("place")
            .agg(expr("sum(incidents * effect)"))
            .collect()
        )
        levels = [
            (minutes[i] - total) / incidents[i] for i, total in sorted(effect_totals)
        ]
    return groups.frame.withColumn(
        "level", array_literal(levels, "double")[group_index]
    )


def _fit_by_joins(cells: DataFrame, groups: StagedFrame, iterations: int) -> DataFrame:
    """Backfit any number of groups using joins, keeping levels and effects in DataFrames."""
    levels = stage(groups.frame.withColumn("level", lit(groups.totals["mean"])))
    for _ in range(iterations):
        effects = stage(
            cells.join(levels.for_join("grp", "level"), "grp")
            .groupBy("kind")
            .agg(expr("sum(minutes - incidents * level) / sum(incidents) AS effect"))
        )
        levels = stage(
            cells.join(effects.for_join(), "kind")
            .groupBy("grp")
            .agg(
                expr("sum(incidents) AS incidents"),
                expr("sum(minutes) AS minutes"),
                expr("sum(minutes - incidents * effect) / sum(incidents) AS level"),
            )
        )
    return levels.frame
