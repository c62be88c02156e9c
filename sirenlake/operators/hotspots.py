"""Hotspot detection: connected regions of grid cells with high incident density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, zeroifnull

from sirenlake.operators.components import connected_components
from sirenlake.operators.locations import count_by_location
from sirenlake.sources.scratch import stage

# A cell id is cell_x * _CELL_ID_STRIDE + cell_y. The stride exceeds any grid coordinate, so ids
# sort like (cell_x, cell_y) and neighbour offsets never wrap around into the next grid column.
_CELL_ID_STRIDE = 100_000_000

_FORWARD_NEIGHBOUR_OFFSETS = [
    1,
    _CELL_ID_STRIDE - 1,
    _CELL_ID_STRIDE,
    _CELL_ID_STRIDE + 1,
]


def find_hotspot_regions(
    raw: DataFrame, cell_feet: int = 1000, density_factor: int = 2
) -> DataFrame:
    """Return each dense cell with its region's first cell, cell count and incident count.

    A cell is dense if it has at least ``density_factor`` times the mean incident count of the
    non-empty cells. Dense cells that share an edge or a corner form a region.
    """
    cell_id = expr(
        f"(x DIV {cell_feet}) * {_CELL_ID_STRIDE} + y DIV {cell_feet} AS node"
    )
    cells = stage(
        count_by_location(raw)
        .groupBy(cell_id)
        .agg(F.sum("incidents").alias("incidents")),
        incidents=zeroifnull(F.sum("incidents")),
    )
    min_incidents = -(-density_factor * cells.totals["incidents"] // max(cells.rows, 1))
    dense_cells = cells.frame.where(col("incidents") >= min_incidents)

    neighbours = array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    ).join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    members = stage(
        dense_cells.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    ).frame
    regions = members.groupBy("component").agg(
        F.min("node").alias("first_node"),
        count("*").alias("region_cells"),
        F.sum("incidents").alias("region_incidents"),
    )
    return members.join(stage(regions).for_join(), "component").selectExpr(
        f"int(node DIV {_CELL_ID_STRIDE}) AS cell_x",
        f"int(node % {_CELL_ID_STRIDE}) AS cell_y",
        "incidents",
        f"int(first_node DIV {_CELL_ID_STRIDE}) AS region_x",
        f"int(first_node % {_CELL_ID_STRIDE}) AS region_y",
        "region_cells",
        "region_incidents",
    )
