"""Clustering separate calls that probably report the same emergency.

Two calls are linked if they have the same type and are close in space and time. A dense cluster
has a quadratic number of links, but only a few are needed to connect it. As in grid-based DBSCAN
(Gan and Tao, 2015), space and time are divided into boxes small enough that all calls in a box
are linked. Each call gets an edge to its box's representative (``leader``), and two nearby boxes
get a single edge if any of their calls are linked. The result is exact, and the number of edges
is linear in the number of calls.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.formats import floor_to, is_located, parse_seconds
from sirenlake.functions.missing import is_blank
from sirenlake.operators.components import connected_components
from sirenlake.schema import EVENT_ID
from sirenlake.sources.scratch import stage, stage_table

# Time comes first because Spark sorts fastest when the leading key has high cardinality.
_BOX = ["box_t", "box_x", "box_y", "typ_desc"]
_BLOCK = ["block_t", "block_x", "block_y", "typ_desc"]

# Boxes are joined in blocks of this many boxes per axis, which bounds the rows per join key.
_BOXES_PER_BLOCK = 8


def group_related_calls(
    raw: DataFrame, max_feet: int = 300, max_seconds: int = 900
) -> DataFrame:
    """Return ``group_id`` (the group's lowest id) and ``group_size`` for each linked event id.

    Calls are linked if their Euclidean distance is at most ``max_feet`` and their entry times are
    at most ``max_seconds`` apart. Grouping is transitive.
    """
    calls = stage_table(_assign_calls_to_boxes(raw, max_feet, max_seconds)).frame
    boxes = stage(_aggregate_boxes(calls)).frame

    shared_boxes = stage(boxes.where("is_shared").select(*_BOX, "leader"))
    intra_box_edges = calls.join(shared_boxes.for_join(), _BOX).selectExpr(
        "leader AS a", "id AS b"
    )
    edges = intra_box_edges.union(_build_box_edges(boxes, max_feet, max_seconds))

    members = stage(connected_components(edges)).frame
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(stage(groups).for_join(), "component").select(
        col("node").alias(EVENT_ID), "group_id", "group_size"
    )


def _assign_calls_to_boxes(
    raw: DataFrame, max_feet: int, max_seconds: int
) -> DataFrame:
    side = _box_side(max_feet)
    valid_calls = raw.where(~is_blank(EVENT_ID) & ~is_blank("typ_desc") & is_located())
    return (
        evaluate_once(
            valid_calls,
            x=col("geo_cd_x").cast("bigint"),
            y=col("geo_cd_y").cast("bigint"),
            t=parse_seconds("add_ts"),
        )
        .where("t IS NOT NULL")
        .select(
            col(EVENT_ID).alias("id"),
            *("typ_desc", "x", "y", "t"),
            floor_to("x", side).alias("box_x"),
            floor_to("y", side).alias("box_y"),
            floor_to("t", max_seconds + 1).alias("box_t"),
        )
    )


def _box_side(max_feet: int) -> int:
    """Return the largest box side, in grid points, that keeps the diagonal within ``max_feet``."""
    return isqrt(max_feet * max_feet // 2) + 1


def _aggregate_boxes(calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per box, with its bounds and ``sites``.

    A site is a location with its first and last call time in the box. Calls in between cannot link
    to any additional box, so a box needs at most one site per square foot.
    """
    sites = calls.groupBy(*_BOX, "x", "y").agg(
        expr("min(t) AS first_t"),
        expr("max(t) AS last_t"),
        expr("min(id) AS lowest_id"),
        expr("max(id) AS highest_id"),
    )
    return sites.groupBy(*_BOX).agg(
        expr("min(lowest_id) AS leader"),
        expr("min(lowest_id) <> max(highest_id) AS is_shared"),
        expr("struct(min(x) AS x, min(y) AS y, min(first_t) AS t) AS low"),
        expr("struct(max(x) AS x, max(y) AS y, max(last_t) AS t) AS high"),
        expr("collect_list(struct(x, y, first_t, last_t)) AS sites"),
    )


def _build_box_edges(boxes: DataFrame, max_feet: int, max_seconds: int) -> DataFrame:
    """Build an edge between the representatives of each pair of boxes with linked calls."""
    block_feet = _BOXES_PER_BLOCK * _box_side(max_feet)
    block_sizes = {
        "x": block_feet,
        "y": block_feet,
        "t": _BOXES_PER_BLOCK * (max_seconds + 1),
    }

    # Self-join on block: the "host" side keys each box by its own block, and the "visitor" side
    # replicates it to every block in range, looking only forward in time.
    keyed_boxes, replicated_boxes = boxes, boxes
    for axis, lookback, lookahead in [
        ("x", max_feet, max_feet),
        ("y", max_feet, max_feet),
        ("t", 0, max_seconds),
    ]:
        size = block_sizes[axis]
        first = f"(low.{axis} - {lookback}) / {size}"
        last = f"(high.{axis} + {lookahead}) / {size}"
        keyed_boxes = keyed_boxes.withColumn(
            f"block_{axis}", expr(f"floor(box_{axis} / {size})")
        )
        replicated_boxes = replicated_boxes.withColumn(
            f"block_{axis}", expr(f"explode(sequence(floor({first}), floor({last})))")
        )

    def build_range_predicate(dx: str, dy: str, dt: str) -> str:
        return f"{dt} <= {max_seconds} AND {dx} * {dx} + {dy} * {dy} <= {max_feet * max_feet}"

    bounds_in_range = build_range_predicate(
        "greatest(host.low.x - visitor.high.x, visitor.low.x - host.high.x, 0)",
        "greatest(host.low.y - visitor.high.y, visitor.low.y - host.high.y, 0)",
        "host.low.t - visitor.high.t",
    )
    site_near_bounds = build_range_predicate(
        "greatest(host.low.x - p.x, p.x - host.high.x, 0)",
        "greatest(host.low.y - p.y, p.y - host.high.y, 0)",
        "host.low.t - p.last_t",
    )
    sites_in_range = build_range_predicate(
        "(q.x - p.x)", "(q.y - p.y)", "q.first_t - p.last_t"
    )
    site_has_link = f"{site_near_bounds} AND exists(host.sites, q -> {sites_in_range})"
    candidate_pairs = (
        replicated_boxes.alias("visitor")
        .join(keyed_boxes.hint("merge").alias("host"), _BLOCK)
        .where(f"visitor.box_t <= host.box_t AND {bounds_in_range}")
        .where("visitor.box_t < host.box_t OR visitor.leader < host.leader")
    )
    return (
        evaluate_once(
            candidate_pairs,
            is_linked=expr(f"exists(visitor.sites, p -> {site_has_link})"),
        )
        .where("is_linked")
        .selectExpr("visitor.leader AS a", "host.leader AS b")
    )
