"""Choose staging points for units by clustering incident locations with weighted k-means."""

from collections.abc import Sequence
from math import dist, isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.literals import array_literal
from sirenlake.operators.locations import count_by_location
from sirenlake.sources.scratch import StagedFrame, stage

Point = tuple[float, float]

# Approximate number of tiles per side in the grid used to initialize the centroids.
_TILES_PER_SIDE = 100
_SEEDING_ITERATIONS = 200


def fit_staging_points(
    raw: DataFrame, points: int = 25, tolerance_feet: float = 90.0
) -> DataFrame:
    """Fit centroids and return their coordinates, incident counts and mean squared distances.

    Lloyd's algorithm runs in Spark over the distinct locations, weighted by incident count, until
    no cluster is empty and every centroid is within ``tolerance_feet`` of its cluster's mean.
    Fewer than ``points`` centroids are returned only if there are fewer distinct locations.
    """
    locations = stage(
        count_by_location(raw),
        west=F.min("x"),
        east=F.max("x"),
        south=F.min("y"),
        north=F.max("y"),
    )
    k = min(points, locations.rows)
    centroids = _initial_centroids(locations, k) if k else []
    while True:
        cluster_stats = _assign_clusters(locations.frame, sorted(centroids))
        clusters = cluster_stats.collect()
        converged = all(
            dist((c.x, c.y), (c.mean_x, c.mean_y)) <= tolerance_feet for c in clusters
        )
        if converged and len(clusters) == k:
            return cluster_stats.select(
                "point_id", "x", "y", "incidents", "mean_squared_feet"
            )
        centroids = _update_centroids(clusters, k)


def _update_centroids(clusters: Sequence[Row], k: int) -> list[Point]:
    """Return the cluster means, adding new centroids if there are fewer than ``k``.

    New centroids are the farthest locations of the clusters with the highest squared error. Both
    steps reduce the total squared distance, which guarantees convergence.
    """
    splittable = [cluster for cluster in clusters if cluster.locations > 1]
    splittable.sort(key=lambda c: (-c.incidents * c.mean_squared_feet, c.point_id))
    new_centroids = [
        (c.farthest.x, c.farthest.y) for c in splittable[: k - len(clusters)]
    ]
    return [(cluster.mean_x, cluster.mean_y) for cluster in clusters] + new_centroids


def _assign_clusters(locations: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Assign each location to its nearest centroid (first on ties) and aggregate per cluster."""
    # Keep the centroids out of the generated code so every iteration reuses the compiled plan.
    points = array_literal(
        [{"x": x, "y": y} for x, y in centroids], "struct<x double, y double>"
    )
    distance_sql = ", ".join(
        f"pow(x - points[{index}].x, 2) + pow(y - points[{index}].y, 2)"
        for index in range(len(centroids))
    )
    sq_distances = expr(f"array({distance_sql})").cast("array<double>")
    with_distances = evaluate_once(
        evaluate_once(locations, points=points), squares=sq_distances
    )
    return (
        with_distances.withColumn("square", array_min("squares"))
        .withColumn("point_id", expr("int(array_position(squares, square))"))
        .withColumn("point", expr("element_at(points, point_id)"))
        .groupBy("point_id", "point")
        .agg(
            expr("count(*) AS locations"),
            expr("sum(incidents) AS incidents"),
            expr("sum(incidents * double(x)) / sum(incidents) AS mean_x"),
            expr("sum(incidents * double(y)) / sum(incidents) AS mean_y"),
            expr("sum(incidents * square) / sum(incidents) AS mean_squared_feet"),
            expr("struct(max_by(x, square) AS x, max_by(y, square) AS y) AS farthest"),
        )
        .select("*", "point.*")
    )


def _initial_centroids(locations: StagedFrame, k: int) -> list[Point]:
    """Fit initial centroids on a fixed-size tile summary to reduce the number of full passes.

    The fit starts from a uniform grid of clusters and never increases the squared distance, so the
    final placement is no worse than that grid.
    """
    cells_per_side = isqrt(k)
    tiles_per_cell = max(_TILES_PER_SIDE // cells_per_side, 1)
    tiles = _tile_summary(locations, cells_per_side * tiles_per_cell)
    grid_cells = tiles[:, :2].astype(int) // tiles_per_cell
    labels = grid_cells[:, 0] * cells_per_side + grid_cells[:, 1]
    weights, x, y = tiles[:, 2:].T

    for _ in range(_SEEDING_ITERATIONS):
        labels = np.unique(labels, return_inverse=True)[1]
        cluster_weights = np.bincount(labels, weights)
        mean_x, mean_y = (
            np.bincount(labels, weights * axis) / cluster_weights for axis in (x, y)
        )
        sq_distances = (x[:, None] - mean_x) ** 2 + (y[:, None] - mean_y) ** 2
        new_labels = sq_distances.argmin(axis=1)
        if len(cluster_weights) < min(k, len(tiles)):
            new_labels[(weights * sq_distances.min(axis=1)).argmax()] = len(
                cluster_weights
            )
        if (new_labels == labels).all():
            break
        labels = new_labels
    return list(zip(mean_x.tolist(), mean_y.tolist()))


def _tile_summary(locations: StagedFrame, tiles_per_side: int) -> np.ndarray:
    """Return the column, row, incident count and weighted mean x and y per bounding box tile."""

    def tile_index(axis: str, low: int, high: int) -> Column:
        index_sql = (
            f"bigint({axis} - {low}) * {tiles_per_side} DIV {max(high - low, 1)}"
        )
        return expr(f"least({index_sql}, {tiles_per_side - 1})")

    bbox = locations.totals
    tiles = locations.frame.groupBy(
        tile_index("x", bbox["west"], bbox["east"]),
        tile_index("y", bbox["south"], bbox["north"]),
    ).agg(
        expr("sum(incidents)"),
        expr("sum(incidents * double(x)) / sum(incidents)"),
        expr("sum(incidents * double(y)) / sum(incidents)"),
    )
    summary = np.column_stack([column.to_numpy() for column in tiles.toArrow().columns])
    return summary[np.lexsort((summary[:, 1], summary[:, 0]))]
