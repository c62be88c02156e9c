"""Check graph and clustering results against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from sirenlake.operators.components import connected_components
from sirenlake.operators.related_calls import group_related_calls
from sirenlake.operators.staging import fit_staging_points
from sirenlake.plans.geography import queries
from tests.records import make_dataframe, make_incident


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@pytest.mark.parametrize("edges_per_task", [0, 150, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = Random(1)
    edges = [(f"chain {n:03}", f"chain {n + 1:03}") for n in range(200)]
    edges += [("hub", f"spoke {n}") for n in range(200)]
    edges += [(str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(200)]
    edges += [("alone", "alone"), ("é", "🚨"), ("🚨", "é")]

    edges_df = spark.createDataFrame(edges, ["a", "b"])
    labels = connected_components(edges_df, edges_per_task).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert len(labels) == len(dict(labels))


@pytest.mark.parametrize(
    ("feet", "seconds", "side"), [(300, 900, 3600), (5, 2, 60), (1, 0, 8)]
)
def test_related_calls_match_pairwise_comparison(spark, feet, seconds, side):
    rng = Random(feet)
    time_span = 20 * seconds + 30
    calls = [
        (str(n), rng.randint(1, side), rng.randint(1, side), rng.randrange(time_span))
        for n in range(800)
    ]
    edges = [
        (p[0], q[0])
        for p, q in combinations(calls, 2)
        if (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= feet**2
        and abs(p[3] - q[3]) <= seconds
    ]
    records = [
        make_incident(n, t, geo_cd_x=str(x), geo_cd_y=str(y)) for n, x, y, t in calls
    ]
    groups_df = group_related_calls(
        make_dataframe(spark, "raw_incidents", records), feet, seconds
    )
    assert sorted(groups_df.collect()) == sorted(
        (member, min(group), len(group))
        for group in find_connected_components(edges)
        for member in group
    )


def test_dense_call_cluster_is_grouped_without_pairwise_join(spark):
    calls_df = spark.range(100_000).selectExpr(
        "string(id) AS cad_evnt_id",
        "'FIRE' AS typ_desc",
        "string(5000 + id % 701) AS geo_cd_x",
        "string(5000 + id % 499) AS geo_cd_y",
        "format_string('01/01/2024 01:%02d:00 AM', id % 29) AS add_ts",
    )
    groups_df = group_related_calls(calls_df).groupBy("group_id", "group_size").count()
    assert groups_df.collect() == [("0", 100_000, 100_000)]


def assert_good_placement(points, positions):
    positions = np.array(positions, dtype=float)
    points = sorted(points)
    centroids = [(point.x, point.y) for point in points]
    assert len(points) == min(25, len(np.unique(positions, axis=0)))
    assert [point.point_id for point in points] == list(range(1, len(points) + 1))
    assert centroids == sorted(centroids)

    sq_distances = ((positions[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for cluster, point in enumerate(points):
        in_cluster = sq_distances.argmin(axis=1) == cluster
        assert point.incidents == in_cluster.sum() > 0
        assert point.mean_squared_feet == pytest.approx(
            sq_distances[in_cluster, cluster].mean(), abs=1e-6
        )
        assert (
            np.linalg.norm(positions[in_cluster].mean(axis=0) - centroids[cluster])
            <= 100
        )

    extent = np.maximum(np.ptp(positions, axis=0), 1)
    cell_ids = np.minimum((positions - positions.min(axis=0)) * 5 // extent, 4) @ [5, 1]
    cells = [positions[cell_ids == cell_id] for cell_id in set(cell_ids)]
    uniform_grid_sse = sum(((cell - cell.mean(axis=0)) ** 2).sum() for cell in cells)
    assert sq_distances.min(axis=1).sum() <= uniform_grid_sse


@pytest.mark.parametrize(
    "positions",
    [
        pytest.param([(7, 7)] * 3, id="one location"),
        pytest.param(
            [(n * n, 5) for n in range(1, 12)] * 3, id="fewer locations than points"
        ),
        pytest.param([(n * 977, 5) for n in range(1, 27)], id="a line"),
        pytest.param(
            [(1000 + n * 37 % 900, 1000 + n * 91 % 700) for n in range(300)]
            + [(9_999_999,) * 2],
            id="a far outlier",
        ),
    ],
)
def test_staging_points_handle_degenerate_inputs_and_outliers(spark, positions):
    records = [make_incident(geo_cd_x=str(x), geo_cd_y=str(y)) for x, y in positions]
    points_df = fit_staging_points(
        make_dataframe(spark, "raw_incidents", [*records, make_incident(geo_cd_x="0")])
    )
    assert_good_placement(points_df.collect(), positions)
