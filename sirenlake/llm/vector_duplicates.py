"""Find near-duplicate embeddings as NN-descent graph edges that meet a cosine similarity threshold.

Exact duplicates are collapsed into one node. The graph is refined until a step adds almost no new
links. Recall is then estimated against a brute-force scan for a sample of nodes, and the search is
reseeded with new random orderings while recall is below target. A node with more links than fit in
the largest neighbour list is *dense*. Dense nodes are compared with their whole scope in tiles,
which return counts and a spanning forest instead of materialising the pairs.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from sirenlake.functions.names import quoted
from sirenlake.llm.nn_descent import Descent
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.vectors import is_valid_vector, tile_join, normalize_rows
from sirenlake.operators.components import connected_components
from sirenlake.sources.scratch import ScratchSteps, stage_table

_log = logging.getLogger(__name__)

_SCAN_BLOCK_VALUES = 1 << 19
_SCAN_COSINES = 1 << 22
_CONVERGENCE_THRESHOLD = 0.001


class VectorDuplicates(NamedTuple):
    rows: DataFrame
    audited_recall: float
    steps: int


def find_vector_duplicates(
    embeddings: DataFrame,
    config: Descent,
    within: str | None = None,
    target_recall: float = 0.99,
    recall_sample_size: int = 2000,
    max_steps: int = 30,
) -> VectorDuplicates:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row, with estimated recall.

    Two rows are linked if their ``within`` values are equal and the double-precision cosine
    similarity of their ``embedding`` is at least ``config.threshold`` (inclusive).
    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    A warning is logged if recall is still below ``target_recall`` after ``max_steps``.

    A row has no links if its ``within`` value is null, or if its vector is null, empty, zero or
    contains a null or non-finite element. Vectors of different dimensions are never linked.
    Duplicate rows are linked to each other. A row with a null id is linked as usual, but never
    supplies the component id and is not kept. Other columns are ignored, and empty input produces
    empty output.
    """
    configure_python_workers(embeddings.sparkSession)
    group_key = lit(0) if within is None else col(quoted(within))
    vectors_df = embeddings.select(
        "vec_id", group_key.alias("label"), col("embedding").alias("vector")
    )
    is_valid = col("label").isNotNull() & is_valid_vector(col("vector"))
    nodes = _deduplicate_vectors(vectors_df.where(is_valid))

    graph, recall, steps = _refine_graph(
        nodes, config, target_recall, recall_sample_size, max_steps
    )
    if recall < target_recall:
        _log.warning("audited recall is %.3f after %d steps", recall, steps)
    valid_df = vectors_df.where(is_valid).join(
        _summarise_nodes(nodes, graph, config), ["label", "vector"]
    )
    invalid_df = vectors_df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    result_df = valid_df.select(*invalid_df.columns).union(invalid_df)
    is_representative = expr("coalesce(vec_id = component_id, false)")
    return VectorDuplicates(
        result_df.withColumn("kept", is_representative), recall, steps
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one node per distinct label and vector, with ``id``, ``copies``, ``first_id`` and ``scope``."""
    df = df.withColumn("dims", size("vector"))
    scopes = df.select("label", "dims").distinct()
    scopes = stage_table(scopes.withColumn("scope", monotonically_increasing_id()))
    distinct_df = df.groupBy("label", "dims", "vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = distinct_df.join(scopes.frame, ["label", "dims"])
    return stage_table(nodes.withColumn("id", monotonically_increasing_id())).frame


def _refine_graph(
    nodes: DataFrame,
    config: Descent,
    target_recall: float,
    recall_sample_size: int,
    max_steps: int,
) -> tuple[DataFrame, float, int]:
    """The final graph, its audited recall and the number of steps taken."""
    sample_df = stage_table(
        nodes.orderBy(xxhash64("vector")).limit(recall_sample_size)
    ).frame
    degrees = _scan(sample_df, nodes, config.threshold).groupBy("id")
    ground_truth = stage_table(
        degrees.agg(F.sum("partners").alias("partners")).where("partners > 0")
    )

    def estimate_recall(graph: DataFrame) -> float:
        # Dense nodes have no missed links because they get a brute-force scan.
        link_counts = graph.groupBy("id").agg(F.max("links").alias("links"))
        miss_rate = when(col("links") >= config.max_neighbours, 0).otherwise(
            greatest(expr("1 - coalesce(links, 0) / partners"), lit(0))
        )
        return 1 - (
            ground_truth.frame.join(link_counts, "id", "left")
            .agg(avg(miss_rate))
            .first()[0]
            or 0.0
        )

    graph, steps, scratch = None, 0, ScratchSteps(nodes.sparkSession)
    while True:
        with scratch.step():
            graph = config.seed_step(nodes, graph, steps).frame
        steps, converged = steps + 1, False
        while not converged and steps < max_steps:
            with scratch.step():
                refined = config.descent_step(nodes, graph, steps)
            graph, steps = refined.frame, steps + 1
            converged = (
                refined.totals["new_links"]
                <= _CONVERGENCE_THRESHOLD * refined.totals["links"]
            )
        recall = estimate_recall(graph) if ground_truth.rows else 1.0
        if recall >= target_recall or steps >= max_steps:
            return graph, recall, steps


def _summarise_nodes(nodes: DataFrame, graph: DataFrame, config: Descent) -> DataFrame:
    """Return ``label``, ``vector``, ``n_links`` and ``component_id`` for every node."""
    saturated_df = graph.where(col("links") >= config.max_neighbours)
    dense_nodes = stage_table(nodes.join(saturated_df, "id", "semi"))
    sparse_nodes = nodes.join(dense_nodes.frame, "id", "anti")
    edges = stage_table(
        graph.where(col("cosine") >= config.threshold)
        .selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        .distinct()
        .join(sparse_nodes.selectExpr("id AS a", "copies AS a_copies"), "a")
        .join(sparse_nodes.selectExpr("id AS b", "copies AS b_copies"), "b")
    ).frame
    link_counts = edges.selectExpr("stack(2, a, b_copies, b, a_copies) AS (id, n)")
    forest = edges.select("a", "b")
    if dense_nodes.rows:
        scan_df = stage_table(_scan(dense_nodes.frame, nodes, config.threshold)).frame
        sparse_counts = scan_df.where("partners IS NULL").join(
            sparse_nodes, "id", "semi"
        )
        scan_counts = scan_df.where("partners IS NOT NULL").unionByName(sparse_counts)
        link_counts = link_counts.union(scan_counts.select("id", "linked_rows"))
        forest = forest.union(scan_df.select("id", "root"))

    labelled_nodes = stage_table(
        nodes.join(link_counts.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(connected_components(forest).toDF("id", "class"), "id", "left")
        .selectExpr(
            "label",
            "vector",
            "first_id",
            "copies - 1 + coalesce(n, 0) AS n_links",
            "coalesce(class, id) AS class",
        )
    ).frame
    component_ids = stage_table(
        labelled_nodes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    )
    return labelled_nodes.join(component_ids.frame, "class")


def _scan(queries: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare queries with all nodes in their scope and return partial link counts for both sides.

    ``linked_rows`` includes exact duplicates. ``partners`` counts distinct nodes and is null on the
    candidate side. ``root`` is a node in the same connected component.
    """

    def scan_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        candidate_vectors = normalize_rows(candidate_block["vector"])
        partial_counts = []
        for batch in query_block.to_batches(
            max(1, _SCAN_COSINES // len(candidate_block))
        ):
            adjacency = (
                normalize_rows(batch["vector"]) @ candidate_vectors.T >= threshold
            )
            adjacency &= (
                batch["id"].to_numpy()[:, None] != candidate_block["id"].to_numpy()
            )
            partial_counts.extend(_count_links(adjacency, batch, candidate_block))
        return pa.concat_tables(partial_counts)

    join_inputs = (
        df.select("id", "scope", "dims", "copies", "vector") for df in (queries, nodes)
    )
    schema = "id long, root long, linked_rows long, partners long"
    return tile_join(
        *join_inputs, ["scope", "dims"], scan_tile, schema, _SCAN_BLOCK_VALUES
    )


def _count_links(
    adjacency: np.ndarray, queries: pa.RecordBatch, candidates: pa.Table
) -> Iterator[pa.Table]:
    query_ids = queries["id"].to_numpy()
    query_roots, candidate_roots = _component_roots(adjacency)
    endpoints = (
        (
            queries,
            query_roots,
            adjacency @ candidates["copies"].to_numpy(),
            adjacency.sum(axis=1),
        ),
        (
            candidates,
            candidate_roots,
            queries["copies"].to_numpy() @ adjacency,
            [None] * len(candidates),
        ),
    )
    for side, roots, linked_rows, degrees in endpoints:
        columns = [
            side["id"],
            query_ids[roots],
            linked_rows,
            pa.array(degrees, pa.int64()),
        ]
        yield pa.table(columns, ["id", "root", "linked_rows", "partners"]).filter(
            linked_rows > 0
        )


def _component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the first row of its connected component, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier_rows = [root] if row_roots[root] < 0 else []
        while len(frontier_rows):
            row_roots[frontier_rows] = root
            frontier_columns = np.flatnonzero(
                adjacency[frontier_rows].any(axis=0) & (column_roots < 0)
            )
            column_roots[frontier_columns] = root
            frontier_rows = np.flatnonzero(
                adjacency[:, frontier_columns].any(axis=1) & (row_roots < 0)
            )
    return row_roots, column_roots
