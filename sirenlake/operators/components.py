"""Connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sirenlake.sources.scratch import StagedFrame, stage

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of an edge list with columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node that has an edge to a different node. The
    component id is an arbitrary node of that component.

    Uses randomised contraction (Bögeholz et al., 2020): each node is merged into the neighbour
    with the lowest hash. This needs only aggregations and equi-joins and takes a logarithmic
    number of iterations, even on long chains. Once at most ``edges_per_task`` edges remain, a
    single task labels them and the labels are propagated back through the merges.
    """
    graph = _deduplicate_edges(edges)
    merges: list[StagedFrame] = []
    while graph.rows > edges_per_task:
        merges.append(stage(_choose_merges(graph.frame, len(merges))))
        graph = _deduplicate_edges(
            _relabel(_relabel(graph.frame, "a", merges[-1]), "b", merges[-1])
        )

    labels = _label_in_single_partition(graph.frame)
    for merge in reversed(merges):
        final_labels = stage(labels.toDF("component", "final")).for_join()
        labels = merge.frame.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> StagedFrame:
    normalized = edges.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(normalized.distinct())


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    # On even iterations a node cannot choose itself, which contracts a star of any size in one step.
    candidates = (
        "stack(4, a, b, b, a, a, a, b, b)" if seed % 2 else "stack(2, a, b, b, a)"
    )
    return (
        edges.selectExpr(f"{candidates} AS (node, choice)")
        .groupBy("node")
        .agg(expr(f"min(struct(xxhash64(choice, {seed}), choice)).choice AS component"))
    )


def _relabel(edges: DataFrame, endpoint: str, merge: StagedFrame) -> DataFrame:
    targets = merge.for_join().toDF(endpoint, "merged")
    return (
        edges.join(targets, endpoint)
        .drop(endpoint)
        .withColumnRenamed("merged", endpoint)
    )


def _label_in_single_partition(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in batches]
        )
        nodes = endpoints.dictionary_encode()
        a, b = nodes.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
