"""Build a cosine nearest-neighbour graph and refine it with NN-descent (Dong et al., 2011).

``nodes`` has the columns ``id``, ``vector`` and ``scope``; only nodes in the same scope are
compared. A graph has the columns ``id``, ``other``, ``cosine``, ``step`` (the iteration that found
the edge) and ``links`` (the number of the node's neighbours that meet the threshold).

Candidates come from *neighbourhoods* (the ``circle`` column), small sets of nodes that are compared
pairwise. In a descent step, a node's neighbourhood is its forward and reverse neighbours, so
neighbours of neighbours are compared. In a seeding step, neighbourhoods are consecutive chunks of
the nodes sorted by a random-hyperplane hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log2,
    posexplode,
    row_number,
    when,
)

from sirenlake.llm.arrays import as_lists, ranks_in_runs, run_offsets
from sirenlake.llm.vectors import as_matrix, normalize_rows
from sirenlake.sources.scratch import StagedFrame, stage_table

_HYPERPLANES = 48
_COSINES_PER_BATCH = 1 << 20
_EDGES_SCHEMA = "id long, other long, cosine double"


@dataclass(frozen=True)
class Descent:
    """Settings for an NN-descent search.

    Each neighbour list has an initial capacity of ``neighbours``. When all its entries meet
    ``threshold``, it is saturated and its capacity doubles, up to ``max_neighbours``. A seeding
    step uses ``orders`` random orderings, split into neighbourhoods of ``circle_rows`` nodes. The
    neighbourhood of a high-degree node is split the same way.
    """

    threshold: float
    neighbours: int = 6
    max_neighbours: int = 48
    orders: int = 4
    circle_rows: int = 512
    seed: int = 0

    def seed_step(
        self, nodes: DataFrame, graph: DataFrame | None, step: int
    ) -> StagedFrame:
        """Find edges using new random orderings and merge them into ``graph``, if given."""

        @arrow_udf("array<long>")
        def hash_vectors(vectors: pa.Array) -> pa.Array:
            return self._hyperplane_codes(vectors, step)

        hashed = nodes.select(
            "*", posexplode(hash_vectors("vector")).alias("order", "place")
        )
        members = hashed.selectExpr(
            f"scope * {self.orders} + order AS circle",
            "place",
            "id",
            "vector",
            "-2D AS floor",
        )
        return self._merge(graph, self._compare(members, self.circle_rows), step)

    def descent_step(
        self, nodes: DataFrame, graph: DataFrame, step: int
    ) -> StagedFrame:
        """Refine the graph by searching the neighbourhoods that changed in the previous step.

        Nodes saturated at ``max_neighbours`` are skipped, as their lists cannot hold more matches.
        """
        node_stats = graph.groupBy("id").agg(
            F.max("links").alias("links"),
            when(count("*") >= self.neighbours, F.min("cosine")).alias("floor"),
        )
        active_nodes = (
            nodes.join(node_stats, "id", "left")
            .where(coalesce("links", lit(0)) < self.max_neighbours)
            .selectExpr("id", "vector", "coalesce(floor, -2) AS floor")
        )
        symmetric_edges = graph.selectExpr(
            "stack(2, id, other, other, id) AS (circle, id)", "step"
        )
        changed = (
            symmetric_edges.where(col("step") == step - 1).select("circle").distinct()
        )
        members = (
            symmetric_edges.select("circle", "id")
            .distinct()
            .join(changed, "circle", "semi")
        )
        members = members.join(active_nodes, "id").withColumn(
            "place", F.hash("id", lit(step))
        )
        chunk_size = max(self.circle_rows, 2 * self.max_neighbours)
        return self._merge(graph, self._compare(members, chunk_size), step)

    def _merge(
        self, graph: DataFrame | None, candidate_edges: DataFrame, step: int
    ) -> StagedFrame:
        edges = candidate_edges.withColumn("step", lit(step))
        if graph is not None:
            edges = edges.unionByName(graph.drop("links"))
        nearest_first = Window.partitionBy("id").orderBy(desc("cosine"), "other")
        is_match = col("cosine") >= self.threshold
        doublings = ceil(log2(greatest((col("links") + 1) / self.neighbours, lit(1))))
        top_edges = (
            edges.groupBy("id", "other")
            .agg(F.max("cosine").alias("cosine"), F.min("step").alias("step"))
            .withColumn("rank", row_number().over(nearest_first))
            .where(col("rank") <= self.max_neighbours)
            .withColumn("links", count_if(is_match).over(Window.partitionBy("id")))
            .where(col("rank") <= self.neighbours * F.pow(2, doublings))
        )
        return stage_table(
            top_edges.drop("rank"),
            links=count_if(is_match),
            new_links=count_if(is_match & (col("step") == step)),
        )

    def _compare(self, members: DataFrame, chunk_size: int) -> DataFrame:
        """Find each member's nearest neighbours within its neighbourhood.

        An edge must exceed the member's ``floor`` or meet the threshold.
        """

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_neighbourhood(batches, chunk_size):
                neighbourhood_ids = batch["circle"].to_numpy()
                offsets = run_offsets(
                    neighbourhood_ids, ranks_in_runs(neighbourhood_ids) // chunk_size
                )
                starts, sizes = offsets[:-1], np.diff(offsets)
                dims = batch["vector"].value_lengths().to_numpy()[starts]
                for size, dim in set(zip(sizes[sizes > 1], dims[sizes > 1])):
                    same_shape_starts = starts[(sizes == size) & (dims == dim)]
                    chunks_per_batch = max(1, _COSINES_PER_BATCH // size**2)
                    for first in range(0, len(same_shape_starts), chunks_per_batch):
                        row_indices = same_shape_starts[
                            first : first + chunks_per_batch, None
                        ] + np.arange(size)
                        yield self._best_partners(batch.take(row_indices.ravel()), size)

        # Range partitioning spreads a large neighbourhood or seed ordering across tasks as needed.
        sort_cols = ["circle", "place", "id"]
        ordered = members.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        return ordered.drop("place").mapInArrow(compare_partition, _EDGES_SCHEMA)

    def _best_partners(self, batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
        vectors = normalize_rows(batch["vector"]).reshape(len(batch) // size, size, -1)
        cosines = vectors @ vectors.transpose(0, 2, 1)
        cosines[:, np.arange(size), np.arange(size)] = -np.inf
        cosines = cosines.reshape(len(batch), size)
        is_candidate = (cosines > batch["floor"].to_numpy()[:, None]) | (
            cosines >= self.threshold
        )
        if size > self.neighbours:
            kth_cosine = np.partition(cosines, -self.neighbours, axis=1)[
                :, -self.neighbours, None
            ]
            is_candidate &= cosines >= np.minimum(kth_cosine, self.threshold)
        member_idx, neighbour_idx = np.nonzero(is_candidate)
        order = np.lexsort((-cosines[member_idx, neighbour_idx], member_idx))
        top_k = order[ranks_in_runs(member_idx[order]) < self.max_neighbours]
        member_idx = member_idx[top_k]
        neighbour_idx = neighbour_idx[top_k]
        ids = batch["id"].to_numpy()
        neighbour_ids = ids[member_idx - member_idx % size + neighbour_idx]
        edges = ids[member_idx], neighbour_ids, cosines[member_idx, neighbour_idx]
        return pa.record_batch(list(edges), ["id", "other", "cosine"])

    def _hyperplane_codes(self, vectors: pa.Array, step: int) -> pa.Array:
        """Hash each vector to one integer per ordering, with one sign bit per random hyperplane."""
        codes = np.empty((len(vectors), self.orders), np.int64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            rng = np.random.default_rng([self.seed, step, dim])
            normals = rng.standard_normal((dim, self.orders * _HYPERPLANES))
            is_positive = as_matrix(vectors.filter(dims == dim)) @ normals > 0
            bits = is_positive.reshape(-1, self.orders, _HYPERPLANES)
            codes[dims == dim] = bits @ (1 << np.arange(_HYPERPLANES))
        return as_lists(codes.ravel(), self.orders * np.arange(len(vectors) + 1))


def _rebatch_by_neighbourhood(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that a neighbourhood is split only at multiples of ``chunk_size`` rows."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        last_neighbourhood_size = pc.sum(
            pc.equal(batch["circle"], batch["circle"][-1])
        ).as_py()
        split_index = len(batch) - last_neighbourhood_size % chunk_size
        remainder = batch[split_index:]
        yield batch[:split_index]
    if remainder is not None:
        yield remainder
