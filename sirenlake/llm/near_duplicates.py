"""Exact Jaccard clustering of word shingles using a grouped prefix join (Bouros et al., 2012).

Texts with the same set size and prefix form a group. Pairs of groups that share a prefix shingle
go through length and positional filters before being expanded into member pairs, which are then
verified against their full shingle sets.

A cluster of n near-duplicates has O(n^2) edges, but only n - 1 are needed to connect it, so the
join runs in two passes. The first compares each group only with the centre group of each of its
prefix shingles, which connects most of a cluster. The second verifies every candidate pair that
still spans two clusters. No other pair could change a cluster, so the result is exact.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    least,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.functions.names import quoted
from sirenlake.llm.shingle_sets import CHUNK_BYTES, SIGNATURE_WORDS, build_shingle_sets
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.operators.components import connected_components
from sirenlake.sources.scratch import stage_table

_POSTINGS_PER_SLICE = 500


class SimilarPairs(NamedTuple):
    links: DataFrame
    members: DataFrame


def find_duplicate_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Each text becomes a set of shingles of ``shingle_size`` words, with A-Z lowercased; a shorter
    text is a single shingle. Two rows match if the Jaccard similarity of their sets is greater
    than or equal to ``threshold``. ``component_id`` is the smallest ``doc_id`` in the row's
    connected component.

    A text that is null or has no words has no shingles and matches nothing. Long texts are not
    truncated. Duplicate rows match like any other copies and are all returned. A row with a null
    id matches normally but does not supply the cluster id. Other columns are ignored, and empty
    input gives empty output.
    """
    clustered = _cluster_documents(documents, threshold, shingle_size, chunk_bytes)
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return clustered.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`find_duplicate_clusters` cluster.

    All columns are preserved, regardless of name. Rows with the same id and text are deduplicated.
    """
    clustered = _cluster_documents(documents, threshold, shingle_size, CHUNK_BYTES)
    is_representative = expr(
        "size = 0 OR first.doc_id <=> doc_id AND first.text_key = text_key"
    )
    representative_keys = (
        clustered.where(is_representative).select(_row_key(col("text_key"))).distinct()
    )
    row_struct = struct(*map(quoted, documents.columns)).alias("row")
    # The join reuses the deduplication shuffle, so the texts are shuffled only once.
    deduplicated = documents.select(_row_key(_text_key()), row_struct).dropDuplicates(
        ["row_key"]
    )
    return deduplicated.join(representative_keys, "row_key", "semi").select("row.*")


def similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> SimilarPairs:
    """Return all pairs of distinct texts that match, as defined by :func:`find_duplicate_clusters`.

    ``members`` maps each ``doc_id`` to its ``representative``, the smallest id with the same text.
    ``links`` has one row per matching pair of representatives, with columns ``one``, ``other``
    and ``jaccard``. The number of pairs is quadratic in cluster size, so prefer
    :func:`find_duplicate_clusters` when cluster membership is enough.
    """
    rows, shingle_sets, prefix_join = _prepare_similarity_join(
        documents, threshold, shingle_size, CHUNK_BYTES
    )
    representatives = rows.groupBy("text_key").agg(
        F.min("doc_id").alias("representative")
    )
    texts = stage_table(
        representatives.join(shingle_sets.select("text_key", "text_id"), "text_key")
    ).frame
    edges = (
        prefix_join.links()
        .join(texts.selectExpr("text_id AS a", "representative AS one"), "a")
        .join(texts.selectExpr("text_id AS b", "representative AS other"), "b")
    )
    members = rows.join(texts, "text_key").select("doc_id", "representative")
    return SimilarPairs(edges.select("one", "other", "jaccard"), members)


def _text_key() -> Column:
    return expr("unhex(left(sha2(coalesce(text, ''), 256), 32))")


def _row_key(text_key: Column) -> Column:
    return concat_ws(":", F.hex(text_key), "doc_id").alias("row_key")


def _prepare_similarity_join(
    documents: DataFrame, threshold: float, shingle_size: int, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, "_PrefixJoin"]:
    """Return each row's id and text key, the distinct texts' shingle sets, and their self-join."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    configure_python_workers(documents.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    keyed = documents.select("doc_id", _text_key().alias("text_key"), "text")
    rows = stage_table(
        keyed.select("doc_id", "text_key", octet_length("text").alias("bytes")),
        bytes=expr("coalesce(sum(bytes), 0)"),
    )
    shingle_sets = build_shingle_sets(
        keyed.drop("doc_id"),
        rows.totals["bytes"],
        shingle_size,
        threshold_ratio,
        chunk_bytes,
    )
    shingle_sets = stage_table(shingle_sets).frame
    # Hash collisions are harmless: the colliding groups are just expanded together.
    grouped = shingle_sets.where("size(prefix) > 0").withColumn(
        "group", xxhash64("size", "prefix")
    )
    return rows.frame.drop("bytes"), shingle_sets, _PrefixJoin(grouped, threshold_ratio)


def _cluster_documents(
    documents: DataFrame, threshold: float, shingle_size: int, chunk_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``size`` and cluster representative ``first``."""
    rows, shingle_sets, prefix_join = _prepare_similarity_join(
        documents, threshold, shingle_size, chunk_bytes
    )
    texts = _with_cluster(
        shingle_sets.select("text_key", "text_id", "size"), prefix_join.classes()
    )
    clustered = stage_table(rows.join(texts, "text_key").drop("text_id")).frame
    representative = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS first"
    )
    # Stage both sides so that Spark's skew join optimization can split a large cluster.
    return clustered.join(
        stage_table(clustered.groupBy("class").agg(representative)).frame, "class"
    )


def _with_cluster(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster id to ``texts`` as ``class``. Unmatched texts form singleton clusters."""
    joined = texts.join(clusters, "text_id", "left")
    return joined.withColumn("class", coalesce("class", "text_id"))


@dataclass(frozen=True)
class _PrefixJoin:
    """Similarity self-join of the sets with a non-empty prefix. The sides are aliased a and b."""

    sets: DataFrame
    threshold: Fraction

    def classes(self) -> DataFrame:
        """Return ``text_id`` and cluster id (``class``) for texts with at least one match."""
        members = self.sets.drop("shared")
        edges = stage_table(self._verify(self._pairs_with_centres(members))).frame
        clusters = stage_table(
            connected_components(edges).toDF("text_id", "class")
        ).frame

        members = stage_table(_with_cluster(members, clusters)).frame
        cross_cluster_edges = stage_table(
            self._verify(self._candidates(members, across_classes=True))
        )
        if not cross_cluster_edges.rows:
            return clusters
        return connected_components(edges.union(cross_cluster_edges.frame)).toDF(
            "text_id", "class"
        )

    def links(self) -> DataFrame:
        """Return all matching text id pairs (``a``, ``b``) with their ``jaccard`` similarity."""
        members = self.sets.drop("shared").withColumn("class", col("group"))
        return self._verify(self._candidates(members, across_classes=False))

    def _pairs_with_centres(self, members: DataFrame) -> DataFrame:
        groups = members.groupBy("group", "size", "private", "prefix")
        postings = _prefix_postings(groups.agg(F.min("text_id").alias("leader")))
        centres = postings.groupBy("shingle").agg(
            _earliest_posting("leader", "size", "rest")
        )
        group_pairs = (
            postings.alias("a")
            .join(
                stage_table(centres.select("shingle", "centre.*")).frame.alias("b"),
                "shingle",
            )
            .where(self._positions_allow())
            .select("group", col("b.leader").alias("centre"))
            .distinct()
        )
        return members.join(group_pairs, "group").select("text_id", "centre")

    def _candidates(self, members: DataFrame, across_classes: bool) -> DataFrame:
        """Return the text id pairs that pass every filter, optionally only cross-cluster pairs."""
        groups = members.select(
            "group", "class", "size", "private", "prefix"
        ).distinct()
        postings = _prefix_postings(groups)
        shingle_stats = postings.groupBy("shingle").agg(
            _earliest_posting("class"),
            F.min("size").alias("smallest"),
            ceil(count("*") / _POSTINGS_PER_SLICE).alias("slices"),
            expr("min(class) < max(class) AS is_mixed"),
        )
        shingle_stats = stage_table(
            shingle_stats.where("is_mixed") if across_classes else shingle_stats
        ).frame
        can_match = self._reaches(col("rest"), col("size") + col("smallest"))
        filtered_postings = stage_table(
            postings.join(shingle_stats, "shingle").where(can_match)
        ).frame
        salted = filtered_postings.withColumn(
            "slice", pmod(xxhash64("group", "class"), "slices")
        )
        probes = filtered_postings.withColumn(
            "slice", expr("explode(sequence(0, slices - 1))")
        )
        pair_condition = "a.group <= b.group"
        if across_classes:
            # A cross-cluster pair has a side outside the centre's cluster, so probe from that side.
            probes = probes.where("class <> centre.class")
            pair_condition = "a.class <> b.class"
        group_pairs = (
            probes.alias("a")
            .join(salted.alias("b"), ["shingle", "slice"])
            .where(expr(pair_condition) & self._positions_allow())
            .selectExpr(
                "a.group", "a.class", "b.group AS other_group", "b.class AS other_class"
            )
            .distinct()
        )
        other_members = members.withColumnsRenamed(
            {"group": "other_group", "class": "other_class"}
        )
        return (
            members.alias("a")
            .join(group_pairs, ["group", "class"])
            .join(other_members.alias("b"), ["other_group", "other_class"])
            .where(self._signatures_allow())
            .select("a.text_id", "b.text_id")
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compare the full shingle sets of candidate text id pairs and return the matches."""
        non_self_pairs = pairs.toDF("x", "y").where("x <> y")
        unique_pairs = non_self_pairs.selectExpr(
            "least(x, y) AS x", "greatest(x, y) AS y"
        ).distinct()
        with_left_set = unique_pairs.join(self.sets.alias("a"), expr("x = a.text_id"))
        with_overlap = evaluate_once(
            with_left_set.join(self.sets.alias("b"), expr("y = b.text_id")),
            overlap=expr("size(array_intersect(a.shared, b.shared))"),
            both_sizes=expr("a.size + b.size"),
        )
        edges = with_overlap.where(self._reaches(col("overlap"), col("both_sizes")))
        return edges.selectExpr(
            "x AS a", "y AS b", "overlap / (both_sizes - overlap) AS jaccard"
        )

    def _reaches(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap.cast("long") * (numerator + denominator) >= size_sum * numerator

    def _positions_allow(self) -> Column:
        """Positional filter: only shingles at or after the first common one can overlap."""
        return self._reaches(least("a.rest", "b.rest"), expr("a.size + b.size"))

    def _signatures_allow(self) -> Column:
        """Bitmap filter: each private shingle or differing parity bit is a shingle not in common."""
        word_indices = range(SIGNATURE_WORDS)
        hamming_terms = (
            f"bit_count(a.signature[{i}] ^ b.signature[{i}])" for i in word_indices
        )
        max_overlap = f"(a.size - a.private + b.size - b.private - {' - '.join(hamming_terms)}) DIV 2"
        return self._reaches(expr(max_overlap), expr("a.size + b.size"))


def _prefix_postings(groups: DataFrame) -> DataFrame:
    """Return one row per group and prefix shingle; ``rest`` counts the shingles from it onwards."""
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    return exploded.withColumn("rest", expr("size - private - place")).drop(
        "prefix", "private", "place"
    )


def _earliest_posting(*columns: str) -> Column:
    """Select ``columns`` of the posting preceded by the smallest fraction of rarer shingles."""
    return F.max(struct(expr("rest / size AS share"), *columns)).alias("centre")
