"""Audit the replicas of a WARC archive using Merkle trees.

Each replica is hashed independently, where it is stored. A file's leaves are the byte ranges of its
records plus any gaps and trailing bytes, so every byte is covered. An inner node hashes its offset
range and its children in order. Two replicas are compared from the roots, descending only into
nodes that differ. Locating d damaged records out of n takes about d * fan-out * log n comparisons,
and only those d records are read again.
"""

import hashlib
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.warc import CorruptRecordError, parse_record
from sirenlake.sources.filesystem import FileSystem, literal_path
from sirenlake.sources.scratch import scratch_folder, stage
from sirenlake.workers import resolve_filesystem

FAN_OUT = 16
END_OF_FILE = 2**63 - 1

_READ_BYTES = 4 << 20
_IS_VALID_RECORD = "file_name IS NOT NULL AND offset >= 0 AND length > 0"
# Domain separation tags, so that a leaf hash cannot be mistaken for an inner node hash or vice versa.
_LEAF, _INNER = 0, 1
_TREE_SCHEMA = (
    "file_name string, slot long, parent long, start long, end long, "
    "is_leaf boolean, digest binary, depth long"
)
_FINDINGS_SCHEMA = (
    "file_name string, offset long, primary_state string, mirror_state string"
)


class TreeDiff(NamedTuple):
    """The mismatched leaves (``file_name``, ``start``, ``end``) and the number of nodes compared."""

    ranges: DataFrame
    nodes_compared: int


def audit_replicas(
    index_df: DataFrame, primary_dir: str, mirror_dir: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Compare two replicas and add ``primary_state`` and ``mirror_state`` to ``index_df``.

    Both states are ``same`` where the replicas match. Otherwise each copy is classified separately
    as ``intact``, ``corrupt``, ``truncated``, or ``missing`` if the file or all of the record's
    bytes are absent. Mismatched bytes outside any record get their own row, with the state ``stray``
    or ``missing`` and nulls in the other index columns. Identical damage to both is not detected.

    Index rows without a file name, an offset or a positive length get null states. Duplicate rows
    are preserved, existing state columns are replaced, and empty input returns an empty DataFrame.
    """
    scratch_dir = scratch_folder(index_df.sparkSession)
    replicas = {"primary": primary_dir, "mirror": mirror_dir}
    tree_dfs = [
        hash_replica(index_df, replicas[name], f"{scratch_dir}/{name}", fan_out)
        for name in replicas
    ]
    findings_df = _diagnose_mismatches(
        compare_trees(*tree_dfs).ranges,
        _valid_records(index_df),
        primary_dir,
        mirror_dir,
    )
    joined_df = index_df.drop("primary_state", "mirror_state").join(
        findings_df, ["file_name", "offset"], "full"
    )
    default_state = when(expr(_IS_VALID_RECORD), "same")
    state_cols = {
        f"{name}_state": coalesce(f"{name}_state", default_state) for name in replicas
    }
    return joined_df.withColumns(state_cols)


def hash_replica(
    index_df: DataFrame, replica_dir: str, output_path: str, fan_out: int = FAN_OUT
) -> DataFrame:
    """Read ``replica_dir`` once and write each file's Merkle tree to a new table at ``output_path``.

    Each task streams one file at a time and keeps only its digests in memory.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    spark = index_df.sparkSession
    configure_python_workers(spark)
    location = FileSystem(spark, replica_dir).qualified(replica_dir)

    def hash_file(records: pa.Table) -> pa.Table:
        file_name = records["file_name"][0].as_py()
        starts = records["offset"].to_numpy()
        ends = starts + records["length"].to_numpy()
        boundaries = np.unique(
            np.concatenate([[0, END_OF_FILE], starts, ends])
        ).tolist()
        with _open_or_empty(f"{location}/{file_name}") as stream:
            buffered = pa.BufferedInputStream(stream, _READ_BYTES)
            leaves = [
                _hash_leaf(buffered, start, end) for start, end in pairwise(boundaries)
            ]
        nodes = [
            {"file_name": file_name, **node}
            for node in _build_merkle_tree(leaves, fan_out)
        ]
        return pa.Table.from_pylist(nodes)

    # The index is small relative to the hashing work, so its shuffle partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records_by_file = (
        _valid_records(index_df)
        .repartition(num_partitions, "file_name")
        .groupBy("file_name")
    )
    records_by_file.applyInArrow(hash_file, _TREE_SCHEMA).write.partitionBy(
        "depth"
    ).parquet(output_path)
    return read_trees(spark, output_path)


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TREE_SCHEMA).parquet(literal_path(path))


def compare_trees(left_trees_df: DataFrame, right_trees_df: DataFrame) -> TreeDiff:
    """Compare Merkle trees top-down. Both sides must be built with the same index and fan-out."""
    leaf_dfs, nodes_compared, parents_df = [], 0, None
    for depth in count():
        left_df, right_df = (
            df.where(col("depth") == depth) for df in (left_trees_df, right_trees_df)
        )
        if parents_df is not None:
            left_df, right_df = (
                df.join(parents_df, ["file_name", "parent"], "semi")
                for df in (left_df, right_df)
            )
        right_df = right_df.selectExpr("file_name", "slot", "digest AS other_digest")
        level = stage(
            left_df.join(right_df, ["file_name", "slot"]).selectExpr(
                "file_name",
                "slot",
                "start",
                "end",
                "is_leaf",
                "digest <> other_digest AS differs",
            ),
            to_open=expr("count_if(differs AND NOT is_leaf)"),
        )
        nodes_compared += level.rows
        leaf_dfs.append(
            level.frame.where("differs AND is_leaf").select("file_name", "start", "end")
        )
        if not level.totals["to_open"]:
            return TreeDiff(reduce(DataFrame.union, leaf_dfs), nodes_compared)
        parents_df = level.frame.where("differs AND NOT is_leaf")
        parents_df = parents_df.selectExpr("file_name", "slot AS parent")
        parents_df = parents_df.hint(level.join_hint("file_name", "slot"))


def _valid_records(index_df: DataFrame) -> DataFrame:
    return index_df.where(_IS_VALID_RECORD).select(
        "file_name", col("offset").cast("long"), col("length").cast("long")
    )


@contextmanager
def _open_or_empty(location: str) -> Iterator[pa.NativeFile]:
    """Open a file for reading, treating a missing file as empty."""
    filesystem, path = resolve_filesystem(location)
    try:
        stream = filesystem.open_input_file(path)
    except FileNotFoundError:
        stream = pa.BufferReader(b"")
    with stream:
        yield stream


def _create_hasher(tag: int, start: int, end: int):
    return hashlib.sha256(struct.pack("<Bqq", tag, start, end))


def _hash_leaf(stream: pa.NativeFile, start: int, end: int) -> tuple[int, int, bytes]:
    """Hash the bytes up to ``end`` or EOF. The stream must already be positioned at ``start``."""
    hasher = _create_hasher(_LEAF, start, end)
    remaining = end - start
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        hasher.update(chunk)
        remaining -= len(chunk)
    return start, end, hasher.digest()


def _build_merkle_tree(
    leaves: list[tuple[int, int, bytes]], fan_out: int
) -> Iterator[dict]:
    levels = [leaves]
    while len(children := levels[0]) > 1:
        levels.insert(0, [])
        for first_child in range(0, len(children), fan_out):
            starts, ends, digests = zip(*children[first_child : first_child + fan_out])
            hasher = _create_hasher(_INNER, starts[0], ends[-1])
            hasher.update(b"".join(digests))
            levels[0].append((starts[0], ends[-1], hasher.digest()))
    for depth, level in enumerate(levels):
        for slot, (start, end, digest) in enumerate(level):
            position = {
                "slot": slot,
                "parent": slot // fan_out,
                "start": start,
                "end": end,
            }
            yield {
                **position,
                "is_leaf": level is leaves,
                "digest": digest,
                "depth": depth,
            }


def _diagnose_mismatches(
    ranges_df: DataFrame, records_df: DataFrame, primary_dir: str, mirror_dir: str
) -> DataFrame:
    spark = ranges_df.sparkSession
    locations = [
        FileSystem(spark, path).qualified(path) for path in (primary_dir, mirror_dir)
    ]

    def classify_ranges(mismatches: pa.Table) -> pa.Table:
        states = []
        for location in locations:
            with _open_or_empty(f"{location}/{mismatches['file_name'][0]}") as stream:
                byte_ranges = mismatches.drop_columns("file_name").to_pylist()
                states.append(
                    [_state(stream, **byte_range) for byte_range in byte_ranges]
                )
        column_names = ["file_name", "offset", "primary_state", "mirror_state"]
        return pa.table(
            [mismatches["file_name"], mismatches["start"], *states], column_names
        )

    record_starts_df = records_df.selectExpr(
        "file_name", "offset AS start", "true AS is_record"
    )
    flagged_df = ranges_df.join(
        record_starts_df, ["file_name", "start"], "left"
    ).distinct()
    return flagged_df.groupBy("file_name").applyInArrow(
        classify_ranges, _FINDINGS_SCHEMA
    )


def _state(stream: pa.NativeFile, start: int, end: int, is_record: bool | None) -> str:
    if stream.size() <= start:
        return "missing"
    if not is_record:
        return "stray"
    if stream.size() < end:
        return "truncated"
    try:
        parse_record(stream.read_at(end - start, start))
    except CorruptRecordError:
        return "corrupt"
    return "intact"
