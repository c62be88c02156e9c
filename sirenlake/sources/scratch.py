"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is kept there outlives any executor.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType

from sirenlake.functions.names import quoted
from sirenlake.sources.filesystem import FileSystem
from sirenlake.sources.parquet import read_parquet

BROADCAST_LIMIT_SETTING = "spark.sirenlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_BYTES_PER_FIELD = 16

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder.

    Only a local session falls back to a temporary folder, which is deleted when Spark exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = f"file:{tempfile.gettempdir()}"
        folder = FileSystem(spark, temp_dir).application_folder(
            f"{temp_dir}/sirenlake-"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that lasts until the application exits.

    A folder created within a :class:`ScratchSteps` step is deleted once the next step completes.
    """
    root = _scratch_root(spark)
    return FileSystem(spark, root).application_folder(f"{root}/sirenlake-")


def _scratch_root(spark: SparkSession) -> str:
    return _step_folder.get() or shared_folder(spark).rstrip("/")


class ScratchSteps:
    """Limits scratch space usage for jobs where each step reads only the previous step's output."""

    def __init__(self, spark: SparkSession):
        self._root = _scratch_root(spark)
        self._files = FileSystem(spark, self._root)
        self._last_folder: str | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run a step in its own scratch folder and, on success, delete the previous step's."""
        folder = self._files.application_folder(f"{self._root}/sirenlake-")
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)
        if self._last_folder:
            self._files.release(self._last_folder)
        self._last_folder = folder


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


@dataclass(frozen=True)
class StagedFrame:
    """A DataFrame materialized in the shared folder, with metrics collected during the write."""

    frame: DataFrame
    rows: int
    column_bytes: dict[str, int]
    totals: dict[str, Any]

    def join_hint(self, *columns: str) -> str:
        """Return the hint for joining this data, or the given atomic columns, to a large table.

        Use a broadcast join if the measured size is within the limit. Otherwise use a sort-merge
        join whose inputs are both plain shuffles, the plan shape in which Spark handles skew.
        """
        size_bytes = sum(
            self.column_bytes[name] for name in columns or self.frame.columns
        )
        return (
            "broadcast"
            if fits_broadcast(self.frame.sparkSession, size_bytes)
            else "merge"
        )

    def for_join(self, *columns: str) -> DataFrame:
        """Select ``columns`` (all by default) and apply their :meth:`join_hint`."""
        return self.frame.select(*(columns or "*")).hint(self.join_hint(*columns))


def stage(frame: DataFrame, **totals: Column) -> StagedFrame:
    """Checkpoint ``frame``, computing its size and the ``totals`` aggregates in the same pass."""
    shared_folder(frame.sparkSession)
    return _stage_with_metrics(
        frame, totals, lambda observed_df: observed_df.checkpoint()
    )


def stage_table(frame: DataFrame, **totals: Column) -> StagedFrame:
    """Like :func:`stage`, but write Parquet to allow column pruning and predicate pushdown."""
    spark = frame.sparkSession
    path = f"{scratch_folder(spark)}/rows"

    def materialize(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path, compression="zstd")
        return read_parquet(spark, frame.schema, path)

    return _stage_with_metrics(frame, totals, materialize)


def _stage_with_metrics(
    frame: DataFrame,
    totals: dict[str, Column],
    materialize: Callable[[DataFrame], DataFrame],
) -> StagedFrame:
    size_exprs = {}
    for field in frame.schema:
        if isinstance(field.dataType, AtomicType):
            size_exprs[field.name] = f"count(*) * {_BYTES_PER_FIELD}"
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs[
                field.name
            ] += f" + coalesce(sum(octet_length({quoted(field.name)})), 0)"

    observation = Observation()
    observed_df = frame.observe(
        observation,
        expr("count(*) AS rows"),
        *(
            expr(size_expr).alias(f"bytes of {name}")
            for name, size_expr in size_exprs.items()
        ),
        *(total.alias(f"total {name}") for name, total in totals.items()),
    )
    staged_df = materialize(observed_df)
    metrics = observation.get
    return StagedFrame(
        frame=staged_df,
        rows=metrics["rows"],
        column_bytes={name: metrics[f"bytes of {name}"] for name in size_exprs},
        totals={name: metrics[f"total {name}"] for name in totals},
    )
