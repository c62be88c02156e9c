"""Parallel assembly of CSV lines into records, including multiline records.

Spark's multiline reader uses one task per file. This module instead reads files of any size as
lines, in splits. A first pass determines which splits start inside quotes, and only the few records
that cross a split boundary are shuffled. The output depends only on a file's contents, never on how
it was split.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    octet_length,
    posexplode,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.functions import csv_text
from sirenlake.functions.csv_text import (
    closes_multiline_record,
    is_single_record,
    opens_multiline_record,
)
from sirenlake.functions.evaluation import evaluate_once
from sirenlake.sources.scratch import StagedFrame, stage
from sirenlake.sources.splits import read_lines
from sirenlake.workers import ship_package

_STATE = "struct<inside: boolean, head_end: long, tail_start: long>"
_SPLIT_SCHEMA = (
    "file_name string, split_start long, first_text long, last_line long,"
    f" outside {_STATE}, within {_STATE}"
)


def read_record_texts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``file_name``, ``is_header`` and the raw text of each ``record`` in files or folders.

    Empty lines outside quotes are skipped. A quote is malformed if it is never closed, is closed
    mid-field or stays open for ``MAX_RECORD_BYTES``. The lines it spans are returned individually,
    so that one malformed line does not corrupt the valid lines after it.
    """
    ship_package(spark)
    lines_df = evaluate_once(
        read_lines(spark, paths),
        opens=opens_multiline_record("line_text"),
        closes=closes_multiline_record("line_text"),
    )
    boundaries = _resolve_split_boundaries(lines_df)
    tagged_df = lines_df.join(
        boundaries.for_join(), ["file_name", "split_start"], "left"
    ).selectExpr(
        "file_name",
        "split_start",
        "line_no",
        "line_text",
        "opens",
        "closes",
        "line_no <=> header_line AS has_header",
        "CASE WHEN line_no <= head_end THEN head_record"
        " WHEN line_no >= tail_start THEN tail_start END AS crossing_record",
    )

    in_split_df = tagged_df.where("crossing_record IS NULL")
    if boundaries.join_hint() != "broadcast":
        repartitioned_df = in_split_df.repartition("file_name", "split_start")
        in_split_df = repartitioned_df.sortWithinPartitions("file_name", "line_no")
    texts_df = _join_lines_in_order(in_split_df)
    if boundaries.totals["crossings"]:
        texts_df = texts_df.unionByName(
            _join_cross_split_lines(tagged_df.where("crossing_record IS NOT NULL"))
        )

    within_size_limit = octet_length("text") <= csv_text.MAX_RECORD_BYTES
    is_one_record = ~col("text").contains("\n") | within_size_limit & is_single_record(
        "text"
    )
    records = when(is_one_record, array("text")).otherwise(split("text", "\n"))
    return (
        texts_df.select(
            "file_name", "has_header", posexplode(records).alias("place", "record")
        )
        .where(r"record NOT IN ('', '\r')")
        .selectExpr("file_name", "has_header AND place = 0 AS is_header", "record")
    )


def _resolve_split_boundaries(lines_df: DataFrame) -> StagedFrame:
    """Return one row per split containing its file's ``header_line`` or a cross-split record.

    Each split is parsed from both possible initial states: outside and inside quotes. If both give
    the same final state, the split resets the quote state; otherwise it preserves or toggles it.
    Each split's initial state can therefore be derived from the preceding splits. Lines up to
    ``head_end`` belong to the record that starts at line ``head_record``. Lines from ``tail_start``
    onward begin a record that ends in a later split.
    """
    running_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    reset_offset = expr(
        "if(outside.inside = within.inside, int(outside.inside) - flips, NULL)"
    )
    ends_inside = (
        zeroifnull(last(reset_offset, True).over(running_window)) + col("flips")
    ) % 2 == 1
    splits_df = (
        _scan_split_states(lines_df)
        .withColumn(
            "flips",
            count_if(expr("outside.inside > within.inside")).over(running_window),
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(running_window))
        .withColumn("tail_start", expr("if(starts_inside, within, outside).tail_start"))
    )
    boundaries_df = splits_df.select(
        "file_name",
        "split_start",
        when(count("first_text").over(preceding_window) == 0, col("first_text")).alias(
            "header_line"
        ),
        expr(
            "if(starts_inside, coalesce(within.head_end, last_line), NULL) AS head_end"
        ),
        F.max("tail_start").over(preceding_window).alias("head_record"),
        "tail_start",
    ).where("coalesce(header_line, head_end, tail_start) IS NOT NULL")
    return stage(boundaries_df, crossings=count("tail_start"))


def _ends_inside_quotes(batch: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside quotes.

    A line that can only open or only close a record resets the quote state. A line that can do
    both toggles it.
    """
    opens, closes = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("opens", "closes")
    )
    flips = np.append(0, (opens & closes).cumsum())
    last_reset = np.maximum.accumulate(
        np.where(opens != closes, np.arange(1, len(batch) + 1), 0)
    )
    return (
        np.append(starts_inside, opens)[last_reset] + flips[1:] - flips[last_reset]
    ) % 2 == 1


@dataclass
class _SplitParseState:
    """Parser state for a split, given an assumed initial quote state.

    ``head_end`` is the line that closes the record carried over from the previous split.
    ``tail_start`` is the line in this split that opens a record not yet closed.
    """

    inside: bool
    head_end: int | None = None
    tail_start: int | None = None

    def advance(self, batch: pa.RecordBatch) -> None:
        in_quotes = np.append(self.inside, _ends_inside_quotes(batch, self.inside))
        transitions = (
            batch["line_no"].to_numpy()[in_quotes[1:] != in_quotes[:-1]].tolist()
        )
        if transitions:
            if self.inside and self.tail_start is None:
                self.head_end = transitions[0]
            self.inside = bool(in_quotes[-1])
            self.tail_start = transitions[-1] if self.inside else None


def _scan_split_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's final parser states when starting ``outside`` and ``within`` quotes."""
    schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))

    def scan_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {"outside": _SplitParseState(False), "within": _SplitParseState(True)}
        split_key, first_text = None, None
        for batch in batches:
            edge_keys = (
                batch.select(["file_name", "split_start"])
                .take([0, len(batch) - 1])
                .to_pylist()
            )
            split_key = split_key or edge_keys[0]
            if edge_keys[1] != split_key:
                raise RuntimeError(
                    "a task read several splits, so its lines have no true position"
                )
            if first_text is None:
                first_text = pc.min(batch["line_no"].filter(batch["has_text"])).as_py()
            for state in states.values():
                state.advance(batch)
        if split_key:
            row = split_key | {
                "first_text": first_text,
                "last_line": batch["line_no"][-1].as_py(),
            }
            row |= {name: asdict(state) for name, state in states.items()}
            yield pa.RecordBatch.from_pylist([row], schema)

    tagged_df = lines_df.withColumn("has_text", expr(r"line_text NOT IN ('', '\r')"))
    return tagged_df.drop("line_text").mapInArrow(scan_split, _SPLIT_SCHEMA)


def _join_lines_in_order(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines into ``text``.

    Each partition must contain complete records, with their lines in order.
    """

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            offsets = np.append(
                0, np.flatnonzero(~_ends_inside_quotes(rows, False)) + 1
            )
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, rows["line_text"]), "\n"
            )
            first_lines = rows.select(["file_name", "has_header"]).take(offsets[:-1])
            yield first_lines.append_column("text", texts)
            carryover = [rows.slice(offsets[-1])]

    return lines_df.select(
        "file_name", "has_header", "line_text", "opens", "closes"
    ).mapInArrow(assemble_records, "file_name string, has_header boolean, text string")


def _join_cross_split_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of records that cross split boundaries.

    To bound task memory, sizes are computed first and oversized records stay as separate lines.
    """
    record_key = ["file_name", "crossing_record"]
    lines_df = stage(lines_df).frame
    size_expr = expr("sum(octet_length(line_text) + 1) - 1 AS size")
    record_sizes = stage(lines_df.groupBy(*record_key).agg(size_expr))
    oversized_line_key = when(col("size") > csv_text.MAX_RECORD_BYTES, col("line_no"))
    return (
        lines_df.join(record_sizes.for_join(), record_key)
        .groupBy(*record_key, oversized_line_key)
        .agg(
            expr("bool_or(has_header) AS has_header"),
            expr(r"listagg(line_text, '\n') WITHIN GROUP (ORDER BY line_no) AS text"),
        )
        .select("file_name", "has_header", "text")
    )
