"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its queue, itself included, divided by the source's share of the
budget. All queues are range-sorted by finish time and truncated at the budget. Every prefix of the
mix, not just the full mix, then matches the source proportions to within one document per source.

Scheduling sorts only sizes, never texts, and no step requires a whole source in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from sirenlake.functions.literals import array_literal
from sirenlake.functions.names import quoted
from sirenlake.llm.ordering import with_running_total
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.udfs import word_count
from sirenlake.sources.scratch import StagedFrame, stage, stage_table

SourceWeights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """The rows selected for a mix and their order."""

    _rows: DataFrame
    _targets: StagedFrame
    _schedule: DataFrame

    def documents(self, position: str | None = None) -> DataFrame:
        """Return the kept columns of the selected rows in mix order, one row per occurrence.

        ``position`` names a column to add or replace with the row's word offset in the mix.
        """
        scheduled = self._rows.join(self._schedule.select("row", "position"), "row")
        ordered = scheduled.orderBy("position")
        if position is not None:
            with_position = col("kept").withField(quoted(position), col("position"))
            ordered = ordered.withColumn("kept", with_position)
        return ordered.select("kept.*")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        sampled_words = self._schedule.groupBy("row").agg(F.sum("size").alias("taken"))
        return (
            self._rows.join(sampled_words, "row", "left")
            .join(self._targets.for_join("queue", "source_size", "target"), "queue")
            .selectExpr(
                "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> MixPlan:
    """Plan a mix of ``documents`` (``doc_id``, ``text``, ``source``), with sizes in words.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned cyclically
    to the sources in code point order. The budget is ``budget_share`` times the total word count.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources by weight. ``keep`` lists the columns that
    :meth:`MixPlan.documents` returns, by default all. Any column name is supported.

    Null is treated as a separate source and sorts last. Documents are never split, so a source
    may miss its target by up to the size of its longest document. Null and empty texts have size
    0 and are never selected. Duplicate rows and rows with a null id are treated as ordinary
    documents. Ties in finish time are broken by source order, and the same rows and seed give the
    same mix regardless of partitioning. Empty input gives an empty mix.
    """
    configure_python_workers(documents.sparkSession)
    output_cols = documents.columns if keep is None else keep
    sized_docs = stage_table(
        documents.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            # Non-null join key that sorts in source order, nulls last.
            expr("coalesce(concat('0', source), '1')").alias("queue"),
            word_count(col("text")).alias("size"),
            xxhash64("doc_id", "text").alias("fingerprint"),
            struct(*map(quoted, output_cols)).alias("kept"),
        ),
        words=expr("coalesce(sum(size), 0)"),
    )
    sources = sized_docs.frame.groupBy("queue", "source").agg(
        F.sum("size").alias("source_size")
    )
    budget = budget_share * sized_docs.totals["words"]
    targets = stage(
        _allocate_budget(_assign_weights(sources, weights), budget, max_epochs)
    )
    return MixPlan(
        sized_docs.frame, targets, _schedule(sized_docs.frame, targets, budget, seed)
    )


def _assign_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given and not negative")
    if isinstance(weights, Mapping):
        queue_keys = array_literal(
            ["1" if name is None else f"0{name}" for name in weights], "string"
        )
        weight = array_literal([0, *values], "double")[
            array_position(queue_keys, col("queue"))
        ]
        return stage_table(sources.withColumn("weight", weight)).frame
    ranked = with_running_total(
        sources.withColumn("one", lit(1)), ["queue"], "one", "place"
    )
    weight = array_literal(values, "double")[(col("place") - 1) % len(values)]
    return ranked.withColumn("weight", weight)


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: uncapped sources share the remainder by weight."""
    cap = (col("source_size") * max_epochs).cast("double")

    def compute_target(words_per_weight: float) -> Column:
        return least(cap, col("weight") * words_per_weight)

    words_per_weight, prev_num_uncapped = 0.0, None
    while True:
        is_capped = compute_target(words_per_weight) == cap
        capped_words, uncapped_weight, num_uncapped = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(~is_capped),
        ).first()
        if not uncapped_weight or num_uncapped == prev_num_uncapped:
            return sources.select(
                "queue", "source_size", compute_target(words_per_weight).alias("target")
            )
        words_per_weight, prev_num_uncapped = (
            max(words_per_weight, (budget - capped_words) / uncapped_weight),
            num_uncapped,
        )


def _schedule(
    rows: DataFrame, targets: StagedFrame, budget: float, seed: int
) -> DataFrame:
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")))
    entries = (
        rows.where("size > 0")
        .join(targets.for_join(), "queue")
        .where("target > 0")
        .select(
            "row",
            "queue",
            "size",
            "target",
            "fingerprint",
            explode(epochs).alias("epoch"),
        )
        .withColumn("draw", xxhash64("fingerprint", "epoch", lit(seed)))
        .drop("fingerprint")
    )
    queued = with_running_total(
        entries, ["queue", "epoch", "draw", "row"], "size", "queued"
    )
    queue_offsets = stage(
        queued.groupBy("queue").agg(expr("min(queued - size) AS start"))
    )
    cumulative_words = col("queued") - col("start")
    finish_times = (
        queued.join(queue_offsets.for_join(), "queue")
        .where(cumulative_words - col("size") < col("target"))
        .select(
            "row",
            "queue",
            "size",
            (cumulative_words / col("target") * budget).alias("finish"),
        )
    )
    mixed = with_running_total(finish_times, ["finish", "queue"], "size", "mixed")
    return mixed.where(col("mixed") <= budget).selectExpr(
        "row", "size", "mixed - size AS position"
    )
