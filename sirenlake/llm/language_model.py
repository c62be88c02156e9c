"""Score texts with a self-attention language model trained on the corpus itself.

Texts are tokenized once into a staged table. Training makes a single pass over the training
tokens using local SGD (Zinkevich et al., 2010): the texts are split into rounds, in each round
every task trains a local copy of the model on its partition, and the updates are averaged.

A smoothed word-unigram baseline is reported alongside the model score. Counts of the most frequent
words are broadcast. The remaining counts are looked up with a join, which thus has no hot keys.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from sirenlake.llm import subwords
from sirenlake.llm.arrays import (
    HashLookup,
    as_lists,
    pack,
    reduce_rows,
    iter_row_slices,
    unpack,
)
from sirenlake.llm.attention import Architecture, AttentionModel, TokenStream
from sirenlake.llm.counting import COUNTS_SCHEMA, count_ids, merge_hash_counts
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import Texts, text_slices
from sirenlake.llm.token_classes import TokenSortOrders, TransitionModel
from sirenlake.sources.scratch import StagedFrame, stage_table

SMOOTHING = 0.1

_IDS_PER_STREAM = 1 << 18
# BPE is quadratic in the length of a piece, so very long words are split before encoding.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,64}| ?\p{N}{1,64}| ?[^ \p{L}\p{N}]{1,64}"


def score_texts(
    documents: DataFrame,
    is_held_out: Column,
    ranks_path: str,
    architecture: Architecture = Architecture(),
    learning_rates: tuple[float, ...] = (0.3, 0.1, 0.03),
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Train on the rows that are not held out, then score every ``text`` in full.

    Each text is split into words, with A-Z lowercased, followed by one end token. Returns one row
    per input row, with:

    * ``doc_id`` and ``held_out``, where a null condition is treated as false;
    * ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training total);
    * ``base_score``, the unigram log10 probability with additive smoothing of 0.1;
    * ``score``, the model's log10 probability of the ``n_subwords`` subwords, end token included.

    A null or empty text consists of just the end token. Duplicate rows are each counted, and
    identical texts get the same score up to rounding. With no training texts, scores come from
    the untrained model. Other columns are ignored, and empty input gives empty output. One
    training round runs per learning rate. Unlike the baseline, the model depends on partitioning.
    """
    configure_python_workers(documents.sparkSession)
    held_out = is_held_out.eqNullSafe(True).alias("held_out")
    texts = documents.select("doc_id", held_out, make_valid_utf8("text").alias("text"))
    vocabulary = _count_words(texts.where("NOT held_out"))
    encoder = _SubwordEncoder(
        subwords.read_ranks(ranks_path),
        _most_frequent_words(vocabulary, broadcast_words),
    )
    tokenized = stage_table(
        _tokenize_texts(texts, encoder), ends=expr("count_if(NOT held_out)")
    )

    train_df = tokenized.frame.where("NOT held_out")
    token_counts = count_ids(
        train_df.select("ids"), encoder.dtype, len(encoder.orders.forwards)
    )
    token_counts[-1] = num_end_tokens = tokenized.totals["ends"]
    model = AttentionModel(architecture, token_counts, encoder.orders)
    transitions = _count_transitions(model, train_df.select("ids"), encoder.dtype)
    training_round = pmod(xxhash64("doc_id"), lit(len(learning_rates)))
    for round_index, learning_rate in enumerate(learning_rates):
        _train(
            model,
            train_df.where(training_round == round_index).select("ids"),
            encoder.dtype,
            learning_rate,
        )

    rare_word_stats = (
        tokenized.frame.select("row", explode("rare_words").alias("word"))
        .join(vocabulary.frame, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(_score_gain_over_unseen(F, col("n"))).alias("rare_gain"),
        )
    )
    scored = _score(
        model, transitions, tokenized.frame.drop("rare_words"), encoder.dtype
    )
    train_tokens = vocabulary.totals["words"] + num_end_tokens
    vocab_size = vocabulary.rows + (num_end_tokens > 0)
    unseen_log_prob = float(
        np.log10(SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1)))
    )
    gain = (
        col("gain")
        + coalesce("rare_gain", lit(0))
        + float(_score_gain_over_unseen(np, num_end_tokens))
    )
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0)) + int(num_end_tokens > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("n_tokens") * unseen_log_prob + gain).alias("base_score"),
        "score",
        "n_subwords",
    )


def _score_gain_over_unseen(backend, count):
    """Return a token's log10 probability gain over an unseen token, using Spark or NumPy."""
    return backend.log10(1 + count / SMOOTHING)


def _count_words(texts: DataFrame) -> StagedFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            np.unique(text_slice.words().hashes(), return_counts=True)
            for batch in batches
            for _, text_slice in text_slices(batch["text"])
        )
        for hashes, counts in merge_hash_counts(slice_counts):
            yield pa.record_batch({"word": hashes.view(np.int64), "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word long, n long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return stage_table(counts, words=expr("coalesce(sum(n), 0)"))


def _most_frequent_words(vocabulary: StagedFrame, max_words: int) -> pa.Table:
    """Collect at most ``max_words`` words, using the lowest power-of-two count cutoff that fits."""
    log2_bucket = floor(log2("n"))
    min_bucket, total_words = 0, 0
    for bucket, num_words in sorted(
        vocabulary.frame.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        total_words += num_words
        if total_words > max_words:
            min_bucket = bucket + 1
            break
    return vocabulary.frame.where(log2_bucket >= min_bucket).toArrow()


class _SubwordEncoder:
    """Encodes texts as subword ids and looks up frequent words in the same pass."""

    def __init__(self, ranks: dict[bytes, int], frequent_words: pa.Table):
        hashes = frequent_words["word"].to_numpy().view(np.uint64)
        order = hashes.argsort()
        self._frequent = HashLookup(hashes[order])
        self._gains = np.append(
            _score_gain_over_unseen(np, frequent_words["n"].to_numpy()[order]), 0
        )
        self._ranks = ranks
        sorted_vocabs = sorted(ranks), sorted(ranks, key=lambda token: token[::-1])
        self.orders = TokenSortOrders(
            *np.array([[*map(ranks.get, vocab), len(ranks)] for vocab in sorted_vocabs])
        )
        self.dtype = np.min_scalar_type(len(ranks))

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _memo(self) -> subwords.HashedWordTokenCache:
        tokens = sorted(self._ranks, key=self._ranks.get)
        return subwords.HashedWordTokenCache(
            list(map(len, tokens)), self.dtype, prefix=b" "
        )

    def read(self, texts: Texts) -> dict[str, np.ndarray | pa.Array]:
        words = texts.words()
        hashes = words.hashes()
        lookup_indices = self._frequent.find(hashes)
        rare_indices = np.flatnonzero(lookup_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        ids, offsets = self._memo.encode(words, hashes, self._tokenise)
        return {
            "n_tokens": words.counts + 1,
            "known": words.counts - np.diff(rare_offsets),
            "gain": reduce_rows(
                np.add, self._gains.take(lookup_indices), words.offsets
            ),
            "rare_words": as_lists(hashes[rare_indices].view(np.int64), rare_offsets),
            "ids": pack(ids, offsets),
        }

    def _tokenise(self, strings: list[str]) -> Iterator[list[int]]:
        return map(self._encoding.encode_ordinary, strings)


def _tokenize_texts(texts: DataFrame, encoder: _SubwordEncoder) -> DataFrame:
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in text_slices(batch["text"], subwords.SLICE_BYTES):
                passthrough = {
                    name: batch[name][rows] for name in ("doc_id", "held_out")
                }
                yield pa.record_batch(
                    passthrough | broadcast_encoder.value.read(text_slice)
                )

    schema = (
        f"{texts.drop('text').schema.toDDL()}, "
        "n_tokens long, known long, gain double, rare_words array<long>, ids binary"
    )
    return texts.mapInArrow(tokenize_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _iter_token_streams(
    model: AttentionModel, ids: pa.Array, dtype: np.dtype
) -> Iterator[TokenStream]:
    for rows in iter_row_slices(unpack(ids, dtype)[1], _IDS_PER_STREAM):
        yield model.lay_out(*unpack(ids[rows], dtype))


def _count_transitions(
    model: AttentionModel, texts: DataFrame, dtype: np.dtype
) -> TransitionModel:
    """Count transitions from each suffix class. Collects at most (token ids x classes) rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            stream
            for batch in batches
            for stream in _iter_token_streams(model, batch["ids"], dtype)
        )
        observed_pairs = (
            model.classes.pairs(stream.inputs, stream.targets)[stream.is_scored]
            for stream in streams
        )
        for pairs, counts in merge_hash_counts(
            np.unique(pair_ids, return_counts=True) for pair_ids in observed_pairs
        ):
            yield pa.record_batch({"id": pairs.astype(np.int64), "n": counts})

    partial_counts = texts.mapInArrow(count_partition, COUNTS_SCHEMA)
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return TransitionModel(
        model.classes, totals["id"].to_numpy(), totals["n"].to_numpy()
    )


def _train(
    model: AttentionModel, texts: DataFrame, dtype: np.dtype, learning_rate: float
) -> None:
    """Update the model in place with the token-weighted mean of the per-partition updates."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = model.copy()
        streams = (
            stream
            for batch in batches
            for stream in _iter_token_streams(local_model, batch["ids"], dtype)
        )
        num_tokens = local_model.learn(streams, learning_rate)
        weighted_delta = (local_model.parameters - model.parameters) * num_tokens
        updated_rows = np.flatnonzero(weighted_delta.any(axis=1))
        first_row_tokens = num_tokens * (np.arange(len(updated_rows)) == 0)
        yield pa.record_batch(
            [updated_rows, first_row_tokens, *weighted_delta[updated_rows].T],
            ["row", "tokens", *delta_cols],
        )

    delta_cols = [f"change_{column}" for column in range(model.parameters.shape[1])]
    schema = ", ".join(
        ["row long", "tokens long", *(f"{name} float" for name in delta_cols)]
    )
    sum_exprs = [F.sum(name).alias(name) for name in ["tokens", *delta_cols]]
    totals = (
        texts.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*sum_exprs)
        .toArrow()
    )
    weighted_delta = np.column_stack([totals[name].to_numpy() for name in delta_cols])
    model.parameters[totals["row"].to_numpy()] += weighted_delta / max(
        totals["tokens"].to_numpy().sum(), 1
    )


def _score(
    model: AttentionModel,
    transitions: TransitionModel,
    texts: DataFrame,
    dtype: np.dtype,
) -> DataFrame:
    broadcast_transitions = texts.sparkSession.sparkContext.broadcast(transitions)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = _iter_token_streams(model, batch["ids"], dtype)
            log_probs = [
                model.log_probabilities(stream, broadcast_transitions.value)
                for stream in streams
            ]
            yield (
                batch.drop_columns("ids")
                .append_column(
                    "score", pa.array(np.concatenate(log_probs) * np.log10(2))
                )
                .append_column(
                    "n_subwords", pa.array(np.diff(unpack(batch["ids"], dtype)[1]) + 1)
                )
            )

    schema = f"{texts.drop('ids').schema.toDDL()}, score double, n_subwords long"
    return texts.mapInArrow(score_partition, schema)
