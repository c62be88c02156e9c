"""Tests for attention model causality, normalisation and training, and for the unigram baseline."""

import tracemalloc
from collections import Counter
from itertools import chain, pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from sirenlake.llm import attention, language_model, subwords
from sirenlake.llm.arrays import lengths_to_offsets
from sirenlake.llm.attention import Architecture, AttentionModel
from sirenlake.llm.language_model import score_texts
from sirenlake.llm.subwords import read_ranks, tokenizer_file_path
from sirenlake.llm.texts import Texts, WordSpans
from sirenlake.llm.token_classes import DISCOUNT, TokenSortOrders, TransitionModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_byte_bpe import make_tiktoken_encoding

RANKS = tokenizer_file_path("byte_bpe_50k.tiktoken")
VOCAB_SIZE = 12
END = VOCAB_SIZE - 1
ORDERS = TokenSortOrders(np.arange(VOCAB_SIZE), np.arange(VOCAB_SIZE) * 5 % VOCAB_SIZE)
TRAINING_SEQUENCES = [
    np.random.default_rng(0).integers(0, END - 1, length).tolist()
    for length in (90, 0, 9)
]


@pytest.fixture
def model():
    """Return an untrained float64 model with weights scaled up enough to affect the output."""
    model = AttentionModel(Architecture(6, 8, 5, 4), np.arange(VOCAB_SIZE), ORDERS)
    model.parameters = 5 * model.parameters.astype(np.float64)
    model.weights.output[-1] /= 5
    return model


def make_token_stream(model, sequences):
    lengths = np.array([len(seq) for seq in sequences])
    return model.lay_out(
        np.concatenate(sequences).astype(np.uint16), lengths_to_offsets(lengths)
    )


def count_bigrams(model, sequences):
    prev_ids, next_ids = np.array(
        [pair for seq in sequences for pair in token_bigrams(seq)]
    ).T
    pairs = model.classes.pairs(prev_ids, next_ids)
    return TransitionModel(model.classes, *np.unique(pairs, return_counts=True))


def token_bigrams(tokens):
    return pairwise([END, *tokens, END])


def expected_in_class_probabilities(classes, context_token):
    """Compute each token's within-class probability from counts in ``TRAINING_SEQUENCES``."""
    counts = np.zeros(VOCAB_SIZE)
    for prev_token, token in (
        pair for seq in TRAINING_SEQUENCES for pair in token_bigrams(seq)
    ):
        counts[token] += (
            classes.ending_of[prev_token] == classes.ending_of[context_token]
        )
    same_class = classes.class_of[:, None] == classes.class_of
    backoff_mass = (
        1 + DISCOUNT * (same_class @ counts.clip(max=1))
    ) * classes.share_in_class
    return ((counts - DISCOUNT).clip(0) + backoff_mass) / (same_class @ counts + 1)


def next_token_probabilities(model, prefix):
    """Predict from the previous block and the current block's earlier tokens, as scoring does."""
    block_size = model.architecture.window // 2
    context = [*[END] * (block_size + 1), *prefix][
        -(block_size + 1 + len(prefix) % block_size) :
    ]
    return reference_predict(model, context) * expected_in_class_probabilities(
        model.classes, context[-1]
    )


def reference_predict(model, context):
    """Run a reference forward pass for one position and return each token's class probability."""
    weights = model.weights
    embedded = weights.embeddings[context[::-1]]
    exp_scores = np.exp(
        embedded @ (embedded[0] @ weights.query_key)
        + weights.distance_bias[: len(context)]
    )
    hidden = embedded[0] + exp_scores / exp_scores.sum() @ embedded @ weights.value
    class_scores = 2 ** (np.append(hidden[:-1], 1) @ weights.output)
    return (class_scores / class_scores.sum())[model.classes.class_of]


def test_batched_scoring_is_causal_and_scores_each_token_once(model, monkeypatch):
    monkeypatch.setattr(attention, "_TOKENS_PER_STEP", 12)
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(0, END, length).tolist() for length in (0, 3, 4, 5, 8, 37, 0)
    ]
    expected = [
        sum(
            np.log2(next_token_probabilities(model, seq[:pos])[token])
            for pos, token in enumerate([*seq, END])
        )
        for seq in sequences
    ]
    scores = model.log_probabilities(
        make_token_stream(model, sequences), count_bigrams(model, TRAINING_SEQUENCES)
    )
    assert scores == pytest.approx(expected, rel=1e-5)
    assert next_token_probabilities(model, sequences[-2]).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    def compute_loss():
        return -sum(
            np.log2(
                reference_predict(model, stream.inputs[pos - pos % 8 : pos + 1])[target]
            )
            for pos, target in enumerate(stream.targets)
            if stream.is_scored[pos]
        )

    stream = make_token_stream(
        model, [np.random.default_rng(2).integers(0, END, 21), [3, 3]]
    )
    ids, grads = model.gradients(
        model.weights, stream.inputs, stream.targets, stream.is_scored
    )
    embedding_grads = np.zeros_like(model.weights.embeddings)
    embedding_grads[ids] = grads.embeddings
    for weight, grad in zip(model.weights, grads._replace(embeddings=embedding_grads)):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert grad[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=2e-3
            )


def test_attention_learns_dependencies_beyond_previous_token():
    model = AttentionModel(Architecture(16, 8, VOCAB_SIZE), np.ones(VOCAB_SIZE), ORDERS)
    rng = np.random.default_rng(3)
    sequences = [np.tile(rng.integers(0, END, 3), 20) for _ in range(8000)]
    assert model.learn([make_token_stream(model, sequences[100:])], 0.3) == 7900 * 61
    scores = model.log_probabilities(
        make_token_stream(model, sequences[:100]), count_bigrams(model, [[]])
    )
    assert -scores.mean() / 61 < 1


@pytest.mark.parametrize("sharpness", [1, 100])
def test_tiling_does_not_affect_scores_or_training(model, monkeypatch, sharpness):
    def train_and_score():
        clone = model.copy()
        clone.learn(streams, 0.1)
        scores = [
            clone.log_probabilities(stream, count_bigrams(clone, TRAINING_SEQUENCES))
            for stream in streams
        ]
        return np.concatenate([clone.parameters.ravel(), *scores])

    model.weights.output[:] *= sharpness
    rng = np.random.default_rng(4)
    streams = [
        make_token_stream(model, [rng.integers(0, END, length)])
        for length in (150, 3, 90, 150)
    ]
    monkeypatch.setattr(attention, "_TOKENS_PER_STEP", 40)
    expected = train_and_score()
    monkeypatch.setattr(attention, "_BAND_ROWS", 8)
    monkeypatch.setattr(attention, "_TILE_ROWS", 16)
    assert train_and_score() == pytest.approx(expected, rel=1e-6)


def test_exp_fallback_gives_same_scores_when_exp2_is_not_vectorised(model, monkeypatch):
    stream = make_token_stream(model, TRAINING_SEQUENCES)
    transitions = count_bigrams(model, TRAINING_SEQUENCES)
    monkeypatch.setattr(attention, "_is_vectorised", lambda func_name: True)
    expected = model.log_probabilities(stream, transitions)
    monkeypatch.setattr(
        attention, "_is_vectorised", lambda func_name: func_name == "exp"
    )
    monkeypatch.delattr(np, "exp2")
    assert model.log_probabilities(stream, transitions) == pytest.approx(
        expected, rel=1e-6
    )


def test_training_step_peak_memory_per_token_is_bounded():
    model = AttentionModel(Architecture(), np.ones(VOCAB_SIZE), ORDERS)
    length = 4 * attention._TOKENS_PER_STEP - model.architecture.window
    stream = make_token_stream(
        model, [np.random.default_rng(5).integers(0, END, length)]
    )
    tracemalloc.start()
    try:
        assert model.learn([stream], 0.3) == length + 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / attention._TOKENS_PER_STEP < 800


def make_reader():
    empty_word_counts = pa.table(dict.fromkeys(["word", "n"], pa.array([], pa.int64())))
    return language_model._SubwordEncoder(read_ranks(RANKS), empty_word_counts)


def read_token_ids(reader, texts):
    packed = reader.read(Texts.of(pa.array(texts, pa.string())))["ids"]
    return [np.frombuffer(row, reader.dtype).tolist() for row in packed.to_pylist()]


def test_each_distinct_word_is_materialised_once(monkeypatch):
    def spy_as_column(*args):
        column = as_column(*args)
        copied_words.extend(column.to_pylist())
        return column

    as_column = WordSpans.as_column
    copied_words = []
    reader = make_reader()
    monkeypatch.setattr(WordSpans, "as_column", spy_as_column)
    first_ids = read_token_ids(reader, ["one two One", "two three"])
    assert (
        read_token_ids(reader, ["one two one", "two three", "four one"])[:2]
        == first_ids
    )
    assert copied_words == [b"one", b"two", b"three", b"four"]


@pytest.mark.parametrize(
    ("slot_bits", "memo_bytes"), [(22, 1 << 20), (3, 1 << 20), (22, 100)]
)
def test_token_ids_are_stable_under_cache_collisions_and_overflow(
    monkeypatch, slot_bits, memo_bytes
):
    monkeypatch.setattr(subwords, "_MEMO_SLOT_BITS", slot_bits)
    monkeypatch.setattr(subwords, "_MEMO_BYTES", memo_bytes)
    reader = make_reader()
    plain_texts = [random_text(Random(seed), 200) for seed in range(4)]
    encode = reader._encoding.encode_ordinary
    for texts in (
        [None, ""],
        plain_texts[:2],
        EDGE_CASE_TEXTS,
        plain_texts,
        EDGE_CASE_TEXTS,
    ):
        encoded_words = (
            [encode(f" {word}") for word in words_of(text)] for text in texts
        )
        assert read_token_ids(reader, texts) == [
            list(chain.from_iterable(ids)) for ids in encoded_words
        ]


def baseline(texts, held_out):
    docs = [[*words_of(text), " end"] for text in texts]
    counts = Counter(
        token
        for doc, is_held_out in zip(docs, held_out)
        if not is_held_out
        for token in doc
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc, is_held_out in zip(docs, held_out):
        score = sum(log10((counts[token] + 0.1) / smoothed_total) for token in doc)
        num_in_vocab = sum(token in counts for token in doc)
        yield is_held_out, len(doc), num_in_vocab, counts.total(), pytest.approx(
            score, abs=1e-6
        )


@pytest.mark.parametrize("broadcast_words", [40, 10**6])
def test_scores_corpus_with_edge_case_rows(spark, broadcast_words):
    rng = Random(1)
    phrases = [random_text(rng, 4) for _ in range(12)]
    fluent = [" ".join(rng.choices(phrases, k=40)) for _ in range(900)]
    shuffled = [" ".join(rng.sample(text.split(), 160)) for text in fluent[:20]]
    texts = [*shuffled, *fluent, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    held_out = [index < 40 or index >= len(texts) - 3 for index in range(len(texts))]
    is_held_out = when((col("doc_id") < 40) | (col("doc_id") >= len(texts) - 3), True)
    documents = with_conflicting_columns(make_documents(spark, texts))
    scored_df = score_texts(
        documents, is_held_out, RANKS, broadcast_words=broadcast_words
    )

    rows = sorted(scored_df.collect())
    assert [row[1:6] for row in rows] == list(baseline(texts, held_out))
    encoding = make_tiktoken_encoding(read_ranks(RANKS))
    for row, text in zip(rows, shuffled):
        assert row.n_subwords == len(encoding.encode_ordinary(f" {text}")) + 1
    scores = np.array([row.score for row in rows])
    assert (np.isfinite(scores) & (scores < 0)).all()
    assert (scores[20:40] > scores[:20]).all()
    assert all(row.score > row.base_score for row in rows[20:40])
    first, second = scores[-2 * len(EDGE_CASE_TEXTS) :].reshape(2, -1)
    assert first == pytest.approx(second, rel=1e-5)
    assert first[:3] == pytest.approx([first[0]] * 3, rel=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    texts = ["a b", "a b", None]
    scored_df = score_texts(
        make_documents(spark, texts, [1, 1, None]), lit(True), RANKS
    )
    rows = sorted(scored_df.collect(), key=lambda row: -row.n_tokens)
    assert [row[1:6] for row in rows] == list(baseline(texts, [True] * 3))
    assert score_texts(make_documents(spark, []), lit(False), RANKS).collect() == []
