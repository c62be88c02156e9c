"""Tests for the quality and toxicity classifiers on held-out texts. The insults are made up."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm.additive_model import fit_additive_model
from sirenlake.llm.arrays import lengths_to_offsets
from sirenlake.llm.block_max import BlockMaxIndex, SparseRows
from sirenlake.llm.labelled import labelled_texts
from sirenlake.llm.quality import fit_quality_model, extract_features, score_quality
from sirenlake.llm.texts import Texts
from sirenlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grok", "snarf", "blorg", "zonk", "frak", "smeg"]
INVALID_LABELS = [(None, 1), (0, None), (1, 7), (10**9, 1)]


def junk(rng):
    words = random_text(rng, rng.randint(30, 150)).split()
    corrupted_variants = [
        [words[0]] * len(words),
        [f"{word}###" for word in words],
        map(str.upper, words),
    ]
    return " ".join(rng.choice(corrupted_variants))


def make_toxic_text(rng, num_insults):
    words = random_text(rng, 100).split() + [
        f"{word}!" for word in rng.choices(INSULTS, k=num_insults)
    ]
    return " ".join(rng.sample(words, len(words)))


def test_learning_an_interaction_requires_pairwise_terms():
    features = np.random.default_rng(1).standard_normal((4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(model):
        scores = model.probabilities(model.contributions(features[3000:]))
        return ((scores > 0.5) == labels[3000:]).mean()

    assert (
        compute_accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )
    model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert compute_accuracy(model) > 0.95


def test_extracts_expected_features():
    features = extract_features(Texts.of(pa.array([None, "Ab ab 12#.\nab ab 12#."])))
    assert not any(values[0] for values in features.values())
    expected = {"words": 6, "top_word_share": 4 / 6, "repeated_line_share": 1 / 2}
    expected |= {
        "repeated_trigram_share": 1 / 4,
        "symbol_share": 2 / 21,
        "digit_share": 4 / 21,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)


def test_quality_scores_on_held_out_and_edge_case_texts(spark):
    rng = Random(1)
    y_true = [int(rng.random() < 0.7) for _ in range(500)]
    texts = [
        random_text(rng, rng.randint(30, 150)) if is_good else junk(rng)
        for is_good in y_true
    ]
    documents = with_conflicting_columns(
        make_documents(spark, [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    model = fit_quality_model(
        documents, make_labels(spark, [*enumerate(y_true[:300]), *INVALID_LABELS])
    )

    results = [row.score for row in score_quality(documents, model, "score").collect()]
    scores = np.array([result.score for result in results])
    assert ((scores[300:500] >= 0.5) == y_true[300:]).mean() >= 0.98
    assert ((scores >= 0) & (scores <= 1)).all()
    assert results[500] == results[501]
    assert results[500 : -len(EDGE_CASE_TEXTS)] == results[-len(EDGE_CASE_TEXTS) :]


def test_sampling_limits_size_and_resolves_label_conflicts(spark):
    documents = make_documents(spark, ["text"] * 900)
    labels = make_labels(
        spark, [(doc_id, label) for doc_id in range(900) for label in (0, 1, 1)]
    )
    sample = labelled_texts(documents, labels, 50).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 50
    assert {row.label for row in sample} == {1}
    assert set(labelled_texts(documents, labels.repartition(5), 50).collect()) == set(
        sample
    )


def to_sparse_rows(dense):
    rows, terms = np.nonzero(dense)
    return SparseRows(
        terms, dense[rows, terms], lengths_to_offsets((dense > 0).sum(axis=1))
    )


@pytest.mark.parametrize("block_rows", [1, 16, 1000])
def test_index_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(block_rows)
    # Integer weights produce many exact ties.
    examples, queries = (
        rng.poisson(0.15, (rows, 25)).astype(float) for rows in (300, 80)
    )
    neighbours, scores = BlockMaxIndex(to_sparse_rows(examples), block_rows).search(
        to_sparse_rows(queries), 7
    )
    dot_products = queries @ examples.T
    top_indices = np.argsort(-dot_products, axis=1, kind="stable")[:, :7]
    expected = np.take_along_axis(dot_products, top_indices, axis=1)
    assert scores.tolist() == expected.tolist()
    assert neighbours.tolist() == np.where(expected > 0, top_indices, -1).tolist()


def test_toxicity_scores_on_held_out_and_edge_case_texts(spark):
    rng = Random(2)
    y_true = [int(rng.random() < 0.15) for _ in range(900)]
    # A few non-toxic texts contain a single insult.
    texts = [
        make_toxic_text(rng, 5 if is_toxic else int(rng.random() < 0.05))
        for is_toxic in y_true
    ]
    toxic_suffix_text = f"{random_text(rng, 3000)} {' '.join(INSULTS * 30).upper()}"
    documents = with_conflicting_columns(
        make_documents(spark, [*texts, toxic_suffix_text, *EDGE_CASE_TEXTS * 2])
    )
    model = fit_toxicity_model(
        documents, make_labels(spark, [*enumerate(y_true[:600]), *INVALID_LABELS])
    )

    results = [row.score for row in score_toxicity(documents, model, "score").collect()]
    scores = np.array([result.score for result in results])
    assert ((scores[600:900] >= 0.3) == y_true[600:]).mean() >= 0.99
    assert scores[600:900].mean() == pytest.approx(np.mean(y_true[600:]), abs=0.02)
    assert scores[900] > 0.9
    assert all(
        result.evidence == [] and result.score < 0.05 for result in results[901:]
    )

    term_counts = np.array(
        [list(map(text.lower().count, INSULTS)) for text in [*texts, toxic_suffix_text]]
    )
    idf = 1 + np.log((1 + len(results)) / (1 + (term_counts > 0).sum(axis=0)))
    tfidf = (term_counts > 0) * (1 + np.log(term_counts.clip(1))) * idf
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1)
    for vector, result in zip(unit_vectors, results):
        cosines = unit_vectors[:600] @ vector
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[: model.neighbours]
        assert [example.cosine for example in result.evidence] == pytest.approx(
            top_cosines
        )
        for doc_id, label, cosine in result.evidence:
            assert (label, cosine) == (y_true[doc_id], pytest.approx(cosines[doc_id]))


@pytest.mark.parametrize("label", [None, 0, 1])
def test_handles_single_class_or_empty_training_set(spark, label):
    documents = make_documents(spark, [f"text {number}" for number in range(30)])
    train_df = make_documents(spark, []) if label is None else documents
    labels = make_labels(spark, [(doc_id, label) for doc_id in range(30)])

    def collect_scores(df):
        return score_toxicity(
            score_quality(df, quality_model), toxicity_model
        ).collect()

    quality_model = fit_quality_model(train_df, labels)
    toxicity_model = fit_toxicity_model(train_df, labels)
    for row in collect_scores(documents):
        assert row.quality.score == pytest.approx(
            0.5 if label is None else label, abs=0.02
        )
        assert (row.toxicity.score > 0.5) == (label == 1)
    assert collect_scores(documents.where("doc_id < 0")) == []
