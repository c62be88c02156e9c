"""Source mixing meets its per-source targets, both overall and in every prefix of the output."""

from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from sirenlake.llm.mixing import mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words_of,
)

MAX_LENGTH = 20


@pytest.fixture(autouse=True)
def several_ranges(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def corpus(spark, words_by_source):
    rng, rows = Random(1), []
    for source, remaining in words_by_source.items():
        while remaining:
            size = min(remaining, rng.randint(0, MAX_LENGTH))
            rows.append(("word " * size, source))
            remaining -= size
    texts, sources = zip(*rng.sample(rows, len(rows)))
    return make_documents(spark, texts, source=sources)


def test_targets_are_capped_redistributed_and_met_in_every_prefix(spark):
    # The weights, in source order, are 3, 1, 2, 3, 1. Two sources exceed the epoch cap,
    # the second only after the excess from the first is redistributed.
    documents = corpus(spark, {"": 300, "B": 3000, "a": 1700, "é": 3500, None: 1500})
    targets = {"": 600, "B": 2200, "a": 3400, "é": 6600, None: 2200}
    mix = mix_sources(with_conflicting_columns(documents), (3, 1, 2), 1.5, max_epochs=2)

    rows = mix.documents(position="start").collect()
    word_counts = Counter()
    sizes = [len(words_of(row.text)) for row in rows]
    assert [row.start for row in rows] == list(accumulate(sizes[:-1], initial=0))
    for row, size in zip(rows, sizes):
        word_counts[row.source] += size
        for source, target in targets.items():
            assert (
                abs(word_counts[source] - target * word_counts.total() / 15_000)
                <= 2 * MAX_LENGTH
            )
    assert 15_000 - MAX_LENGTH < word_counts.total() <= 15_000
    assert all(
        abs(word_counts[source] - target) < MAX_LENGTH
        for source, target in targets.items()
    )

    doc_counts = Counter(row.doc_id for row in rows)
    source_by_id = dict(documents.drop("text").collect())
    assert max(doc_counts.values()) == 2
    assert (
        max(doc_counts[doc_id] for doc_id in doc_counts if source_by_id[doc_id] == "B")
        == 1
    )
    report = sorted(mix.report().collect())
    assert [row.doc_id for row in report] == sorted(source_by_id)
    for row in report:
        assert row.target == pytest.approx(targets[source_by_id[row.doc_id]])
        assert row.taken == doc_counts[row.doc_id] * row.size

    repartitioned_mix = mix_sources(
        documents.repartition(5), (3, 1, 2), 1.5, max_epochs=2
    )
    assert sorted(repartitioned_mix.report().collect()) == report


def test_named_weights_handle_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "left out"]
    sources = [None] * (len(texts) - 1) + ["unnamed"]
    documents = make_documents(spark, texts, [None] * len(texts), source=sources)
    mix = mix_sources(documents, {None: 1, "absent": 5}, budget_share=9, max_epochs=3)
    text_counts = Counter(row.text for row in mix.documents().collect())
    assert text_counts == {text: 6 for text in EDGE_CASE_TEXTS if words_of(text)}
    assert mix.report().count() == len(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = mix_sources(make_documents(spark, texts, source=["a"] * len(texts)), [1])
    assert [row[1:] for row in mix.report().collect()] == [(0, 0, 0.0, 0)] * len(texts)
    assert mix.documents().collect() == []
