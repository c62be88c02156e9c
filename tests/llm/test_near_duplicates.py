"""The grouped prefix join finds the same duplicate clusters as an all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from sirenlake.llm import near_duplicates
from sirenlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    connected_component_ids,
    with_conflicting_columns,
    words_of,
)


def shingle_sets(texts, width):
    return [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in map(words_of, texts)
    ]


def jaccard(left, right):
    overlap = len(left & right)
    return overlap and Fraction(overlap, len(left) + len(right) - overlap)


def brute_force_clusters(texts, threshold, width):
    sets = shingle_sets(texts, width)
    min_similarity = Fraction(str(threshold))
    ids = list(range(len(texts)))
    adjacency = np.array(
        [[jaccard(left, right) >= min_similarity for right in sets] for left in sets]
    )
    return list(zip(ids, map(len, sets), connected_component_ids(ids, adjacency)))


def make_near_duplicate_texts(rng):
    """Generate a shuffled corpus of near-duplicate texts.

    Covers star-shaped clusters with and without their original, chains of successive
    edits, texts that share a passage, and texts with very small shingle sets.
    """
    passage, texts = random_text(rng, 60), []
    for length in (12, 30, 60, 100, 150, 300):
        original = random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(length % 60 > 0, 4))
            for _ in range(25)
        ]
        for _ in range(12):
            texts.append(original := apply_random_edits(rng, original, 1))
    texts += [f"{random_text(rng, rng.randint(0, 20))} {passage}" for _ in range(40)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 14))) for _ in range(80)]
    texts += rng.choices(texts, k=30)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_bytes"),
    [(0.8, 5, 20_000), (0.5, 2, 1 << 20), (1.0, 1, 100_000)],
)
def test_clusters_match_brute_force(spark, threshold, width, chunk_bytes):
    texts = [
        *make_near_duplicate_texts(Random(width)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} and more",
    ]
    documents = with_conflicting_columns(make_documents(spark, texts))
    actual = find_duplicate_clusters(documents, threshold, width, chunk_bytes).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(texts, threshold, width)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [*make_near_duplicate_texts(Random(7)), *EDGE_CASE_TEXTS[1:]]
    edges, members = similar_pairs(make_documents(spark, texts))
    assert sorted(members.collect()) == list(enumerate(map(texts.index, texts)))

    sets = shingle_sets(texts, 5)
    pairs = combinations(sorted(set(map(texts.index, texts))), 2)
    scored_pairs = (
        (left, right, jaccard(sets[left], sets[right])) for left, right in pairs
    )
    assert sorted((*sorted(row[:2]), row.jaccard) for row in edges.collect()) == [
        (left, right, float(score))
        for left, right, score in scored_pairs
        if score >= Fraction(4, 5)
    ]


def test_threshold_is_inclusive_and_large_cluster_needs_few_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._PrefixJoin._verify

    def counting_verify(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(near_duplicates._PrefixJoin, "_verify", counting_verify)
    rng = Random(1)
    original = random_text(rng, 200)
    # Sharing 4 of 5 shingles gives a Jaccard similarity of exactly 0.8; 3 of 4 is below the threshold.
    lengths = [("a", 8), ("a", 9), ("b", 7), ("b", 8)]
    boundary_texts = [
        " ".join(f"{prefix}{i}" for i in range(length)) for prefix, length in lengths
    ]
    texts = [
        *boundary_texts,
        original,
        *(apply_random_edits(rng, original, 2) for _ in range(1500)),
    ]
    actual = (
        find_duplicate_clusters(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, *[4] * 1501]
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = random_text(Random(1), 80)
    rows = [
        (5, text),
        (3, f"{text} x"),
        (3, f"{text} x"),
        (None, text),
        (None, "no id"),
    ]
    rows += [(8, None), (9, ""), (9, "same id")]
    documents = with_conflicting_columns(
        make_documents(spark, *reversed(list(zip(*rows))))
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        [(3, f"{text} x"), *rows[4:]], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).collect() == []
