"""Test the queries on the sample tables and the pipeline on a synthetic corpus with known cases."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sirenlake.concurrency import map_concurrently
from sirenlake.llm import queries
from sirenlake.llm.subwords import read_ranks
from sirenlake.sources.scratch import stage_table
from tests.llm import test_byte_bpe, test_language_model, test_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_classifiers import junk, make_toxic_text

TABLES = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
QUERIES = [
    queries.byte_bpe_digests,
    queries.toxicity_scores,
    queries.jaccard_classes,
    queries.token_file_index,
    queries.nearest_vectors,
    queries.embedding_duplicates,
    queries.quality_scores,
    queries.language_model_scores,
    queries.source_mix,
]


@pytest.fixture(scope="module")
def results(spark):
    rows = map_concurrently(
        spark, lambda query: sorted(query(spark, str(TABLES)).collect()), QUERIES
    )
    return dict(zip(QUERIES, rows))


@pytest.fixture(scope="module")
def texts():
    return (
        pq.read_table(TABLES / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def in_fold(doc_id, modulus, remainder):
    return zlib.crc32(str(doc_id).encode()) % modulus == remainder


def test_byte_bpe_digests(results, texts):
    encoding = test_byte_bpe.make_tiktoken_encoding(read_ranks(test_byte_bpe.RANKS))
    for row, text in zip(results[queries.byte_bpe_digests], texts, strict=True):
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        assert row[1:] == (len(ids), *digests)


def test_token_file_index(results, texts):
    expected = test_token_files.encode_texts(
        test_token_files.BYTE_LEVEL_TOKENIZER, texts, 2
    )
    start = 0
    for row, ids in zip(results[queries.token_file_index], expected, strict=True):
        assert row[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)


@pytest.mark.parametrize("query", [queries.jaccard_classes, queries.nearest_vectors])
def test_query_matches_reference_sql(results, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(str(TABLES / f"{name}.parquet")).create_view(name)
        expected = connection.sql(queries.read_reference_sql(query))
        assert list(results[query][0].asDict()) == expected.columns
        np.testing.assert_allclose(
            results[query], sorted(expected.fetchall()), rtol=1e-12
        )


def test_language_model_scores(results, texts):
    rows = results[queries.language_model_scores]
    held_out = [in_fold(row.doc_id, 10, 0) for row in rows]
    assert [row[1:6] for row in rows] == list(
        test_language_model.baseline(texts, held_out)
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", (3, 1), 0.5),
        (queries.toxicity_scores, "toxic", (4, 2), 0.3),
    ],
)
def test_classifier_accuracy_on_held_out_rows(
    results, texts, query, label, fold, threshold
):
    labels = pq.read_table(TABLES / "labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels[label]))
    rows = results[query]
    assert len(rows) == len(texts)
    assert all(row.held_out == in_fold(row.doc_id, *fold) for row in rows)
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.93
    )


def test_embedding_duplicates_and_source_mix_cover_all_input_rows(results, texts):
    ids = sorted(pq.read_table(TABLES / "embeddings.parquet")["vec_id"].to_pylist())
    assert [row.vec_id for row in results[queries.embedding_duplicates]] == ids
    mix = results[queries.source_mix]
    assert len(mix) == len(texts)
    budget = 1.5 * sum(row.size for row in mix)
    assert sum(row.taken for row in mix) == pytest.approx(budget, rel=0.02)


def write_labels(tables_dir, quality, toxic):
    columns = {"doc_id": range(len(quality)), "quality": quality, "toxic": toxic}
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    pq.write_table(table, tables_dir / "labels.parquet")


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    kinds = rng.choices(["clean", "junk", "toxic"], [6, 2, 2], k=600)
    text_factories = {
        "clean": lambda: random_text(rng, rng.randint(60, 150)),
        "junk": lambda: junk(rng),
        "toxic": lambda: make_toxic_text(rng, 5),
    }
    texts = [text_factories[kind]() for kind in kinds]
    ids = {
        kind: {doc_id for doc_id, doc_kind in enumerate(kinds) if doc_kind == kind}
        for kind in set(kinds)
    }
    duplicates = [
        apply_random_edits(rng, texts[doc_id], doc_id % 2)
        for doc_id in sorted(ids["clean"])[:40]
    ]
    labels = np.array(kinds[:400])
    write_labels(
        tmp_path, (labels != "junk").astype(int), (labels == "toxic").astype(int)
    )
    texts += [*duplicates, *EDGE_CASE_TEXTS]
    sources = rng.choices(["a", "b", None], k=len(texts))
    input_df = with_conflicting_columns(make_documents(spark, texts, source=sources))

    stage_dfs = [input_df.union(input_df.where("doc_id < 5"))]
    for _, run_stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            stage_table(run_stage(spark, stage_dfs[-1], str(tmp_path))).frame
        )
    high_quality, non_toxic, deduplicated, mixed, encoded = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_dfs[1:]
    )
    assert all(df.columns == input_df.columns for df in stage_dfs[:-1])
    assert not ids["junk"] & set(high_quality)
    assert not ids["toxic"] & set(non_toxic)
    assert len(ids["clean"] & set(non_toxic)) >= 0.98 * len(ids["clean"])
    assert ids["clean"] & set(deduplicated) == ids["clean"] & set(non_toxic)
    assert len(set(range(600, 640)) & set(deduplicated)) <= len(
        ids["clean"] - set(non_toxic)
    )
    assert (max(deduplicated.values()), max(mixed.values())) == (1, 2)
    assert set(mixed) <= set(deduplicated)
    assert encoded == mixed
    assert stage_dfs[-1].where("n_tokens <> size(token_ids) OR n_tokens = 0").isEmpty()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(
        pq.read_table(TABLES / "documents.parquet")[:0], tmp_path / "documents.parquet"
    )
    write_labels(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
