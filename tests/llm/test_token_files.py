"""Token shards read back in order and match the output of the tokenizers library."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sirenlake.llm import queries, token_files
from sirenlake.llm.subwords import tokenizer_file_path
from sirenlake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = tokenizer_file_path("byte_bpe_50k.json")


def encode_texts(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


@pytest.mark.parametrize(
    ("path", "end_id"),
    [(BYTE_LEVEL_TOKENIZER, 2), (tokenizer_file_path("word_bpe_49k.json"), 70_000)],
)
def test_documents_round_trip_in_order_across_shards(
    spark, configure, tmp_path, path, end_id
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 40) for _ in range(60)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*rng.sample(range(-50, 50), len(texts) - 3), 7, 7, None]
    output_dir = tmp_path / "tokens [1]"
    documents = with_conflicting_columns(make_documents(spark, texts, ids))
    write_token_files(documents, str(output_dir), path, end_id, shard_bytes=1000)

    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    expected = encode_texts(path, texts, end_id)
    actual = Counter((row.doc_id, tuple(row.token_ids)) for row in rows)
    assert actual == Counter(zip(ids, expected))
    assert [row.doc_id for row in rows] == [None, *sorted(ids[:-1])]
    lengths = (len(row.token_ids) for row in rows[:-1])
    assert [row.start for row in rows] == list(accumulate(lengths, initial=0))
    assert len(list(output_dir.glob("shards/*.svb"))) > 5

    token_counts = Counter(token for token_ids in expected for token in token_ids)
    counts_by_rank = [
        token_counts[token]
        for token in np.fromfile(output_dir / "ranking.u32", "<u4").tolist()
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)


def test_sorting_does_not_encode_corpus_twice(spark, monkeypatch, tmp_path):
    encoded_row_count = spark.sparkContext.accumulator(0)
    original_encode = token_files._code

    def count_rows(batches):
        for batch in batches:
            encoded_row_count.add(len(batch))
            yield batch

    def counting_encode(df, *args):
        return original_encode(df.mapInArrow(count_rows, df.schema), *args)

    monkeypatch.setattr(token_files, "_code", counting_encode)
    documents = make_documents(spark, [f"text {i}" for i in range(5000)])
    write_token_files(
        documents, str(tmp_path), BYTE_LEVEL_TOKENIZER, 2, shard_bytes=50_000
    )
    assert 5000 <= encoded_row_count.value < 6000
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == list(range(5000))


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, doc_id):
    documents = make_documents(spark, ["the same"] * 2000, [doc_id] * 2000)
    write_token_files(
        documents, str(tmp_path), BYTE_LEVEL_TOKENIZER, 2, shard_bytes=50_000
    )
    sizes = [
        row.n_documents
        for row in spark.read.parquet(str(tmp_path / "manifest")).collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) < 800


def test_packed_ids_are_little_endian_uint32(spark, tmp_path):
    write_token_files(
        make_documents(spark, EDGE_CASE_TEXTS),
        str(tmp_path),
        BYTE_LEVEL_TOKENIZER,
        70_000,
    )
    rows = sorted(read_token_files(spark, str(tmp_path), packed=True).collect())
    actual = [tuple(np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows]
    assert actual == encode_texts(BYTE_LEVEL_TOKENIZER, EDGE_CASE_TEXTS, 70_000)


def test_index_query_does_not_send_token_ids_back_to_python(spark, capsys, tmp_path):
    make_documents(spark, ["some words"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    queries.token_file_index(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_empty_corpus_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents(spark, ["more"]), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2
        )


def test_ignores_orphaned_shards_and_rejects_truncated_shards(spark, tmp_path):
    write_token_files(
        make_documents(spark, ["some words"]), str(tmp_path), BYTE_LEVEL_TOKENIZER, 2
    )
    (shard,) = tmp_path.glob("shards/*.svb")
    shard.with_name("leftover.svb").write_bytes(shard.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1

    # Simulate corruption by truncating the shard.
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not a whole token shard"):
        read_token_files(spark, str(tmp_path)).collect()
