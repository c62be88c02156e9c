"""Queries that apply each corpus operator to a full table with its production settings.

The tables directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label). Vocabularies are read from
the directory set in the ``TOKENIZER_DIR`` environment variable. Queries that can be expressed in
SQL have a DuckDB reference implementation next to this module, named after the query.
"""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from sirenlake.llm import byte_bpe, mixing, quality, settings, token_files, toxicity
from sirenlake.llm.language_model import score_texts
from sirenlake.llm.near_duplicates import find_duplicate_clusters
from sirenlake.llm.nearest import nearest_neighbours
from sirenlake.llm.nn_descent import Descent
from sirenlake.llm.subwords import tokenizer_file_path
from sirenlake.llm.udfs import ids_sha256
from sirenlake.llm.vector_duplicates import find_vector_duplicates
from sirenlake.sources.scratch import scratch_folder
from sirenlake.sources.tables import table_path


def read_reference_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    return Path(__file__).with_name(f"{query.__name__}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def training_labels(
    spark: SparkSession, tables_dir: str, task: settings.Task
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the task's training split."""
    labels = read_corpus_table(spark, tables_dir, "labels").where(
        ~task.held_out.contains()
    )
    return labels.select("doc_id", col(task.label).alias("label"))


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    ranks_path = tokenizer_file_path(settings.BPE_RANKS)
    encoded = byte_bpe.encode_texts(
        read_corpus_table(spark, tables_dir, "documents"), ranks_path
    )
    return byte_bpe.decode_ids(encoded, ranks_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        ids_sha256(col("token_ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text for toxicity, with the nearest labelled examples as evidence."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    labels = training_labels(spark, tables_dir, settings.TOXICITY_TASK)
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    prediction_cols = _prediction_columns(col("toxicity.score"), settings.TOXICITY_TASK)
    return scored.select(*prediction_cols, "toxicity.evidence")


def jaccard_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return find_duplicate_clusters(read_corpus_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write token shards, read them back and return each document's offset and checksum."""
    output_dir = f"{scratch_folder(spark)}/tokens"
    documents = read_corpus_table(spark, tables_dir, "documents")
    tokenizer_path = tokenizer_file_path(settings.SHARD_TOKENIZER)
    token_files.write_token_files(
        documents, output_dir, tokenizer_path, settings.SHARD_END_ID
    )
    return token_files.read_token_files(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % settings.QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(queries, embeddings, settings.NUM_NEIGHBOURS)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label and report the audited recall."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    result = find_vector_duplicates(
        embeddings, Descent(settings.DUPLICATE_COSINE_THRESHOLD), within="label"
    )
    return result.rows.withColumn("audited_recall", lit(result.audited_recall))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text for quality and report its lowest-contributing model term."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    labels = training_labels(spark, tables_dir, settings.QUALITY_TASK)
    scored = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels)
    )
    prediction_cols = _prediction_columns(col("quality.score"), settings.QUALITY_TASK)
    return scored.select(*prediction_cols, "quality.weakest_term")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a self-attention model and a word-count model."""
    return score_texts(
        read_corpus_table(spark, tables_dir, "documents"),
        settings.LANGUAGE_MODEL_HELD_OUT.contains(),
        tokenizer_file_path(settings.LANGUAGE_MODEL_RANKS),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the words sampled per document."""
    documents = read_corpus_table(spark, tables_dir, "documents")
    return mixing.mix_sources(
        documents, **settings.MIX_CONFIG, keep=["doc_id"]
    ).report()


def _prediction_columns(score: Column, task: settings.Task) -> list[Column]:
    return [
        col("doc_id"),
        task.held_out.contains().alias("held_out"),
        score.alias("score"),
        (score >= task.threshold).cast("int").alias("predicted"),
    ]
