"""Five-stage pipeline that turns a raw corpus into a tokenised training mix.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
labels table. All but the last stage preserve the ``documents`` schema. Nulls, empty and long
texts, duplicate rows and empty tables are handled as documented by each stage's operator. Extra
columns are passed through regardless of their names.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, raise_error, size, when

from sirenlake.llm import byte_bpe, mixing, near_duplicates, quality, settings, toxicity
from sirenlake.llm.queries import read_corpus_table, training_labels
from sirenlake.llm.subwords import tokenizer_file_path
from sirenlake.session import build_session
from sirenlake.sources.scratch import ScratchSteps, stage_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold."""
    model = quality.fit_quality_model(
        docs, training_labels(spark, sf_dir, settings.QUALITY_TASK)
    )
    result_col = _unused_column_name(docs)
    scored_df = quality.score_quality(docs, model, result_col)
    return scored_df.where(
        col(result_col)["score"] >= settings.QUALITY_TASK.threshold
    ).drop(result_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose nearest-neighbour toxicity score is below the threshold."""
    model = toxicity.fit_toxicity_model(
        docs, training_labels(spark, sf_dir, settings.TOXICITY_TASK)
    )
    result_col = _unused_column_name(docs)
    scored_df = toxicity.score_toxicity(docs, model, result_col)
    return scored_df.where(
        col(result_col)["score"] < settings.TOXICITY_TASK.threshold
    ).drop(result_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mix order, with one row for each time a document is sampled."""
    return mixing.mix_sources(docs, **settings.MIX_CONFIG).documents()


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    To prevent data loss, the stage fails if a text does not survive an encode/decode round trip.
    """
    ranks_path = tokenizer_file_path(settings.BPE_RANKS)
    decoded_col = _unused_column_name(docs)
    round_trip_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(docs, ranks_path), ranks_path, output=decoded_col
    )
    is_lossless = col(decoded_col) == expr(
        "binary(make_valid_utf8(coalesce(text, '')))"
    )
    error_message = format_string(
        "the ids of document %s do not restore its text", "doc_id"
    )
    n_tokens = when(is_lossless, size("token_ids").cast("long")).otherwise(
        raise_error(error_message)
    )
    return round_trip_df.withColumn("n_tokens", n_tokens).drop("text", decoded_col)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchSteps(spark)
    for _, stage_fn in STAGES:
        with scratch.step():
            docs = stage_table(stage_fn(spark, docs, sf_dir)).frame
    return docs


def _unused_column_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents and labels")
    parser.add_argument("output", help="a new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
