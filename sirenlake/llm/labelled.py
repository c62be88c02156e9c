"""Sample a bounded set of labelled texts for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

MAX_EXAMPLES = 100_000

_SAMPLING_BUCKETS = 1 << 40


def labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_examples`` ids.

    ``labels_df`` has ``doc_id`` and ``label`` columns. Rows with a null id or a label other than 0
    or 1 are ignored, and conflicting labels resolve to 1. Ids are sampled by hash. Capping their
    number allows a broadcast join, which avoids shuffling the texts.
    """
    valid_df = labels_df.where("doc_id IS NOT NULL AND label IN (0, 1)")
    hashed_df = valid_df.withColumn(
        "draw", pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    )
    # Downsample first so that only about 2 * max_examples rows reach the global sort and limit.
    approx_id_count = valid_df.agg(approx_count_distinct("doc_id")).first()[0]
    sample_fraction = min(1.0, (2 * max_examples + 100) / max(approx_id_count, 1))
    sample_df = (
        hashed_df.where(col("draw") < sample_fraction * _SAMPLING_BUCKETS)
        .groupBy("draw", "doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    return documents_df.select("doc_id", "text").join(
        broadcast(sample_df.drop("draw")), "doc_id"
    )
