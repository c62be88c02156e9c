"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import re
import string
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "It's  1,024 o'clock--we'll see!?\n\n  Done.  ",
    "nbsp  wide　\n  x\u0085 y\x1c\x1d z",
    "École ÉCOLE straße 北京 🚨🚨 é",
    "nul\0in the middle \0",
    "<|endoftext|> <unk> ▁ ĀĠ",
    "a" * 3000,
    " ".join(f"w{number % 997}x{number % 13}" for number in range(40_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size score held_out chunk text_key class group id vector dims scope copies queue "
    "target kept range ids control data label n_tokens component_id rank start file_name a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na re si to vu".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(rng: Random, num_words: int) -> str:
    def generate_word() -> str:
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return stem + rng.choices(["", ",", ".", ".\n"], [20, 1, 1, 0.3])[0]

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.randrange(4)}"]
    return " ".join(words)


def make_documents(spark: SparkSession, texts, ids=None, **columns) -> DataFrame:
    """Build a documents DataFrame with at most three partitions. IDs count up from 0 by default."""
    table = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def make_labels(spark: SparkSession, pairs) -> DataFrame:
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def make_embeddings(spark: SparkSession, rows) -> DataFrame:
    """Build an embeddings DataFrame from ``(vec_id, embedding, label)`` rows."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def as_stored(vector) -> list[float]:
    return np.asarray(vector, np.float32).tolist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def connected_component_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum ID in each row's component, given a symmetric adjacency matrix."""
    labels = np.array(ids)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels.tolist()
