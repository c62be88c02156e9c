"""Production settings shared by the corpus queries and the corpus pipeline."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32


class Fold(NamedTuple):
    """A hash-based split: rows where ``crc32(string(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def contains(self) -> Column:
        """Return a predicate for fold membership, which is false for a null ``doc_id``."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder)


class Task(NamedTuple):
    """A classifier's column in ``labels``, held-out evaluation fold and decision threshold."""

    label: str
    held_out: Fold
    threshold: float


QUALITY_TASK = Task("quality", Fold(3, 1), threshold=0.5)
TOXICITY_TASK = Task("toxic", Fold(4, 2), threshold=0.3)

MIX_CONFIG = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}

BPE_RANKS = "byte_bpe_50k.tiktoken"
SHARD_TOKENIZER = "byte_bpe_50k.json"
SHARD_END_ID = 2

LANGUAGE_MODEL_RANKS = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_MODEL_HELD_OUT = Fold(10, 0)

QUERY_SAMPLE_INTERVAL = 100
NUM_NEIGHBOURS = 10
DUPLICATE_COSINE_THRESHOLD = 0.98
