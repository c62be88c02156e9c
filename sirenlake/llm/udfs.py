"""Small vectorised UDFs for text and token id columns."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from sirenlake.llm.arrays import flatten_list_column
from sirenlake.llm.texts import text_slices


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""

    @arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([texts.words().counts for _, texts in text_slices(column)])
        )

    return count(text)


def ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 hex digest of a token id array serialised as little-endian uint32."""

    @arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in _iter_id_rows(column)],
            pa.string(),
        )

    return digest(token_ids)


def _iter_id_rows(column: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = flatten_list_column(column)
    token_ids = values.to_numpy().astype("<i4", copy=False)
    return (token_ids[start:end] for start, end in pairwise(offsets.tolist()))
