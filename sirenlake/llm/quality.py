"""Text quality scoring with an additive model over surface features.

The features need no word lists, so one model works for any whitespace-delimited language.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from sirenlake.llm.additive_model import AdditiveModel, fit_additive_model
from sirenlake.llm.arrays import pack, reduce_rows, unpack
from sirenlake.llm.labelled import MAX_EXAMPLES, labelled_texts
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import Texts, count_hashes_per_row, text_slices

# Byte categories whose proportions are used as features. Any other byte counts as a symbol.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "line_break": b"\n",
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "non_ascii": bytes(range(0x80, 0x100)),
    "symbol": bytes(range(0x80)),
}
_KIND_OF_BYTE = bytes(
    [byte in members for members in _BYTE_KINDS.values()].index(True)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def extract_features(texts: Texts) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by name. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return safe_divide(
            np.diff(offsets - count_hashes_per_row(hashes, offsets)[2]),
            np.diff(offsets),
        )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return safe_divide(reduce_rows(np.add, values, words.offsets), words.counts)

    words = texts.words()
    lines = texts.words(b"\n")
    sizes = np.diff(texts.offsets)
    kinds = np.frombuffer(texts.content.translate(_KIND_OF_BYTE), np.uint8)
    bin_indices = np.repeat(np.arange(len(texts)) * len(_BYTE_KINDS), sizes) + kinds
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * len(_BYTE_KINDS))
    kind_counts = kind_counts.reshape(-1, len(_BYTE_KINDS)).T
    _, word_freqs, distinct_offsets = count_hashes_per_row(
        words.hashes(), words.offsets
    )
    mean_length = mean_per_word(words.lengths)
    return {
        "words": words.counts,
        "words_per_line": safe_divide(words.counts, lines.counts),
        "mean_word_length": mean_length,
        "word_length_variance": mean_per_word(words.lengths**2) - mean_length**2,
        "short_word_share": mean_per_word(words.lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean_per_word(words.lengths >= _LONG_WORD_BYTES),
        "distinct_word_share": safe_divide(np.diff(distinct_offsets), words.counts),
        "top_word_share": safe_divide(
            reduce_rows(np.maximum, word_freqs, distinct_offsets), words.counts
        ),
        "repeated_trigram_share": duplicate_ratio(*words.shingles(3)),
        "repeated_line_share": duplicate_ratio(lines.hashes(), lines.offsets),
        **{
            f"{kind}_share": safe_divide(count, sizes)
            for kind, count in zip(_BYTE_KINDS, kind_counts)
        },
    }


FEATURES = tuple(extract_features(Texts(b"", np.zeros(1, np.int64))))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Fit a model on at most ``max_examples`` labelled texts, where label 1 means high quality.

    Features are extracted on the executors, so the texts are never collected to the driver. See
    :func:`~sirenlake.llm.labelled.labelled_texts` for how irregular labels are handled.
    Single-class labels bias every score towards that class; with no labels, every score is 0.5.
    """
    configure_python_workers(documents.sparkSession)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                offsets = len(FEATURES) * np.arange(len(texts) + 1)
                features = pack(_feature_matrix(texts).ravel(), offsets)
                yield pa.record_batch(
                    {"features": features, "label": batch["label"][rows]}
                )

    examples = (
        labelled_texts(documents, labels, max_examples)
        .mapInArrow(featurize, "features binary, label int")
        .orderBy(xxhash64("features"), "label")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = unpack(examples["features"], np.float64)[0].reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: AdditiveModel, output_col: str = "quality"
) -> DataFrame:
    """Add a struct column with a quality ``score`` from 0 to 1 and the ``weakest_term``.

    ``weakest_term`` names the feature or feature pair with the lowest contribution. The score
    depends only on the full ``text``, so identical texts score the same. Null is scored as an
    empty string. Rows and other columns pass through without a shuffle, and an existing
    ``output_col`` is replaced. Empty input produces empty output.
    """
    configure_python_workers(documents.sparkSession)
    term_names = [
        " x ".join(FEATURES[feature] for feature in term.features)
        for term in model.terms
    ]

    @arrow_udf("score double, weakest_term string")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for _, texts in text_slices(column):
                contribs = model.contributions(_feature_matrix(texts))
                fields = [
                    model.probabilities(contribs),
                    pa.array(term_names).take(contribs.argmin(axis=1)),
                ]
                yield pa.StructArray.from_arrays(fields, ["score", "weakest_term"])

    return documents.withColumn(output_col, score("text"))


def _feature_matrix(texts: Texts) -> np.ndarray:
    return np.column_stack(list(extract_features(texts).values()))
