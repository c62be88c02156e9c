"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Toxicity depends on only a few words, so neighbours found over the full vocabulary would merely
share a topic. As is usual for nearest-neighbour text categorisation (Yang and Pedersen, 1997),
feature selection therefore restricts the vectors to terms associated with the toxic label. Terms
are words and their stems. Document frequencies are computed over the whole corpus.

Each neighbour votes for its label, weighted by cosine similarity. A logistic regression fitted on
leave-one-out votes converts the two vote totals into a probability. Cosine similarity cannot
distinguish an isolated term in a long text from sustained abuse, so the regression also includes
interactions of the toxic vote with the number of matched terms and their share of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, log, when, xxhash64

from sirenlake.llm.additive_model import sigmoid
from sirenlake.llm.arrays import (
    HashLookup,
    as_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    reduce_rows,
    unpack,
)
from sirenlake.llm.block_max import BlockMaxIndex, SparseRows
from sirenlake.llm.counting import (
    COUNTS_SCHEMA,
    merge_hash_counts,
    sparse_counts,
    sum_counts,
)
from sirenlake.llm.labelled import MAX_EXAMPLES, labelled_texts
from sirenlake.llm.tasks import configure_python_workers
from sirenlake.llm.texts import (
    PUNCTUATION,
    WHITE_SPACE,
    Texts,
    count_hashes_per_row,
    text_slices,
)
from sirenlake.sources.scratch import StagedFrame, stage_table

STEM_BYTES = 6

_RESULT_TYPE = (
    "score double, evidence array<struct<doc_id: long, label: int, cosine: double>>"
)
_PRIOR_COEFFICIENTS = np.array([-3.0, -1.0, 0.0, 1.0, 1.0])
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class Vocabulary:
    """The selected terms, indexed in hash order."""

    lookup: HashLookup
    idf: np.ndarray

    def count(self, column: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return each text's vocabulary term counts and its total length in terms."""
        chunks = []
        for _, texts in text_slices(column):
            hashes, offsets = _hash_terms(texts)
            term_ids = self.lookup.find(hashes)
            matches = np.flatnonzero(term_ids >= 0)
            terms, counts, row_offsets = count_hashes_per_row(
                term_ids[matches], np.searchsorted(matches, offsets)
            )
            chunks.append((terms, counts, np.diff(row_offsets), np.diff(offsets)))
        terms, counts, n_distinct, lengths = map(np.concatenate, zip(*chunks))
        return SparseRows(terms, counts, lengths_to_offsets(n_distinct)), lengths

    def weigh(self, counts: SparseRows) -> SparseRows:
        """Convert term counts to L2-normalised TF-IDF vectors with sublinear TF scaling."""
        return replace(
            counts, weights=(1 + np.log(counts.weights)) * self.idf[counts.terms]
        ).normalised()


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    def votes(
        self,
        term_counts: SparseRows,
        lengths: np.ndarray,
        nearest: np.ndarray,
        similarities: np.ndarray,
    ) -> np.ndarray:
        """Build the regression features: intercept, log-scaled votes and toxic vote interactions."""
        is_toxic = np.append(self.labels, 0)[nearest]
        toxic_vote = np.log1p((similarities * is_toxic).sum(axis=1))
        clean_vote = np.log1p((similarities * (1 - is_toxic)).sum(axis=1))
        matched_percent = (
            100
            * reduce_rows(np.add, term_counts.weights, term_counts.offsets)
            / (lengths + 1)
        )
        match_features = np.log1p([matched_percent, np.diff(term_counts.offsets)])
        return np.column_stack(
            [
                np.ones(len(term_counts)),
                clean_vote,
                toxic_vote,
                *(toxic_vote * match_features),
            ]
        )

    def judge(self, column: pa.Array) -> pa.Array:
        term_counts, lengths = self.vocabulary.count(column)
        nearest, similarities = self.index.search(
            self.vocabulary.weigh(term_counts), self.neighbours
        )
        is_match = nearest >= 0
        examples = pa.StructArray.from_arrays(
            [
                self.doc_ids[nearest[is_match]],
                self.labels[nearest[is_match]],
                similarities[is_match],
            ],
            ["doc_id", "label", "cosine"],
        )
        scores = sigmoid(
            (self.votes(term_counts, lengths, nearest, similarities) * self.curve).sum(
                axis=1
            )
        )
        evidence = as_lists(examples, lengths_to_offsets(is_match.sum(axis=1)))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = MAX_EXAMPLES,
    min_lift: float = 8.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts, where label 1 means toxic.

    A term is selected if it is at least ``min_lift`` times as common in toxic examples as in clean
    ones and the difference is statistically significant. The sample therefore bounds all collected
    and broadcast data. Duplicate texts become one example, which is toxic if any duplicate is. See
    :func:`~sirenlake.llm.labelled.labelled_texts` for label edge cases. Unless both classes are
    present, no terms are selected and all texts get the same score, which is low unless the labels
    are toxic.
    """
    configure_python_workers(documents.sparkSession)
    examples = stage_table(
        labelled_texts(documents, labels, max_examples)
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"), F.max("label").alias("label")
        ),
        toxic=count_if(col("label") == 1),
    )
    hashes, is_stable = _select_terms(examples, min_lift)
    vocabulary = _build_vocabulary(documents, hashes)
    doc_ids, targets, term_counts, lengths = _collect_examples(
        examples.frame, vocabulary, max_examples
    )
    index = BlockMaxIndex(vocabulary.weigh(term_counts))
    model = ToxicityModel(
        vocabulary, index, doc_ids, targets, n_neighbours, _PRIOR_COEFFICIENTS
    )
    return replace(
        model,
        curve=_fit_logistic_regression(
            _leave_one_out_votes(model, term_counts, lengths, is_stable), targets
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a struct column with a toxicity ``score`` from 0 to 1 and its ``evidence``.

    The evidence lists the id, label and cosine similarity of the nearest examples, most similar
    first, with ties broken by index order. Texts with no vocabulary terms, including null and empty
    ones, have no evidence and get the baseline score for such examples. The result depends only on
    the full ``text``. Rows and other columns pass through without a shuffle; an existing
    ``output_col`` is overwritten. Duplicate rows get the same score, and empty input produces empty
    output.
    """
    configure_python_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(_RESULT_TYPE)
    def score_texts(column: pa.Array) -> pa.Array:
        return broadcast_model.value.judge(column)

    return documents.withColumn(output_col, score_texts("text"))


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's words, plus the stems of words longer than ``STEM_BYTES``."""
    words = texts.words(WHITE_SPACE + PUNCTUATION)
    long_word_indices = np.flatnonzero(words.lengths > STEM_BYTES)
    stems = replace(
        words,
        starts=words.starts[long_word_indices],
        lengths=words.lengths[long_word_indices],
    )
    hashes = np.insert(words.hashes(), long_word_indices, stems.hashes(STEM_BYTES))
    return hashes, words.offsets + np.searchsorted(long_word_indices, words.offsets)


def _select_terms(
    examples: StagedFrame, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the selected terms and a mask of the stable ones.

    A term is stable if it would still be selected with one fewer toxic example containing it.
    """
    n_toxic = examples.totals["toxic"]
    n_clean = examples.rows - examples.totals["toxic"]
    if not n_toxic or not n_clean:
        return np.empty(0, np.uint64), np.empty(0, bool)

    def iter_class_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_slice, texts in text_slices(batch["text"]):
                hashes, _, offsets = count_hashes_per_row(*_hash_terms(texts))
                is_toxic = np.repeat(
                    batch["label"][row_slice].to_numpy() == 1, np.diff(offsets)
                )
                yield hashes, np.column_stack([is_toxic, ~is_toxic])

    def count_terms_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes, class_counts in merge_hash_counts(iter_class_counts(batches)):
            yield pa.record_batch(
                [hashes.view(np.int64), *class_counts.T], ["term", "toxic", "clean"]
            )

    def log_likelihood_ratio(toxic_count: Column) -> Column:
        """Return the log-likelihood ratio against the hypothesis that term and label are independent."""
        term_rate = (toxic_count + col("clean")) / examples.rows
        class_counts = (toxic_count, n_toxic), (col("clean"), n_clean)
        return sum(
            when(n > 0, n * log(n / (term_rate * total))).otherwise(0)
            for n, total in class_counts
        )

    def is_selected(toxic_count: Column) -> Column:
        # Larger samples have more terms that could pass by chance, so the threshold grows with size.
        meets_min_lift = toxic_count / n_toxic >= min_lift * col("clean") / n_clean
        return meets_min_lift & (
            log_likelihood_ratio(toxic_count) >= float(np.log(examples.rows))
        )

    toxic_count = col("toxic")
    selected_terms = (
        examples.frame.select("text", "label")
        .mapInArrow(count_terms_by_class, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(is_selected(toxic_count))
        .select("term", is_selected(toxic_count - 1).alias("is_firm"))
        .toArrow()
    )
    hashes = selected_terms["term"].to_numpy().view(np.uint64)
    order = hashes.argsort()
    return hashes[order], selected_terms["is_firm"].to_numpy()[order]


def _build_vocabulary(documents: DataFrame, hashes: np.ndarray) -> Vocabulary:
    """Build a vocabulary of the selected terms, with IDF weights from the whole corpus."""
    unweighted = Vocabulary(HashLookup(hashes), np.ones(len(hashes)))

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(len(hashes) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            doc_freqs += np.bincount(
                unweighted.count(batch["text"])[0].terms, minlength=len(doc_freqs)
            )
        yield sparse_counts(doc_freqs)

    doc_freqs = sum_counts(
        documents.select("text").mapInArrow(count_doc_freqs, COUNTS_SCHEMA),
        len(hashes) + 1,
    )
    return replace(
        unweighted, idf=1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))
    )


def _collect_examples(
    examples: DataFrame, vocabulary: Vocabulary, max_examples: int
) -> tuple[np.ndarray, np.ndarray, SparseRows, np.ndarray]:
    """Collect the examples' ids, labels, term counts and lengths, sorted by top TF-IDF term."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_counts, lengths = vocabulary.count(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "label": batch["label"],
                    "terms": pack(term_counts.terms, term_counts.offsets),
                    "uses": pack(term_counts.weights, term_counts.offsets),
                    "length": lengths,
                }
            )

    table = (
        examples.mapInArrow(
            count_terms,
            "doc_id long, label int, terms binary, uses binary, length long",
        )
        .orderBy(xxhash64("doc_id", "terms", "uses"))
        .limit(max_examples)
        .toArrow()
    )
    doc_ids, labels, lengths = (
        table[name].to_numpy() for name in ("doc_id", "label", "length")
    )
    terms, offsets = unpack(table["terms"], np.int32)
    term_counts = SparseRows(terms, unpack(table["uses"], np.int64)[0], offsets)
    top_terms = np.full(len(term_counts), -1)
    weight_order = vocabulary.weigh(term_counts).weights.argsort(kind="stable")
    top_terms[offsets_to_row_indices(offsets)[weight_order]] = terms[weight_order]
    order = np.lexsort((doc_ids, top_terms))
    return doc_ids[order], labels[order], term_counts.take(order), lengths[order]


def _leave_one_out_votes(
    model: ToxicityModel,
    term_counts: SparseRows,
    lengths: np.ndarray,
    is_stable: np.ndarray,
) -> np.ndarray:
    """Compute each example's vote features, excluding it from the index and from term selection."""
    term_counts = term_counts.where(
        is_stable[term_counts.terms]
        | (model.labels[offsets_to_row_indices(term_counts.offsets)] == 0)
    )
    nearest, similarities = model.index.search(
        model.vocabulary.weigh(term_counts), model.neighbours + 1
    )
    is_excluded = nearest == np.arange(len(term_counts))[:, None]
    is_excluded[:, -1] |= ~is_excluded.any(axis=1)
    return model.votes(term_counts, lengths, nearest, similarities * ~is_excluded)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps.

    With few examples, L2 regularisation keeps the coefficients near the prior, a simple vote.
    """
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(100):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - predicted) - _L2_PENALTY * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients
