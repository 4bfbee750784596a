"""Toxicity scoring with k-nearest neighbours and exact TF-IDF cosine similarity.

Toxicity usually depends on a few words, whereas similarity over the full vocabulary mostly reflects
language and topic. Features are therefore limited to terms associated with the toxic label: words,
plus their stems to cover unseen forms. An additional pooled term counts all words, which keeps a
text with one incidental match close to the clean examples. Neighbour votes are weighted by
similarity and calibrated to a probability with Platt scaling, fitted on leave-one-out votes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import null_to_zero
from dialtally.llm.block_max import BlockMaxIndex
from dialtally.llm.frames import text_bytes, text_or_empty
from dialtally.llm.terms import VECTOR_TYPE, count_terms, tf_idf
from dialtally.llm.texts import slice_texts, text_udf
from dialtally.storage.folders import checkpoint

# Vote weight is cosine similarity to this power, set high as all vectors share the pooled term.
_VOTE_POWER = 8

_EVIDENCE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "toxic": pa.bool_(), "similarity": pa.float64()}
)
_PREDICTION_SCHEMA = "score double, evidence array<struct<doc_id long, toxic boolean, similarity double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Feature selection settings and size limits for the model, which is sent to every task.

    Labelled documents are downsampled to at most ``max_examples`` by id hash. A term must be at
    least ``min_lift`` times as frequent in toxic text as in clean text and have a G statistic of
    at least ``min_evidence``. The top ``max_terms`` by G statistic are selected.
    """

    max_examples: int = 20_000
    max_terms: int = 2048
    min_lift: float = 5.0
    min_evidence: float = 8.0
    neighbours: int = 15


class ToxicityModel:
    """A calibrated k-nearest-neighbour classifier backed by an index of labelled examples."""

    def __init__(
        self, terms: pa.Array, idf: np.ndarray, examples: pa.Table, neighbours: int
    ):
        self.terms = terms
        self.idf = idf
        self.neighbours = neighbours
        self._ids = examples["doc_id"].to_numpy()
        self._toxic = examples["toxic"].to_numpy()
        vectors = examples["vector"].combine_chunks()
        row_indices = pc.list_parent_indices(vectors).to_numpy()
        # Ties favour earlier examples, so excess duplicates of a vector can never be neighbours.
        keep_mask = _count_prior_duplicates(vectors)[row_indices] <= neighbours
        entries = (column[keep_mask] for column in (row_indices, *_entries(vectors)))
        self._index = BlockMaxIndex(*entries, len(terms) + 1)
        votes = np.zeros(len(examples))
        for row, (indices, similarities) in enumerate(
            self._search(vectors, neighbours + 1)
        ):
            non_self = np.flatnonzero(indices != row)[:neighbours]
            votes[row] = self._toxic_share(indices[non_self], similarities[non_self])
        self._slope, self._intercept = _platt_scaling(votes, self._toxic)

    def assessment(self, text: Column | str, evidence: int = 3) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and ``evidence`` (nearest examples)."""
        assess_udf = text_udf(
            lambda texts: self._assess(texts, evidence), _PREDICTION_SCHEMA
        )
        return assess_udf(F.make_valid_utf8(text))

    def score(self, documents: DataFrame, evidence: int = 3) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and ``evidence`` per row.

        The score depends only on the full text, so duplicate rows get the same score. Null or
        empty texts score the same as texts with no matching terms. Ties between examples are
        broken by text hash. Empty input produces an empty result.
        """
        assessed = documents.select(
            "doc_id", self.assessment("text", evidence).alias("result")
        )
        predicted = (F.col("result.score") >= 0.5).cast("int").alias("predicted")
        return assessed.select("doc_id", "result.score", predicted, "result.evidence")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return documents.filter(
            self.assessment("text", evidence=0)["score"] < threshold
        )

    def _assess(self, texts: pa.Array, evidence: int) -> pa.StructArray:
        results = list(
            self._search(tf_idf(texts, self.terms, self.idf), self.neighbours)
        )
        votes = np.array([self._toxic_share(*result) for result in results])
        nearest = [
            list(zip(self._ids[indices], self._toxic[indices], similarities[:evidence]))
            for indices, similarities in results
        ]
        columns = {
            "score": _sigmoid(self._slope * votes + self._intercept),
            "evidence": pa.array(nearest, pa.list_(_EVIDENCE_TYPE)),
        }
        return pa.record_batch(columns).to_struct_array()

    def _search(
        self, vectors: pa.ListArray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cache = {}
        for key, terms, weights in _rows(vectors):
            if key not in cache:
                cache[key] = self._index.nearest(terms, weights, k)
            yield cache[key]

    def _toxic_share(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        weights = similarities**_VOTE_POWER
        return weights @ self._toxic[indices] / weights.sum() if len(indices) else 0.0


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``documents`` joined by ``doc_id`` to their ``toxic`` labels (1 or 0).

    Null ids and null labels are ignored. Identical texts are deduplicated into one example, which
    is toxic if any of its labels is. With no examples, every text scores 1/3 and is considered clean.
    """
    examples = checkpoint(
        _sample_training_examples(documents, labels, config.max_examples)
    )
    toxic_bytes = F.sum(F.when(F.col("toxic"), text_bytes()))
    num_examples, toxic_fraction = examples.agg(
        F.count("*"), toxic_bytes / F.sum(text_bytes())
    ).first()
    selected_terms = _select_predictive_terms(
        examples, toxic_fraction or 0.0, config
    ).toArrow()
    terms = selected_terms["term"].combine_chunks().cast(pa.string())
    idf = np.log((1 + num_examples) / (1 + selected_terms["examples"].to_numpy())) + 1
    tf_idf_udf = text_udf(lambda texts: tf_idf(texts, terms, idf), VECTOR_TYPE)
    vectors = examples.select(
        "doc_id", "toxic", "text_hash", tf_idf_udf("text").alias("vector")
    )
    sort_keys = [("text_hash", "ascending"), ("doc_id", "ascending")]
    return ToxicityModel(
        terms, idf, vectors.toArrow().sort_by(sort_keys), config.neighbours
    )


def _entries(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        vectors.values.field("term").to_numpy(),
        vectors.values.field("weight").to_numpy(),
    )


def _rows(vectors: pa.ListArray) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield ``(key, terms, weights)`` for each vector. Identical vectors have the same key."""
    all_terms, all_weights = _entries(vectors)
    for start, end in pairwise(vectors.offsets.to_pylist()):
        terms = all_terms[start:end]
        weights = all_weights[start:end]
        yield terms.tobytes() + weights.tobytes(), terms, weights


def _count_prior_duplicates(vectors: pa.ListArray) -> np.ndarray:
    """Count the identical vectors that precede each vector."""
    counters = defaultdict(count)
    return np.array([next(counters[key]) for key, _, _ in _rows(vectors)])


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        documents.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            F.bool_or("toxic").alias("toxic"),
        )
        .withColumn("text_hash", F.xxhash64("text"))
    )


def _select_predictive_terms(
    examples: DataFrame, toxic_fraction: float, config: TrainingConfig
) -> DataFrame:
    """Select terms associated with toxicity by G-test, with document frequency in ``examples``.

    Longer texts contain more terms, so expected counts use the toxic fraction of all bytes.
    """
    toxic_count = F.col("toxic")
    clean_count = F.col("examples") - F.col("toxic")

    def g_component(observed: Column, fraction: float) -> Column:
        return null_to_zero(
            observed * F.log(F.try_divide(observed, F.col("examples") * fraction))
        )

    g_statistic = 2 * (
        g_component(toxic_count, toxic_fraction)
        + g_component(clean_count, 1 - toxic_fraction)
    )
    return (
        examples.mapInArrow(
            _count_examples_per_term, "term string, examples long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
        .filter(
            toxic_count * (1 - toxic_fraction)
            >= config.min_lift * clean_count * toxic_fraction
        )
        .filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "term")
        .limit(config.max_terms)
    )


def _count_examples_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in slice_texts(
                batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            ):
                _, term_ids, _, terms = count_terms(texts)
                counts = np.bincount(term_ids, minlength=len(terms))
                yield pa.record_batch(
                    {"term": terms, "examples": counts, "toxic": counts * is_toxic}
                )


def _platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a sigmoid to Platt's smoothed labels by Newton's method; return slope and intercept."""
    # Add one clean example with a zero vote to anchor the fit, even when there is no training data.
    votes = np.append(votes, 0.0)
    labels = np.append(labels, False)
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    ridge = np.diag([1e-2, 0.0])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - targets) + ridge @ coefficients
        hessian = features.T * (probabilities * (1 - probabilities)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
