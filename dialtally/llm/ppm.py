"""Prediction by partial matching (PPM) language model (Cleary and Witten, 1984; Moffat, 1990).

Text is normalised by lowercasing A-Z, joining words with single spaces and appending an end symbol.
Each byte is predicted from the longest context it followed in training. Longer contexts escape
with probability distinct symbols / (observations + distinct symbols) (method C), and their symbols
are excluded from the shorter context. The empty context backs off to a uniform distribution over
all 256 symbols.

The context trie is a table covering all training text. Each byte n-gram is encoded as an integer:
a leading 1 bit followed by its bytes. Nodes have at most 256 symbols or children, which bounds key
skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.llm.block_scoring import Scorer, count_keys
from dialtally.llm.texts import (
    lengths_to_offsets,
    flatten_bytes,
    slice_texts,
    split_words,
)
from dialtally.storage.folders import checkpoint

SYMBOLS = 256
MAX_ORDER = 6

# Start padding and end-of-text marker. This byte never occurs in UTF-8.
BOUNDARY = b"\xff"

Grams = TypeVar("Grams", Column, np.ndarray)


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model. Its ``trie`` is a plain DataFrame that can be saved and reloaded.

    Each row holds a ``context``, its per-symbol ``counts``, their ``total`` including the escape
    count, and ``escape``: the log10 backoff weight that applies escape and exclusion to the
    shorter context's prediction.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 4) -> PpmModel:
        """Fit contexts of up to ``order`` bytes on all rows. Empty input gives a uniform model."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
        ngram_counts = count_keys(
            documents, partial(_count_grams, order), "gram", "long"
        )
        context = F.shiftright("gram", 8)
        suffixes = [_suffix(context, length) for length in range(order + 1)]
        levels = [
            F.struct(suffix.alias("context"), parent.alias("parent"))
            for suffix, parent in zip(suffixes, [F.lit(None).cast("long"), *suffixes])
        ]
        nodes = checkpoint(
            ngram_counts.select(
                F.inline(F.array(*levels)), _symbol(F.col("gram")), "count"
            )
            .groupBy("context", "parent", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("context", "parent")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                    "counts"
                ),
                (F.sum("count") + F.count("*")).alias("total"),
            )
        )
        return cls(checkpoint(_with_escape_factors(nodes)), order)

    def scorer(self) -> Scorer:
        """Return a scorer for log10 probability (``score``) and code length (``bits_per_byte``)."""
        return Scorer(
            partial(_build_lookup_keys, self.order),
            "key long",
            self._answer,
            partial(_score_texts, self.order),
            "score double, bits_per_byte double",
        )

    def _answer(self, lookup_keys: DataFrame) -> DataFrame:
        """Look up the log10 probability of each n-gram's last symbol, or ``escape`` if unseen."""
        count = F.try_element_at("counts", _symbol(F.col("key")))
        value = F.coalesce(F.log10(count / F.col("total")), "escape", F.lit(0.0))
        return (
            lookup_keys.withColumn("context", F.shiftright("key", 8))
            .join(self.trie, "context", "left")
            .withColumns({"seen": count.isNotNull(), "value": value})
        )


def _with_escape_factors(nodes: DataFrame) -> DataFrame:
    """Add each node's log10 backoff weight as ``escape``.

    A context's symbols are a subset of its parent's, so exclusion reduces to one factor per node.
    """
    parents = nodes.select("context", "counts", "total").toDF(
        "parent", "above", "above_total"
    )
    symbols = F.map_keys("counts")
    excluded_count = F.aggregate(
        symbols,
        F.lit(0).cast("long"),
        lambda total, symbol: total
        + F.coalesce(F.try_element_at("above", symbol), F.lit(1)),
    )
    parent_total = F.coalesce("above_total", F.lit(SYMBOLS))
    exclusion_factor = parent_total / F.greatest(
        parent_total - excluded_count, F.lit(1)
    )
    escape = F.log10(F.size(symbols) / F.col("total") * exclusion_factor).alias(
        "escape"
    )
    return nodes.join(parents, "parent", "left").select(
        "context", "counts", "total", escape
    )


def _suffix(ngrams: Grams, length: int) -> Grams:
    """Return the last ``length`` bytes of each n-gram, which must be at least that long."""
    return ngrams % SYMBOLS**length + SYMBOLS**length


def _symbol(ngram: Column) -> Column:
    return (ngram % SYMBOLS).cast("short").alias("symbol")


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram ending at each symbol, and the offsets of each text."""
    normalised = pc.binary_join(split_words(texts), " ").cast(pa.binary())
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(BOUNDARY * order, normalised, BOUNDARY, b"")
    )
    windows = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    in_bounds = np.ones(len(data), bool)
    in_bounds[(offsets[1:, None] - np.arange(1, order + 1)).ravel()] = False
    ngrams = (windows >> 8 * (7 - order)).view(np.int64)[in_bounds]
    ngrams += SYMBOLS ** (order + 1)
    return ngrams, lengths_to_offsets(np.diff(offsets) - order)


def _count_grams(order: int, texts: pa.Array) -> pa.RecordBatch:
    chunk_counts = [
        np.unique(_extract_ngrams(order, chunk)[0], return_counts=True)
        for chunk in slice_texts(texts)
    ]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(inverse_indices, counts).astype(np.int64)
    return pa.record_batch({"gram": unique_ngrams, "count": totals})


def _build_lookup_keys(order: int, texts: pa.Array) -> pa.Table:
    """Return the distinct n-grams of 1 to ``order + 1`` bytes in the texts."""
    levels = [_count_grams(order, texts)["gram"].to_numpy()]
    for length in range(order, 0, -1):
        levels.append(np.unique(_suffix(levels[-1], length)))
    return pa.table({"key": np.concatenate(levels)})


def _score_texts(
    order: int, texts: pa.Array, answers: pa.Table
) -> dict[str, np.ndarray]:
    ngrams, log_probs = _compute_log_probs(order, answers.sort_by("key"))
    scores, lengths = [], []
    for chunk in slice_texts(texts):
        chunk_ngrams, offsets = _extract_ngrams(order, chunk)
        indices = pc.index_in(chunk_ngrams, value_set=pa.array(ngrams)).to_numpy()
        scores.append(np.add.reduceat(log_probs[indices], offsets[:-1]))
        lengths.append(np.diff(offsets))
    score = np.concatenate(scores)
    return {
        "score": score,
        "bits_per_byte": -score * np.log2(10) / np.concatenate(lengths),
    }


def _compute_log_probs(order: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-grams looked up and the log10 probability of each last symbol."""
    ngrams = answers["key"].to_numpy()
    seen = answers["seen"].to_numpy()
    log_probs = answers["value"].to_numpy().copy()
    for length in range(order + 1):
        level_mask = ngrams // SYMBOLS ** (length + 1) == 1
        escape_mask = level_mask & ~seen
        backoff_indices = np.searchsorted(ngrams, _suffix(ngrams[escape_mask], length))
        log_probs[escape_mask] += (
            log_probs[backoff_indices] if length else -np.log10(SYMBOLS)
        )
    return ngrams[level_mask], log_probs[level_mask]
