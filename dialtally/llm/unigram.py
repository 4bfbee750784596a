"""A unigram model with add-one smoothing, used as a baseline for evaluating language models.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.llm.block_scoring import Scorer, count_keys
from dialtally.llm.frames import materialize_to_parquet
from dialtally.llm.texts import slice_texts, split_words

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model that stores the ``count`` of each ``token`` in the training data."""

    counts: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame) -> UnigramModel:
        """Count tokens across all rows. With empty input, every token is unknown and scores 0."""
        return cls(
            materialize_to_parquet(
                count_keys(documents, _count_tokens, "token", "string"), "token-counts"
            )
        )

    def scorer(self) -> Scorer:
        """Build a scorer for ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``base_score``."""
        total_tokens, vocab_size = self.counts.agg(F.sum("count"), F.count("*")).first()
        return Scorer(
            _build_lookup_keys,
            "token string, key long",
            self._answer,
            partial(_score_texts, total_tokens or 0, vocab_size),
            "n_tokens long, n_known long, train_tokens long, base_score double",
        )

    def _answer(self, lookup_keys: DataFrame) -> DataFrame:
        matched = lookup_keys.join(self.counts, "token")
        return matched.withColumns(
            {"seen": F.lit(True), "value": F.col("count").cast("double")}
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each occurrence's index into them, and token counts per text."""
    word_lists = [split_words(text_slice) for text_slice in slice_texts(texts)]
    encoded = pa.chunked_array(
        [[END], *(words.values for words in word_lists)]
    ).dictionary_encode()
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    word_counts = np.concatenate(
        [words.value_lengths().to_numpy() for words in word_lists]
    )
    indices_with_end = np.insert(indices[1:], np.cumsum(word_counts), indices[0])
    return encoded.chunks[-1].dictionary, indices_with_end, word_counts + 1


def _count_tokens(texts: pa.Array) -> pa.RecordBatch:
    distinct_tokens, indices, _ = _tokenize(texts)
    return pa.record_batch({"token": distinct_tokens, "count": np.bincount(indices)})


def _build_lookup_keys(texts: pa.Array) -> pa.Table:
    distinct_tokens = _tokenize(texts)[0]
    return pa.table({"token": distinct_tokens, "key": np.arange(len(distinct_tokens))})


def _score_texts(
    tokens: int, vocabulary: int, texts: pa.Array, known: pa.Table
) -> dict[str, np.ndarray]:
    distinct_tokens, indices, lengths = _tokenize(texts)
    counts = np.zeros(len(distinct_tokens))
    counts[known["key"].to_numpy()] = known["value"].to_numpy()
    log_probs = np.log10((counts + 1) / (tokens + vocabulary + 1))
    starts = np.cumsum(lengths) - lengths
    return {
        "n_tokens": lengths.astype(np.int64),
        "n_known": np.add.reduceat((counts > 0)[indices], starts, dtype=np.int64),
        "train_tokens": np.full(len(texts), tokens, np.int64),
        "base_score": np.add.reduceat(log_probs[indices], starts),
    }
