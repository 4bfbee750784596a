"""Exact shingle sets for one-to-many text comparison.

Words and shingles are dictionary-encoded by their bytes, so hash collisions cannot affect counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from dialtally.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# Pads the single shingle of a text that is shorter than the shingle size.
_NO_WORD = -1


class ShingleSets:
    """The distinct word shingles of each text, with ASCII letters lowercased.

    A text with fewer than ``shingle_words`` words has one shingle. A null or blank text has none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        rows, shingle_ids = _encode_shingles(split_words(texts), shingle_words)
        self._marked = np.zeros(shingle_ids.max(initial=0) + 1, bool)
        packed_keys = np.sort(rows * len(self._marked) + shingle_ids)
        distinct_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        rows, self._shingles = np.divmod(distinct_keys, len(self._marked))
        self.sizes = np.bincount(rows, minlength=len(texts))
        self._offsets = lengths_to_offsets(self.sizes)

    def overlaps(self, row: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes between ``row`` and each of ``others``."""
        row_shingles = self._shingles[self._offsets[row] : self._offsets[row + 1]]
        sizes = self.sizes[others]
        self._marked[row_shingles] = True
        matches = np.flatnonzero(
            self._marked[self._shingles[concat_ranges(self._offsets[others], sizes)]]
        )
        self._marked[row_shingles] = False
        intersection_sizes = np.diff(
            np.searchsorted(matches, lengths_to_offsets(sizes))
        )
        return intersection_sizes, len(row_shingles) + sizes - intersection_sizes


def _encode_shingles(
    words: pa.ListArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's source row index and an id shared only by identical shingles."""
    word_ids = words.values.cast(pa.binary()).dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    shingles = np.empty((len(starts), shingle_words), np.int32)
    for i in range(shingle_words):
        indices = starts + i
        shingles[:, i] = np.where(
            indices < ends, word_ids.take(indices, mode="clip"), _NO_WORD
        )
    packed = to_binary_array(
        shingles.ravel(), np.arange(len(shingles) + 1) * shingle_words
    )
    return (
        np.repeat(np.arange(len(words)), counts),
        packed.dictionary_encode().indices.to_numpy(),
    )
