"""Reading texts inside a task: slices of bounded size, raw bytes and words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 * 2**20


def text_udf(
    compute: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column | str], Column]:
    """A column function that hands ``compute`` a slice of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(part) for part in slice_texts(texts)])

    return F.arrow_udf(apply, data_type)


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[pa.Array]:
    """Even, consecutive slices, none larger than ``slice_bytes`` and one more text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    count = int(offsets[-1]) // slice_bytes + 1
    inner = np.searchsorted(offsets, np.arange(1, count) * (offsets[-1] / count))
    borders = sorted({0, *inner.tolist(), len(texts)})
    return [texts[start:end] for start, end in pairwise(borders)] or [texts]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of a task, cut as ``slices`` cuts their ``text``."""
    for batch in batches:
        for texts in slice_texts(batch["text"], slice_bytes):
            yield batch.slice(0, len(texts))
            batch = batch.slice(len(texts))
        # Arrow keeps freed memory for reuse, and a worker outlives its task.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's words, with A-Z in lower case. A null or blank text has none."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values' bytes end to end, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of ``numbers`` as binary values, cut at offsets that count numbers."""
    ends = (offsets * numbers.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
