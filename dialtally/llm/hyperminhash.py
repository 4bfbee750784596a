"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Shingle hashes are partitioned into buckets, and each bucket stores its minimum hash in
floating-point form: a leading-zero count and a few mantissa bits, two bytes instead of eight.
Densification (Shrivastava, 2017) fills each empty bucket with another bucket's register, so that
short texts don't all collide on empty bands. Densified registers are flagged and excluded from
estimates.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from dialtally.llm.texts import split_words, text_udf

BUCKET_BITS = 8
ZERO_COUNT_BITS = 5
MANTISSA_BITS = 10
BUCKETS = 2**BUCKET_BITS
REGISTER = np.dtype("<u2")
DENSIFIED_FLAG = 1 << (ZERO_COUNT_BITS + MANTISSA_BITS)

_MAX_ZEROS = 2**ZERO_COUNT_BITS - 1

# Number of hash bits after the bucket index that a double represents exactly.
_FRACTION_BITS = 52

# Odd multiplier for bit mixing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each empty bucket (column) copies from the non-empty bucket (row) with the lowest rank value.
_DENSIFICATION_RANKS = np.argsort(
    np.random.RandomState(0).random_sample((BUCKETS, BUCKETS)), axis=0
).astype(np.uint8)


def sketch(text: Column | str, shingle_words: int) -> Column:
    """Return a text's ``n_shingles``, plus its ``digest`` and ``registers`` if it has shingles."""
    schema = "n_shingles long, digest binary, registers binary"
    return text_udf(lambda texts: sketch_texts(texts, shingle_words), schema)(text)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts)
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    bounds = pairwise(words.offsets.to_pylist())
    return [_shingle_hashes(hashes[start:end], shingle_words) for start, end in bounds]


def sketch_texts(texts: pa.Array, shingle_words: int) -> pa.StructArray:
    """Compute the ``sketch`` struct for each text in an Arrow array."""
    hash_sets = shingle_sets(texts, shingle_words)
    digests = (xxh3_128_digest(hashes) if len(hashes) else None for hashes in hash_sets)
    registers = (
        compute_registers(hashes).tobytes() if len(hashes) else None
        for hashes in hash_sets
    )
    columns = {
        "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "registers": pa.array(registers, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute sketch registers from a non-empty array of 64-bit hashes in ascending order."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.intp)
    is_first = np.concatenate([[True], buckets[1:] != buckets[:-1]])
    occupied = buckets[is_first]
    min_hashes = (hashes[is_first] << BUCKET_BITS >> (64 - _FRACTION_BITS)) | 1
    mantissa, exponent = np.frexp(min_hashes / 2**_FRACTION_BITS)
    zeros = np.minimum(-exponent, _MAX_ZEROS)
    encoded = zeros << MANTISSA_BITS | ((2 * mantissa - 1) * 2**MANTISSA_BITS).astype(
        np.int32
    )
    registers = encoded[_DENSIFICATION_RANKS[occupied].argmin(axis=0)] | DENSIFIED_FLAG
    registers[occupied] = encoded
    return registers.astype(REGISTER)


@cache
def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate <= ``miss_rate`` at the threshold."""
    widths = range(1, BUCKETS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= miss_rate),
        default=1,
    )


def band_keys(registers: Column | str, width: int) -> Column:
    """Return one hash key per LSH band. Sketches that match on a whole band share its key."""
    size = width * REGISTER.itemsize
    starts = range(1, BUCKETS // width * size, size)
    return F.array(
        *(F.xxhash64(F.lit(pos), F.substring(registers, pos, size)) for pos in starts)
    )


def band_codes(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash the bands of a matrix with one sketch per row. NumPy counterpart of ``band_keys``."""
    bands = registers[:, : BUCKETS // width * width].reshape(len(registers), -1, width)
    return bands.astype(np.uint64) @ np.cumprod(np.full(width, _HASH_MULTIPLIER))


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's Jaccard estimates against several others, and the bucket count for each."""
    is_occupied = registers < DENSIFIED_FLAG
    matches = ((other_registers == registers) & is_occupied).sum(axis=1)
    bucket_counts = ((other_registers < DENSIFIED_FLAG) | is_occupied).sum(axis=1)
    return (
        matches - expected_collisions(size, other_sizes)
    ) / bucket_counts, bucket_counts


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate register collisions caused by truncation for disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. For each leading-zero
    count, the probability that two minima share a mantissa is their joint density over that range
    times the width of a mantissa step.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    tail_probs = np.exp(-(rate + other_rates) * lower_bounds)
    density = rate * other_rates / (rate + other_rates) * (tail_probs - tail_probs**2)
    return BUCKETS * density @ lower_bounds / 2**MANTISSA_BITS


def _shingle_hashes(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. A short, non-empty text has one shingle."""
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_words + 1, 1)
    hashes = np.zeros(num_shingles, np.uint64)
    for i in range(min(shingle_words, len(word_hashes))):
        hashes = (
            hashes ^ hashes >> 32 ^ word_hashes[i : i + num_shingles]
        ) * _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
