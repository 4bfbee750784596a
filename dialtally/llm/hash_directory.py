"""Directory for extendible hashing (Fagin et al., 1979).

A bucket holds all keys that start with its bit prefix. Its id is a leading 1 followed by that
prefix, so bucket 1 covers every key, and bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_BITS = 62

# Caps the directory, which is sent to every task, at 64 MiB. Buckets at this depth grow unsplit.
MAX_DEPTH = 24


class HashDirectory:
    """Lookup table that maps each key prefix of ``depth`` bits to a bucket id."""

    def __init__(self, buckets: Iterable[int] = (1,)):
        buckets = list(buckets)
        self.depth = max(map(bucket_depth, buckets))
        self.slots = np.zeros(2**self.depth, np.int32)
        for bucket in buckets:
            self._point_to(bucket)

    def split(self, bucket: int) -> tuple[int, int]:
        """Split a bucket in two, first doubling the directory if the bucket has only one slot."""
        if bucket_depth(bucket) == self.depth:
            self.depth += 1
            self.slots = np.repeat(self.slots, 2)
        children = 2 * bucket, 2 * bucket + 1
        for child in children:
            self._point_to(child)
        return children

    def bucket_of(self, key: Column) -> Column:
        """Look up the bucket id for a key."""
        slots = F.from_json(F.lit(json.dumps(self.slots.tolist())), "array<int>")
        return slots[F.shiftright(key, KEY_BITS - self.depth).cast("int")]

    def _point_to(self, bucket: int) -> None:
        suffix_bits = self.depth - bucket_depth(bucket)
        first_slot = (bucket << suffix_bits) - len(self.slots)
        self.slots[first_slot : first_slot + 2**suffix_bits] = bucket


def bucket_depth(bucket: int) -> int:
    """Return a bucket's local depth, which is its prefix length in bits."""
    return bucket.bit_length() - 1


def bucket_for_key(depth: int, key: Column) -> Column:
    """Return the bucket id a key would have at the given depth."""
    return F.shiftright(key, KEY_BITS - depth) + 2**depth
