"""Count private shingles (those unique to one text) to get an upper bound on similarity.

Shingles are deduplicated within each batch before the shuffle and packed into one list per hash
partition. Even a shingle that occurs in every text therefore adds only one entry per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.llm.hyperminhash import shingle_sets
from dialtally.llm.texts import lengths_to_offsets, slice_batches

RANGE_SHINGLES = 4_000_000

# Sentinel owner for shingles that occur in more than one text.
_SHARED_OWNER = -1


def count_private_shingles(
    texts: DataFrame, shingle_words: int, max_shingles: int
) -> DataFrame:
    """Count the ``private`` shingles in ``text`` per ``node``, omitting nodes that have none.

    ``max_shingles`` is an upper bound on the total shingle count, used only to size tasks.
    """
    num_partitions = max_shingles // RANGE_SHINGLES + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            nodes = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
            hashes, owners = _merge_shingle_owners(
                np.concatenate(sets).view(np.int64), nodes
            )
            order = np.argsort(hashes % num_partitions, kind="stable")
            partition_ids, sizes = np.unique(
                hashes % num_partitions, return_counts=True
            )
            offsets = lengths_to_offsets(sizes)
            lists = (
                pa.ListArray.from_arrays(offsets, values[order])
                for values in (hashes, owners)
            )
            yield pa.record_batch(
                [partition_ids, *lists], names=["range", "hashes", "owners"]
            )

    return (
        texts.select("node", "text")
        .mapInArrow(
            partition_shingles, "range long, hashes array<long>, owners array<long>"
        )
        .groupBy("range")
        .applyInArrow(_count_private_by_node, "node long, private long")
        .groupBy("node")
        .agg(F.sum("private").alias("private"))
    )


def _count_private_by_node(lists: pa.Table) -> pa.Table:
    _, owners = _merge_shingle_owners(
        *(pc.list_flatten(lists[name]).to_numpy() for name in ("hashes", "owners"))
    )
    nodes, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
    return pa.table({"node": nodes, "private": counts})


def _merge_shingle_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return unique_hashes, np.where(counts == 1, owners[first_indices], _SHARED_OWNER)
