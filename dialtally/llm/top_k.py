"""Exact top-k search by integer inner product.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard (see ``impact_index``) and runs one block of queries. Per-shard results are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.llm.frames import spread
from dialtally.llm.impact_index import ImpactIndex
from dialtally.storage.folders import checkpoint

_MAX_TASKS = 2**16
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically largest vector. Other columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.transform(embedding, lambda x: F.floor(x * scale))).alias("vector")
        )
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    part_components: int = 2**19,
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format produced by ``quantize_embeddings``. Ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates returns all of them. Shorter vectors
    are zero-padded, and scores saturate at the limits of a long. If either input is empty, so is
    the result. Each shard and block holds about ``part_components`` vector components.
    """
    vectors, num_shards = _assign_partitions(vectors, "shard", part_components)
    queries, num_blocks = _assign_partitions(queries, "block", part_components)

    def replicate_and_group(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        cell = (F.col("shard") * num_blocks + F.col("block")).alias("cell")
        # Each (shard, block) cell is small but CPU-heavy, so don't size partitions by bytes.
        num_tasks = min(num_shards * num_blocks, _MAX_TASKS)
        return (
            replicated.select(cell, "vec_id", "vector")
            .repartitionById(num_tasks, "cell")
            .groupBy("cell")
        )

    candidates = (
        replicate_and_group(vectors, "block", num_blocks)
        .cogroup(replicate_and_group(queries, "shard", num_shards))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, exclude_self),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, part_components: int
) -> tuple[DataFrame, int]:
    vectors = checkpoint(vectors.select("vec_id", "vector"))
    [total_components] = vectors.agg(F.sum(F.size("vector") + 1)).first()
    num_partitions = -(-(total_components or 1) // part_components)
    return (
        vectors.withColumn(partition_col, spread(num_partitions, "vec_id")),
        num_partitions,
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_SCHEMA.empty_table()
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim))
    query_ids = block["vec_id"].to_numpy()
    ids, scores = zip(
        *(
            index.search(query, k, query_id if exclude_self else None)
            for query_id, query in zip(query_ids, _to_matrix(block["vector"], dim))
        )
    )
    result_query_ids = np.repeat(query_ids, [len(matches) for matches in ids])
    return pa.table(
        [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
