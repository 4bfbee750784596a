"""Score texts against model tables that are too large to broadcast.

Documents are partitioned into blocks of bounded size. Each block requests the distinct keys in its
texts once, the requests are joined with the model, and the block is scored using the lookup
results. Even a hot key therefore costs only one row per block, and tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from dialtally.llm.frames import estimate_partition_count, spread
from dialtally.llm.texts import slice_texts

BLOCK_BYTES = 24 * 2**20

# Counts are pre-aggregated over this many bytes of text before the shuffle.
_COUNTING_SLICE_BYTES = 36 * 2**20


class Scorer(NamedTuple):
    """Scoring callbacks for a model. ``ask`` and ``score`` get the same texts in the same order.

    ``answer`` resolves the lookup requests to rows of ``block``, ``key``, ``seen`` and ``value``.
    """

    ask: Callable[[pa.Array], pa.Table]
    question_schema: str
    answer: Callable[[DataFrame], DataFrame]
    score: Callable[[pa.Array, pa.Table], dict[str, object]]
    score_schema: str


def count_keys(
    documents: DataFrame,
    count_fn: Callable[[pa.Array], pa.RecordBatch],
    key: str,
    key_type: str,
) -> DataFrame:
    """Apply ``count_fn`` to slices of the texts and sum the resulting ``count`` per key."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(count_fn, slice_texts(batch["text"], _COUNTING_SLICE_BYTES))

    counts = documents.select("text").mapInArrow(
        count_batches, f"{key} {key_type}, count long"
    )
    return counts.groupBy(key).agg(F.sum("count").alias("count"))


def score_documents(
    documents: DataFrame, scorers: Sequence[Scorer], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and every scorer's output columns for each input row.

    Each row is scored in full and independently, even if its id is duplicated or null. Null text
    is treated as empty. Other columns are ignored, and empty input yields empty output.
    """
    n_blocks = estimate_partition_count(documents, block_bytes)
    texts = documents.select(
        spread(n_blocks, "doc_id", "text").alias("block"), "doc_id", "text"
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).repartitionById(n_blocks, "block").groupBy("block")

    def look_up_keys(scorer_id: int, scorer: Scorer) -> DataFrame:
        schema = f"block int, {scorer.question_schema}"
        results = scorer.answer(
            group_by_block(texts).applyInArrow(
                _make_block_request_fn(scorer.ask), schema
            )
        )
        return results.select(
            "block", F.lit(scorer_id).alias("scorer"), "key", "seen", "value"
        )

    lookups = reduce(DataFrame.union, starmap(look_up_keys, enumerate(scorers)))
    score_fns = [scorer.score for scorer in scorers]

    def score_block(rows: pa.Table, block_lookups: pa.Table) -> pa.Table:
        rows = rows.sort_by("text")
        columns = {"doc_id": rows["doc_id"]}
        for scorer_id, score_fn in enumerate(score_fns):
            scorer_lookups = block_lookups.filter(
                pc.equal(block_lookups["scorer"], scorer_id)
            )
            columns |= score_fn(rows["text"].combine_chunks(), scorer_lookups)
        return pa.table(columns)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(
        [f"doc_id {id_type}", *(scorer.score_schema for scorer in scorers)]
    )
    return (
        group_by_block(texts)
        .cogroup(group_by_block(lookups))
        .applyInArrow(score_block, schema)
    )


def _make_block_request_fn(
    request_fn: Callable[[pa.Array], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    def build_block_requests(rows: pa.Table) -> pa.Table:
        requests = request_fn(rows.sort_by("text")["text"].combine_chunks())
        return requests.add_column(
            0, "block", pa.repeat(rows["block"][0], len(requests))
        )

    return build_block_requests
