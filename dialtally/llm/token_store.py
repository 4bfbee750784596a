"""Parquet storage for a tokenized corpus, optimized for selective reads during training.

``tokens/`` contains one file per shard, sorted by ``doc_id``. Token ids are stored in a list column
with dictionary or delta encoding. Small row groups and pages, together with page indexes, let
document lookups and token range reads skip unrelated data. Metadata reads never scan token ids.
``shards/`` records each shard's start offset in the token stream. It is written last, so any store
that can be opened is complete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialtally.llm.frames import estimate_partition_count
from dialtally.llm.tokenizing import ID_TYPE, Encoder
from dialtally.operators.skew import broadcast_if_small

_TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)

# Broadcast threshold. At two numbers per shard, this covers a corpus of a few hundred terabytes.
_SHARD_LIST_BYTES = 256 * 2**20


@dataclass(frozen=True)
class TokenStoreLayout:
    """Token id encoding and target sizes for shards (in input text bytes), row groups and pages."""

    encoding: str = "dictionary"
    shard_bytes: int = 64 * 2**20
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10

    def writer_options(self) -> dict[str, object]:
        """Return Parquet options. The v2 writer delta-encodes integers if the dictionary is off."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"The encoding is dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: Encoder,
        path: str,
        layout: TokenStoreLayout = TokenStoreLayout(),
    ) -> TokenStore:
        """Tokenize the ``text`` column and write the result to a new store.

        A null or empty text is stored as just the end-of-text token, and long texts are not split.
        Null ``doc_id`` values sort first. Rows with duplicate ids are all kept, ordered by text
        hash. Other columns are ignored, and empty input produces an empty store.
        """
        store = cls(documents.sparkSession, path)
        sort_keys = ["doc_id", F.xxhash64("text")]
        (
            documents.select(
                F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
            )
            .repartitionByRange(
                estimate_partition_count(documents, layout.shard_bytes), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(partial(_encode_shard, encoder), _TOKEN_SCHEMA)
            .write.options(**layout.writer_options())
            .parquet(f"{path}/tokens")
        )
        aggregations = [
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
            F.max("n_tokens").alias("longest"),
        ]
        shard_stats = store._files().groupBy("shard").agg(*aggregations)
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        shard_stats.withColumn("shard_start", shard_start).write.parquet(
            f"{path}/shards"
        )
        return store

    def shards(self) -> DataFrame:
        """Return each shard's ``doc_id`` range, document and token counts, and ``shard_start``."""
        return self.spark.read.parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (token stream offset), ``n_tokens`` and ``token_ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed().select("doc_id", "start", "n_tokens", "token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at stream offsets ``[start, stop)``, as one slice per document."""
        shard = F.col("shard")
        offset = F.col("shard_offset")
        shard_start = F.col("shard_start")
        first_shard, last_shard, lower_bound, upper_bound = (
            self.shards()
            .filter((shard_start + F.col("tokens") > start) & (shard_start < stop))
            .agg(
                F.min(shard),
                F.max(shard),
                F.min_by(start - shard_start - F.col("longest"), shard),
                F.max_by(stop - shard_start, shard),
            )
            .first()
        )
        # Unlike a filter on the stream offset, these predicates push down to the page indexes.
        in_bounds = ((shard > first_shard) | (offset > lower_bound)) & (
            (shard < last_shard) | (offset < upper_bound)
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - F.col("start") + 1).cast("int"),
            length.cast("int"),
        )
        overlapping_docs = self._placed().filter(
            shard.between(first_shard, last_shard) & in_bounds & (length > 0)
        )
        return overlapping_docs.select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _placed(self) -> DataFrame:
        shard_starts = broadcast_if_small(
            self.shards().select("shard", "shard_start"), _SHARD_LIST_BYTES
        )
        start = F.col("shard_start") + F.col("shard_offset")
        return self._files().join(shard_starts, "shard").withColumn("start", start)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")


def ids_checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of a token id list, encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().view(ID_TYPE)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            (zlib.crc32(ids[start:end]) for start, end in bounds), pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(token_ids)


def _encode_shard(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch, (ids, offsets) in encoder.encode(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
            }
        )
        tokens_written += len(ids)
