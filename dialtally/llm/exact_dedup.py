"""Exact deduplication backed by an extendible hash index on shared storage.

The index holds one entry per distinct text: the canonical row and its occurrence count. Entries
are assigned to size-bounded buckets by a hash of their text. Adding documents splits any bucket
that overflows and rewrites only the affected buckets. Each bucket's task scans its entries in key
order and compares texts with the same key byte for byte, so a hash collision never merges
different texts. Duplicates are combined map-side before the shuffle, so even a heavily repeated
text shuffles at most one row per input partition.

Most texts have a unique key and need no comparison. They skip the shuffle: the task that reads
them writes them to a staging folder under ``shelves/``, and their entry stores only a pointer.
Once a second row has the same key, the text moves permanently into its bucket and the staged row
is ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtally.llm.frames import text_bytes, text_or_empty
from dialtally.llm.hash_directory import (
    KEY_BITS,
    MAX_DEPTH,
    HashDirectory,
    bucket_for_key,
    bucket_depth,
)
from dialtally.storage import folders
from dialtally.storage.manifests import add_manifest, read_latest_manifest

# Number of additional key bits resolved by each pass that measures bucket sizes.
_BITS_PER_MEASUREMENT = 6

# Cap each key's size at 1/N of a bucket, since splitting cannot shrink a single large text.
_LEAST_KEYS_PER_BUCKET = 16

# Texts sharing a key prefix of this length leave staging together. They always share a bucket.
_PREFIX_BITS = MAX_DEPTH + 1

# The staging write dominates the cost of an insert, so use a fast compression level.
_SHELF_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


class TextIndex:
    """Deduplication index stored at ``path``. Supports a single writer, and commits are atomic.

    Texts are compared by their bytes, with null treated as the empty string. Among duplicates, the
    row with the largest ``doc_id`` is kept; null ids rank lowest, and the other columns break ties.
    ``key_bits`` is the hash key length and is fixed by the first call to ``add``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 64 * 2**20,
        key_bits: int = KEY_BITS,
    ):
        self.spark = spark
        self.path = path
        self.bucket_bytes = bucket_bytes
        self._manifest = read_latest_manifest(spark, path)
        self.key_bits = self._manifest["key_bits"] if self._manifest else key_bits

    def add(self, documents: DataFrame) -> TextIndex:
        """Insert all rows. Every call must use the same columns; empty input adds nothing.

        ``documents`` is evaluated several times, so it must be deterministic.
        """
        buckets = self.bucket_folders()
        directory = HashDirectory(buckets)
        new_entries = self._entries_of(documents)
        folder_name = folders.generate_unique_name()
        generation_dir = f"buckets/{folder_name}"
        staging_dir = f"shelves/{folder_name}"
        with ExitStack() as stack:
            sizes = stack.enter_context(
                folders.materialize_temp_table(self._sizes(new_entries))
            )
            bucket_ids = sizes.select(directory.bucket_of(F.col("key"))).distinct()
            affected = [bucket for (bucket,) in bucket_ids.collect()]
            existing = self._read(
                new_entries.schema, [buckets.pop(bucket) for bucket in affected]
            )
            key_stats = _summarize_keys(
                sizes.union(self._sizes(existing, settled=~_has_storage_location()))
            )
            key_stats = stack.enter_context(folders.materialize_temp_table(key_stats))
            bucket_sizes = self._make_room(directory, affected, key_stats)

            colliding_keys = key_stats.filter("contested")
            colliding_entries, unique_entries = _split_by_key_prefix(
                new_entries, colliding_keys
            )
            entries = (
                _deduplicate_partitions(colliding_entries)
                .unionByName(self._recall(existing, colliding_keys))
                .unionByName(
                    self._shelve(unique_entries, staging_dir), allowMissingColumns=True
                )
            )
            bucket = directory.bucket_of(F.col("key"))
            digest = F.coalesce("text_sha256", _text_digest())
            (
                _deduplicate_partitions(
                    entries.repartitionById(max(len(bucket_sizes), 1), bucket)
                )
                .withColumns({"text_sha256": digest, "bucket": bucket})
                .write.partitionBy("bucket")
                .parquet(f"{self.path}/{generation_dir}", compression="zstd")
            )
        for bucket_id, size in bucket_sizes.items():
            buckets[bucket_id] = (
                f"{generation_dir}/bucket={bucket_id}" if size else None
            )
        manifest = {
            "key_bits": self.key_bits,
            "columns": documents.columns,
            "schema": new_entries.schema.jsonValue(),
            "buckets": buckets,
            "shelves": [*self._shelves(), staging_dir],
        }
        add_manifest(self.spark, self.path, manifest, self._manifest)
        self._manifest = read_latest_manifest(self.spark, self.path)
        return self

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

        Repeated rows all count toward ``group_size``, and all are ``kept`` if their id is the
        canonical one. A text missing from the index has a null ``keep_id`` and a ``group_size``
        of 0. Other columns are ignored.
        """
        keep_id = F.coalesce("row.doc_id", "shelved.doc_id").alias("keep_id")
        groups = self._entries().select("text_sha256", keep_id, "copies")
        digests = documents.select("doc_id", _text_digest().alias("text_sha256"))
        return digests.join(groups, "text_sha256", "left").select(
            "doc_id",
            "keep_id",
            F.coalesce("copies", F.lit(0)).alias("group_size"),
            (F.col("copies").isNotNull() & F.equal_null("doc_id", "keep_id")).alias(
                "kept"
            ),
            "text_sha256",
        )

    def documents(self) -> DataFrame:
        """Return the canonical row for each distinct text, with its original columns."""
        names = self._state()["columns"]
        columns = (
            name if name == "text" else F.col("row")[name].alias(name) for name in names
        )
        bucketed = self._entries().filter(~_has_storage_location())
        _, staged = _split_by_key_prefix(
            self._read(bucketed.schema, self._shelves()), bucketed
        )
        return bucketed.union(staged).select(*columns)

    def bucket_folders(self) -> dict[int, str | None]:
        """Map each bucket to its folder relative to the index path, or to None if it is empty."""
        buckets = self._manifest["buckets"] if self._manifest else {1: None}
        return {int(bucket): folder for bucket, folder in buckets.items()}

    def _state(self) -> dict[str, Any]:
        if self._manifest is None:
            raise FileNotFoundError(
                f"Nothing has been added to an index at {self.path}"
            )
        return self._manifest

    def _shelves(self) -> list[str]:
        return (self._manifest or {}).get("shelves", [])

    def _entries(self) -> DataFrame:
        schema = StructType.fromJson(self._state()["schema"])
        entries = self._read(schema, list(self.bucket_folders().values()))
        return entries if self._shelves() else _with_null_location(entries)

    def _read(self, schema: StructType, names: list[str | None]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in names if name]
        return self.spark.read.schema(schema).parquet(*paths)

    def _entries_of(self, documents: DataFrame) -> DataFrame:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(text_or_empty()), 64 - self.key_bits
        )
        entries = documents.select(
            F.shiftleft(hash_bits, KEY_BITS - self.key_bits).alias("key"),
            "text",
            F.struct("*").dropFields("text").alias("row"),
            F.lit(1).cast("long").alias("copies"),
            F.lit(None).cast("string").alias("text_sha256"),
        )
        return _with_null_location(entries)

    def _sizes(self, entries: DataFrame, settled: Column | bool = False) -> DataFrame:
        """Return each entry's key, capped text size and whether the text is already in a bucket."""
        max_key_bytes = -(-self.bucket_bytes // _LEAST_KEYS_PER_BUCKET)
        size = F.least(F.coalesce("shelved.bytes", text_bytes()), F.lit(max_key_bytes))
        return entries.select(
            "key", size.alias("bytes"), F.lit(settled).alias("settled")
        )

    def _shelve(self, entries: DataFrame, staging_dir: str) -> DataFrame:
        """Write rows to a new staging folder without a shuffle and return pointer entries."""
        rows = entries.drop("shelved").withColumns(
            {"text_sha256": _text_digest(), "bytes": text_bytes()}
        )
        rows.write.options(**_SHELF_OPTIONS).parquet(f"{self.path}/{staging_dir}")
        location = _storage_location(
            F.concat(F.lit(f"{staging_dir}/"), "_metadata.file_name"), F.col("bytes")
        )
        staged = self._read(rows.schema, [staging_dir])
        return staged.select("key", "copies", "text_sha256", location.alias("shelved"))

    def _recall(self, existing: DataFrame, colliding_keys: DataFrame) -> DataFrame:
        """Return the existing entries, replacing pointers with staged rows for colliding keys."""
        if not self._shelves():
            return existing
        to_load, still_staged = _split_by_key_prefix(
            existing.filter(_has_storage_location()), colliding_keys
        )
        files = [
            file for (file,) in to_load.select("shelved.file").distinct().collect()
        ]
        loaded, _ = _split_by_key_prefix(self._read(existing.schema, files), to_load)
        return (
            existing.filter(~_has_storage_location()).union(still_staged).union(loaded)
        )

    def _make_room(
        self, directory: HashDirectory, buckets: list[int], key_sizes: DataFrame
    ) -> dict[int, int]:
        """Split oversized buckets up to the depth limit and return bytes per resulting bucket."""
        bucket_sizes = {}
        while buckets:
            depth = min(
                directory.depth + _BITS_PER_MEASUREMENT, MAX_DEPTH, self.key_bits
            )
            bytes_by_prefix: Counter[int] = Counter()
            leaf_sizes = key_sizes.groupBy(bucket_for_key(depth, F.col("key"))).sum(
                "bytes"
            )
            for leaf, size in leaf_sizes.collect():
                bytes_by_prefix.update(
                    {leaf >> shift: size for shift in range(depth + 1)}
                )
            pending, buckets = buckets, []
            while pending:
                bucket = pending.pop()
                at_max_depth = bucket_depth(bucket) == min(MAX_DEPTH, self.key_bits)
                if bytes_by_prefix[bucket] <= self.bucket_bytes or at_max_depth:
                    bucket_sizes[bucket] = bytes_by_prefix[bucket]
                elif bucket_depth(bucket) < depth:
                    pending += directory.split(bucket)
                else:
                    buckets.append(bucket)
        return bucket_sizes


def _text_digest() -> Column:
    return F.sha2(text_or_empty(), 256)


def _storage_location(file: Column, size: Column) -> Column:
    """Build the pointer to a staged row: its file, size and ``doc_id``."""
    return F.struct(
        file.alias("file"), size.alias("bytes"), F.col("row.doc_id").alias("doc_id")
    )


def _with_null_location(entries: DataFrame) -> DataFrame:
    null_location = F.when(F.lit(False), _storage_location(F.lit(""), text_bytes()))
    return entries.withColumn("shelved", null_location)


def _has_storage_location() -> Column:
    return F.col("shelved.file").isNotNull()


def _summarize_keys(sizes: DataFrame) -> DataFrame:
    """Return each key's ``bytes`` and a ``contested`` flag, set if its texts cannot be staged."""
    needs_bucket = (F.count("*") > 1) | F.bool_or("settled")
    return sizes.groupBy("key").agg(
        F.max("bytes").alias("bytes"), needs_bucket.alias("contested")
    )


def _split_by_key_prefix(
    entries: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those whose key prefix matches one of ``keys`` and the rest.

    To avoid shuffling the entries, the prefixes are broadcast as a bitmap of at most 2**19 words,
    regardless of the number of keys. A denser bitmap only sends more texts to their buckets.
    """
    prefix = F.shiftright("key", KEY_BITS - _PREFIX_BITS)
    word_index = F.shiftright(prefix, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (prefix % 64).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = entries.join(F.broadcast(bitmap), word_index == F.col("word"), "left")
    is_set = F.coalesce(F.col("bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    return joined.filter(is_set).drop("word", "bits"), joined.filter(~is_set).drop(
        "word", "bits"
    )


def _deduplicate_partitions(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by text within each partition."""
    sort_order = [F.desc_nulls_last("row.doc_id"), F.isnull("text"), F.to_json("row")]
    return entries.sortWithinPartitions("key", *sort_order).mapInArrow(
        _merge_sorted_batches, entries.schema
    )


def _merge_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate key-sorted batches, carrying the last key's entries over to the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        merged = _merge_hash_chains(pa.concat_batches([*carryover, batch]))
        keys = merged["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        yield merged.slice(0, last_key_start)
        carryover = [merged.slice(last_key_start)]
    yield from carryover


def _merge_hash_chains(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Keep the first entry for each key and text, summing ``copies`` across its duplicates."""
    keys = entries["key"].to_numpy()
    texts = entries["text"].fill_null("")
    copies = entries["copies"].to_numpy().copy()
    keep_mask = np.concatenate([[True], keys[1:] != keys[:-1]])
    chain: list[int] = []
    for row in np.flatnonzero(~keep_mask).tolist():
        if not chain or keys[chain[0]] != keys[row]:
            chain = [row - 1]
        canonical_row = next((i for i in chain if texts[i].equals(texts[row])), None)
        if canonical_row is None:
            chain.append(row)
            keep_mask[row] = True
        else:
            copies[canonical_row] += copies[row]
    index = entries.schema.get_field_index("copies")
    return entries.set_column(index, entries.field(index), pa.array(copies)).filter(
        keep_mask
    )
