"""A partitioned Parquet table with exactly-once batch appends and partition overwrites."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtally.small_tables import empty_table
from dialtally.storage import folders
from dialtally.storage.manifests import add_manifest, read_latest_manifest

PARTITION = "partition"

# Number of folders at one level that are compacted into a single folder at the next. After n
# appends, a partition has fewer than this many folders at each of log(n) levels, and each row has
# been rewritten once per level.
FOLDERS_PER_LEVEL = 8

Resolver = Callable[[DataFrame], DataFrame]
"""Reduces rows to one version per key. Resolving a subset first must not change the result."""


class BatchId(NamedTuple):
    """The idempotency key of a write: replaying a committed batch is a no-op.

    Independent loads use different names. A stream keeps one ``name`` and increments ``number``.
    """

    name: str
    number: int = 0


class VersionedTable:
    """A table at ``path``, partitioned by a non-null integer (``period`` by default).

    Each commit writes its rows to a new folder and then adds a manifest. Replaced folders are
    removed from the table but stay on storage for in-flight readers. When a partition has rows
    from several commits, ``resolve`` merges them into the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
        resolve: Resolver = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = F.col("period") if partition is None else partition
        self.resolve = resolve

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the given partitions."""
        parts = _list_parts(self._state(), partitions)
        needs_merge = len(parts) > len({part.key for part in parts})
        return self.resolve(self._read(parts)) if needs_merge else self._read(parts)

    def has_applied(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return _is_batch_committed(self._state(), batch)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df``, which must already be resolved, and compact stored parts as needed."""
        self.replace((), df, batch)
        while to_compact := _select_parts_to_compact(manifest := self._state()):
            compacted_df = self.resolve(self._read(to_compact))
            self._commit(
                manifest, to_compact, compacted_df, level=to_compact[0].level + 1
            )

    def replace(
        self, partitions: Collection[int], df: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Drop the given partitions and add ``df`` in a single commit."""
        manifest = self._state()
        if not _is_batch_committed(manifest, batch):
            self._commit(manifest, _list_parts(manifest, partitions), df, batch)

    def merge(self, changes: DataFrame, batch: BatchId | None = None) -> None:
        """Merge ``changes`` by rewriting the affected partitions, avoiding a merge on read."""
        manifest = self._state()
        if _is_batch_committed(manifest, batch):
            return
        with folders.materialize_temp_table(changes) as staged:
            affected_keys = {
                key for (key,) in staged.select(self.partition).distinct().collect()
            }
            parts = _list_parts(manifest, affected_keys)
            self._commit(
                manifest,
                parts,
                self.resolve(self._read(parts).unionByName(staged)),
                batch,
            )

    def live_folders(self) -> set[str]:
        """Return the folders holding the current rows. Cleanup may expire all others in data/."""
        return set(map(self._folder, _list_parts(self._state())))

    def _state(self) -> dict[str, Any]:
        empty_manifest = {"version": 0, "partitions": {}, "batches": {}}
        return read_latest_manifest(self.spark, self.path) or empty_manifest

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/data/{part.name}/{PARTITION}={part.key}"

    def _read(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, parts))

    def _commit(
        self,
        manifest: dict[str, Any],
        replaced_parts: list[_Part],
        df: DataFrame,
        batch: BatchId | None = None,
        level: int = 0,
    ) -> None:
        name = f"{folders.generate_unique_name()}-{level}"
        folder = f"{self.path}/data/{name}"
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_df.withColumn(PARTITION, self.partition).write.partitionBy(
            PARTITION
        ).parquet(folder)

        partitions = defaultdict(list)
        for part in sorted(set(_list_parts(manifest)) - set(replaced_parts)):
            partitions[part.key].append(part.name)
        for entry in folders.list_names(self.spark, folder):
            column, _, key = entry.partition("=")
            if column == PARTITION:
                partitions[int(key)].append(name)
        batches = manifest["batches"] | ({batch.name: batch.number} if batch else {})
        add_manifest(
            self.spark,
            self.path,
            {"partitions": partitions, "batches": batches},
            manifest,
        )


class _Part(NamedTuple):
    """The data written to one partition by one commit."""

    key: int
    name: str

    @property
    def level(self) -> int:
        return int(self.name.partition("-")[2] or 0)


def _list_parts(
    manifest: dict[str, Any], partitions: Collection[int] | None = None
) -> list[_Part]:
    return [
        _Part(int(key), name)
        for key, names in manifest["partitions"].items()
        if partitions is None or int(key) in partitions
        for name in names
    ]


def _select_parts_to_compact(manifest: dict[str, Any]) -> list[_Part]:
    """Return the next parts to compact, all from the same level."""
    parts = _list_parts(manifest)
    part_counts = Counter((part.key, part.level) for part in parts)
    candidates = [
        part for part in parts if part_counts[part.key, part.level] >= FOLDERS_PER_LEVEL
    ]
    return [part for part in candidates if part.level == candidates[0].level]


def _is_batch_committed(manifest: dict[str, Any], batch: BatchId | None) -> bool:
    return batch is not None and manifest["batches"].get(batch.name, -1) >= batch.number
