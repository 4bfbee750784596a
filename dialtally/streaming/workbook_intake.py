"""Streaming ingestion and deduplication of workbooks from a watched folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.session import cache_tables
from dialtally.sources import workbook_files, workbooks
from dialtally.storage.folders import materialize_temp_table
from dialtally.storage.stored_table import BatchId, VersionedTable
from dialtally.streaming.job import (
    FILES_PER_BATCH,
    StreamJob,
    create_file_stream_reader,
)

DELIVERY = ["source", "digest"]

# Placeholder source for files in the inbox root.
NO_SOURCE = ""

# Broadcasts go through the driver, so use a shuffle join above this many keys.
MOST_BROADCAST_KEYS = FILES_PER_BATCH

SCHEMAS = {
    "cells": "row_no int, col_no int, header string, cell_text string",
    "quarantine": "path string, status string, reason string, content binary",
    "receipts": "path string, status string, data_rows bigint",
}


class WorkbookIngestionStream(StreamJob):
    """Ingests workbooks. Files with the same source and SHA-256 digest count as one delivery.

    Writes three append-only tables keyed by source and digest: ``cells`` for loaded deliveries,
    ``quarantine`` for the rest, and ``receipts`` with one row per file. Receipts are written last,
    so a retried batch identifies the same deliveries as new. Files must arrive by atomic rename.

    A normal-sized batch broadcasts its keys, so neither file contents nor stored keys are shuffled.
    Larger batches use a sort-merge join, with file contents partitioned by path.
    """

    def table(self, name: str) -> VersionedTable:
        """Return the ``cells``, ``quarantine`` or ``receipts`` table."""
        schema = f"source string, digest string, {SCHEMAS[name]}"
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition=F.lit(0)
        )

    def start(
        self, inbox: str, files_per_batch: int = FILES_PER_BATCH
    ) -> list[StreamingQuery]:
        """Start or resume watching ``<inbox>/<source>/`` and its subfolders."""
        reader = create_file_stream_reader(self.spark, files_per_batch)
        files = reader.load(inbox, "binaryFile", workbook_files.FILE_SCHEMA)
        ingest = partial(self._ingest, inbox)
        return [self._run_batches(workbook_files.located(files, inbox), ingest)]

    def result(self) -> DataFrame:
        """Return each delivery's minimum file id, source, status, file count and data row count."""
        receipts = self.table("receipts").read()
        return (
            workbook_files.with_file_ids(receipts, receipts)
            .groupBy(*DELIVERY)
            .agg(
                F.min("file_id").alias("file_id"),
                F.max("status").alias("status"),
                F.count("*").alias("copies"),
                F.max("data_rows").alias("data_rows"),
            )
            .select("file_id", "source", "status", "copies", "data_rows")
        )

    def _ingest(self, inbox: str, files: DataFrame, batch: BatchId) -> None:
        receipts = self.table("receipts")
        if receipts.has_applied(batch):
            return
        known_empty = receipts.read().filter(F.col("digest") == F.sha2(F.lit(b""), 256))
        new_empty = workbook_files.empty_files(self.spark, inbox).join(
            known_empty, "path", "left_anti"
        )
        files = (
            workbook_files.bundled(files).union(new_empty).fillna({"source": NO_SOURCE})
        )
        digests = files.select("path", "source", F.sha2("content", 256).alias("digest"))
        with materialize_temp_table(digests) as file_digests:
            deliveries = file_digests.groupBy(*DELIVERY).agg(
                F.min("path").alias("path")
            )
            join_hint = (
                "broadcast" if file_digests.count() <= MOST_BROADCAST_KEYS else "merge"
            )
            with materialize_temp_table(
                _filter_new_deliveries(receipts, deliveries, join_hint)
            ) as new_deliveries:
                new_files = files.join(
                    new_deliveries.hint(join_hint), ["path", "source"]
                )
                self._store(file_digests, new_files, batch, join_hint)

    def _store(
        self,
        file_digests: DataFrame,
        new_files: DataFrame,
        batch: BatchId,
        join_hint: str,
    ) -> None:
        quarantine = self.table("quarantine")
        sheets = workbooks.read_sheets(new_files)
        load_results = sheets.groupBy(*DELIVERY, "path", "status", "reason").agg(
            F.sum(F.size("cells")).alias("data_rows")
        )
        with cache_tables(sheets), materialize_temp_table(load_results) as load_results:
            self.table("cells").append(workbooks.cells(sheets, *DELIVERY), batch)
            failures = load_results.filter(F.col("status") != workbooks.LOADED)
            new_failures = _filter_new_deliveries(quarantine, failures, join_hint)
            if not new_failures.isEmpty():
                quarantine.append(
                    new_files.join(new_failures.hint(join_hint), [*DELIVERY, "path"])
                )
            receipts = file_digests.join(
                load_results.drop("path").hint(join_hint), DELIVERY, "left"
            )
            self.table("receipts").append(receipts, batch)


def _filter_new_deliveries(
    table: VersionedTable, deliveries: DataFrame, join_hint: str
) -> DataFrame:
    """Return the deliveries not yet in ``table``, applying ``join_hint`` to the batch's keys."""
    existing = table.read().join(deliveries.hint(join_hint), DELIVERY, "left_semi")
    return deliveries.join(
        existing.select(*DELIVERY).distinct().hint(join_hint), DELIVERY, "left_anti"
    )
