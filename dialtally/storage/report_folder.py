"""Storage for reports, each published atomically as a set of JSON datasets.

    <folder>/runs/<version>-<run date>-<run id>/<attempt>/<dataset>/part-*.json
    <folder>/manifests/<version>.json

The latest manifest defines the current report. It is committed after a run writes all its datasets.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.columns import column_or_null
from dialtally.session import run_concurrently
from dialtally.storage import folders
from dialtally.storage.manifests import (
    add_manifest,
    read_latest_manifest,
    manifest_path,
    next_version,
)

PUBLISHED, SKIPPED = "published", "skipped"
MANIFEST_ENTRY_SCHEMA = (
    "dataset string, status string, row_count bigint, first_period int, last_period int,"
    " reason string, is_attachment boolean"
)


@dataclass(frozen=True)
class Dataset:
    """A named DataFrame and its publishing options.

    Output is sorted by ``sort_by``. If ``fault`` is set, the dataset is skipped with that reason.
    Empty datasets are skipped unless ``keep_empty`` is set. Attachments are published with the
    report but excluded from its dataset listing.
    """

    name: str
    rows: DataFrame
    sort_by: tuple[Column | str, ...] = ()
    keep_empty: bool = False
    fault: str | None = None
    is_attachment: bool = False


class ReportStore:
    """Publishes reports to ``path`` and reads the current one back."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(
        self, datasets: Iterable[Dataset], run_date: date, run_id: str | None = None
    ) -> None:
        """Write the datasets, then atomically replace the entire previous report.

        To resume an interrupted run, pass its ``run_id`` again with the same sources. Datasets
        that were already completed aren't rewritten.
        """
        previous_manifest = read_latest_manifest(self.spark, self.path)
        run_id = run_id or folders.generate_unique_name()
        # Include the version in the path so a published run is never mistaken for a resumable one.
        run_dir = f"runs/{next_version(previous_manifest)}-{run_date}-{run_id}"
        stage_dataset = partial(
            self._stage, run=run_dir, attempt=folders.generate_unique_name()
        )
        entries = run_concurrently(self.spark, stage_dataset, datasets)
        manifest = {
            "generated_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "run_date": run_date.isoformat(),
            "run_id": run_id,
            "datasets": entries,
        }
        add_manifest(self.spark, self.path, manifest, previous_manifest)

    def current(self) -> Report:
        """Return a snapshot of the latest complete report, unaffected by later publishes."""
        manifest = read_latest_manifest(self.spark, self.path)
        if manifest is None:
            raise FileNotFoundError(f"no report has been published in {self.path}")
        return Report(self.spark, self.path, manifest)

    def _stage(self, dataset: Dataset, run: str, attempt: str) -> dict[str, Any]:
        entry = {"dataset": dataset.name, "is_attachment": dataset.is_attachment}
        if dataset.fault:
            return {**entry, "status": SKIPPED, "reason": dataset.fault}

        success_marker = f"{self.path}/{run}/finished/{dataset.name}.json"
        if folders.exists(self.spark, success_marker):
            metadata = json.loads(folders.read_text(self.spark, success_marker))
        else:
            metadata = self._write(dataset, f"{run}/{attempt}/{dataset.name}")
            folders.create_text_atomically(
                self.spark, success_marker, json.dumps(metadata)
            )
        if metadata["row_count"] or dataset.keep_empty:
            return {**entry, "status": PUBLISHED, **metadata}
        return {**entry, "status": SKIPPED, "reason": "it has no rows"}

    def _write(self, dataset: Dataset, path: str) -> dict[str, Any]:
        df = dataset.rows.orderBy(*dataset.sort_by) if dataset.sort_by else dataset.rows
        period = column_or_null(df, "period", "int")
        observation = Observation()
        # Collect metrics after the sort, in the write stage, so each task is counted exactly once.
        observed_df = df.observe(
            observation,
            F.count("*").alias("row_count"),
            F.min(period).alias("first_period"),
            F.max(period).alias("last_period"),
        )
        write_json(observed_df, f"{self.path}/{path}")
        return {"path": path, "schema": df.schema.toDDL(), **observation.get}


@dataclass(frozen=True)
class Report:
    """A snapshot of a published report."""

    spark: SparkSession
    path: str
    manifest: dict[str, Any]

    def contents(self) -> DataFrame:
        """Return one row per dataset with its status, row count, period range and skip reason."""
        manifest_file = manifest_path(self.path, self.manifest["version"])
        reader = self.spark.read.schema(
            f"datasets array<struct<{MANIFEST_ENTRY_SCHEMA}>>"
        )
        entries_df = reader.json(manifest_file, multiLine=True).select(
            F.inline("datasets")
        )
        return entries_df.filter(~F.col("is_attachment")).drop("is_attachment")

    def read(self, name: str) -> DataFrame:
        """Read a published dataset or attachment."""
        if name not in self:
            raise KeyError(f"the report has no dataset {name}")
        entry = self._published()[name]
        return self.spark.read.json(f"{self.path}/{entry['path']}", entry["schema"])

    def __contains__(self, name: str) -> bool:
        return name in self._published()

    def _published(self) -> dict[str, dict[str, Any]]:
        entries = self.manifest["datasets"]
        return {
            entry["dataset"]: entry for entry in entries if entry["status"] == PUBLISHED
        }


def write_json(df: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON Lines to a new folder, including null fields."""
    df.write.json(path, ignoreNullFields=False)
