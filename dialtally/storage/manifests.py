"""Versioned JSON manifests for atomically committing a set of output folders.

Data is always written to new folders and becomes visible only once a manifest references it, so an
interrupted job doesn't affect readers. Each folder supports a single writer at a time.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from dialtally.storage import folders


def read_latest_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return a folder's latest manifest, including its ``version``, or None if there is none."""
    # Versions are contiguous, so exponential search finds the latest without listing them all.
    low, high = 0, 1
    while folders.exists(spark, manifest_path(folder, high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        if folders.exists(spark, manifest_path(folder, mid)):
            low = mid
        else:
            high = mid
    return (
        json.loads(folders.read_text(spark, manifest_path(folder, low)))
        if low
        else None
    )


def next_version(manifest: dict[str, Any] | None) -> int:
    """Return the next version number, or 1 if there is no previous manifest."""
    return manifest["version"] + 1 if manifest else 1


def add_manifest(
    spark: SparkSession,
    folder: str,
    content: dict[str, Any],
    after: dict[str, Any] | None,
) -> None:
    """Commit the manifest version following ``after``. Raises ``FileExistsError`` if it exists."""
    version = next_version(after)
    manifest_json = json.dumps({**content, "version": version}, indent=1)
    folders.create_text_atomically(spark, manifest_path(folder, version), manifest_json)


def manifest_path(folder: str, version: int) -> str:
    """Return the path of the given manifest version."""
    return f"{folder}/manifests/{version:010d}.json"
