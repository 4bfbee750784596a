"""Spark session defaults and helpers for caching and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configuration that can only be set at Spark startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied unless already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of agents and reviews, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("dialtally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONFIG, **(overrides or {})}).getOrCreate()
    current_conf = spark.conf.getAll
    for key in SQL_DEFAULTS.keys() - current_conf.keys():
        spark.conf.set(key, SQL_DEFAULTS[key])
    return spark


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so straggler tasks don't leave executors idle.

    All submitted actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def run_in_background(
    spark: SparkSession, action: Callable[[], object]
) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()


@contextmanager
def cache_tables(*tables: DataFrame) -> Iterator[None]:
    """Cache DataFrames until the context exits. Lineage is kept, so lost blocks are recomputed."""
    newly_cached = [
        df.persist() for df in tables if df.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for df in newly_cached:
            df.unpersist()
