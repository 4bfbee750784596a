"""Source table loading, including a loader for Parquet and TSV files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialtally.sources.headers import rename_to_raw_columns
from dialtally.sources.layouts import SourceError, apply_schema, summarize_error
from dialtally.storage import folders

Loader = Callable[[str], DataFrame]
"""A callable that returns a source table by name, or raises if it can't be loaded."""


def load_table(loader: Loader, table_name: str) -> DataFrame:
    """Load a table and apply its raw schema. Load failures are raised as ``SourceError``."""
    try:
        df = loader(table_name)
    except SourceError:
        raise
    except Exception as error:
        raise SourceError(
            f"{table_name} can't be read: {summarize_error(error)}"
        ) from error
    return apply_schema(rename_to_raw_columns(df, table_name), table_name)


def make_folder_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Return a loader that reads tables from ``<data_dir>/<table_name>.parquet``.

    Falls back to ``<table_name>.tsv`` (with a header row) for manually maintained lookup tables.
    """

    def load(table_name: str) -> DataFrame:
        base_path = f"{data_dir}/{table_name}"
        if folders.exists(spark, f"{base_path}.parquet"):
            return spark.read.parquet(f"{base_path}.parquet")
        if folders.exists(spark, f"{base_path}.tsv"):
            return spark.read.csv(f"{base_path}.tsv", sep="\t", header=True)
        raise SourceError(f"there is no table {table_name} in {data_dir}")

    return load
