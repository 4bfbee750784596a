"""Tests for versioned tables, manifests and the shared folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dialtally.storage import folders, stored_table
from dialtally.storage.manifests import add_manifest, read_latest_manifest
from dialtally.storage.stored_table import BatchId, VersionedTable
from tests.comparison import assert_same_rows

SCHEMA = "period int, value string"


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.append(
        spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), BatchId("stream", 4)
    )
    return versioned_table


def test_partition_overwrite_preserves_other_partitions_and_snapshots(spark, table):
    snapshot_df = table.read()
    folders_before = table.live_folders()
    table.replace([2], spark.createDataFrame([(2, "c"), (3, "d")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "c"), (3, "d")])
    assert_same_rows(table.read([3, 9]), [(3, "d")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert len(folders_before & table.live_folders()) == 1


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = spark.createDataFrame([(1, "x")], SCHEMA)
    for batch_id in (
        BatchId("stream", 3),
        BatchId("stream", 4),
        BatchId("load"),
        BatchId("load"),
    ):
        table.append(batch_df, batch_id)
    assert_same_rows(table.read(), [(1, "a"), (1, "x"), (2, "b")])


def test_appends_are_compacted_without_changing_results(spark, tmp_path, monkeypatch):
    def sum_by_period(df):
        return df.groupBy("period").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(stored_table, "FOLDERS_PER_LEVEL", 3)
    totals_table = VersionedTable(
        spark, str(tmp_path), "period int, n long", resolve=sum_by_period
    )
    for i in range(10):
        totals_table.append(
            spark.sql(f"VALUES (1, 1), ({2 + i % 2}, 1) AS batch(period, n)")
        )
    assert_same_rows(totals_table.read(), [(1, 10), (2, 5), (3, 5)])
    # A partition's folder count is the base-3 digit sum of its append count: 10 is 101, 5 is 12.
    assert len(totals_table.live_folders()) == 2 + 3 + 3


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("value", F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace([1, 2], failing_df, BatchId("stream", 5))
    assert not table.has_applied(BatchId("stream", 5))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])


def test_reads_latest_manifest_and_rejects_stale_commit(spark, tmp_path):
    folder = str(tmp_path)
    for version in range(1, 12):
        add_manifest(
            spark,
            folder,
            {"note": f"año {version}"},
            read_latest_manifest(spark, folder),
        )
        assert read_latest_manifest(spark, folder) == {
            "note": f"año {version}",
            "version": version,
        }
    with pytest.raises(FileExistsError):
        add_manifest(spark, folder, {}, after={"version": 10})


def test_temp_table_is_written_to_shared_folder_and_cleaned_up(spark):
    with folders.materialize_temp_table(spark.range(3)) as temp_df:
        files = [Path(file.removeprefix("file://")) for file in temp_df.inputFiles()]
        assert temp_df.count() == 3
    shared_folder = folders.get_shared_folder(spark).removeprefix("file:")
    assert all(
        file.is_relative_to(shared_folder) and not file.exists() for file in files
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=folders.SHARED_FOLDER_SETTING):
        folders.get_shared_folder(session)
