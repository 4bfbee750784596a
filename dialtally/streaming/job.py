"""Shared utilities for streaming jobs: file sources, checkpoints and exactly-once batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from dialtally.settings import Settings
from dialtally.sources.layouts import TABLE_SCHEMAS, SourceError
from dialtally.storage import folders
from dialtally.storage.stored_table import BatchId, Resolver, VersionedTable

FILES_PER_BATCH = 1_000

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age.

    Spark lists a batch's files with one task per file, and no reader option controls this. So
    the session's listing parallelism is set to two tasks per core, unless already configured.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
    # By default Spark silently ignores a file that is a week older than the newest it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def read_table_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the raw schema of table ``name``."""
    if not folders.exists(spark, folder):
        raise SourceError(f"there is no folder {folder} for {name} to arrive in")
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name].schema)
        .parquet(folder)
    )


def count_row_occurrences(stream: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with a running ``copies`` count and an ``is_new`` flag.

    Requires update mode. This replaces ``dropDuplicates``, which would shuffle every duplicate of
    a row to one task, whereas an aggregation combines duplicates before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp and stays the same when a batch is replayed.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.count("*").alias("copies"), is_new.alias("is_new"))
    )


def make_latest_revision_resolver(*keys: str) -> Resolver:
    """Return a resolver that keeps all rows of the latest revision for each group of ``keys``."""

    def resolve(df: DataFrame) -> DataFrame:
        revision_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc("revision"))
        )
        return df.withColumn("age", revision_rank).filter(F.col("age") == 1).drop("age")

    return resolve


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoints in ``folder``.

    A job restarted on the same folder resumes from its checkpoints. With a trigger interval in
    ``every``, such as '5 minutes', it runs until stopped; otherwise it processes the available
    data and terminates.

    No job sets a watermark, because rows must be processed however late they arrive. Each batch
    only appends its own rows; row versions are resolved on read or during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        every: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.every = every

    def _run(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint_dir = f"{self.folder}/checkpoints/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )

    def _run_batches(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, BatchId], None]
    ) -> StreamingQuery:
        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, BatchId("stream", batch_id))

        return self._run(
            stream.writeStream.outputMode("update").foreachBatch(on_batch), "result"
        )

    def _append_updates(
        self,
        updates: DataFrame,
        table: VersionedTable,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Append each batch of a stateful stream to a table, which may store its ``revision``."""

        def append_batch(batch_df: DataFrame, batch: BatchId) -> None:
            if table.has_applied(batch):
                # Spark commits the state of a replayed batch only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(
                    transform(batch_df).withColumn("revision", F.lit(batch.number)),
                    batch,
                )

        return self._run_batches(updates, append_batch)
