"""Base class for streaming jobs that read feeds from landing directories and resume from checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardmart.incremental.upserts import split_into_batches
from cardmart.operators.differences import fingerprint
from cardmart.plans.warehouse import Warehouse
from cardmart.session import run_concurrently
from cardmart.sources import files, schemas
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import get_run_timestamp

# Maximum bytes read per feed in each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


class FeedJob(ABC):
    """Base streaming job. State and checkpoints are namespaced by `name`, so jobs can share a warehouse.

    Each feed is read from Parquet files in a landing subdirectory of the same name. After a restart, Spark
    replays the unfinished micro-batch with the same id. Every table records its last committed batch id, so
    the job resumes at the first table missing that batch and each batch is applied exactly once.
    """

    name: str
    feeds: tuple[str, ...] = ("transaction_feed",)

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.warehouse = Warehouse(spark, output_dir)

    @abstractmethod
    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        """Apply one micro-batch of messages, keyed by feed name, to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def state(self, table_name: str) -> VersionedTable:
        """Return a table, private to this job, that persists state between micro-batches."""
        return self.warehouse.table("state", f"{self.name}_{table_name}")

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'). If omitted, process available data and stop."""
        streams = [
            self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[feed]))
            .options(maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True)
            .parquet(f"{landing_dir}/{feed}")
            .withColumn("feed", F.lit(feed))
            for feed in self.feeds
        ]
        # Union all feeds into one query so that each table has a single writer.
        messages = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = messages.writeStream.foreachBatch(self._on_batch).trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.warehouse.layer('progress')}/{self.name}"
        ).start()

    def catch_up(self, landing_dir: str) -> None:
        """Resume from the checkpoint, process all new files and stop."""
        self.start(landing_dir).awaitTermination()

    def replay(self, data_dir: str, num_deliveries: int = 3) -> DataFrame:
        """Backfill from archived feeds by splitting them into deliveries and restarting the query for each one.

        Each delivery is written to the warehouse's landing layer only once, so a replay is safe to interrupt or rerun.
        """
        landing_dir = f"{self.warehouse.layer('landing')}/{self.name}"
        batches_by_feed = {
            feed: _split_archived_feed(
                read_raw(self.spark, data_dir, feed), num_deliveries
            )
            for feed in self.feeds
        }
        for delivery_index in range(num_deliveries):
            run_concurrently(
                self.spark,
                {
                    feed: partial(
                        _write_to_landing, landing_dir, feed, *batches[delivery_index]
                    )
                    for feed, batches in batches_by_feed.items()
                },
            )
            self.catch_up(landing_dir)
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            messages = {
                feed: batch_df.where(f"feed = '{feed}'").select(*schemas.TABLES[feed])
                for feed in self.feeds
            }
            self.apply_batch(messages, batch_id)
        finally:
            batch_df.unpersist()


def _split_archived_feed(
    feed: DataFrame, num_batches: int
) -> list[tuple[str, DataFrame]]:
    """Split an archived feed into (name, batch) pairs. A fingerprint keeps names unique across archives."""
    message_ids = feed.select("message_id")
    message_count, digest = message_ids.agg(*fingerprint(message_ids)).first()
    return [
        (f"{message_count}_{digest}_{n}_of_{num_batches}", batch_df)
        for n, batch_df in enumerate(split_into_batches(feed, num_batches), 1)
    ]


def _write_to_landing(
    landing_dir: str, feed: str, name: str, messages: DataFrame
) -> None:
    """Atomically write a delivery to the landing directory, skipping it if it already exists."""
    spark = messages.sparkSession
    target_dir = f"{landing_dir}/{feed}/{name}"
    if not files.exists(spark, target_dir):
        staging_dir = f"{landing_dir}/drafts/{feed}-{get_run_timestamp()}"
        messages.write.parquet(staging_dir)
        files.move(spark, staging_dir, target_dir)
