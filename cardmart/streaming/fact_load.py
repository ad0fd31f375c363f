"""Incremental fact table load from the transaction and label feeds, which can arrive in either order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart.incremental.live_fact import IncrementalFactTable
from cardmart.streaming.feed_job import FeedJob


class FactLoad(FeedJob):
    """Merges into the fact table of an existing warehouse build, or creates the table if there is none."""

    name = "fact_load"
    feeds = ("transaction_feed", "label_feed")

    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        IncrementalFactTable.of(self.warehouse).merge(
            messages["transaction_feed"], messages["label_feed"], batch_id
        )

    def result(self) -> DataFrame:
        return self.warehouse.star().fact_transactions


def stream_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay both feeds into the fact table and return it, restarting the query between deliveries."""
    return FactLoad(spark, output_dir).replay(data_dir)
