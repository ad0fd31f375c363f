"""Streaming data quality checks: hourly counts of duplicates, late rows, unparseable amounts and invalid foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.dates import hour_start
from cardmart.incremental.upserts import merge_report_deltas, upsert
from cardmart.model.staging import typed_transactions
from cardmart.model.star import StarSchema
from cardmart.operators.joins import join_lookups
from cardmart.quality.keys import INVALID_FK_COUNT_COLUMNS
from cardmart.streaming.feed_job import FeedJob

LATE_AFTER_HOURS = 24
CHECKED_KEYS = ("client_id", "card_id", "mcc_code")

# Maps each hourly metric to the condition it counts. Each distinct message is counted once.
QUALITY_RULES = {
    "late_messages": f"sent_at - transaction_ts > INTERVAL {LATE_AFTER_HOURS} HOURS",
    "bad_amounts": "amount IS NULL",
    **{INVALID_FK_COUNT_COLUMNS[key]: f"known_{key} IS NULL" for key in CHECKED_KEYS},
}


class FeedChecks(FeedJob):
    """Validates each message against the dimensions of `star`, which must not change while the job runs."""

    name = "feed_checks"

    def __init__(self, star: StarSchema, output_dir: str | None = None):
        super().__init__(star.spark, output_dir)
        self.star = star

    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        staged_df = typed_transactions(
            messages["transaction_feed"], keep=["message_id", "sent_at"]
        )
        received_df = staged_df.select(
            "message_id", "sent_at", "transaction_ts", "amount", *CHECKED_KEYS
        )
        # Duplicates are identical to the stored message, so the upsert returns only new messages.
        new_messages = upsert(
            self.state("messages"), received_df, "message_id", batch_id
        )

        key_lookups = {
            key: self.star.attributes_of(key, ()).withColumn(
                f"known_{key}", F.lit(True)
            )
            for key in CHECKED_KEYS
        }
        rule_exprs = [
            f"if({rule}, 1L, 0L) AS {name}" for name, rule in QUALITY_RULES.items()
        ]
        quality_deltas = join_lookups(new_messages, key_lookups).selectExpr(
            "sent_at", "0L AS deliveries", "1L AS messages", *rule_exprs
        )
        delivery_deltas = received_df.selectExpr(
            "sent_at",
            "1L AS deliveries",
            *(f"0L AS {metric}" for metric in ("messages", *QUALITY_RULES)),
        )
        deltas = (
            quality_deltas.unionByName(delivery_deltas)
            .withColumn("hour_start", hour_start("sent_at"))
            .drop("sent_at")
        )
        merge_report_deltas(
            self.warehouse.table("report", self.name), deltas, ["hour_start"], batch_id
        )

    def result(self) -> DataFrame:
        return self.warehouse.table("report", self.name).read()


def stream_feed_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the transaction feed through the data quality checks, restarting the query between deliveries."""
    return FeedChecks(StarSchema(spark, data_dir), output_dir).replay(data_dir)
