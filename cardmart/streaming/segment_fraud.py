"""Value and fraud metrics per age band and merchant group, kept exact as transactions and fraud labels arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.arithmetic import money_total, ratio
from cardmart.incremental.live_fact import IncrementalFactTable
from cardmart.incremental.upserts import merge_report_deltas
from cardmart.model.star import StarSchema
from cardmart.streaming.feed_job import FeedJob

SEGMENT_COLUMNS = ("age_band", "mcc_group")

# Counts of non-null amounts, stored with each sum so it reverts to null rather than 0 when its last amount is retracted.
PRICED_COUNTS = ("priced_txns", "priced_fraud_txns")


class SegmentFraud(FeedJob):
    """Aggregates fact table changes by segment. The dimensions of `star` must not change while the job runs."""

    name = "segment_fraud"
    feeds = ("transaction_feed", "label_feed")

    def __init__(self, star: StarSchema, output_dir: str | None = None):
        super().__init__(star.spark, output_dir)
        self.star = star

    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        fact_table = IncrementalFactTable(self.state("facts"), self.state("verdicts"))
        changes = fact_table.merge(
            messages["transaction_feed"], messages["label_feed"], batch_id
        )
        deltas = self.star.with_attributes(changes, SEGMENT_COLUMNS).selectExpr(
            *SEGMENT_COLUMNS,
            "weight AS txn_count",
            "weight * amount AS total_value",
            "if(is_fraud IS NULL, 0, weight) AS labelled_txns",
            "if(is_fraud, weight, 0) AS fraud_txns",
            "if(is_fraud, weight * amount, NULL) AS fraud_exposure",
            "if(amount IS NULL, 0, weight) AS priced_txns",
            "if(is_fraud AND amount IS NOT NULL, weight, 0) AS priced_fraud_txns",
        )
        merge_report_deltas(
            self.warehouse.table("report", self.name),
            deltas,
            SEGMENT_COLUMNS,
            batch_id,
            _finalize_segment_metrics,
        )

    def result(self) -> DataFrame:
        return self.warehouse.table("report", self.name).read().drop(*PRICED_COUNTS)


def _finalize_segment_metrics(segments: DataFrame) -> DataFrame:
    return segments.where("txn_count > 0").select(
        *SEGMENT_COLUMNS,
        "txn_count",
        money_total("if(priced_txns > 0, total_value, NULL)").alias("total_value"),
        "labelled_txns",
        "fraud_txns",
        ratio("fraud_txns", "labelled_txns").alias("fraud_rate"),
        money_total("if(priced_fraud_txns > 0, fraud_exposure, NULL)").alias(
            "fraud_exposure"
        ),
        *PRICED_COUNTS,
    )


def stream_segment_fraud(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay both feeds into value and fraud metrics per segment, restarting the query between deliveries."""
    return SegmentFraud(StarSchema(spark, data_dir), output_dir).replay(data_dir)
