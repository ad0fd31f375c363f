"""Daily value, volume and active customers per channel, kept exact as corrections arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart.functions.arithmetic import money_total, ratio
from cardmart.incremental.live_fact import KEY, build_fact_messages
from cardmart.incremental.upserts import merge_report_deltas, upsert_counts, upsert
from cardmart.streaming.feed_job import FeedJob

DAILY_KEY_COLUMNS = ("date_key", "channel")


class DailyChannelKpis(FeedJob):
    """Updates daily KPIs by propagating deltas from transactions to daily customer counts to the report."""

    name = "daily_channel_kpis"

    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        facts = build_fact_messages(messages["transaction_feed"]).select(
            KEY, *DAILY_KEY_COLUMNS, "client_id", "amount", "message_id"
        )
        txn_changes = upsert(self.state("transactions"), facts, KEY, batch_id)

        # A customer is active on a given day while they have a row in this table, so its change weights
        # sum to the net change in active customers.
        activity_deltas = txn_changes.where("client_id IS NOT NULL").selectExpr(
            *DAILY_KEY_COLUMNS, "client_id", "weight AS txn_count"
        )
        customer_changes = upsert_counts(
            self.state("customer_days"),
            activity_deltas,
            [*DAILY_KEY_COLUMNS, "client_id"],
            batch_id,
        )

        deltas = txn_changes.selectExpr(
            *DAILY_KEY_COLUMNS,
            "weight AS txn_count",
            "weight * amount AS total_value",
            "if(amount IS NULL, 0, weight) AS priced_txns",
            "0L AS active_customers",
        ).union(
            customer_changes.selectExpr(
                *DAILY_KEY_COLUMNS, "0L", "NULL", "0L", "weight"
            )
        )
        merge_report_deltas(
            self.warehouse.table("report", self.name),
            deltas,
            DAILY_KEY_COLUMNS,
            batch_id,
            _finalize_daily_kpis,
        )

    def result(self) -> DataFrame:
        return self.warehouse.table("report", self.name).read().drop("priced_txns")


def _finalize_daily_kpis(days: DataFrame) -> DataFrame:
    total_value_expr = "if(priced_txns > 0, total_value, NULL)"
    return days.where("txn_count > 0").select(
        *DAILY_KEY_COLUMNS,
        "txn_count",
        money_total(total_value_expr).alias("total_value"),
        ratio(total_value_expr, "txn_count").alias("avg_txn_value"),
        "active_customers",
        "priced_txns",
    )


def stream_daily_channel_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the transaction feed into daily KPIs per channel, restarting the query between deliveries."""
    return DailyChannelKpis(spark, output_dir).replay(data_dir)
