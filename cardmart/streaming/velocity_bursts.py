"""Streaming velocity rule that detects bursts of closely spaced transactions on the same card."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.functions.arithmetic import money_total
from cardmart.functions.parsing import money
from cardmart.incremental.upserts import upsert
from cardmart.operators.bursts import sessionize_events
from cardmart.operators.differences import diff_rows
from cardmart.operators.joins import join_lookups
from cardmart.streaming.feed_job import FeedJob
from cardmart.workspace import materialized

GAP_MINUTES = 30
MIN_BURST_TXNS = 3
ONLINE_TEXT = "Online Transaction"

BURST_SCHEMA = """card_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, txn_count bigint,
                  online_txns bigint, total_value decimal(38,2)"""

GAP_INTERVAL = f"INTERVAL {GAP_MINUTES} MINUTES"
# Maximum duration of a session with too few transactions to be stored as a burst.
SHORT_RUN_INTERVAL = f"INTERVAL {(MIN_BURST_TXNS - 2) * GAP_MINUTES} MINUTES"
AFFECTED_CONDITION = "burst_start <= affected_to AND burst_end >= affected_from"


class VelocityBursts(FeedJob):
    """Recomputes only the bursts near each micro-batch's changes, regardless of the length of a card's history.

    A late or corrected transaction can extend, merge or split bursts, but only those within one session gap of it.
    """

    name = "velocity_bursts"

    def apply_batch(self, messages: Mapping[str, DataFrame], batch_id: int) -> None:
        transactions_table = self.state("transactions")
        bursts_table = self.warehouse.table("report", "bursts")
        events = messages["transaction_feed"].select(
            "id",
            "card_id",
            F.expr("date AS at"),
            F.expr(f"bigint(use_chip <=> '{ONLINE_TEXT}') AS online_txns"),
            money("amount").alias("total_value"),
            "message_id",
        )
        changes = upsert(transactions_table, events, "id", batch_id)
        if bursts_table.has_batch(batch_id):
            return

        existing_bursts = bursts_table.read_around(
            changes.select("card_id"), StructType.fromDDL(BURST_SCHEMA)
        )
        with materialized(
            _compute_affected_ranges(changes, existing_bursts), "spans"
        ) as affected_ranges:
            old_bursts = _find_affected_bursts(existing_bursts, affected_ranges).select(
                *existing_bursts.columns
            )
            new_bursts = _recompute_bursts(affected_ranges, transactions_table.read())
            bursts_table.change(
                diff_rows(old_bursts, new_bursts), ["card_id", "burst_start"], batch_id
            )

    def result(self) -> DataFrame:
        return self.warehouse.table("report", "bursts").read()


def _find_affected_bursts(
    existing_bursts: DataFrame, affected_ranges: DataFrame
) -> DataFrame:
    return join_lookups(existing_bursts, {"card_id": affected_ranges}).where(
        AFFECTED_CONDITION
    )


def _recompute_bursts(affected_ranges: DataFrame, transactions: DataFrame) -> DataFrame:
    """Sessionize transactions and return the bursts that overlap each card's affected time range."""
    recent_txns = transactions.where(
        F.col("at") >= affected_ranges.agg(F.min("read_from")).scalar()
    )
    txns_in_range = join_lookups(recent_txns, {"card_id": affected_ranges}).where(
        "at BETWEEN read_from AND read_to"
    )
    events = txns_in_range.selectExpr("*", "1L AS txn_count")
    key_columns = ["card_id", "affected_from", "affected_to"]
    sessions = sessionize_events(
        events,
        key_columns,
        "at",
        GAP_MINUTES,
        sums=["txn_count", "online_txns", "total_value"],
    )
    return sessions.where(
        f"txn_count >= {MIN_BURST_TXNS} AND {AFFECTED_CONDITION}"
    ).select(
        "card_id",
        "burst_start",
        "burst_end",
        "txn_count",
        "online_txns",
        money_total("total_value").alias("total_value"),
    )


def _compute_affected_ranges(
    changes: DataFrame, existing_bursts: DataFrame
) -> DataFrame:
    """Return each changed card's affected time range and a wider read range that fully covers the affected sessions."""
    affected_ranges = (
        changes.where("card_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("card_id")
        .agg(
            F.expr(f"min(at) - {GAP_INTERVAL} AS affected_from"),
            F.expr(f"max(at) + {GAP_INTERVAL} AS affected_to"),
        )
    )
    read_bounds = affected_ranges.selectExpr(
        "*",
        f"affected_from - {SHORT_RUN_INTERVAL} AS first",
        f"affected_to + {SHORT_RUN_INTERVAL} AS last",
    )
    read_bounds = read_bounds.union(
        _find_affected_bursts(existing_bursts, affected_ranges).select(
            *affected_ranges.columns, "burst_start", "burst_end"
        )
    )
    return read_bounds.groupBy(*affected_ranges.columns).agg(
        F.expr("min(first) AS read_from"), F.expr("max(last) AS read_to")
    )


def stream_velocity_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the transaction feed into the bursts table, restarting the query between deliveries."""
    return VelocityBursts(spark, output_dir).replay(data_dir)
