"""Incrementally refresh the two analysis tables after the fact table changes.

Changes are weighted rows: -1 retracts a superseded version and +1 inserts a new one. Adding them to the stored
totals updates only the affected customers and months, without scanning the fact table. Ranks, shares and running
totals depend on all rows, so they are fully recomputed from the updated totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import money_total
from cardmart.functions.dates import year_month
from cardmart.incremental.live_fact import KEY, build_fact_messages
from cardmart.model import dimensions
from cardmart.model.analysis import (
    PRICED_TXNS,
    aggregate_by_customer,
    aggregate_by_month,
    customer_value_from_totals,
    with_trend,
)
from cardmart.model.star import FACT_TABLE, StarSchema
from cardmart.operators.differences import WEIGHT_COLUMN, union_with_weights
from cardmart.operators.joins import null_safe_join
from cardmart.operators.latest import get_latest_records
from cardmart.plans.warehouse import Warehouse
from cardmart.sources.extract import read_raw
from cardmart.workspace import materialize

# The last day of the month covered by the feeds.
FEED_SNAPSHOT_DATE = date(2019, 11, 30)


def refreshed_customer_value(
    stored: DataFrame, changes: DataFrame, facts: DataFrame, snapshot: date
) -> DataFrame:
    """Apply `changes` to the stored customer values. `facts` must already include those changes."""
    daily_deltas = changes.groupBy("client_id", "date_key").agg(
        *_delta_aggregates("txn_count", "total_value")
    )
    deltas = daily_deltas.selectExpr(
        "*",
        "if(txn_count > 0, date_key, NULL) AS last_txn_date",
        "if(txn_count < 0, date_key, NULL) AS lost_date",
    )
    totals = (
        stored.select(
            "client_id", "txn_count", "total_value", PRICED_TXNS, "last_txn_date"
        )
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            *_updated_total_aggregates("txn_count", "total_value"),
            F.expr("max(last_txn_date) AS last_txn_date"),
            F.expr("max(last_txn_date) = max(lost_date) AS date_in_doubt"),
        )
        .where("txn_count > 0")
    )
    return customer_value_from_totals(
        _recompute_last_txn_dates(materialize(totals, "totals"), facts), snapshot
    )


def refreshed_monthly_trend(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to the stored monthly trend."""
    month = year_month("date_key").alias("year_month")
    deltas = changes.groupBy(month).agg(
        *_delta_aggregates("monthly_txns", "monthly_value")
    )
    by_month = stored.select(*deltas.columns).union(deltas).groupBy("year_month")
    return with_trend(
        by_month.agg(*_updated_total_aggregates("monthly_txns", "monthly_value")).where(
            "monthly_txns > 0"
        )
    )


def _delta_aggregates(count_col: str, value_col: str) -> list[Column]:
    """Return aggregates that compute the net change in count and value from weighted fact rows."""
    return [
        F.expr(f"sum({WEIGHT_COLUMN} * amount) AS {value_col}"),
        F.expr(f"sum({WEIGHT_COLUMN}) AS {count_col}"),
        F.expr(f"sum(if(amount IS NULL, 0, {WEIGHT_COLUMN})) AS {PRICED_TXNS}"),
    ]


def _updated_total_aggregates(count_col: str, value_col: str) -> list[Column]:
    """Return aggregates that add deltas to stored totals. The value is null if no non-null amounts remain."""
    return [
        money_total(f"if(sum({PRICED_TXNS}) > 0, sum({value_col}), NULL)").alias(
            value_col
        ),
        F.expr(f"sum({count_col}) AS {count_col}"),
        F.expr(f"sum({PRICED_TXNS}) AS {PRICED_TXNS}"),
    ]


def _recompute_last_txn_dates(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Recompute `last_txn_date` for customers with a retraction on that date, since max is not invertible."""
    if totals.where("date_in_doubt").isEmpty():
        return totals
    latest_dates = facts.groupBy("client_id").agg(
        F.max("date_key").alias("latest_date")
    )
    corrected_date = F.expr("if(date_in_doubt, latest_date, last_txn_date)")
    return null_safe_join(totals, latest_dates, ["client_id"]).withColumn(
        "last_txn_date", corrected_date
    )


def refresh_analysis(warehouse: Warehouse, snapshot: date) -> None:
    """Apply all fact table changes since the last refresh to both analysis tables.

    Each table records the fact table version it reflects, so no change is applied twice. A table is fully
    recomputed only if the fact table has since been rebuilt or that version has been removed.
    """
    fact_table = warehouse.table("model", FACT_TABLE)
    facts = fact_table.read()
    version = fact_table.version().number
    value_table = warehouse.table("model", "customer_value")
    trend_table = warehouse.table("model", "monthly_trend")

    changes = fact_table.changes_since(value_table.version().batch_id)
    if changes is None:
        value_table.write(
            customer_value_from_totals(aggregate_by_customer(facts), snapshot),
            batch_id=version,
        )
    else:
        value_table.write(
            refreshed_customer_value(value_table.read(), changes, facts, snapshot),
            batch_id=version,
        )

    changes = fact_table.changes_since(trend_table.version().batch_id)
    if changes is None:
        trend_table.write(with_trend(aggregate_by_month(facts)), batch_id=version)
    else:
        trend_table.write(
            refreshed_monthly_trend(trend_table.read(), changes), batch_id=version
        )


def advance_snapshot(warehouse: Warehouse, snapshot: date) -> None:
    """Update the date dimension, card tenure and both analysis tables to a later snapshot date."""
    warehouse.table("model", "dim_date").write(
        dimensions.build_date_dimension(warehouse.spark, last=snapshot)
    )
    card_table = warehouse.table("model", "dim_card")
    stored = card_table.read()
    metadata_cols = [name for name in stored.columns if name == "message_id"]
    card_table.write(
        dimensions.build_card_dimension(stored, snapshot, keep=metadata_cols),
        key="card_id",
    )
    refresh_analysis(warehouse, snapshot)


def _apply_transaction_feed(
    extract: DataFrame, transaction_feed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the feed to the extract and return the weighted changes and the updated facts."""
    messages = build_fact_messages(transaction_feed).select(
        KEY, "client_id", "date_key", "amount", "message_id"
    )
    latest = get_latest_records(messages, [KEY], "message_id").drop("message_id")
    extract, affected_keys = extract.select(*latest.columns), messages.select(KEY)
    replaced, unchanged = (
        extract.join(affected_keys.distinct(), KEY, how)
        for how in ("left_semi", "left_anti")
    )
    return union_with_weights(replaced, latest), unchanged.unionByName(latest)


def refresh_customer_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date = FEED_SNAPSHOT_DATE,
) -> DataFrame:
    """Write customer values from the extract, apply the transaction feed, and recompute the ranks."""
    table = Warehouse(spark, output_dir).table("model", "customer_value")
    extract = StarSchema(spark, data_dir).transactions
    stored = table.write(customer_value_from_totals(aggregate_by_customer(extract)))
    changes, facts = _apply_transaction_feed(
        extract, read_raw(spark, data_dir, "transaction_feed")
    )
    return table.write(refreshed_customer_value(stored, changes, facts, snapshot)).drop(
        PRICED_TXNS
    )


def refresh_monthly_trend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly trend from the extract, apply the transaction feed, and flag restated months."""
    table = Warehouse(spark, output_dir).table("model", "monthly_trend")
    extract = StarSchema(spark, data_dir).transactions
    stored = table.write(with_trend(aggregate_by_month(extract)))
    changes, _ = _apply_transaction_feed(
        extract, read_raw(spark, data_dir, "transaction_feed")
    )
    trend = table.write(refreshed_monthly_trend(stored, changes)).drop(PRICED_TXNS)
    previous = stored.selectExpr(
        "year_month", "monthly_value AS previous_value", "monthly_txns AS previous_txns"
    )
    restated_expr = "NOT (monthly_value <=> previous_value AND monthly_txns <=> previous_txns) AS restated"
    return null_safe_join(trend, previous, ["year_month"]).selectExpr(
        *trend.columns, "previous_value", restated_expr
    )
