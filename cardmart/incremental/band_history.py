"""Customer band history (SCD Type 2), with each transaction attributed to the bands in effect at the time.

The customer dimension stores only the current bands, so a band change reassigns all of a customer's historical
value. This table preserves point-in-time attribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, money_sum
from cardmart.incremental.live_fact import KEY, build_fact_messages
from cardmart.model.dimensions import build_customer_dimension, dim_customer
from cardmart.model.staging import typed_users
from cardmart.model.star import StarSchema
from cardmart.operators.latest import get_latest_records
from cardmart.operators.ranking import rank_rows
from cardmart.operators.running import with_preceding_aggregates
from cardmart.plans.warehouse import Warehouse
from cardmart.rules import CUSTOMER_BANDS
from cardmart.sources.extract import read_raw
from cardmart.workspace import materialize


class OverlappingVersionsError(ValueError):
    """Raised when a customer's validity intervals overlap or are otherwise inconsistent."""


def build_band_history(customers: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive records with equal bands into versions over [`valid_from`, `valid_to`).

    `valid_from` is the running maximum of `sent_at` through the version's first message, so versions never overlap
    even if timestamps are out of order. The first version has a null `valid_from` and the last a null `valid_to`.
    """
    metadata_cols = ["message_id", "sent_at"]
    bands_struct = f"struct({', '.join(CUSTOMER_BANDS)})"
    messages = build_customer_dimension(
        typed_users(user_feed, metadata_cols), metadata_cols
    ).select("client_id", *CUSTOMER_BANDS, *metadata_cols)
    records = customers.select("client_id", *CUSTOMER_BANDS).unionByName(
        messages.distinct(), allowMissingColumns=True
    )
    with_previous = with_preceding_aggregates(
        records,
        "client_id",
        "message_id",
        previous=("max", f"struct(message_id, {bands_struct} AS bands)"),
        last_sent=("max", "sent_at"),
    )
    version_starts = materialize(
        with_previous.where(f"NOT previous.bands <=> {bands_struct}"), "openings"
    )
    versions = with_preceding_aggregates(
        version_starts, "client_id", "message_id", earlier=("sum", "1L")
    ).selectExpr(
        "client_id",
        "coalesce(earlier, 0) + 1 AS version",
        *CUSTOMER_BANDS,
        "if(earlier IS NULL, NULL, greatest(sent_at, last_sent)) AS valid_from",
    )
    version_ends = versions.selectExpr(
        "client_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(version_ends, ["client_id", "version"], "left")


def with_version_totals(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Add `txn_count` and `total_value` for the facts within each version's validity interval.

    Joining on the customer key would produce every fact-version pair per customer. Instead, facts and version
    starts are unioned and sorted, and each fact is assigned to the most recent start, as in an as-of join.
    """
    # Facts before the earliest band change of any customer belong to version 1, so pre-aggregate them per customer.
    first_change_ts = versions.agg(F.min("valid_from")).scalar()
    event_ts = F.when(
        F.col("transaction_ts") >= first_change_ts, F.col("transaction_ts")
    )
    grouped_facts = (
        facts.where("transaction_ts IS NOT NULL")
        .withColumn("at", event_ts)
        .groupBy("client_id", "at")
    )
    events = versions.selectExpr("*", "valid_from AS at", "1L AS starts").unionByName(
        grouped_facts.agg(
            F.count("*").alias("txn_count"), sum_amount().alias("total_value")
        ),
        allowMissingColumns=True,
    )
    ranked = rank_rows(
        events,
        [F.asc("client_id"), F.asc("at"), F.asc_nulls_last("version")],
        running=["starts"],
    )
    # Facts for an unknown customer form a group with no version, which is filtered out below.
    version_totals = ranked.groupBy("client_id", "starts_running").agg(
        F.max_by(F.struct(*versions.columns), "starts").alias("held"),
        F.expr("coalesce(sum(txn_count), 0) AS txn_count"),
        money_sum("total_value").alias("total_value"),
    )
    return version_totals.where("held IS NOT NULL").select(
        "held.*", "txn_count", "total_value"
    )


def validate_version_intervals(history: DataFrame) -> None:
    """Raise if a version ends before it starts, or if consecutive versions overlap or leave a gap."""
    next_versions = history.selectExpr(
        "client_id", "version - 1 AS version", "valid_from AS next_from"
    )
    with_next = history.join(next_versions, ["client_id", "version"], "left")
    invalid_row = with_next.where(
        "valid_to < valid_from OR NOT valid_to <=> next_from"
    ).first()
    if invalid_row:
        raise OverlappingVersionsError(
            f"Version {invalid_row.version} of customer {invalid_row.client_id}"
        )


def customer_band_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer band history with the transaction count and total value for each version."""
    star = StarSchema(spark, data_dir)
    versions = build_band_history(
        dim_customer(spark, data_dir), read_raw(spark, data_dir, "user_feed")
    )
    messages = build_fact_messages(read_raw(spark, data_dir, "transaction_feed"))
    latest = get_latest_records(
        messages.select(KEY, "client_id", "transaction_ts", "amount", "message_id"),
        [KEY],
        "message_id",
    )
    latest = latest.drop("message_id")
    facts = (
        star.transactions.select(*latest.columns)
        .join(messages, KEY, "left_anti")
        .unionByName(latest)
    )

    table = Warehouse(spark, output_dir).table("model", "customer_band_history")
    history = table.write(with_version_totals(materialize(versions, "versions"), facts))
    validate_version_intervals(history)
    return history
