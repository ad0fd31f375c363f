"""Typed and cleaned copies of the raw tables.

No rows are dropped. Unparseable values become null and are reported by `cardmart.quality.unreadable`.
Each function selects an explicit column list, which keeps PII and secrets out of the model.
`keep` lists extra passthrough columns, which come first in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.parsing import parse_channel, is_fraud_label, money, month_start
from cardmart.sources.extract import read_raw


def typed_transactions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw transactions into the staging schema.

    Negative amounts are refunds. A null `error_category` means no error; multiple errors stay in one string.
    """
    return raw.select(
        *keep,
        F.expr("id AS transaction_id"),
        F.expr("date AS transaction_ts"),
        "client_id",
        "card_id",
        money("amount").alias("amount"),
        parse_channel("use_chip").alias("channel"),
        "merchant_id",
        "merchant_city",
        "merchant_state",
        F.expr("mcc AS mcc_code"),
        F.expr("errors AS error_category"),
    )


def typed_users(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw users into the staging schema.

    Out-of-range ages and credit scores are left unchanged; `cardmart.quality.domains` reports them.
    """
    return raw.select(
        *keep,
        F.expr("id AS client_id"),
        "current_age",
        "gender",
        money("yearly_income").alias("yearly_income"),
        money("total_debt").alias("total_debt"),
        "credit_score",
        "num_credit_cards",
    )


def typed_cards(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse raw cards into the staging schema.

    Month values are parsed as the first of the month. `has_chip` is true only for the exact string 'YES'.
    """
    return raw.select(
        *keep,
        F.expr("id AS card_id"),
        "client_id",
        "card_brand",
        "card_type",
        month_start("expires").alias("expiry_date"),
        F.expr("has_chip = 'YES' AS has_chip"),
        "num_cards_issued",
        money("credit_limit").alias("credit_limit"),
        month_start("acct_open_date").alias("acct_open_date"),
    )


def get_latest_fraud_labels(labels: DataFrame) -> DataFrame:
    """Return one `is_fraud` per transaction id, taken from the label with the highest `entry_no`."""
    return labels.groupBy("transaction_id").agg(
        F.max_by(is_fraud_label("label"), "entry_no").alias("is_fraud")
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw transactions: parse amounts as decimals, normalize channels and rename columns for the model."""
    return typed_transactions(read_raw(spark, data_dir, "raw_transactions"))


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw users, dropping the address, coordinate and birth date columns."""
    return typed_users(read_raw(spark, data_dir, "raw_users"))


def stage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw cards, dropping card numbers and security codes."""
    return typed_cards(read_raw(spark, data_dir, "raw_cards"))


def stage_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fraud labels to one per transaction to prevent join fan-out."""
    return get_latest_fraud_labels(read_raw(spark, data_dir, "fraud_labels"))
