"""Detect transactions that have valid keys but violate business rules. Report measures still include them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import count_sum, money_total
from cardmart.model.star import StarSchema
from cardmart.rules import CHIP_CHANNEL

# Successful purchases that match on all of these columns are treated as duplicate charges.
DUPLICATE_CHARGE_KEY = ("card_id", "merchant_id", "transaction_ts", "amount")

# A card is valid from its account opening month through the end of its expiry month.
CARD_CONFLICT_RULES = {
    "before_opening": "month < acct_open_date",
    "after_expiry": "month > expiry_date",
    "chip_without_chip": "by_chip AND NOT has_chip",
}


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchases that were charged more than once, with the excess amount charged."""
    purchases_df = StarSchema.open(spark, data_dir).transactions.where(
        "error_category IS NULL AND amount > 0"
    )
    charge_counts_df = (
        purchases_df.dropna(subset=DUPLICATE_CHARGE_KEY)
        .groupBy(*DUPLICATE_CHARGE_KEY)
        .agg(
            F.expr("min(transaction_id) AS first_transaction_id"),
            F.expr("count(*) AS charges"),
        )
    )
    return charge_counts_df.where("charges > 1").withColumn(
        "excess_value", money_total("(charges - 1) * amount")
    )


def check_card_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used before account opening or after expiry, and non-chip cards with chip transactions."""
    star = StarSchema.open(spark, data_dir)
    # Pre-aggregate by month to avoid skew: even the most active card contributes only a few hundred rows to the join.
    monthly_counts_df = star.transactions.groupBy(
        "card_id",
        F.expr("trunc(date_key, 'month') AS month"),
        F.expr(f"channel <=> '{CHIP_CHANNEL}' AS by_chip"),
    ).agg(F.expr("count(*) AS txns"))
    violation_exprs = [
        count_sum(f"if({rule}, txns, 0)").alias(name)
        for name, rule in CARD_CONFLICT_RULES.items()
    ]
    cards_df = (
        monthly_counts_df.join(star.dim_card, "card_id")
        .groupBy("card_id")
        .agg(F.expr("sum(txns) AS txn_count"), *violation_exprs)
    )
    return cards_df.where(F.greatest(*CARD_CONFLICT_RULES) > 0)
