"""Fraud concentration reports. Rates use labelled transactions only, and exposure is net of refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import (
    count_sum,
    money_sum,
    window_clause,
    ratio,
    share_of_total,
)
from cardmart.model.star import StarSchema
from cardmart.reports.measures import FRAUD_KPIS, compute_measures
from cardmart.reports.overview import compute_measures_by_slicer
from cardmart.rules import CUSTOMER_BANDS, ONLINE_CHANNEL

SENIOR_AGE = 65
PREPAID_CARD = "Debit (Prepaid)"


def fraud_lift(within: str | None = None) -> Column:
    """Return each row's fraud rate divided by the overall rate, or by the rate of its `within` partition."""
    window = window_clause(within)
    return ratio(
        "fraud_rate",
        f"try_divide(sum(fraud_txns) {window}, sum(labelled_txns) {window})",
    )


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud KPIs by channel, with each channel's share of transaction volume and exposure."""
    channels = compute_measures(
        StarSchema.open(spark, data_dir),
        ["txn_count", "total_value", *FRAUD_KPIS],
        by=["channel"],
    )
    return channels.select(
        "channel",
        "txn_count",
        share_of_total("txn_count").alias("txn_share"),
        "total_value",
        *FRAUD_KPIS,
        share_of_total("fraud_exposure").alias("exposure_share"),
    )


def channel_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's share of yearly volume and exposure, to track how fraud shifted with chip adoption."""
    by_year_channel = compute_measures(
        StarSchema.open(spark, data_dir),
        ["txn_count", *FRAUD_KPIS],
        by=["year", "channel"],
    )
    return by_year_channel.select(
        "*",
        share_of_total("txn_count", within="year").alias("txn_share"),
        share_of_total("fraud_exposure", within="year").alias("exposure_share"),
        fraud_lift(within="year").alias("fraud_lift"),
    )


def fraud_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each amount band's share of fraud cases and of exposure, since counts alone hide the monetary impact."""
    bands = compute_measures(
        StarSchema.open(spark, data_dir), ["txn_count", *FRAUD_KPIS], by=["amount_band"]
    )
    return bands.select(
        "*",
        share_of_total("fraud_txns").alias("case_share"),
        share_of_total("fraud_exposure").alias("exposure_share"),
    )


def fraud_by_mcc_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rate, lift over the portfolio rate and transaction value by merchant group."""
    groups = compute_measures(
        StarSchema.open(spark, data_dir),
        ["txn_count", "total_value", *FRAUD_KPIS],
        by=["mcc_group"],
    )
    return groups.select(
        "mcc_group",
        "txn_count",
        "total_value",
        share_of_total("total_value").alias("value_share"),
        *FRAUD_KPIS,
        fraud_lift().alias("fraud_lift"),
    )


def fraud_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rate and the number of defrauded customers by age band."""
    bands = compute_measures(
        StarSchema.open(spark, data_dir),
        [*FRAUD_KPIS, "defrauded_customers"],
        by=["age_band"],
    )
    return bands.select(
        "age_band", *FRAUD_KPIS, fraud_lift().alias("fraud_lift"), "defrauded_customers"
    )


def fraud_by_card_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rate and exposure by card type and, separately, by card brand."""
    products = compute_measures_by_slicer(
        StarSchema.open(spark, data_dir),
        ["txn_count", *FRAUD_KPIS],
        ["card_type", "card_brand"],
    )
    return products.withColumn(
        "fraud_lift", fraud_lift(within="slicer")
    ).withColumnRenamed("slicer", "attribute")


def value_risk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag segments with above-average value and segments with a fraud rate above the portfolio rate."""
    segments = compute_measures(
        StarSchema.open(spark, data_dir),
        ["total_value", *FRAUD_KPIS],
        by=list(CUSTOMER_BANDS),
    )
    # Cross-multiply both comparisons to avoid rounding errors from division.
    high_value = "total_value * count(total_value) OVER () > sum(total_value) OVER ()"
    high_risk = """CAST(fraud_txns AS DECIMAL(18,0)) * sum(labelled_txns) OVER ()
                   > CAST(labelled_txns AS DECIMAL(18,0)) * sum(fraud_txns) OVER ()"""
    return segments.select(
        *CUSTOMER_BANDS,
        "total_value",
        share_of_total("total_value").alias("value_share"),
        *FRAUD_KPIS,
        share_of_total("fraud_exposure").alias("exposure_share"),
        F.expr(f"coalesce({high_value}, false) AS high_value"),
        F.expr(f"{high_risk} AS high_risk"),
    )


def label_coverage_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage by year and channel, including the volume and value excluded from fraud measures."""
    measures = [
        "txn_count",
        "labelled_txns",
        "unlabelled_txns",
        "coverage",
        "labelled_value",
        "unlabelled_value",
    ]
    return compute_measures(
        StarSchema.open(spark, data_dir), measures, by=["year", "channel"]
    )


def risk_cohort_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud risk for the senior and prepaid card cohorts, stratified by online versus other channels.

    Controlling for channel shows whether a cohort is riskier or just shops online more often.
    """
    segments = compute_measures(
        StarSchema.open(spark, data_dir),
        ["txn_count", "total_value", "labelled_txns", "fraud_txns", "fraud_exposure"],
        by=["current_age", "card_type", "channel"],
    )
    cohorts = segments.groupBy(
        F.expr(f"coalesce(current_age >= {SENIOR_AGE}, false) AS is_senior"),
        F.expr(f"card_type <=> '{PREPAID_CARD}' AS is_prepaid"),
        F.expr(f"channel <=> '{ONLINE_CHANNEL}' AS is_online"),
    ).agg(
        count_sum("txn_count").alias("txn_count"),
        money_sum("total_value").alias("total_value"),
        count_sum("labelled_txns").alias("labelled_txns"),
        count_sum("fraud_txns").alias("fraud_txns"),
        ratio("sum(fraud_txns)", "sum(labelled_txns)").alias("fraud_rate"),
        money_sum("fraud_exposure").alias("fraud_exposure"),
    )
    return cohorts.withColumn("channel_lift", fraud_lift(within="is_online"))
