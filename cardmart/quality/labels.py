"""Fraud label checks: join fan-out and coverage of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import count_sum, rounded_ratio
from cardmart.functions.parsing import is_fraud_label
from cardmart.model.star import StarSchema
from cardmart.sources.extract import read_raw

COVERAGE_COUNTS = (
    "count(*) AS fact_rows",
    "count(is_fraud) AS labelled",
    "count_if(is_fraud) AS fraud_yes",
)


def label_fanout(transactions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Compute the fan-out of left joining raw transactions to raw labels, without running the join."""
    combined_df = transactions_df.selectExpr(
        "id AS transaction_id", "CAST(NULL AS BOOLEAN) AS says_fraud"
    ).unionByName(
        labels_df.select("transaction_id", is_fraud_label("label").alias("says_fraud"))
    )
    counts_by_id_df = combined_df.groupBy("transaction_id").agg(
        F.expr("count_if(says_fraud IS NULL) AS sources"),
        F.expr("count(says_fraud) AS labels"),
        F.expr("count_if(says_fraud) AS fraud_labels"),
    )
    summary_df = counts_by_id_df.agg(
        count_sum("sources").alias("source_rows"),
        count_sum("labels").alias("label_rows"),
        count_sum("sources * greatest(labels, 1)").alias("joined_rows"),
        F.expr("count_if(labels > 1) AS repeated_ids"),
        F.expr(
            "count_if(fraud_labels > 0 AND fraud_labels < labels) AS conflicting_ids"
        ),
        F.expr("count_if(sources = 0) AS stray_ids"),
    )
    return summary_df.selectExpr("*", "joined_rows = source_rows AS passed")


def label_coverage(fact_df: DataFrame) -> DataFrame:
    """Return one row with label coverage, the fraud rate, and the rate with unlabelled rows treated as non-fraud."""
    return with_coverage_rates(fact_df.selectExpr(*COVERAGE_COUNTS))


def with_coverage_rates(counts_df: DataFrame) -> DataFrame:
    """Add the `label_coverage` rate columns to a row of COVERAGE_COUNTS."""
    return counts_df.select(
        "*",
        rounded_ratio("100 * fraud_yes", "labelled", 3).alias("fraud_rate_pct"),
        rounded_ratio("100 * labelled", "fact_rows", 3).alias("coverage_pct"),
        rounded_ratio("100 * fraud_yes", "fact_rows", 3).alias("diluted_rate_pct"),
    )


def check_label_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw labels for join fan-out, and count duplicate, conflicting and unmatched transaction IDs."""
    return label_fanout(
        read_raw(spark, data_dir, "raw_transactions"),
        read_raw(spark, data_dir, "fraud_labels"),
    )


def check_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label coverage and the fraud rate, both excluding and including unlabelled transactions."""
    return label_coverage(StarSchema.open(spark, data_dir).fact_transactions)
