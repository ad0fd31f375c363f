"""Approximate measures from bounded-size sketches, for datasets where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.dates import year_month
from cardmart.functions.sketches import hll_sketch
from cardmart.model.analysis import DECILES, aggregate_priced_by_customer
from cardmart.model.star import StarSchema
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize, new_temp_path

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_customer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of customers per month and channel."""
    dated_facts = facts.where("date_key IS NOT NULL")
    sketches = dated_facts.groupBy(
        F.expr("trunc(date_key, 'month') AS month"), "channel"
    ).agg(
        F.expr("count(*) AS txn_count"),
        F.expr(hll_sketch("client_id")).alias("customers"),
    )
    return sketches.select(
        year_month("month").alias("year_month"), "channel", "txn_count", "customers"
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate active customers at four grains, using sketch unions to avoid double counting."""
    grains = sketches.selectExpr(
        """stack(4, 'month_channel', year_month, channel,
                    'month', year_month, NULL,
                    'year', substring_index(year_month, '-', 1), NULL,
                    'all', NULL, NULL) AS (grain, period, channel)""",
        "txn_count",
        "customers",
    )
    return grains.groupBy("grain", "period", "channel").agg(
        F.expr("sum(txn_count) AS txn_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS approx_customers"),
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per month and channel, then roll them up to monthly, yearly and all-time estimates."""
    table = VersionedTable(
        spark,
        f"{output_dir or new_temp_path(spark, 'approx_active_customers')}/customer_sketches",
    )
    return roll_up_sketches(
        table.write(
            build_customer_sketches(StarSchema.open(spark, data_dir).transactions)
        )
    )


def approx_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign value deciles from nine approximate cut points, avoiding a global sort. Ties share a decile."""
    totals = materialize(
        aggregate_priced_by_customer(StarSchema.open(spark, data_dir).transactions),
        "totals",
    )
    # Negate so the highest-value customers come first and each quantile is its decile's inclusive upper bound.
    sort_key = -F.col("total_value").cast("double")
    probabilities = [decile / DECILES for decile in range(1, DECILES)]
    cut_points = (
        totals.agg(
            F.percentile_approx(sort_key, probabilities, QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    decile = sum(
        ((sort_key > cut_point).cast("bigint") for cut_point in cut_points),
        F.lit(1).cast("bigint"),
    )
    return totals.withColumn("value_decile", decile)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quantiles of transaction amounts by channel and fraud label state."""
    facts_with_amount = StarSchema.open(spark, data_dir).fact_transactions.where(
        "amount IS NOT NULL"
    )
    label_state = "CASE WHEN is_fraud THEN 'fraud' WHEN NOT is_fraud THEN 'legitimate' ELSE 'unlabelled' END"
    amount_stats = facts_with_amount.groupBy(
        "channel", F.expr(f"{label_state} AS label_state")
    ).agg(
        F.expr("count(*) AS txn_count"),
        F.expr("min(amount) AS min_amount"),
        F.expr("max(amount) AS max_amount"),
        F.percentile_approx(
            "amount", list(AMOUNT_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(AMOUNT_QUANTILES)
    )
    return amount_stats.selectExpr("*", *quantile_exprs).drop("quantiles")
