"""Backtests that estimate the impact of fraud controls on fraudulent and legitimate spend before rollout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, money_sum, money_total, ratio
from cardmart.functions.dates import MICROS_PER_MINUTE, timestamp_to_micros
from cardmart.model.star import StarSchema
from cardmart.operators.joins import null_safe_join
from cardmart.reports.measures import FRAUD_KPIS, compute_measures
from cardmart.rules import ONLINE_CHANNEL
from cardmart.workspace import materialize

STEP_UP_THRESHOLDS = (0, 50, 100, 250)
HOURLY_LIMITS = (1, 2, 3)

MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _with_value_decile(star: StarSchema, customer_totals: DataFrame) -> DataFrame:
    """Join `value_decile` onto per-customer aggregates. Null and unknown customers also have a decile."""
    return null_safe_join(
        customer_totals,
        star.customer_value.select("client_id", "value_decile"),
        ["client_id"],
    )


def _explode_values_sql(values: Sequence[int], alias: str) -> str:
    """Build a SQL expression that explodes `values` into a column named `alias`."""
    return f"explode(array({', '.join(f'{value}L' for value in values)})) AS {alias}"


def online_step_up_sizing(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = STEP_UP_THRESHOLDS
) -> DataFrame:
    """Estimate the impact of step-up authentication on online payments above each threshold, by customer decile."""
    star = StarSchema.open(spark, data_dir)
    # `highest` is the highest threshold that triggers a challenge for the transaction. Unchallenged fraud is
    # also kept, so that the same fact table scan yields the total portfolio exposure.
    threshold_cases = " ".join(
        f"WHEN amount > {value} THEN {value}"
        for value in sorted(thresholds, reverse=True)
    )
    highest_threshold = F.expr(
        f"if(channel = '{ONLINE_CHANNEL}', CASE {threshold_cases} END, NULL)"
    )
    facts = star.fact_transactions.withColumn("highest", highest_threshold).where(
        "highest IS NOT NULL OR is_fraud"
    )
    customer_totals = facts.groupBy("client_id", "is_fraud", "highest").agg(
        F.expr("count(*) AS txns"), sum_amount().alias("value")
    )
    customer_totals = materialize(customer_totals, "challenges")
    impact = (
        _with_value_decile(star, customer_totals)
        .selectExpr("*", _explode_values_sql(thresholds, "threshold"))
        .where("threshold <= highest")
        .groupBy("threshold", "value_decile")
        .agg(
            F.expr("sum(txns) AS challenged_txns"),
            F.expr("count(DISTINCT client_id) AS customers_touched"),
            money_sum("if(is_fraud, value, NULL)", or_zero=True).alias("fraud_value"),
            money_sum("if(NOT is_fraud, value, NULL)", or_zero=True).alias(
                "legitimate_value"
            ),
            money_sum("if(is_fraud IS NULL, value, NULL)", or_zero=True).alias(
                "unlabelled_value"
            ),
        )
    )
    total_exposure = customer_totals.where("is_fraud").agg(F.sum("value")).scalar()
    shares = impact.withColumn("exposure", total_exposure).withColumn(
        "exposure_share", ratio("fraud_value", "exposure")
    )
    return shares.drop("exposure")


def compute_card_velocities(facts: DataFrame) -> DataFrame:
    """Aggregate transactions by card, timestamp, channel and fraud label, and add the card's `velocity`.

    Velocity is the card's transaction count over the trailing hour, including the current timestamp; it is
    null if the card or timestamp is null. Windows are partitioned by card and day to limit skew from
    high-volume cards. The last hour of each day is replicated into the next day's partition, which keeps
    the count exact across midnight.
    """
    ts_micros = F.when(
        F.col("card_id").isNotNull(), timestamp_to_micros("transaction_ts")
    )
    timestamp_totals = facts.groupBy(
        F.expr("if(transaction_ts IS NULL, NULL, card_id) AS card"),
        ts_micros.alias("instant"),
        "channel",
        "is_fraud",
    ).agg(F.expr("count(*) AS txns"), sum_amount().alias("value"))
    txn_day = f"instant div {MICROS_PER_DAY}"
    overlap_day = f"(instant + {MICROS_PER_HOUR}) div {MICROS_PER_DAY}"
    replicated_df = timestamp_totals.selectExpr(
        "*", f"explode(array_distinct(array({txn_day}, {overlap_day}))) AS day"
    )
    # Subtracting two running totals takes linear time; a sliding frame would be re-aggregated for every row.
    running_sum = "sum(txns) OVER (PARTITION BY card, day ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    rolling_count = f"{running_sum.format('CURRENT ROW')} - coalesce({running_sum.format(f'{MICROS_PER_HOUR} PRECEDING')}, 0)"
    velocities = replicated_df.selectExpr(
        "*", f"if(instant IS NULL, NULL, {rolling_count}) AS velocity"
    )
    return velocities.where(f"day <=> {txn_day}").select(
        "channel", "is_fraud", "txns", "value", "velocity"
    )


def velocity_rule_backtest(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = HOURLY_LIMITS
) -> DataFrame:
    """Backtest hourly transaction limits per card, reporting the fraudulent and legitimate spend each would flag."""
    velocities = compute_card_velocities(
        StarSchema.open(spark, data_dir).fact_transactions
    )
    by_velocity = velocities.groupBy("channel", "is_fraud", "velocity").agg(
        F.expr("sum(txns) AS txns"), F.expr("sum(value) AS value")
    )
    by_limit = by_velocity.selectExpr("*", _explode_values_sql(limits, "max_per_hour"))
    is_flagged = "velocity > max_per_hour"
    return by_limit.groupBy("max_per_hour", "channel").agg(
        F.expr("sum(txns) AS txn_count"),
        F.expr(f"sum(if({is_flagged}, txns, 0)) AS flagged_txns"),
        F.expr(f"sum(if({is_flagged} AND is_fraud, txns, 0)) AS flagged_fraud"),
        F.expr(
            f"sum(if({is_flagged} AND NOT is_fraud, txns, 0)) AS flagged_legitimate"
        ),
        money_sum(f"if({is_flagged} AND is_fraud, value, NULL)", or_zero=True).alias(
            "fraud_value"
        ),
        money_sum(
            f"if({is_flagged} AND NOT is_fraud, value, NULL)", or_zero=True
        ).alias("legitimate_value"),
    )


def category_rule_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known merchant categories by fraud rate, with cumulative exposure and value shares at each cutoff."""
    by_mcc = compute_measures(
        StarSchema.open(spark, data_dir),
        ["total_value", *FRAUD_KPIS],
        by=["mcc_code", "mcc_group"],
    )
    labelled_mccs = by_mcc.where(
        "mcc_group IS NOT NULL AND labelled_txns > 0"
    ).withColumns(
        {
            name: money_total(f"coalesce({name}, 0)")
            for name in ("total_value", "fraud_exposure")
        }
    )
    # Unpartitioned windows are safe here: the input has at most one row per code in the MCC lookup.
    risk_window = "OVER (ORDER BY fraud_rate DESC, mcc_code)"
    return labelled_mccs.select(
        "*",
        F.expr(f"bigint(row_number() {risk_window}) AS risk_rank"),
        ratio(
            f"sum(fraud_exposure) {risk_window}", "sum(fraud_exposure) OVER ()"
        ).alias("cumulative_exposure_share"),
        ratio(f"sum(total_value) {risk_window}", "sum(total_value) OVER ()").alias(
            "cumulative_value_share"
        ),
    )


def payment_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment errors, affected customers and the most common error by value decile and channel."""
    star = StarSchema.open(spark, data_dir)
    customer_totals = star.transactions.groupBy(
        "client_id", "channel", "error_category"
    ).agg(
        F.expr("count(*) AS txns"),
        sum_amount("error_category IS NOT NULL").alias("value"),
    )
    # Count each customer only under their first error category in sort order, so customer counts are additive.
    is_first_error = (
        "error_category = min(error_category) OVER (PARTITION BY client_id, channel)"
    )
    error_totals = (
        _with_value_decile(
            star,
            customer_totals.selectExpr(
                "*", f"client_id IS NOT NULL AND {is_first_error} AS counts_customer"
            ),
        )
        .groupBy("value_decile", "channel", "error_category")
        .agg(
            F.expr("sum(txns) AS txns"),
            F.expr("sum(value) AS value"),
            F.expr("count_if(counts_customer) AS hit"),
        )
    )
    error_txns = "sum(if(error_category IS NOT NULL, txns, 0))"
    top_error = "min_by(error_category, if(error_category IS NOT NULL, struct(-txns, error_category), NULL))"
    return error_totals.groupBy("value_decile", "channel").agg(
        F.expr("sum(txns) AS txn_count"),
        F.expr(f"{error_txns} AS error_txns"),
        ratio(error_txns, "sum(txns)").alias("error_rate"),
        money_sum("value").alias("error_value"),
        F.expr("sum(hit) AS customers_affected"),
        F.expr(f"{top_error} AS top_error"),
    )


def error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode comma-separated errors into individual causes to distinguish fraud signals from payment friction.

    A transaction with several causes is counted under each, so only `sole_txns` is additive across causes.
    """
    error_totals = compute_measures(
        StarSchema.open(spark, data_dir),
        ["txn_count", "total_value", "labelled_txns", "fraud_txns"],
        by=["error_category", "channel"],
        where={"error_category": lambda error: error.isNotNull()},
    )
    causes_df = error_totals.selectExpr(
        "*",
        "array_distinct(transform(split(error_category, ','), c -> trim(c))) AS causes",
    )
    return (
        causes_df.selectExpr("*", "explode(causes) AS cause")
        .groupBy("cause", "channel")
        .agg(
            F.expr("sum(txn_count) AS txn_count"),
            F.expr("sum(if(size(causes) = 1, txn_count, 0)) AS sole_txns"),
            money_sum("total_value").alias("total_value"),
            F.expr("sum(labelled_txns) AS labelled_txns"),
            F.expr("sum(fraud_txns) AS fraud_txns"),
            ratio("sum(fraud_txns)", "sum(labelled_txns)").alias("fraud_rate"),
        )
    )
