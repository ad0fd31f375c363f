"""Build the customer value and monthly trend analysis tables.

Values are net and unfiltered: every sum includes refunds and transactions with errors.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, money_total, rounded_ratio
from cardmart.functions.dates import year_month
from cardmart.model.fact import build_unlabelled_facts
from cardmart.model.staging import stage_transactions
from cardmart.operators.ranking import rank_rows, ntile_from_rank
from cardmart.rules import SNAPSHOT_DATE
from cardmart.workspace import materialize

CUSTOMER_VALUE_COLUMNS = (
    "client_id",
    "txn_count",
    "total_value",
    "avg_txn_value",
    "last_txn_date",
    "recency_days",
    "value_decile",
    "pct_of_total_value",
)

# Count of transactions with a non-null amount. Stored in the analysis tables for refreshes, but excluded from reports.
PRICED_TXNS = "priced_txns"

DECILES = 10
MOVING_AVERAGE_MONTHS = 3


def customer_value_order() -> list[Column]:
    """Return sort keys for descending customer value, breaking ties by ID so that deciles are deterministic."""
    return [F.desc_nulls_last("total_value"), F.asc_nulls_last("client_id")]


def aggregate_by_customer(facts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate transaction counts, total value and last transaction date per `client_id`, including null.

    `extra_aggs` adds named aggregates, so reports can avoid a second scan of the fact table.
    """
    return facts.groupBy("client_id").agg(
        *_customer_aggregates(),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def _customer_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS txn_count"),
        sum_amount().alias("total_value"),
        F.expr(f"count(amount) AS {PRICED_TXNS}"),
        F.expr("max(date_key) AS last_txn_date"),
    ]


def aggregate_priced_by_customer(facts: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute `total_value` by customer and `group_cols`, excluding null customer IDs and null totals."""
    customer_facts = facts.where("client_id IS NOT NULL")
    totals = customer_facts.groupBy("client_id", *group_cols).agg(
        sum_amount().alias("total_value")
    )
    return totals.where("total_value IS NOT NULL")


def recency_days(snapshot_date: date = SNAPSHOT_DATE) -> Column:
    """Return the days from `last_txn_date` to `snapshot_date`, negative if the transaction is after the snapshot."""
    return F.expr(
        f"bigint(datediff(DATE '{snapshot_date}', last_txn_date)) AS recency_days"
    )


def rank_customers(totals: DataFrame, snapshot_date: date = SNAPSHOT_DATE) -> DataFrame:
    """Add average, recency, decile (1 is highest), value share and `value_rank` to `aggregate_by_customer` output."""
    return rank_rows(totals, customer_value_order(), totals=["total_value"]).select(
        *totals.columns,
        rounded_ratio("total_value", PRICED_TXNS, 2).alias("avg_txn_value"),
        recency_days(snapshot_date),
        ntile_from_rank(DECILES).alias("value_decile"),
        rounded_ratio("total_value * 100", "total_value_overall", 3).alias(
            "pct_of_total_value"
        ),
        F.expr("position AS value_rank"),
    )


def customer_value_from_totals(
    totals: DataFrame, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the stored customer value table from `aggregate_by_customer` output."""
    return rank_customers(totals, snapshot_date).select(
        *CUSTOMER_VALUE_COLUMNS, PRICED_TXNS
    )


def build_customer_value_table(
    facts: DataFrame, snapshot_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """One row for each customer with a transaction. Deciles are fixed here and never ranked again."""
    return customer_value_from_totals(aggregate_by_customer(facts), snapshot_date).drop(
        PRICED_TXNS
    )


def top_decile_pct() -> Column:
    """Sum the top decile's rounded percentages in the customer value table, to one decimal place."""
    pct_expr = "if(value_decile = 1, CAST(pct_of_total_value AS DECIMAL(38,3)), NULL)"
    return F.expr(f"double(round(sum({pct_expr}), 1))")


def aggregate_by_month(facts: DataFrame) -> DataFrame:
    """Aggregate value and volume for each month with transactions. Null dates are grouped under a null month."""
    monthly_totals = facts.groupBy(F.expr("trunc(date_key, 'month') AS month")).agg(
        sum_amount().alias("monthly_value"),
        F.expr("count(*) AS monthly_txns"),
        F.expr(f"count(amount) AS {PRICED_TXNS}"),
    )
    return monthly_totals.select(
        year_month("month").alias("year_month"),
        "monthly_value",
        "monthly_txns",
        PRICED_TXNS,
    )


def aggregate_customer_and_month_totals(
    facts: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute the results of `aggregate_by_customer` and `aggregate_by_month` in a single scan of the fact table."""
    totals = (
        facts.withColumn("month", F.trunc("date_key", "month"))
        .groupingSets([["client_id"], ["month"]], "client_id", "month")
        .agg(F.expr("grouping(month) = 0 AS is_month"), *_customer_aggregates())
    )
    totals = materialize(totals, "totals")
    monthly_totals = totals.where("is_month").select(
        year_month("month").alias("year_month"),
        F.expr("total_value AS monthly_value"),
        F.expr("txn_count AS monthly_txns"),
        PRICED_TXNS,
    )
    return totals.where("NOT is_month").drop("month", "is_month"), monthly_totals


def with_trend(monthly_totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a running total and moving average, partitioned by the `within` columns.

    The window frame is row-based, so the average skips months with no transactions. Each window partition has one row
    per month.
    """
    window_spec = f"{'PARTITION BY ' + ', '.join(within) if within else ''} ORDER BY year_month NULLS LAST"
    moving_window = f"OVER ({window_spec} ROWS {MOVING_AVERAGE_MONTHS - 1} PRECEDING)"
    windowed = monthly_totals.select(
        "*",
        money_total(
            f"sum(monthly_value) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        ).alias("running_value"),
        F.expr(f"sum(monthly_value) {moving_window} AS recent_value"),
        F.expr(f"count(monthly_value) {moving_window} AS recent_months"),
    )
    moving_avg = rounded_ratio("recent_value", "recent_months", 2)
    return windowed.select(
        *monthly_totals.columns, "running_value", moving_avg.alias("moving_avg_3m")
    )


def build_monthly_trend_table(facts: DataFrame) -> DataFrame:
    """One row for each month with a transaction."""
    return with_trend(aggregate_by_month(facts)).drop(PRICED_TXNS)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every active customer by net value, with count, average, recency, decile and share."""
    return build_customer_value_table(
        build_unlabelled_facts(stage_transactions(spark, data_dir))
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value and volume per month, with a running total and a three-month moving average."""
    return build_monthly_trend_table(
        build_unlabelled_facts(stage_transactions(spark, data_dir))
    )
