"""Reports on value concentration and the customers and cards to target for retention and upsell."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import (
    sum_amount,
    count_sum,
    money_sum,
    money_total,
    ratio,
    share_of_total,
)
from cardmart.functions.dates import is_in_calendar
from cardmart.model.analysis import (
    DECILES,
    customer_value_order,
    aggregate_by_customer,
    aggregate_priced_by_customer,
    rank_customers,
)
from cardmart.model.star import StarSchema
from cardmart.operators.ranking import rank_rows, ntile_from_rank
from cardmart.reports.measures import FRAUD_KPIS

# Sentinel decile for a customer with no transactions in a year.
INACTIVE = 0

# Number of days before and after a customer's first fraud over which spend is compared.
REACTION_DAYS = 90

# Eligibility for a credit card offer. The score threshold is the lower bound of the 'Good' credit band.
CREDIT_CARD = "Credit"
UPSELL_RULE = "value_decile <= 5 AND recency_days <= 90 AND credit_score >= 670"


def value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value and fraud by customer decile, with the cumulative share of value."""
    totals_df = aggregate_by_customer(
        StarSchema.open(spark, data_dir).fact_transactions,
        labelled_txns=F.count("is_fraud"),
        fraud_txns=F.count_if("is_fraud"),
        fraud_exposure=sum_amount("is_fraud"),
    )
    deciles_df = (
        rank_customers(totals_df)
        .groupBy("value_decile")
        .agg(
            F.expr("count(*) AS customers"),
            money_sum("total_value").alias("total_value"),
            count_sum("labelled_txns").alias("labelled_txns"),
            count_sum("fraud_txns").alias("fraud_txns"),
            ratio("sum(fraud_txns)", "sum(labelled_txns)").alias("fraud_rate"),
            money_sum("fraud_exposure").alias("fraud_exposure"),
        )
    )
    cumulative_share = ratio(
        "sum(total_value) OVER (ORDER BY value_decile)", "sum(total_value) OVER ()"
    )
    return deciles_df.select(
        "value_decile",
        "customers",
        "total_value",
        share_of_total("total_value").alias("value_share"),
        cumulative_share.alias("cumulative_share"),
        *FRAUD_KPIS,
    )


def _value_in_year(snapshot_date: date, years_back: int) -> Column:
    """Return an aggregate that sums value over the twelve months ending `years_back` years before `snapshot_date`."""
    start_exclusive, end_inclusive = (
        f"add_months(DATE '{snapshot_date}', {-12 * years})"
        for years in (years_back + 1, years_back)
    )
    return F.coalesce(
        sum_amount(f"date_key > {start_exclusive} AND date_key <= {end_inclusive}"),
        money_total("0"),
    )


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-decile customers found in `dim_customer`, with recency and year-over-year change in spend."""
    star = StarSchema.open(spark, data_dir)
    _, snapshot_date = star.calendar_span
    totals_df = aggregate_by_customer(
        star.transactions,
        last_year_value=_value_in_year(snapshot_date, 0),
        prior_year_value=_value_in_year(snapshot_date, 1),
    )
    top_decile_df = rank_customers(totals_df, snapshot_date).where("value_decile = 1")
    return top_decile_df.join(star.dim_customer, "client_id").select(
        "client_id",
        "value_rank",
        "total_value",
        "recency_days",
        "age_band",
        "income_band",
        "last_year_value",
        "prior_year_value",
        money_total("last_year_value - prior_year_value").alias("value_change"),
    )


def retention_leverage(
    spark: SparkSession, data_dir: str, top: int = 30, bottom: int = 300
) -> DataFrame:
    """Return one row comparing the cost of losing the `top` highest-value and `bottom` lowest-value customers.

    `break_even_customers` is the number of lowest-value customers needed to match the top customers' total.
    """
    totals_df = aggregate_priced_by_customer(
        StarSchema.open(spark, data_dir).transactions
    ).withColumnRenamed("total_value", "value")
    ranked_df = rank_rows(
        totals_df, [F.asc("value"), F.asc("client_id")], running=["value"]
    )
    top_value = (
        ranked_df.where(f"position > population - {top}")
        .agg(money_sum("value"))
        .scalar()
    )
    summary_df = ranked_df.withColumn("target", top_value).agg(
        F.expr("count(*) AS customers"),
        F.expr("max(target) AS top_value"),
        money_sum(f"if(position <= {bottom}, value, NULL)").alias("bottom_value"),
        F.expr(
            "min(if(value_running >= target, position, NULL)) AS break_even_customers"
        ),
    )
    leverage = ratio("top_value", "bottom_value").alias("leverage")
    return summary_df.select(
        "customers", "top_value", "bottom_value", leverage, "break_even_customers"
    )


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year customer transitions between deciles. Decile 0 marks an inactive year."""
    star = StarSchema.open(spark, data_dir)
    start_date, end_date = star.calendar_span
    facts_df = star.transactions.where(
        is_in_calendar("date_key", (start_date, end_date))
    )
    yearly_df = aggregate_priced_by_customer(
        facts_df, F.expr("bigint(year(date_key)) AS year")
    )
    ranked_df = rank_rows(
        yearly_df, customer_value_order(), within=["year"]
    ).withColumn("decile", ntile_from_rank(DECILES))
    # Each customer-year is the start of one transition and the end of another.
    endpoints_df = ranked_df.selectExpr(
        "*", "explode(array(year, year - 1)) AS from_year"
    )
    transitions_df = (
        endpoints_df.where(
            f"from_year >= {start_date.year} AND from_year < {end_date.year}"
        )
        .groupBy("client_id", "from_year")
        .agg(
            F.expr(f"max(if(year = from_year, decile, {INACTIVE})) AS from_decile"),
            F.expr(f"max(if(year > from_year, decile, {INACTIVE})) AS to_decile"),
            F.expr("max(if(year = from_year, total_value, NULL)) AS from_value"),
            F.expr("max(if(year > from_year, total_value, NULL)) AS to_value"),
        )
    )
    return transitions_df.groupBy("from_year", "from_decile", "to_decile").agg(
        F.expr("count(*) AS customers"),
        money_sum("from_value", or_zero=True).alias("from_value"),
        money_sum("to_value", or_zero=True).alias("to_value"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly active customers, value and retention for cohorts defined by first transaction year."""
    star = StarSchema.open(spark, data_dir)
    facts_df = star.transactions.where(
        is_in_calendar("date_key", star.calendar_span)
    ).where("client_id IS NOT NULL")
    yearly_df = facts_df.groupBy(
        "client_id", F.expr("bigint(year(date_key)) AS year")
    ).agg(sum_amount().alias("value"))
    # Window partitions stay small: one row per year for each customer here, and for each cohort below.
    cohorts_df = (
        yearly_df.selectExpr(
            "*", "min(year) OVER (PARTITION BY client_id) AS cohort_year"
        )
        .groupBy("cohort_year", "year")
        .agg(F.expr("count(*) AS customers"), money_sum("value").alias("total_value"))
    )
    return cohorts_df.withColumn(
        "retention",
        ratio("customers", "max(customers) OVER (PARTITION BY cohort_year)"),
    )


def upsell_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recently active customers in the top five deciles who have good credit but no credit card."""
    star = StarSchema.open(spark, data_dir)
    credit_cardholders_df = (
        star.dim_card.where(F.col("card_type") == CREDIT_CARD)
        .select("client_id")
        .distinct()
    )
    eligible_df = star.dim_customer.join(star.customer_value, "client_id").where(
        UPSELL_RULE
    )
    return eligible_df.join(credit_cardholders_df, "client_id", "left_anti").select(
        "client_id",
        "value_decile",
        "total_value",
        "recency_days",
        "income_band",
        "credit_band",
        "debt_to_income",
    )


def spend_after_fraud(
    spark: SparkSession, data_dir: str, days: int = REACTION_DAYS
) -> DataFrame:
    """Compare customers' spend before and after their first fraud, by value decile.

    This measures the cost of fraud not captured by exposure. Both periods exclude fraudulent transactions and
    the date of the first fraud. A customer is included only if both periods fall entirely within the calendar.
    """
    star = StarSchema.open(spark, data_dir)
    start_date, end_date = star.calendar_span
    facts_df = star.fact_transactions.where(
        is_in_calendar("date_key", (start_date, end_date))
    ).where("client_id IS NOT NULL")
    daily_df = facts_df.groupBy("client_id", "date_key").agg(
        F.expr("bool_or(is_fraud) AS struck"),
        F.expr("count_if(is_fraud IS NOT TRUE) AS txns"),
        sum_amount("is_fraud IS NOT TRUE").alias("value"),
    )
    # Each window partition has at most one row per calendar day, regardless of the customer's transaction volume.
    first_fraud_expr = (
        "min(if(struck, date_key, NULL)) OVER (PARTITION BY client_id) AS first_fraud"
    )
    defrauded_df = (
        daily_df.selectExpr("*", first_fraud_expr)
        .where(
            is_in_calendar(
                "first_fraud",
                (start_date + timedelta(days), end_date - timedelta(days)),
            )
        )
        .selectExpr("*", "datediff(date_key, first_fraud) AS since")
        .groupBy("client_id")
        .agg(
            money_sum(f"if(since BETWEEN -{days} AND -1, value, NULL)").alias(
                "value_before"
            ),
            money_sum(f"if(since BETWEEN 1 AND {days}, value, NULL)").alias(
                "value_after"
            ),
            F.expr(f"sum(if(since BETWEEN 1 AND {days}, txns, 0)) AS txns_after"),
        )
    )
    deciles_df = (
        defrauded_df.join(star.customer_value, "client_id")
        .groupBy("value_decile")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr("count_if(txns_after = 0) AS silent_customers"),
            money_sum("value_before", or_zero=True).alias("value_before"),
            money_sum("value_after", or_zero=True).alias("value_after"),
        )
    )
    return deciles_df.withColumn("value_kept", ratio("value_after", "value_before"))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no transactions, who are excluded from the per-customer measures."""
    star = StarSchema.open(spark, data_dir)
    active_df = star.transactions.select("client_id").distinct()
    card_counts_df = star.dim_card.groupBy("client_id").agg(
        F.count("*").alias("cards_held")
    )
    return (
        star.dim_customer.join(active_df, "client_id", "left_anti")
        .join(card_counts_df, "client_id", "left")
        .selectExpr(
            "client_id",
            "age_band",
            "income_band",
            "credit_band",
            "coalesce(cards_held, 0) AS cards_held",
        )
    )


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's usage against its limit and tenure, to identify unused cards and upsell candidates."""
    star = StarSchema.open(spark, data_dir)
    monthly_df = star.transactions.groupBy(
        "card_id", F.expr("trunc(date_key, 'month') AS month")
    ).agg(
        F.expr("count(*) AS txns"),
        sum_amount().alias("value"),
        F.expr("max(date_key) AS last_date"),
    )
    usage_df = monthly_df.groupBy("card_id").agg(
        F.expr("sum(txns) AS txns"),
        money_sum("value").alias("total_value"),
        F.expr("max(last_date) AS last_txn_date"),
        F.expr("count(month) AS months"),
        money_total("max(if(month IS NOT NULL, value, NULL))").alias(
            "peak_month_value"
        ),
    )
    return star.dim_card.join(usage_df, "card_id", "left").select(
        "card_id",
        "card_type",
        "credit_limit",
        "account_tenure_years",
        F.expr("coalesce(txns, 0) AS txn_count"),
        "total_value",
        "last_txn_date",
        F.expr("coalesce(months, 0) AS active_months"),
        "peak_month_value",
        ratio("peak_month_value", "credit_limit").alias("peak_utilisation"),
    )
