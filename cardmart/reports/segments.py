"""Reports on value by customer segment and the customers in each segment.

Facts with a null or unmatched customer key form a null band in every report, so rows reconcile to the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, money_sum, ratio, share_of_total
from cardmart.functions.dates import year_month
from cardmart.model.analysis import with_trend
from cardmart.model.star import StarSchema
from cardmart.operators.joins import null_safe_join
from cardmart.reports.measures import VALUE_KPIS, compute_measures
from cardmart.rules import CUSTOMER_BANDS
from cardmart.workspace import materialize

# Crosstab column names mapped to income bands, in ascending order of income.
INCOME_COLUMNS = dict(
    zip(
        ("under_30k", "from_30k", "from_50k", "from_75k", "from_100k"),
        CUSTOMER_BANDS["income_band"].labels,
    )
)

# Value = customers * frequency * average transaction size, so value growth is the product of the other factors.
GROWTH_FACTORS = {
    "value_growth": "total_value",
    "customer_growth": "active_customers",
    "frequency_growth": "txns_per_customer",
    "size_growth": "avg_txn_value",
}


def summarize_value_by(star: StarSchema, attribute: str) -> DataFrame:
    """Summarize value, volume and activity by `attribute`, with each member's share of total value."""
    return compute_measures(star, VALUE_KPIS, by=[attribute]).select(
        attribute,
        "total_value",
        share_of_total("total_value").alias("value_share"),
        *VALUE_KPIS[1:],
    )


def value_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value, volume and activity by income band."""
    return summarize_value_by(StarSchema.open(spark, data_dir), "income_band")


def value_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value, volume and activity by age band."""
    return summarize_value_by(StarSchema.open(spark, data_dir), "age_band")


def value_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value, volume and activity by credit score band."""
    return summarize_value_by(StarSchema.open(spark, data_dir), "credit_band")


def segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot value with age bands as rows and income bands as columns, adding each row's top income band."""
    segments_df = compute_measures(
        StarSchema.open(spark, data_dir),
        ["total_value"],
        by=["age_band", "income_band"],
    )
    crosstab_df = segments_df.groupBy("age_band").agg(
        *(
            money_sum(f"if(income_band = '{band}', total_value, NULL)").alias(n)
            for n, band in INCOME_COLUMNS.items()
        ),
        money_sum("total_value").alias("total_value"),
    )
    max_value = F.greatest(*INCOME_COLUMNS)
    top_band = F.coalesce(
        *(
            F.when(F.col(name) == max_value, band)
            for name, band in INCOME_COLUMNS.items()
        )
    )
    return crosstab_df.withColumn("top_income_band", top_band)


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend, with running total and moving average, for each age band."""
    measures_df = compute_measures(
        StarSchema.open(spark, data_dir),
        ["total_value", "txn_count"],
        by=["age_band", "txn_month"],
    )
    monthly_df = measures_df.select(
        "age_band",
        year_month("txn_month").alias("year_month"),
        F.expr("total_value AS monthly_value"),
        F.expr("txn_count AS monthly_txns"),
    )
    return with_trend(monthly_df, within=["age_band"])


def segment_growth(
    spark: SparkSession, data_dir: str, attribute: str = "income_band"
) -> DataFrame:
    """Decompose each segment's year-over-year value growth into customer count, frequency and transaction size.

    Growth is a ratio to the prior year, or null if the segment had no facts that year. Totals cover each year in
    full, and facts outside the calendar form a null year. If the calendar ends before December, its last year is
    flagged as `partial_year` and compared with the same months of the prior year.
    """
    star = StarSchema.open(spark, data_dir)
    by = [attribute, "year"]
    _, snapshot_date = star.calendar_span
    yearly_df = materialize(compute_measures(star, VALUE_KPIS, by), "years")
    prior_ytd_slicers = {
        "year": snapshot_date.year - 1,
        "month_num": range(1, snapshot_date.month + 1),
    }
    baseline_df = yearly_df.where(F.col("year") < snapshot_date.year - 1).union(
        compute_measures(star, VALUE_KPIS, by, prior_ytd_slicers)
    )
    baseline_df = baseline_df.selectExpr(
        attribute, "year + 1 AS year", f"struct({', '.join(VALUE_KPIS)}) AS base"
    )
    partial_year = F.expr(
        f"make_date(year, 12, 1) > DATE '{snapshot_date}' AS partial_year"
    )
    growth_exprs = [
        ratio(measure, f"base.{measure}").alias(name)
        for name, measure in GROWTH_FACTORS.items()
    ]
    return null_safe_join(yearly_df, baseline_df, by).select(
        *by, partial_year, "total_value", "active_customers", *growth_exprs
    )


def top_decile_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each band's value that comes from the portfolio-wide top decile."""
    star = StarSchema.open(spark, data_dir)
    customers_df = star.customer_value.join(
        star.attributes_of("client_id", CUSTOMER_BANDS), "client_id", "left"
    )
    unpivoted_df = customers_df.unpivot(
        ["total_value", "value_decile"], list(CUSTOMER_BANDS), "attribute", "band"
    )
    segments_df = unpivoted_df.groupBy("attribute", "band").agg(
        F.expr("count(*) AS customers"),
        F.expr("count_if(value_decile = 1) AS top_decile_customers"),
        money_sum("total_value").alias("total_value"),
        money_sum("if(value_decile = 1, total_value, NULL)").alias("top_decile_value"),
    )
    return segments_df.withColumn(
        "top_decile_share", ratio("top_decile_value", "total_value")
    )


def segment_drill_through(
    spark: SparkSession,
    data_dir: str,
    attribute: str = "age_band",
    member: str = "45-54",
) -> DataFrame:
    """Return a segment's active customers with their value, portfolio-wide decile, recency and fraud measures."""
    star = StarSchema.open(spark, data_dir)
    segment_df = star.dim_customer.join(
        star.customer_value_and_fraud, "client_id"
    ).where(F.col(attribute) == member)
    return segment_df.select(
        "client_id",
        "current_age",
        "gender",
        "income_band",
        "credit_band",
        "debt_to_income",
        "txn_count",
        "total_value",
        "value_decile",
        "recency_days",
        "fraud_txns",
        "fraud_exposure",
    )


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each merchant group's net value into purchases, refunds and failed payments."""
    star = StarSchema.open(spark, data_dir)
    txn_type_expr = """CASE WHEN error_category IS NOT NULL THEN 'error'
                   WHEN amount > 0 THEN 'purchase'
                   WHEN amount < 0 THEN 'refund' END AS kind"""
    mcc_totals_df = star.transactions.groupBy("mcc_code", F.expr(txn_type_expr)).agg(
        F.expr("count(*) AS txns"), sum_amount().alias("value")
    )
    agg_exprs = []
    for txn_type in ("purchase", "refund", "error"):
        agg_exprs.append(
            F.expr(f"sum(if(kind = '{txn_type}', txns, 0)) AS {txn_type}_txns")
        )
        agg_exprs.append(
            money_sum(f"if(kind = '{txn_type}', value, NULL)", or_zero=True).alias(
                f"{txn_type}_value"
            )
        )
    group_totals_df = (
        mcc_totals_df.join(star.dim_mcc, "mcc_code", "left")
        .groupBy("mcc_group")
        .agg(
            F.expr("sum(txns) AS txn_count"),
            *agg_exprs,
            money_sum("value", or_zero=True).alias("net_value"),
        )
    )
    return group_totals_df.withColumn(
        "refund_ratio", ratio("-refund_value", "purchase_value")
    )
