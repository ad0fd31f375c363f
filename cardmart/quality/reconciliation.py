"""Reconciliation of build metrics against independently computed report measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.model.analysis import top_decile_pct
from cardmart.model.star import StarSchema
from cardmart.quality.labels import label_coverage
from cardmart.reports.measures import compute_measures

# Metric name -> (formula over the report measures, absolute tolerance). The build rounds its two
# percentages; the other metrics must match exactly.
METRICS = {
    "fraud_rate_pct": ("100 * fraud_rate", 0.001),
    "top_decile_pct": ("100 * top_decile_share", 0.1),
    "total_value": ("total_value", 0),
    "txn_count": ("txn_count", 0),
    "active_customers": ("active_customers", 0),
}


def _unpivot_metrics(df: DataFrame, value_column: str) -> DataFrame:
    double_df = df.selectExpr(*(f"double({name}) AS {name}" for name in df.columns))
    return double_df.unpivot([], df.columns, "metric", value_column)


def reconcile_metrics(star: StarSchema) -> DataFrame:
    """Compare each metric from the checks and analysis tables with its report measure, within tolerance."""
    customer_metrics = star.customer_value.agg(
        top_decile_pct().alias("top_decile_pct"),
        F.expr("coalesce(sum(txn_count), 0) AS txn_count"),
        F.expr("count(client_id) AS active_customers"),
    )
    model_metrics = (
        _unpivot_metrics(
            label_coverage(star.fact_transactions).select("fraud_rate_pct"),
            "model_value",
        )
        .union(
            _unpivot_metrics(
                star.monthly_trend.selectExpr("sum(monthly_value) AS total_value"),
                "model_value",
            )
        )
        .union(_unpivot_metrics(customer_metrics, "model_value"))
    )
    measures = compute_measures(
        star,
        [
            "fraud_rate",
            "top_decile_share",
            "total_value",
            "txn_count",
            "active_customers",
        ],
    )
    formulas = [f"{formula} AS {name}" for name, (formula, _) in METRICS.items()]
    report_metrics = _unpivot_metrics(measures.selectExpr(*formulas), "report_value")
    tolerance_cases = " ".join(
        f"WHEN '{name}' THEN {tolerance}D" for name, (_, tolerance) in METRICS.items()
    )
    within_tolerance = (
        f"abs(model_value - report_value) <= CASE metric {tolerance_cases} END"
    )
    return model_metrics.join(report_metrics, "metric").selectExpr(
        "*", f"coalesce({within_tolerance}, model_value <=> report_value) AS agrees"
    )


def reconcile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fraud rate, top-decile share, value, volume and customers between build and report.

    Only the top-decile share can differ: the build sums rounded percentages, and with many customers most
    of those round to zero.
    """
    return reconcile_metrics(StarSchema.open(spark, data_dir))
