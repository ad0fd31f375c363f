"""Key report findings: top segments and the statistical significance of differences in fraud rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import window_clause, ratio, share_of_total
from cardmart.model.star import StarSchema
from cardmart.reports.fraud import fraud_lift
from cardmart.reports.measures import FRAUD_KPIS
from cardmart.reports.overview import REPORT_SLICERS, compute_measures_by_slicer

# The z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def _top_member_by(measure: str, output_column: str) -> Column:
    """Build an aggregate that returns the top `member` by `measure` and its `output_column`, breaking ties by name."""
    sort_key = (
        f"if({measure} IS NOT NULL, struct(-{measure}, member IS NULL, member), NULL)"
    )
    return F.expr(
        f"min_by(struct(member, labelled_txns, {output_column} AS figure), {sort_key})"
    )


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slicer's top member by total value, by fraud exposure and by fraud rate.

    Each is reported with its portfolio share or its lift over the portfolio fraud rate, for use in management
    summaries. A null member with a non-null metric means that the blank member ranked first.

    The fraud rate ranking has no minimum sample size; `labelled_txns` gives the sample size of the top member.
    """
    members = compute_measures_by_slicer(
        StarSchema.open(spark, data_dir), ["total_value", *FRAUD_KPIS], REPORT_SLICERS
    )
    relative_metrics = members.select(
        "*",
        share_of_total("total_value", within="slicer").alias("value_share"),
        share_of_total("fraud_exposure", within="slicer").alias("exposure_share"),
        fraud_lift(within="slicer").alias("lift"),
    )
    leaders = relative_metrics.groupBy("slicer").agg(
        _top_member_by("total_value", "value_share").alias("value"),
        _top_member_by("fraud_exposure", "exposure_share").alias("exposure"),
        _top_member_by("nullif(fraud_rate, 0)", "lift").alias("risk"),
    )
    return leaders.selectExpr(
        "slicer",
        "value.member AS value_leader",
        "value.figure AS value_share",
        "exposure.member AS exposure_leader",
        "exposure.figure AS exposure_share",
        "risk.member AS risk_leader",
        "risk.figure AS fraud_lift",
        "risk.labelled_txns AS labelled_txns",
    )


def fraud_rate_significance(
    spark: SparkSession, data_dir: str, z: float = CONFIDENCE_Z
) -> DataFrame:
    """Compute a confidence interval for each member's fraud rate and compare it with the portfolio rate.

    Fraud is rare, so a member can rank first on very few cases. The Wilson score interval remains valid for
    rates near zero. It assumes independent cases, but fraud occurs in bursts, so it is somewhat too narrow.
    """
    members = compute_measures_by_slicer(
        StarSchema.open(spark, data_dir),
        ["labelled_txns", "fraud_txns", "fraud_rate"],
        REPORT_SLICERS,
    )
    centre = f"fraud_txns + {z * z / 2!r}D"
    denominator = f"labelled_txns + {z * z!r}D"
    margin = f"{z!r}D * sqrt(fraud_txns * (1 - fraud_rate) + {z * z / 4!r}D)"
    window = window_clause("slicer")
    intervals = members.where("labelled_txns > 0").select(
        "*",
        F.expr(
            f"if(fraud_txns = 0, 0, ({centre} - {margin}) / ({denominator})) AS rate_low"
        ),
        F.expr(
            f"if(fraud_txns = labelled_txns, 1, ({centre} + {margin}) / ({denominator})) AS rate_high"
        ),
        ratio(f"sum(fraud_txns) {window}", f"sum(labelled_txns) {window}").alias(
            "portfolio_rate"
        ),
    )
    significance_sql = """CASE WHEN rate_low > portfolio_rate THEN 'riskier'
                      WHEN rate_high < portfolio_rate THEN 'safer'
                      ELSE 'unproven' END AS verdict"""
    return intervals.selectExpr("*", significance_sql)
