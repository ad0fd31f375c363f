"""Which active customers will go a year without a transaction, so that retention can reach them first.

At a cut-off day a customer is active with a transaction in the year up to it, and lapsed with none in the
year after. The model learns at one cut-off and scores a year later, so it never sees the year it predicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.learning.classifier import LogisticModel, area_under_curve, fit_logistic
from cardmart.model.star import StarSchema
from cardmart.session import run_concurrently, create_small_dataframe
from cardmart.workspace import materialize, new_temp_path, report, get_run_timestamp

TRAINING_CUTOFF = date(2017, 10, 31)
SCORING_CUTOFF = date(2018, 10, 31)

TERMS = (
    "log1p(recency_days)",
    "recency_days / 365D",
    "log1p(txns_last_year)",
    # Expected transactions since the last one: a month of inactivity is a stronger signal for a frequent customer.
    "log1p(txns_last_year * recency_days / 365D)",
)
PRIOR_SD = 1.0

# Pseudo-observations: one long-inactive customer who lapsed and one recently active customer who was retained.
# With no training data, these make the score fall back to ranking by recency.
PRIOR_EXAMPLES = (
    {"txns_last_year": 1, "recency_days": 364, "lapsed": True},
    {"txns_last_year": 1, "recency_days": 0, "lapsed": False},
)


def build_activity_features(facts: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return prior-year features and the next-year `lapsed` label for the customers active at each cutoff."""
    start_sql = f"add_months(DATE '{min(cutoffs)}', -12)"
    end_sql = f"add_months(DATE '{max(cutoffs)}', 12)"
    cutoffs_sql = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    in_lookback = "date_key > add_months(cutoff, -12) AND date_key <= cutoff"
    return (
        facts.where(
            f"client_id IS NOT NULL AND date_key > {start_sql} AND date_key <= {end_sql}"
        )
        .selectExpr("client_id", "date_key", f"explode(array({cutoffs_sql})) AS cutoff")
        .groupBy("client_id", "cutoff")
        .agg(
            F.expr(f"count_if({in_lookback}) AS txns_last_year"),
            F.expr(
                f"bigint(min(if({in_lookback}, datediff(cutoff, date_key), NULL))) AS recency_days"
            ),
            F.expr(
                "count_if(date_key > cutoff AND date_key <= add_months(cutoff, 12)) = 0 AS lapsed"
            ),
        )
        .where("txns_last_year > 0")
    )


def fit_lapse_model(customers: DataFrame) -> LogisticModel:
    """Fit the model on one cutoff's customers, aggregating identical features and labels into weighted examples."""
    schema = "txns_last_year bigint, recency_days bigint, lapsed boolean"
    prior_df = create_small_dataframe(customers.sparkSession, PRIOR_EXAMPLES, schema)
    weighted_df = (
        customers.select(*prior_df.columns)
        .union(prior_df)
        .groupBy(*prior_df.columns)
        .count()
    )
    return fit_logistic(
        weighted_df.selectExpr(
            "*", "double(lapsed) AS label", "double(count) AS weight"
        ),
        TERMS,
        PRIOR_SD,
    )


def customer_lapse_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, score the active customers, and report AUC against a recency-only baseline."""
    output_dir = output_dir or new_temp_path(spark, "customer_lapse_score")
    facts = StarSchema.open(spark, data_dir).transactions
    activity = materialize(
        build_activity_features(facts, [TRAINING_CUTOFF, SCORING_CUTOFF]), "activity"
    )
    model = fit_lapse_model(activity.where(F.col("cutoff") == TRAINING_CUTOFF))
    model_path = f"{output_dir}/lapse_model/{get_run_timestamp()}.json"
    model.save(spark, model_path)

    scoring_df = activity.where(F.col("cutoff") == SCORING_CUTOFF).drop("cutoff")
    scores = scoring_df.withColumn("lapse_score", model.probability())
    metrics = run_concurrently(
        spark,
        {
            "auc": lambda: area_under_curve(scores, "lapse_score", "lapsed"),
            "recency_auc": lambda: area_under_curve(scores, "recency_days", "lapsed"),
        },
    )
    report(
        spark,
        output_dir,
        "lapse_score",
        model=model_path,
        iterations=model.iterations,
        **metrics,
    )
    return scores
