"""Fraud scoring for all transactions, including the third that are unlabelled.

Scores are stored separately from the fact table and are never used as labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.learning.classifier import LogisticModel, area_under_curve, fit_logistic
from cardmart.model.star import StarSchema
from cardmart.operators.joins import join_lookups
from cardmart.session import run_concurrently, create_small_dataframe
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize, new_temp_path, report, get_run_timestamp

# Labelled transactions on or after this date are held out for out-of-time validation.
HOLDOUT_FROM = date(2017, 1, 1)

# All features have low cardinality, so a training set of any size aggregates to a modest number of weighted rows.
ATTRIBUTES = ("mcc_group", "card_type", "age_band")
CATEGORICAL_FEATURES = {
    "channel": "channel",
    **{name: name for name in ATTRIBUTES},
    "amount_kind": "CASE WHEN amount < 0 THEN 'refund' WHEN amount >= 0 THEN 'payment' END",
    "time_of_day": "string(hour(transaction_ts) div 3)",
    "outcome": "if(error_category IS NULL, 'clean', 'error')",
}
NUMERIC_FEATURES = {"amount_doublings": "coalesce(floor(log2(1 + abs(amount))), 0)"}
FEATURES = CATEGORICAL_FEATURES | NUMERIC_FEATURES

PRIOR_SD = 1.0


@dataclass(frozen=True)
class FraudModel:
    """A target encoding table (`category`, `member`, `risk`) and a regression on the encoded and numeric features."""

    member_risks: DataFrame
    regression: LogisticModel

    def score(self, features: DataFrame) -> DataFrame:
        """Add `fraud_score` to the output of `build_fraud_features`."""
        encoded = _apply_risk_encoding(features, self.member_risks)
        return encoded.select(
            *features.columns, self.regression.probability().alias("fraud_score")
        )

    def save(self, model_dir: str) -> None:
        self.member_risks.write.parquet(f"{model_dir}/member_risks")
        self.regression.save(
            self.member_risks.sparkSession, f"{model_dir}/regression.json"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FraudModel:
        return cls(
            spark.read.parquet(f"{model_dir}/member_risks"),
            LogisticModel.load(spark, f"{model_dir}/regression.json"),
        )


def build_fraud_features(
    star: StarSchema, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the ID, label, `data_split` and features of each transaction."""
    split_sql = f"""CASE WHEN is_fraud IS NULL THEN 'unlabelled'
                     WHEN date_key >= DATE '{holdout_from}' THEN 'holdout'
                     ELSE 'train' END AS data_split"""
    return star.with_attributes(
        star.fact_transactions, ATTRIBUTES, star.join_tasks
    ).selectExpr(
        "transaction_id",
        "is_fraud",
        split_sql,
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit_fraud_model(features: DataFrame) -> FraudModel:
    """Fit the model on the full training split, aggregating identical rows into weighted examples."""
    train_df = features.where("data_split = 'train'")
    weighted_df = train_df.groupBy(*FEATURES, F.expr("double(is_fraud) AS label")).agg(
        F.expr("double(count(*)) AS weight")
    )
    weighted_df = materialize(weighted_df, "cells")
    encodings = materialize(_fit_risk_encoding(weighted_df), "member_risks")
    # Add a pseudocount of 0.5 per class so the model can be fitted even if one class is missing.
    pseudocounts = [{"label": label, "weight": 0.5} for label in (0, 1)]
    prior_df = create_small_dataframe(
        features.sparkSession, pseudocounts, "label double, weight double"
    )
    feature_cols = [
        *(f"{name}_risk" for name in CATEGORICAL_FEATURES),
        *NUMERIC_FEATURES,
    ]
    examples = (
        _apply_risk_encoding(weighted_df, encodings)
        .unionByName(prior_df, allowMissingColumns=True)
        .fillna(0, feature_cols)
    )
    return FraudModel(
        encodings,
        fit_logistic(materialize(examples, "examples"), feature_cols, PRIOR_SD),
    )


def _fit_risk_encoding(weighted_df: DataFrame) -> DataFrame:
    """Encode each categorical level, including null, as its smoothed fraud log-odds minus the overall log-odds.

    Smoothing uses Bühlmann credibility: a level's observed rate gets more weight as its row count and the feature's
    between-level variance increase. Rare levels such as misspellings, and uninformative features, stay near 0.
    """
    level_stats = (
        weighted_df.unpivot(
            ["label", "weight"], list(CATEGORICAL_FEATURES), "category", "member"
        )
        .groupBy("category", "member")
        .agg(
            F.expr("sum(weight) AS n"),
            F.expr("sum(weight * label) / sum(weight) AS rate"),
        )
    )
    overall_rate = "((sum(n * rate) + 0.5) / (sum(n) + 1))"
    within_var = f"{overall_rate} * (1 - {overall_rate})"
    sum_squares = "sum(n * rate * rate) - pow(sum(n * rate), 2) / sum(n)"
    between_var = f"try_divide({sum_squares} - (count(*) - 1) * {within_var}, sum(n) - sum(n * n) / sum(n))"
    feature_stats = level_stats.groupBy("category").agg(
        F.expr(f"{overall_rate} AS overall"),
        F.expr(f"greatest({between_var}, 0) / ({within_var}) AS signal"),
    )
    smoothed_rate = "overall + (rate - overall) * n * signal / (n * signal + 1)"
    # Safe to broadcast: `feature_stats` has one row per entry in CATEGORICAL_FEATURES.
    smoothed_df = level_stats.join(F.broadcast(feature_stats), "category").withColumn(
        "smoothed", F.expr(smoothed_rate)
    )
    return smoothed_df.selectExpr(
        "category",
        "member",
        "ln(smoothed / (1 - smoothed)) - ln(overall / (1 - overall)) AS risk",
    )


def _apply_risk_encoding(df: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add a `<feature>_risk` column for each categorical feature. Levels unseen in training are encoded as 0."""
    lookups = {
        name: encodings.where(F.col("category") == name).selectExpr(
            f"member AS {name}", f"risk AS {name}_risk"
        )
        for name in CATEGORICAL_FEATURES
    }
    return join_lookups(df, lookups, match_nulls=True).fillna(
        0, [f"{name}_risk" for name in CATEGORICAL_FEATURES]
    )


def score_channel_baseline(features: DataFrame) -> DataFrame:
    """Return the holdout rows with their channel's training fraud rate as the `baseline` score."""
    train_df = features.where("data_split = 'train'")
    channel_rates = train_df.groupBy("channel").agg(
        F.expr("avg(int(is_fraud)) AS baseline")
    )
    holdout_df = features.where("data_split = 'holdout'").select("channel", "is_fraud")
    return join_lookups(
        holdout_df, {"channel": channel_rates}, match_nulls=True
    ).fillna({"baseline": 0})


def fraud_score_unlabelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, write a score for every transaction, and report holdout AUC against the baseline."""
    output_dir = output_dir or new_temp_path(spark, "fraud_score_unlabelled")
    features = materialize(
        build_fraud_features(StarSchema.open(spark, data_dir)), "fraud_features"
    )
    table = VersionedTable(spark, f"{output_dir}/fraud_scores")
    model_path = f"{output_dir}/fraud_model/{get_run_timestamp()}"

    def fit_and_score() -> dict[str, object]:
        model = fit_fraud_model(features)
        model.save(model_path)
        scores = table.write(
            model.score(features).select(
                "transaction_id", "is_fraud", "data_split", "fraud_score"
            )
        )
        holdout_auc = area_under_curve(
            scores.where("data_split = 'holdout'"), "fraud_score", "is_fraud"
        )
        return {"iterations": model.regression.iterations, "holdout_auc": holdout_auc}

    metrics = run_concurrently(
        spark,
        {
            "fit": fit_and_score,
            "channel": lambda: area_under_curve(
                score_channel_baseline(features), "baseline", "is_fraud"
            ),
        },
    )
    report(
        spark,
        output_dir,
        "fraud_score",
        model=model_path,
        **metrics["fit"],
        channel_auc=metrics["channel"],
    )
    return table.read()
