"""Detect data drift between a new batch and recent history. Key checks miss upstream changes to codes or units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.banding import mcc_group
from cardmart.model.staging import stage_transactions, typed_transactions
from cardmart.operators.latest import get_latest_records
from cardmart.rules import SNAPSHOT_DATE
from cardmart.sources.extract import read_raw

BASELINE_MONTHS = 12

# By convention, a population stability index (PSI) at or above this value indicates drift.
PSI_DRIFT_THRESHOLD = 0.25

# Added to every count so that the PSI stays finite when a category is missing from one side.
SMOOTHING = 0.5


def _unpivot_attributes(transactions_df: DataFrame, *, delivered: bool) -> DataFrame:
    """Unpivot each staged transaction into one row per compared `attribute`, with its value in `member`."""
    attributes_df = transactions_df.select(
        F.lit(delivered).alias("delivered"),
        "channel",
        mcc_group("mcc_code").alias("mcc_group"),
        F.expr(
            "if(amount < 0, '-', '+') || length(string(bigint(abs(amount)))) AS amount_digits"
        ),
        F.expr("if(error_category IS NULL, 'clean', 'error') AS outcome"),
    )
    return attributes_df.unpivot("delivered", None, "attribute", "member")


def compute_population_stability(
    baseline_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compare two sets of staged transactions, returning the PSI and number of new categories per attribute.

    The PSI is 0 for identical distributions. If either side is empty, it is null and the check fails.
    """
    category_counts_df = (
        _unpivot_attributes(baseline_df, delivered=False)
        .union(_unpivot_attributes(incoming_df, delivered=True))
        .groupBy("attribute", "member")
        .agg(
            F.expr("count_if(NOT delivered) AS old"),
            F.expr("count_if(delivered) AS new"),
        )
    )
    # For proportions p and q, the PSI is the sum of (p - q) ln(p / q). The totals cancel out of the logarithm,
    # leaving the difference of two weighted means, so no second pass is needed.
    old_count = f"(old + {SMOOTHING}D)"
    new_count = f"(new + {SMOOTHING}D)"
    psi_sql = f"sum({new_count} * ln({new_count} / {old_count})) / sum({new_count}) - sum({old_count} * ln({new_count} / {old_count})) / sum({old_count})"
    psi_df = category_counts_df.groupBy("attribute").agg(
        F.expr("sum(old) AS baseline_txns"),
        F.expr("sum(new) AS delivered_txns"),
        F.expr("count_if(old = 0) AS new_members"),
        F.expr(
            f"if(sum(old) > 0 AND sum(new) > 0, round({psi_sql}, 6), NULL) AS stability_index"
        ),
    )
    return psi_df.selectExpr(
        "*", f"coalesce(stability_index < {PSI_DRIFT_THRESHOLD}D, false) AS passed"
    )


def check_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's channel, category, amount and error distributions with the extract's last twelve months."""
    baseline_start = (
        f"date_add(add_months(DATE '{SNAPSHOT_DATE}', -{BASELINE_MONTHS}), 1)"
    )
    baseline_filter = f"transaction_ts >= {baseline_start} AND transaction_ts < date_add(DATE '{SNAPSHOT_DATE}', 1)"
    messages_df = typed_transactions(
        read_raw(spark, data_dir, "transaction_feed"), keep=["message_id"]
    )
    versions_df = messages_df.select(
        "transaction_id",
        "message_id",
        "channel",
        "mcc_code",
        "amount",
        "error_category",
    )
    incoming_df = get_latest_records(versions_df, ["transaction_id"], "message_id")
    return compute_population_stability(
        stage_transactions(spark, data_dir).where(baseline_filter), incoming_df
    )
