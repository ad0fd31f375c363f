"""The four dimension tables. Bands and groups are assigned only here, so they are consistent across reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import rounded_ratio
from cardmart.functions.banding import band, mcc_group
from cardmart.functions.dates import is_in_calendar, year_month
from cardmart.model.staging import stage_cards, stage_transactions, stage_users
from cardmart.rules import CALENDAR_START, CUSTOMER_BANDS, DAYS_PER_YEAR, SNAPSHOT_DATE
from cardmart.sources.extract import read_raw

# Join key of each dimension table. The fact table uses the same column names.
DIMENSION_KEYS = {
    "dim_customer": "client_id",
    "dim_card": "card_id",
    "dim_mcc": "mcc_code",
    "dim_date": "date_key",
}

# Hardcoded in English so the output does not depend on the cluster locale.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def build_customer_dimension(users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add age, income and credit bands and the debt-to-income ratio to staged users."""
    bands = {
        name: band(band_spec).alias(name) for name, band_spec in CUSTOMER_BANDS.items()
    }
    return users.select(
        *keep,
        "client_id",
        "current_age",
        bands["age_band"],
        "gender",
        "yearly_income",
        bands["income_band"],
        "total_debt",
        rounded_ratio("total_debt", "yearly_income", 2).alias("debt_to_income"),
        "credit_score",
        bands["credit_band"],
        "num_credit_cards",
    )


def build_card_dimension(
    cards: DataFrame, snapshot: date = SNAPSHOT_DATE, keep: Sequence[str] = ()
) -> DataFrame:
    """Add account tenure as of the snapshot date to staged cards. It is negative for accounts opened later."""
    days_open = f"datediff(DATE '{snapshot}', acct_open_date)"
    return cards.select(
        *keep,
        "card_id",
        "client_id",
        "card_brand",
        "card_type",
        "has_chip",
        "num_cards_issued",
        "credit_limit",
        "expiry_date",
        "acct_open_date",
        rounded_ratio(days_open, str(DAYS_PER_YEAR), 1).alias("account_tenure_years"),
    )


def build_mcc_dimension(mcc_codes: DataFrame) -> DataFrame:
    """Add the merchant category group, which is derived from the code alone."""
    return mcc_codes.select(
        "mcc_code", "mcc_description", mcc_group("mcc_code").alias("mcc_group")
    )


def count_calendar_days(
    first: date = CALENDAR_START, last: date = SNAPSHOT_DATE
) -> int:
    return (last - first).days + 1


def build_date_dimension(
    spark: SparkSession, first: date = CALENDAR_START, last: date = SNAPSHOT_DATE
) -> DataFrame:
    """Generate one row per day from `first` to `last`, inclusive. `day_of_week` is 0 for Sunday."""
    days = spark.range(count_calendar_days(first, last), numPartitions=1)
    return days.selectExpr(f"date_add(DATE '{first}', int(id)) AS date_key").select(
        "date_key",
        F.expr("bigint(year(date_key)) AS year"),
        F.expr("bigint(quarter(date_key)) AS quarter"),
        F.expr("bigint(month(date_key)) AS month_num"),
        F.expr(f"element_at(array{MONTH_NAMES}, month(date_key)) AS month_name"),
        year_month("date_key").alias("year_month"),
        F.expr("dayofweek(date_key) - 1L AS day_of_week"),
        F.expr(f"element_at(array{DAY_NAMES}, dayofweek(date_key)) AS day_name"),
        F.expr("weekday(date_key) >= 5 AS is_weekend"),
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with the shared bands, including inactive customers."""
    return build_customer_dimension(stage_users(spark, data_dir))


def dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card dimension with tenure as of the snapshot date, including unused cards."""
    return build_card_dimension(stage_cards(spark, data_dir))


def dim_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant category dimension, mapping each code to one of twelve named groups or 'Other'."""
    return build_mcc_dimension(read_raw(spark, data_dir, "mcc_codes"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with daily transaction counts, to show coverage of the date range."""
    txn_dates = stage_transactions(spark, data_dir).selectExpr(
        "date(transaction_ts) AS date_key"
    )
    daily_counts = (
        txn_dates.where(is_in_calendar("date_key"))
        .groupBy("date_key")
        .agg(F.count("*").alias("txn_count"))
    )
    # Safe to broadcast: the filter limits the counts to one row per calendar day.
    return (
        build_date_dimension(spark)
        .join(F.broadcast(daily_counts), "date_key", "left")
        .fillna({"txn_count": 0})
    )
