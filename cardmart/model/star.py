"""Access to the seven star schema tables, either read from storage or derived lazily from a raw extract.

The fact table joins to each dimension many-to-one, and `customer_value` extends `dim_customer` one-to-one.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount
from cardmart.model import analysis, dimensions, staging
from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.fact import FACT_COLUMNS, build_unlabelled_facts, with_fraud_labels
from cardmart.operators.joins import (
    join_lookups,
    null_safe_join,
    estimate_num_partitions,
)
from cardmart.rules import CALENDAR_START, SNAPSHOT_DATE
from cardmart.sources import files
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize

FACT_TABLE = "fact_transactions"
ANALYSIS_TABLES = ("customer_value", "monthly_trend")
STAR_TABLES = (FACT_TABLE, *DIMENSION_KEYS, *ANALYSIS_TABLES)

# Dimension attributes available for slicing facts, grouped by join key.
DIMENSION_ATTRIBUTES = {
    "client_id": (
        "current_age",
        "age_band",
        "gender",
        "yearly_income",
        "income_band",
        "total_debt",
        "debt_to_income",
        "credit_score",
        "credit_band",
        "num_credit_cards",
        "value_decile",
    ),
    "card_id": (
        "card_brand",
        "card_type",
        "has_chip",
        "num_cards_issued",
        "credit_limit",
        "expiry_date",
        "acct_open_date",
        "account_tenure_years",
    ),
    "mcc_code": ("mcc_description", "mcc_group"),
    "date_key": (
        "year",
        "quarter",
        "month_num",
        "month_name",
        "year_month",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
}


class StarSchema:
    """A star schema derived from the raw extract in `folder`. Each table's plan is built on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @staticmethod
    def open(spark: SparkSession, folder: str) -> StarSchema:
        """Open the stored model or export in `folder`. If there is neither, treat the folder as a raw extract."""
        if VersionedTable(spark, f"{folder}/{FACT_TABLE}").exists():
            return StoredStarSchema(spark, folder)
        return (
            ExportedStarSchema(spark, folder)
            if files.exists(spark, f"{folder}/{FACT_TABLE}")
            else StarSchema(spark, folder)
        )

    def with_facts(self, facts: DataFrame) -> StarSchema:
        """Return a copy backed by already parsed `facts`, computing both analysis tables in a single pass."""
        star = StarSchema(self.spark, self.folder)
        star.fact_transactions, star.transactions = facts, facts.drop("is_fraud")
        customer_totals, monthly_totals = analysis.aggregate_customer_and_month_totals(
            facts
        )
        star.customer_value = analysis.customer_value_from_totals(customer_totals).drop(
            analysis.PRICED_TXNS
        )
        star.monthly_trend = analysis.with_trend(monthly_totals).drop(
            analysis.PRICED_TXNS
        )
        return star

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        """The first and last dates in `dim_date`. The last is the snapshot date."""
        return CALENDAR_START, SNAPSHOT_DATE

    @cached_property
    def transactions(self) -> DataFrame:
        """The facts without `is_fraud`, for queries that can skip the label join."""
        return build_unlabelled_facts(
            staging.stage_transactions(self.spark, self.folder)
        )

    @cached_property
    def join_tasks(self) -> int:
        """The partition count for tables shuffle-joined to the facts, which sets the join's parallelism.

        By default Spark sizes partitions by shuffle bytes, which are so small here that a single task would sort
        and aggregate millions of fact rows.
        """
        return estimate_num_partitions(self.transactions)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        labels = read_raw(self.spark, self.folder, "fraud_labels").repartition(
            self.join_tasks, "transaction_id"
        )
        return with_fraud_labels(
            self.transactions, staging.get_latest_fraud_labels(labels)
        )

    @cached_property
    def fraud_transactions(self) -> DataFrame:
        """The `transactions` labelled as fraud."""
        return self.transactions.join(
            self._fraud_verdicts, "transaction_id", "left_semi"
        )

    @cached_property
    def customer_value_and_fraud(self) -> DataFrame:
        """`customer_value` with `fraud_txns` and `fraud_exposure`, computed in a single pass over the facts."""
        flagged_txns = self.transactions.join(
            self._fraud_verdicts, "transaction_id", "left"
        )
        fraud_aggs = {
            "fraud_txns": F.count_if("is_fraud"),
            "fraud_exposure": sum_amount("is_fraud"),
        }
        ranked_customers = analysis.rank_customers(
            analysis.aggregate_by_customer(flagged_txns, **fraud_aggs)
        )
        return ranked_customers.select(*analysis.CUSTOMER_VALUE_COLUMNS, *fraud_aggs)

    @cached_property
    def _fraud_verdicts(self) -> DataFrame:
        """The positive fraud labels, materialized so Spark has an accurate size estimate when planning joins."""
        return materialize(
            staging.stage_fraud_labels(self.spark, self.folder).where("is_fraud"),
            "fraud_verdicts",
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.spark, self.folder)

    @cached_property
    def dim_card(self) -> DataFrame:
        return dimensions.dim_card(self.spark, self.folder)

    @cached_property
    def dim_mcc(self) -> DataFrame:
        return dimensions.dim_mcc(self.spark, self.folder)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(self.spark)

    @cached_property
    def customer_value(self) -> DataFrame:
        return analysis.build_customer_value_table(self.transactions)

    @cached_property
    def monthly_trend(self) -> DataFrame:
        return analysis.build_monthly_trend_table(self.transactions)

    def table(self, name: str) -> DataFrame:
        """Return one of `STAR_TABLES` by name."""
        return getattr(self, name)

    def attributes_of(self, key: str, columns: Collection[str]) -> DataFrame:
        """Return a lookup with one row per `key` and the requested `columns` that belong to its dimension."""
        dimension = self.table(
            next(name for name, dim_key in DIMENSION_KEYS.items() if dim_key == key)
        )
        selected_cols = [name for name in DIMENSION_ATTRIBUTES[key] if name in columns]
        if "value_decile" in selected_cols:
            dimension = dimension.join(
                self.customer_value.select(key, "value_decile"), key, "left"
            )
        return dimension.select(key, *selected_cols)

    def with_attributes(
        self, df: DataFrame, columns: Collection[str], tasks: int | None = None
    ) -> DataFrame:
        """Left-join dimension attributes onto `df`, which must have the join keys. Unmatched keys get nulls.

        Dimensions too large to broadcast are shuffle-joined using at least `tasks` tasks.
        """
        join_keys = [
            key
            for key, attributes in DIMENSION_ATTRIBUTES.items()
            if set(attributes) & set(columns)
        ]
        lookups = {key: self.attributes_of(key, columns) for key in join_keys}
        if "value_decile" in columns:
            # This lookup is itself a join. Materialize it to get a reliable size for the broadcast decision.
            lookups["client_id"] = materialize(lookups["client_id"], "customers")
        row_id = "transaction_id" if "transaction_id" in df.columns else None
        return join_lookups(df, lookups, tasks=tasks, row_id=row_id)


class StoredStarSchema(StarSchema):
    """A star schema read from the versioned tables that a build wrote to `folder`."""

    def with_facts(self, facts: DataFrame) -> StarSchema:
        return self

    @cached_property
    def calendar_span(self) -> tuple[date, date]:
        return tuple(self.dim_date.selectExpr("min(date_key)", "max(date_key)").first())

    def _read(self, name: str) -> DataFrame:
        return VersionedTable(self.spark, f"{self.folder}/{name}").read()

    @cached_property
    def transactions(self) -> DataFrame:
        return self.fact_transactions.drop("is_fraud")

    @cached_property
    def fact_transactions(self) -> DataFrame:
        # Tables updated from the feed also store message ids, which reports do not need.
        return self._read(FACT_TABLE).select(*FACT_COLUMNS)

    @cached_property
    def fraud_transactions(self) -> DataFrame:
        return self.fact_transactions.where("is_fraud").drop("is_fraud")

    @cached_property
    def customer_value_and_fraud(self) -> DataFrame:
        fraud_totals = self.fraud_transactions.groupBy("client_id").agg(
            F.count("*").alias("fraud_txns"), sum_amount().alias("fraud_exposure")
        )
        return null_safe_join(self.customer_value, fraud_totals, ["client_id"]).fillna(
            {"fraud_txns": 0}
        )

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._read("dim_customer").drop("message_id")

    @cached_property
    def dim_card(self) -> DataFrame:
        return self._read("dim_card").drop("message_id")

    @cached_property
    def dim_mcc(self) -> DataFrame:
        return self._read("dim_mcc")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._read("dim_date")

    @cached_property
    def customer_value(self) -> DataFrame:
        return self._read("customer_value").drop(analysis.PRICED_TXNS)

    @cached_property
    def monthly_trend(self) -> DataFrame:
        return self._read("monthly_trend").drop(analysis.PRICED_TXNS)


class ExportedStarSchema(StoredStarSchema):
    """A star schema read from an export in `folder`, with one plain Parquet directory per table."""

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


def star_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the facts and their reporting attributes into one wide table, for tools that cannot join."""
    star = StarSchema.open(spark, data_dir)
    attributes = [
        "age_band",
        "income_band",
        "credit_band",
        "value_decile",
        "card_brand",
        "card_type",
        "mcc_group",
        "year_month",
        "is_weekend",
    ]
    wide_df = star.with_attributes(star.fact_transactions, attributes, star.join_tasks)
    return wide_df.select(
        "transaction_id", "client_id", "amount", "channel", "is_fraud", *attributes
    )
