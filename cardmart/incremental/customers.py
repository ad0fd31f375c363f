"""Upsert new and changed customers into the customer dimension (SCD Type 1, no history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.incremental.upserts import split_into_batches, upsert, with_change_type
from cardmart.model.dimensions import build_customer_dimension, dim_customer
from cardmart.model.staging import typed_users
from cardmart.plans.warehouse import Warehouse
from cardmart.quality.keys import require_unique_keys
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable


def merge_customers(dimension: VersionedTable, user_feed: DataFrame) -> DataFrame:
    """Stage and band the user feed, dropping PII columns, then upsert it and return the changes."""
    updates = build_customer_dimension(
        typed_users(user_feed, keep=["message_id"]), keep=["message_id"]
    )
    return upsert(dimension, updates, "client_id")


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the customer dimension, upsert the user feed, and return each customer with their `change_type`."""
    dimension = Warehouse(spark, output_dir).table("model", "dim_customer")
    before = dimension.write(dim_customer(spark, data_dir), key="client_id")
    for batch in split_into_batches(read_raw(spark, data_dir, "user_feed"), batches):
        merge_customers(dimension, batch)
    after = dimension.read()
    require_unique_keys({"dim_customer": (after, "client_id")})
    return with_change_type(before, after, "client_id")
