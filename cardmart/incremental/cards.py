"""Upsert new, reissued and changed cards into the card dimension (SCD Type 1, no history)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.incremental.upserts import split_into_batches, upsert, with_change_type
from cardmart.model.dimensions import build_card_dimension, dim_card
from cardmart.model.staging import typed_cards
from cardmart.plans.warehouse import Warehouse
from cardmart.quality.keys import require_unique_keys
from cardmart.rules import SNAPSHOT_DATE
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable


def merge_cards(
    dimension: VersionedTable, card_feed: DataFrame, snapshot: date = SNAPSHOT_DATE
) -> DataFrame:
    """Stage and upsert the card feed, and return the changes. Staging drops card numbers and security codes."""
    updates = build_card_dimension(
        typed_cards(card_feed, keep=["message_id"]), snapshot, keep=["message_id"]
    )
    return upsert(dimension, updates, "card_id")


def upsert_dim_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the card dimension, upsert the card feed, and return each card with its `change_type`."""
    dimension = Warehouse(spark, output_dir).table("model", "dim_card")
    before = dimension.write(dim_card(spark, data_dir), key="card_id")
    for batch in split_into_batches(read_raw(spark, data_dir, "card_feed"), batches):
        merge_cards(dimension, batch)
    after = dimension.read()
    require_unique_keys({"dim_card": (after, "card_id")})
    return with_change_type(before, after, "card_id")
