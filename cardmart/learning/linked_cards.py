"""Connected components of defrauded cards linked by shared merchants, used to assess exposure concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import money_sum
from cardmart.model.star import StarSchema
from cardmart.operators.components import find_connected_components
from cardmart.operators.joins import join_lookups
from cardmart.workspace import materialize


def find_linked_card_groups(fraud_df: DataFrame) -> DataFrame:
    """Return each defrauded card with its exposure and its group's ID (the minimum card ID), size and exposure.

    Each of a merchant's cards is linked to a hub, the card with the lowest ID. This gives the same components as
    linking every pair, but needs only one edge per card and merchant.
    """
    valid_df = fraud_df.where("card_id IS NOT NULL AND merchant_id IS NOT NULL")
    edges = materialize(
        valid_df.groupBy("card_id", "merchant_id").agg(
            F.sum("amount").alias("exposure")
        ),
        "visits",
    )
    hubs = edges.groupBy("merchant_id").agg(F.min("card_id").alias("hub"))
    edges = join_lookups(edges, {"merchant_id": hubs})
    components = find_connected_components(
        edges.selectExpr("card_id AS a", "hub AS b")
    ).withColumnRenamed("node", "card_id")

    # Count each merchant only on its hub card to avoid double counting within a group.
    cards = edges.groupBy("card_id").agg(
        money_sum("exposure").alias("card_exposure"),
        F.expr("count_if(card_id = hub) AS merchants"),
    )
    grouped_cards = cards.join(components, "card_id", "left").selectExpr(
        *cards.columns, "coalesce(root, card_id) AS group_id"
    )
    grouped_cards = materialize(grouped_cards, "grouped_cards")
    group_stats = grouped_cards.groupBy("group_id").agg(
        F.expr("count(*) AS group_cards"),
        F.expr("sum(merchants) AS group_merchants"),
        money_sum("card_exposure").alias("group_exposure"),
    )
    return join_lookups(grouped_cards, {"group_id": group_stats}).select(
        "card_id",
        "group_id",
        "group_cards",
        "group_merchants",
        "card_exposure",
        "group_exposure",
    )


def fraud_linked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards that are transitively linked by fraud at shared merchants."""
    return find_linked_card_groups(StarSchema.open(spark, data_dir).fraud_transactions)
