"""Incremental fact table updates for new, late-arriving and corrected transactions and out-of-order fraud labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.functions.parsing import is_fraud_label
from cardmart.incremental.upserts import (
    split_into_batches,
    merge,
    newest_record,
    lookup_rows,
    upsert,
)
from cardmart.model.fact import (
    FACT_CODEC,
    TRANSACTION_COLUMNS,
    build_unlabelled_facts,
    write_fact,
)
from cardmart.model.staging import (
    stage_fraud_labels,
    stage_transactions,
    typed_transactions,
)
from cardmart.model.star import FACT_TABLE
from cardmart.operators.differences import WEIGHT_COLUMN, consolidate_changes
from cardmart.plans.warehouse import Warehouse
from cardmart.quality.keys import require_unique_keys
from cardmart.quality.labels import label_coverage
from cardmart.session import create_empty_dataframe, run_concurrently
from cardmart.sources import schemas
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import report

KEY = "transaction_id"
LABEL_SCHEMA = "transaction_id bigint, is_fraud boolean, message_id bigint"


def build_fact_messages(transaction_feed: DataFrame) -> DataFrame:
    """Convert feed messages to unlabelled fact rows, retaining `message_id`."""
    return build_unlabelled_facts(
        typed_transactions(transaction_feed, keep=["message_id"]), keep=["message_id"]
    )


class IncrementalFactTable:
    """Maintains a fact table and its fraud label table. Neither needs to exist yet.

    Every label is persisted in the label table (`verdicts`), so a label that arrives early is applied once
    its transaction arrives.
    """

    def __init__(self, fact_table: VersionedTable, label_table: VersionedTable):
        self.spark = fact_table.spark
        self.facts = fact_table
        self.verdicts = label_table

    @classmethod
    def of(cls, warehouse: Warehouse) -> IncrementalFactTable:
        """Create an instance backed by the warehouse's fact table and staged fraud labels."""
        return cls(
            warehouse.table("model", FACT_TABLE),
            warehouse.table("staging", "fraud_labels"),
        )

    def load(self, data_dir: str) -> DataFrame:
        """Overwrite both tables from an extract and return the stored facts."""
        labels = self.verdicts.write(stage_fraud_labels(self.spark, data_dir), key=KEY)
        return write_fact(self.facts, stage_transactions(self.spark, data_dir), labels)

    def merge(
        self,
        transactions: DataFrame | None = None,
        labels: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Merge messages from either or both feeds, updating only the transactions they reference.

        Returns the weighted changes to the fact table. An interrupted merge can be completed by rerunning it.
        """
        if transactions is None:
            transactions = create_empty_dataframe(
                self.spark, schemas.to_ddl(schemas.TABLES["transaction_feed"])
            )
        fact_updates = build_fact_messages(transactions).selectExpr(
            *TRANSACTION_COLUMNS, "boolean(NULL) AS is_fraud", "message_id"
        )
        affected_keys = fact_updates.select(KEY)
        if labels is not None:
            label_updates = labels.select(
                KEY, is_fraud_label("label").alias("is_fraud"), "message_id"
            )
            upsert(self.verdicts, label_updates, KEY, batch_id)
            affected_keys = affected_keys.union(labels.select(KEY))

        stored_labels = lookup_rows(
            self.verdicts, affected_keys, StructType.fromDDL(LABEL_SCHEMA)
        )
        messages = fact_updates.selectExpr(KEY, "struct(*) AS sent").unionByName(
            stored_labels.selectExpr(KEY, "struct(message_id, is_fraud) AS verdict"),
            allowMissingColumns=True,
        )
        return merge(
            self.facts,
            fact_updates.schema,
            affected_keys,
            messages,
            _latest_fact,
            batch_id,
            FACT_CODEC,
        )


def _latest_fact(stored: Column) -> Column:
    """Aggregate: a transaction's newest version with its newest verdict; null while it has only verdicts."""
    is_fraud = F.coalesce(F.max("verdict")["is_fraud"], stored["is_fraud"])
    return newest_record(stored).withField("is_fraud", is_fraud)


def get_fraud_state_changes(changes: DataFrame) -> DataFrame:
    """Return the transactions with a net change in fraud state, given the weighted changes from label merges.

    `exposure_change` is the amount when a transaction becomes fraudulent, and its negation when that is reversed.
    """
    net_changes = consolidate_changes(
        changes.select(KEY, "amount", "is_fraud", WEIGHT_COLUMN)
    )
    return net_changes.groupBy(KEY).agg(
        F.min_by("is_fraud", WEIGHT_COLUMN).alias("old_is_fraud"),
        F.max_by("is_fraud", WEIGHT_COLUMN).alias("new_is_fraud"),
        F.expr(
            f"CAST(coalesce(sum(if(is_fraud, {WEIGHT_COLUMN} * amount, NULL)), 0) AS DECIMAL(12,2)) AS exposure_change"
        ),
    )


def upsert_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the fact table, upsert the transaction feed in batches, and return the updated table.

    `message_id` identifies the latest message applied to a row, and is null for rows the feed never updated.
    """
    fact_table = IncrementalFactTable.of(Warehouse(spark, output_dir))
    fact_table.load(data_dir)
    feed_batches = split_into_batches(
        read_raw(spark, data_dir, "transaction_feed"), batches
    )
    for batch in feed_batches:
        fact_table.merge(transactions=batch)
    if not fact_table.merge(transactions=feed_batches[0]).isEmpty():
        raise RuntimeError("Merging the first batch a second time changed the fact")
    merged = fact_table.facts.read()
    require_unique_keys({FACT_TABLE: (merged, KEY)})
    return merged


def merge_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Write the fact table, merge the label feed, and return the transactions whose fraud state changed."""
    warehouse = Warehouse(spark, output_dir)
    fact_table = IncrementalFactTable.of(warehouse)
    label_feed = read_raw(spark, data_dir, "label_feed")
    before = fact_table.load(data_dir)
    changes = reduce(
        DataFrame.union,
        [
            fact_table.merge(labels=batch)
            for batch in split_into_batches(label_feed, batches)
        ],
    )

    merged_labels = fact_table.verdicts.read().where("message_id IS NOT NULL")
    unmatched = merged_labels.join(
        fact_table.facts.read_around(label_feed.select(KEY), before.schema),
        KEY,
        "left_anti",
    )
    metrics = run_concurrently(
        spark,
        {
            "before": lambda: label_coverage(before).first().asDict(),
            "after": lambda: label_coverage(fact_table.facts.read()).first().asDict(),
            "unmatched_verdicts": lambda: warehouse.table(
                "quarantine", "unmatched_verdicts"
            )
            .write(unmatched)
            .count(),
        },
    )
    report(spark, warehouse.root, "merge_late_labels", **metrics)
    if metrics["before"]["fact_rows"] != metrics["after"]["fact_rows"]:
        raise RuntimeError(f"Merging labels changed the number of facts: {metrics}")

    state_changes = get_fraud_state_changes(changes).join(merged_labels, KEY)
    return state_changes.select(
        KEY, "old_is_fraud", "new_is_fraud", "message_id", "exposure_change"
    )
