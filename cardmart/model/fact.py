"""The transaction fact table: one row per transaction, with a nullable fraud flag.

`is_fraud` is true for fraud, false for transactions labelled legitimate, and null for unlabelled ones.
Treating unlabelled transactions as legitimate would understate every fraud rate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.sources.tables import VersionedTable, join_by_key_range

FACT_COLUMNS = {
    "transaction_id": "bigint",
    "date_key": "date",
    "transaction_ts": "timestamp_ntz",
    "client_id": "bigint",
    "card_id": "bigint",
    "mcc_code": "bigint",
    "amount": "decimal(12,2)",
    "channel": "string",
    "merchant_id": "bigint",
    "merchant_city": "string",
    "merchant_state": "string",
    "error_category": "string",
    "is_fraud": "boolean",
}
TRANSACTION_COLUMNS = tuple(name for name in FACT_COLUMNS if name != "is_fraud")

# The fact table is by far the largest, so it is the only one that justifies stronger compression.
FACT_CODEC = "zstd"


def build_unlabelled_facts(
    transactions: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Project staged transactions onto the fact schema, excluding `is_fraud`."""
    return transactions.withColumn("date_key", F.expr("date(transaction_ts)")).select(
        *TRANSACTION_COLUMNS, *keep
    )


def with_fraud_labels(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join `is_fraud` from deduplicated labels. The join key is unique on both sides, so there is no skew.

    Uses a sort-merge join: labels grow with the facts, but compress so well that Spark would broadcast millions.
    """
    return facts.join(
        labels.select("transaction_id", "is_fraud").hint("merge"),
        "transaction_id",
        "left",
    )


def sort_by_date(facts: DataFrame) -> DataFrame:
    """Sort each partition by date before writing, so date filters can skip data using Parquet statistics."""
    return facts.sortWithinPartitions("date_key")


def write_fact(
    table: VersionedTable,
    transactions: DataFrame,
    labels: DataFrame,
    observe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite `table` with facts built from staged transactions and labels, and return the written data.

    The table is range-partitioned by transaction id regardless of size, so a merge reads only the affected
    partitions. Ids increase over time, so date filters can also skip most files using Parquet statistics.
    """
    fraud_flags = labels.select("transaction_id", "is_fraud")
    facts = join_by_key_range(
        build_unlabelled_facts(transactions), fraud_flags, "transaction_id"
    )
    return table.write(
        facts, key="transaction_id", compression=FACT_CODEC, observe=observe
    )
