"""Merge and upsert operations for versioned tables. Writes are idempotent per `batch_id`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmart.functions.arithmetic import count_sum
from cardmart.operators.differences import diff_paired_rows
from cardmart.sources.tables import VersionedTable


def merge(
    table: VersionedTable,
    schema: StructType,
    keys: DataFrame,
    messages: DataFrame,
    merge_fn: Callable[[Column], Column],
    batch_id: int | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Recompute the rows for `keys`, write those that changed, and return the weighted changes.

    `merge_fn` takes a key's stored row as a struct (null if absent) and returns an aggregate expression over
    that key's `messages`. The expression yields the row to store, or null if the key should have no row.
    It must yield the stored row when the key has no messages.

    Only partitions containing `keys` are read, and only partitions with changed rows are rewritten.
    """
    if table.has_batch(batch_id):
        return table.last_changes()
    current = lookup_rows(table, keys, schema).select(
        *keys.columns, F.struct(*schema.names).alias("_stored")
    )
    stored = F.any_value("_stored", ignoreNulls=True)
    grouped = messages.unionByName(current, allowMissingColumns=True).groupBy(
        *keys.columns
    )
    row_pairs = grouped.agg(stored.alias("old"), merge_fn(stored).alias("new"))
    return table.change(
        diff_paired_rows(row_pairs), keys.columns, batch_id, compression
    )


def lookup_rows(
    table: VersionedTable, keys: DataFrame, schema: StructType
) -> DataFrame:
    """Return the table rows that match `keys`, using null-safe equality."""
    return table.read_keys(keys, schema)


def newest_record(stored: Column) -> Column:
    """Return an aggregate that picks the record with the highest `message_id` from `stored` and the `sent` column.

    Records loaded from an extract have no `message_id`, so any message supersedes them.
    """
    incoming = F.max_by("sent", "sent.message_id")
    return F.when(
        incoming.isNull() | (stored["message_id"] >= incoming["message_id"]), stored
    ).otherwise(incoming)


def upsert(
    table: VersionedTable, messages: DataFrame, key: str, batch_id: int | None = None
) -> DataFrame:
    """Upsert the latest message per key, ignoring stale messages, and return the weighted changes."""
    incoming = messages.selectExpr(key, "struct(*) AS sent")
    return merge(
        table, messages.schema, messages.select(key), incoming, newest_record, batch_id
    )


def upsert_counts(
    table: VersionedTable,
    deltas: DataFrame,
    key_cols: Sequence[str],
    batch_id: int | None = None,
) -> DataFrame:
    """Apply `txn_count` deltas to a large table and return the changes. Keys whose count reaches 0 are deleted."""

    def apply_deltas(stored: Column) -> Column:
        count = F.coalesce(stored["txn_count"], F.lit(0)) + count_sum("txn_count")
        return F.when(count > 0, F.struct(*key_cols, count.alias("txn_count")))

    deltas = deltas.select(*key_cols, "txn_count")
    return merge(
        table, deltas.schema, deltas.drop("txn_count"), deltas, apply_deltas, batch_id
    )


def merge_report_deltas(
    table: VersionedTable,
    deltas: DataFrame,
    key_cols: Sequence[str],
    batch_id: int,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Add `deltas` to a report small enough to rewrite in full. `finalize` derives the non-additive measures."""
    if table.has_batch(batch_id):
        return
    df = (
        deltas.unionByName(table.read().select(*deltas.columns))
        if table.exists()
        else deltas
    )
    totals = df.groupBy(*key_cols).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in df.columns
            if name not in key_cols
        )
    )
    table.write(finalize(totals) if finalize else totals, batch_id=batch_id)


def with_change_type(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Project `after` to the columns of `before` and add `change_type`: inserted, updated or unchanged."""
    record = F.struct(*before.columns)
    change_type = (
        F.when(F.col("first_record").isNull(), "inserted")
        .when(F.col("first_record").eqNullSafe(record), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, record.alias("first_record")), key, "left")
    return joined.select(*before.columns, change_type.alias("change_type"))


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a feed deterministically into `num_batches` equal-width `message_id` ranges."""
    min_id, max_id = feed.selectExpr(
        "coalesce(min(message_id), 0)", "coalesce(max(message_id), 0)"
    ).first()
    boundaries = [
        min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches)
    ]
    lower_filters = [
        F.lit(True),
        *(F.col("message_id") > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col("message_id") <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        feed.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
