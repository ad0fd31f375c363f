"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions.sketches import frequent_items_sketch

# Keys with at least this share of the rows are salted. At most 1 / HOT_KEY_MIN_SHARE keys can qualify.
HOT_KEY_MIN_SHARE = 0.001
MAX_SALT_BUCKETS = 1024

# Target on-disk input size per join task. Sorting and hashing need roughly 30 times as much memory.
MIN_TASK_BYTES = 2**19
MAX_TASK_BYTES = 2**23
MAX_TASKS = 2**16

# Number of 64-bit words per page of a file's row bitmap.
PAGE_WORDS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is close for scans but far too high for joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_num_partitions(scan: DataFrame) -> int:
    """Estimate a partition count for a scan that keeps partition size bounded as the table grows."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if not scan.inputFiles():
        return parallelism
    size_bytes = estimate_size_bytes(scan)
    return min(
        max(
            1,
            ceil(size_bytes / MAX_TASK_BYTES),
            min(parallelism, size_bytes // MIN_TASK_BYTES),
        ),
        MAX_TASKS,
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find each column's values, including null, that occur in at least an estimated `min_share` of the rows.

    Runs a single pass with one frequent-items sketch per column. The error is under 0.03% of the row count.
    Output columns: column_name, value, approx_rows, total_rows. All `columns` must have the same type.
    """
    sketches = ", ".join(
        f"'{name}', {frequent_items_sketch(name, min_share)}" for name in columns
    )
    return (
        rows.selectExpr("count(*) AS total_rows", f"map({sketches}) AS sketches")
        .selectExpr("total_rows", "explode(sketches) AS (column_name, items)")
        .selectExpr(
            "column_name", "inline(items) AS (value, approx_rows)", "total_rows"
        )
        .where(f"approx_rows >= total_rows * {min_share}")
    )


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `key` using null-safe equality, keeping the key columns from `rows`."""
    renamed_df = right_df.withColumnsRenamed({name: f"_other_{name}" for name in key})
    condition = F.expr(" AND ".join(f"{name} <=> _other_{name}" for name in key))
    return rows.join(renamed_df, condition, how).drop(
        *(f"_other_{name}" for name in key)
    )


def filter_by_keys(scan: DataFrame, keys: DataFrame, *, keep: bool) -> DataFrame:
    """Semi-join a Parquet scan with `keys`, or anti-join if `keep` is false. Key matching is null-safe.

    Full rows are never shuffled, regardless of the number of keys. Only the key columns are joined, to find
    the file and row index of each match. These are broadcast back to the scan as a bitmap with one bit per row.
    """
    position_cols = {
        "_file": F.expr("_metadata.file_path"),
        "_page": F.expr(f"_metadata.row_index div {64 * PAGE_WORDS}"),
        "_bit": F.expr(f"int(_metadata.row_index % {64 * PAGE_WORDS})"),
    }
    indexed_df = scan.withColumns(position_cols)
    bitmap_pages = (
        null_safe_join(
            indexed_df.select(*keys.columns, *position_cols),
            keys,
            keys.columns,
            "left_semi",
        )
        .groupBy("_file", "_page", F.expr("shiftright(_bit, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, _bit % 64)) AS bits"))
        .groupBy("_file", "_page")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr(
            "_file",
            "_page",
            f"transform(sequence(0, {PAGE_WORDS - 1}), word -> words[word]) AS _marks",
        )
    )
    is_match = F.expr("getbit(_marks[shiftright(_bit, 6)], _bit % 64) <=> 1")
    joined_df = indexed_df.join(F.broadcast(bitmap_pages), ["_file", "_page"], "left")
    return joined_df.where(is_match if keep else ~is_match).select(*scan.columns)


def join_lookups(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    *,
    match_nulls: bool = False,
    tasks: int | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Left-join each table in `lookups`, which maps a join key to a lookup table that is unique on that key.

    Lookups are broadcast when small enough. Larger ones use a shuffle join, with the hot keys in `rows`
    salted so that no single task receives all the rows for one key.

    Shuffle joins use at least `tasks` tasks unless `match_nulls` is set. The salt is a hash of the `row_id`
    column. Without `row_id`, all columns are hashed, which prevents upstream column pruning.
    """
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not can_broadcast(lookup_df)
    ]
    hot_key_conditions = _detect_hot_keys(rows, shuffle_keys) if shuffle_keys else {}
    for key, lookup_df in lookups.items():
        join_keys = [key]
        if key not in shuffle_keys:
            lookup_df = F.broadcast(lookup_df)
        elif key in hot_key_conditions:
            rows, lookup_df = _salt_hot_keys(
                rows,
                lookup_df,
                hot_key_conditions[key],
                [row_id] if row_id else rows.columns,
            )
            join_keys.append("_salt")
        if key in shuffle_keys and tasks:
            lookup_df = lookup_df.repartition(tasks, *join_keys)
        rows = (
            null_safe_join(rows, lookup_df, join_keys)
            if match_nulls
            else rows.join(lookup_df, join_keys, "left")
        )
        rows = rows.drop("_salt")
    return rows


def _detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Map each skewed key column to a condition matching its hot values and nulls, using a single pass."""
    total_rows, *sketches = rows.selectExpr(
        "count(*)", *(frequent_items_sketch(key, HOT_KEY_MIN_SHARE) for key in keys)
    ).first()
    conditions = {}
    for key, frequent_items in zip(keys, sketches):
        hot_values = [
            value
            for value, count in frequent_items
            if count >= HOT_KEY_MIN_SHARE * total_rows
        ]
        if hot_values:
            conditions[key] = F.col(key).isNull() | F.col(key).isin(
                [value for value in hot_values if value is not None]
            )
    return conditions


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, is_hot: Column, salt_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides, hashing hot-key rows into buckets and replicating their lookup rows to each bucket."""
    num_buckets = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALT_BUCKETS,
    )
    # Use a row hash instead of a random number so the salt is deterministic across task retries.
    row_salt = F.when(is_hot, F.pmod(F.hash(*salt_cols), F.lit(num_buckets))).otherwise(
        0
    )
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    return rows.withColumn("_salt", row_salt), lookup_df.withColumn(
        "_salt", F.explode(lookup_salts)
    )
