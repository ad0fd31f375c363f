"""Row-level diffs and checksums for comparing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "weight"


def union_with_weights(removed_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Union both DataFrames, setting `weight` to -1 for removed rows and +1 for added rows."""
    return added_df.withColumn(WEIGHT_COLUMN, F.lit(1)).unionByName(
        removed_df.withColumn(WEIGHT_COLUMN, F.lit(-1))
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows that differ, with a net `weight` of +1 per added copy and -1 per removed copy.

    The comparison is null-safe. Applying the weighted rows to any sum over `old_df` gives the sum over `new_df`.
    """
    return consolidate_changes(union_with_weights(old_df, new_df))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of identical rows and drop those that net to zero."""
    data_cols = [name for name in changes.columns if name != WEIGHT_COLUMN]
    return (
        changes.groupBy(*data_cols)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .where(f"{WEIGHT_COLUMN} != 0")
    )


def diff_paired_rows(pairs: DataFrame) -> DataFrame:
    """Return a weighted diff like `diff_rows` for rows already paired as nullable `old` and `new` structs."""
    unpivot_expr = f"inline(array(struct(old AS record, -1L AS {WEIGHT_COLUMN}), struct(new AS record, 1L AS {WEIGHT_COLUMN})))"
    return (
        pairs.where("NOT old <=> new")
        .selectExpr(unpivot_expr)
        .where("record IS NOT NULL")
        .select("record.*", WEIGHT_COLUMN)
    )


def fingerprint(df: DataFrame) -> list[Column]:
    """Return row count and checksum aggregates that ignore row order and do not shuffle the rows.

    Different tables produce the same values only through a 64-bit hash collision.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in df.columns)})"
    )
    return [
        F.expr("count(*) AS row_count"),
        F.expr(f"sum(CAST({row_hash} AS DECIMAL(20,0))) AS digest"),
    ]
