"""Exact row numbers, ntiles and running sums for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import null_safe_join
from cardmart.workspace import materialize


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    within: Sequence[str] = (),
    totals: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Assign row numbers by `order_by`, which must have no ties, without moving all rows to one partition.

    Adds `position` (1-based) and `population` (the row count), `<name>_overall` for each column in
    `totals` and `<name>_running` for each in `running`. All are computed per `within` group. This is
    intended for a few large groups, such as years; use a regular window for many small groups.

    Rows are sorted into range partitions (`_block`) and materialized so the partitions stay the same between
    passes. A row's position is its position within its partition plus the row count of all preceding partitions.
    """
    sort_cols = [*within, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _slot",
        ),
        "ranking",
    )
    partition_cols = [*within, "_block"]
    group_window = f"PARTITION BY {', '.join(within)}" if within else ""
    preceding_window = f"{group_window} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_exprs = [F.sum(name).alias(name) for name in dict.fromkeys([*totals, *running])]
    partition_offsets = (
        sorted_df.groupBy(*partition_cols)
        .agg(
            F.expr("count(*) AS _rows"), F.expr("min(_slot) AS _first_slot"), *sum_exprs
        )
        .selectExpr(
            *partition_cols,
            f"coalesce(sum(_rows) OVER ({preceding_window}), 0) - _first_slot + 1 AS _offset",
            f"sum(_rows) OVER ({group_window}) AS population",
            *(
                f"sum({name}) OVER ({group_window}) AS {name}_overall"
                for name in totals
            ),
            *(
                f"sum({name}) OVER ({preceding_window}) AS _{name}_before"
                for name in running
            ),
        )
    )
    running_window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _slot ROWS UNBOUNDED PRECEDING"
    # Safe to broadcast: one row per partition, plus one for each group that starts mid-partition.
    return null_safe_join(
        sorted_df, F.broadcast(partition_offsets), partition_cols, "inner"
    ).selectExpr(
        *df.columns,
        "_slot + _offset AS position",
        "population",
        *(f"{name}_overall" for name in totals),
        *(
            f"coalesce(_{name}_before, 0) + coalesce(sum({name}) OVER ({running_window}), 0) AS {name}_running"
            for name in running
        ),
    )


def ntile_from_rank(num_tiles: int) -> Column:
    """Compute SQL NTILE from `rank_rows` output. Tile sizes differ by at most one, with larger tiles first."""
    tile_size = f"(population div {num_tiles})"
    remainder = f"(population % {num_tiles})"
    return F.expr(f"""
        CASE WHEN position <= {remainder} * ({tile_size} + 1) THEN (position - 1) div ({tile_size} + 1)
             ELSE (position - 1 - {remainder}) div {tile_size}
        END + 1""")
