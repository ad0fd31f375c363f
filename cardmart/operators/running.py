"""Running aggregates over preceding rows, for keys that may be too large to sort in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BITS = 18


def with_preceding_aggregates(
    df: DataFrame,
    key_col: str,
    order_col: str,
    *,
    chunk_bits: int = CHUNK_BITS,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add `aggregates` computed over the preceding rows with the same key, or null if there are none.

    Each aggregate is a (function, SQL expression) pair, where the function is sum, min or max.
    `order_col` must be an integer that is unique within a key. Nulls sort first.

    Each key's rows are split into chunks spanning 2 ** `chunk_bits` values of `order_col`. A seed row holding
    the aggregates of all preceding chunks is prepended to each chunk, so a window partition only ever contains
    a single chunk or one row per chunk.
    """

    def build_window_exprs(partition_by: str, order_by: str) -> list[str]:
        window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return [
            f"{func}({name}) OVER ({window}) AS {name}"
            for name, (func, _) in aggregates.items()
        ]

    value_exprs = [f"{expr} AS {name}" for name, (_, expr) in aggregates.items()]
    chunked_df = df.selectExpr(
        "*",
        *value_exprs,
        f"shiftright({order_col}, {chunk_bits}) AS _chunk",
        "true AS _own",
    )
    chunk_aggs = chunked_df.groupBy(key_col, "_chunk").agg(
        *(F.expr(f"{func}({name}) AS {name}") for name, (func, _) in aggregates.items())
    )
    seed_rows = chunk_aggs.selectExpr(
        key_col, "_chunk", *build_window_exprs(key_col, "_chunk")
    )
    seeded_df = chunked_df.unionByName(seed_rows, allowMissingColumns=True)
    windowed_df = seeded_df.selectExpr(
        *df.columns,
        "_own",
        *build_window_exprs(f"{key_col}, _chunk", f"_own, {order_col}"),
    )
    return windowed_df.where("_own").drop("_own")
