"""Gap-based sessionization: group events into bursts separated by periods of inactivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions.dates import MICROS_PER_MINUTE, timestamp_to_micros


def sessionize_events(
    events: DataFrame,
    key_cols: Sequence[str],
    ts_col: str,
    gap_minutes: int,
    sums: Sequence[str],
) -> DataFrame:
    """Return `burst_start`, `burst_end` and the totals of the `sums` columns for each key and burst.

    Events exactly `gap_minutes` apart belong to the same burst.

    Events are pre-aggregated into time buckets of `gap_minutes`, so a bucket never spans two bursts.
    The window then processes only one row per bucket, even for hot keys.
    """
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sums]
    bucket = F.call_function(
        "div", timestamp_to_micros(ts_col), F.lit(gap_minutes * MICROS_PER_MINUTE)
    ).alias("_slot")
    bucket_totals = events.groupBy(*key_cols, bucket).agg(
        F.expr(f"min({ts_col}) AS _first"),
        F.expr(f"max({ts_col}) AS _last"),
        *sum_exprs,
    )
    window = f"PARTITION BY {', '.join(key_cols)} ORDER BY _slot"
    sessionized_df = bucket_totals.selectExpr(
        "*",
        f"_first - lag(_last) OVER ({window}) > INTERVAL {gap_minutes} MINUTES AS _breaks",
    ).selectExpr(
        "*", f"count_if(_breaks) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _burst"
    )
    burst_bounds = [
        F.expr("min(_first) AS burst_start"),
        F.expr("max(_last) AS burst_end"),
    ]
    return (
        sessionized_df.groupBy(*key_cols, "_burst")
        .agg(*burst_bounds, *sum_exprs)
        .drop("_burst")
    )
