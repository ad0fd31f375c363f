"""Deduplicate records, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the full row with the highest version for each key. Null versions sort lowest.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias(
        "_newest"
    )
    return (
        df.groupBy(*key_cols)
        .agg(latest_record)
        .select(*key_cols, "_newest.*")
        .select(*df.columns)
    )
