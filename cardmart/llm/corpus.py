"""Corpus table loading and hash-based fold assignment for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (`documents`, `pages`, `labels` or `benchmark`) from `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int, key: str = "doc_id") -> Column:
    """Return whether the CRC-32 of the key as a string, modulo `num_folds`, equals `fold`. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string")) % num_folds).eqNullSafe(fold)
