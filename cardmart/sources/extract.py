"""Readers for the raw Parquet extract, a directory with one `<table>.parquet` per table in `schemas.TABLES`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources import schemas

PROFILED_TABLES = ("raw_transactions", "raw_users", "raw_cards")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, which also avoids a Spark job to read the Parquet footers."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[table])).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read raw tables into a dict keyed by name. Defaults to transactions, users and cards."""
    return {
        table: read_raw(spark, data_dir, table) for table in tables or PROFILED_TABLES
    }
