"""Read and write CSV in the bank's dialect: a header row, double-quoted fields, and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read the declared columns from a CSV file or directory, matching them by header name in any order.

    Empty fields are read as null. Missing columns, records with the wrong field count, type mismatches
    and inconsistent headers across files all fail the read instead of producing nulls.
    `multiline` allows line breaks in quoted fields, but makes files non-splittable (each is read by one task).
    """
    options = {**CSV_OPTIONS, "multiLine": multiline}
    header = spark.read.options(**options).csv(path).columns
    missing_cols = [name for name in columns if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    file_schema = {name: columns.get(name, "string") for name in header}
    # With column pruning enabled, the parser stops at the last required column and does not detect extra fields.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    return (
        spark.read.options(**options, **strict_options)
        .schema(schemas.to_ddl(file_schema))
        .csv(path)
        .select(*columns)
    )


def write_csv(df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header row."""
    writer = df.write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.partitionBy(*partition_by).csv(output_dir)
