"""Detection and quarantine of unparseable money and month strings, which staging converts to null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.parsing import money, month_start
from cardmart.sources.extract import read_raw_tables
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import new_temp_path

# Raw string columns parsed during staging, mapped to their parsers.
PARSED_COLUMNS = {
    "raw_transactions": {"amount": money},
    "raw_users": {"yearly_income": money, "total_debt": money},
    "raw_cards": {
        "credit_limit": money,
        "expires": month_start,
        "acct_open_date": month_start,
    },
}
PARSE_ERRORS_COLUMN = "unreadable"


def with_parse_errors(
    raw_df: DataFrame, table: str, *, strict: bool = False
) -> DataFrame:
    """Add an `unreadable` struct column with the row's id and unparseable values, or null if there are none.

    With `strict`, any job that evaluates the column fails on the first row with a parse error.
    """
    unparsed = {
        name: F.when(parse(name).isNull(), F.col(name))
        for name, parse in PARSED_COLUMNS[table].items()
    }
    error_struct = F.struct(
        F.col("id").alias("row_id"),
        *(raw_value.alias(name) for name, raw_value in unparsed.items()),
    )
    if strict:
        error_message = F.concat(
            F.lit(f"Unreadable value in {table}: "), F.to_json(error_struct)
        )
        error_struct = F.coalesce(F.raise_error(error_message), error_struct)
    return raw_df.withColumn(
        PARSE_ERRORS_COLUMN,
        F.when(F.coalesce(*unparsed.values()).isNotNull(), error_struct),
    )


def build_quarantine_rows(df: DataFrame, table: str) -> DataFrame:
    """Return one row per unparseable value recorded by `with_parse_errors`."""
    parse_errors = df.where(F.col(PARSE_ERRORS_COLUMN).isNotNull()).select(
        f"{PARSE_ERRORS_COLUMN}.*"
    )
    raw_values = parse_errors.unpivot(
        "row_id", list(PARSED_COLUMNS[table]), "column_name", "raw_text"
    )
    return raw_values.where("raw_text IS NOT NULL").select(
        F.lit(table).alias("table_name"), "*"
    )


def unreadable_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine every value that staging cannot parse. With `strict`, fail on the first one instead."""
    quarantine_dfs = [
        build_quarantine_rows(with_parse_errors(raw_df, table, strict=strict), table)
        for table, raw_df in read_raw_tables(spark, data_dir, *PARSED_COLUMNS).items()
    ]
    quarantine_table = VersionedTable(
        spark,
        f"{output_dir or new_temp_path(spark, 'unreadable_values')}/unreadable_values",
    )
    return quarantine_table.write(reduce(DataFrame.unionByName, quarantine_dfs))
