"""Parse a transactions CSV export line by line, loading valid records and quarantining malformed ones.

Spark's CSV reader repairs stray quotes and gives no rejection reason, so CSV syntax is validated here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.model.staging import typed_transactions
from cardmart.session import run_concurrently
from cardmart.sources import schemas
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import new_temp_path, report

HEADER = ",".join(schemas.TRANSACTIONS)

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

# The only formats accepted for type-checked columns. The cast then catches overflow and invalid dates.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
TYPE_CHECKED_COLUMNS = {
    name: data_type
    for name, data_type in schemas.TRANSACTIONS.items()
    if data_type in TYPE_PATTERNS
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as one row per line. `line_id` is unique but is not a line number."""
    lines_df = spark.read.text(path)
    return lines_df.selectExpr(
        "monotonically_increasing_id() AS line_id",
        "_metadata.file_name",
        "value AS line_text",
    )


def is_empty_or_header() -> Column:
    """Match empty lines and header lines, which count as neither records nor errors."""
    return F.col("line_text").isin("", HEADER)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into raw transaction columns and a nullable rejection `reason`, skipping empty and header lines.

    The reason is the first failed check, in order: 'quoting', 'field_count', 'missing_id', 'bad_value'.
    """
    fields_sql = f"""
        CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
             WHEN line_text RLIKE r'{RECORD_PATTERN}' THEN regexp_extract_all(line_text || ',', r'({FIELD_PATTERN}),')
        END"""
    cast_failed_sql = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)" for name in TYPE_CHECKED_COLUMNS
    )
    reason_sql = f"""
        CASE WHEN _fields IS NULL THEN 'quoting'
             WHEN size(_fields) != {len(schemas.TRANSACTIONS)} THEN 'field_count'
             WHEN id_text IS NULL THEN 'missing_id'
             WHEN {cast_failed_sql} THEN 'bad_value'
        END"""
    # Catalyst inlines a column's expression into any filter on it. `explode` acts as an optimization barrier,
    # so each line is not split again for every field that a filter references.
    return (
        lines_df.where(~is_empty_or_header())
        .selectExpr("*", f"explode(array({fields_sql})) AS _fields")
        .selectExpr(
            "*",
            *(
                f"{_unquote_field_sql(i)} AS {name}_text"
                for i, name in enumerate(schemas.TRANSACTIONS)
            ),
        )
        .selectExpr(
            "*",
            *(f"{_cast_field_sql(name)} AS {name}" for name in schemas.TRANSACTIONS),
        )
        .selectExpr(
            *lines_df.columns,
            *schemas.TRANSACTIONS,
            f"explode(array({reason_sql})) AS reason",
        )
    )


def _unquote_field_sql(index: int) -> str:
    field = f"get(_fields, {index})"
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def _cast_field_sql(name: str) -> str:
    data_type = TYPE_CHECKED_COLUMNS.get(name)
    if data_type is None:
        return f"{name}_text"
    return f"if({name}_text RLIKE r'{TYPE_PATTERNS[data_type]}', try_cast({name}_text AS {data_type}), NULL)"


def get_accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return valid lines as staged transactions, each with its `line_id`."""
    return typed_transactions(
        parse_lines(lines_df).where("reason IS NULL"), keep=["line_id"]
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return invalid lines unchanged, each with its rejection reason."""
    return (
        parse_lines(lines_df)
        .where("reason IS NOT NULL")
        .select(*lines_df.columns, "reason")
    )


def ingest_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the staging and quarantine tables and return the staged rows. Raise if line counts do not reconcile."""
    spark = lines_df.sparkSession
    staging_table = VersionedTable(spark, f"{output_dir}/transactions")
    quarantine_table = VersionedTable(spark, f"{output_dir}/rejected_lines")
    counts = run_concurrently(
        spark,
        {
            "accepted": lambda: staging_table.write(
                get_accepted_lines(lines_df)
            ).count(),
            "rejected": lambda: quarantine_table.write(
                rejected_lines(lines_df)
            ).count(),
            "skipped": lines_df.where(is_empty_or_header()).count,
            "lines": lines_df.count,
        },
    )
    report(spark, output_dir, "ingest_transactions_csv", **counts)
    if counts["accepted"] + counts["rejected"] + counts["skipped"] != counts["lines"]:
        raise RuntimeError(f"The lines do not add up: {counts}")
    return staging_table.read()


def ingest_transactions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the export's valid lines, quarantine the invalid ones, and reconcile line counts."""
    lines_df = read_raw(spark, data_dir, "transaction_lines")
    return ingest_lines(
        lines_df, output_dir or new_temp_path(spark, "ingest_transactions_csv")
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's invalid lines, each with its rejection reason."""
    return rejected_lines(read_raw(spark, data_dir, "transaction_lines"))
