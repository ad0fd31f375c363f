"""Parse fraud labels and MCC lookups stored as one JSON document (`doc_id`, `body`) per row.

A document is accepted only if its entire body is valid JSON. For duplicate keys, the last entry
is kept. For label files too large to fit in a single row, see `label_file`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.functions.parsing import is_fraud_label
from cardmart.session import run_concurrently
from cardmart.sources.csv_files import write_csv
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import VersionedTable
from cardmart.workspace import materialize, new_temp_path, report, get_run_timestamp

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_strict_json(documents_df: DataFrame, schema: str) -> DataFrame:
    """Return each `doc_id` with its parsed `content`, null unless the body is exactly one value matching `schema`.

    `from_json` ignores trailing content and returns partial results for malformed input. Wrapping the body in
    a single-element array followed by a sentinel field detects both cases.
    """
    wrapped = F.concat(
        F.lit('{"items":['),
        "body",
        F.lit('],"size":'),
        F.length("body").cast("string"),
        F.lit("}"),
    )
    parsed = F.from_json(
        wrapped, f"items array<{schema}>, size int, damage string", STRICT_JSON_OPTIONS
    )
    is_valid_sql = "parsed.damage IS NULL AND parsed.size = length(body) AND size(parsed.items) = 1"
    return documents_df.withColumn("parsed", parsed).selectExpr(
        "doc_id", f"if({is_valid_sql}, parsed.items[0], NULL) AS content"
    )


def _deduplicate_entries(
    parsed_df: DataFrame, map_column: str, key: Column, value: Column
) -> DataFrame:
    """Explode `map_column` into `name` and `entry`, and keep the last `value` per document and `key`.

    Every document retains at least one row, with a null key if necessary. `usable` is true if its map is not null.
    """
    entries_df = parsed_df.selectExpr(
        "doc_id",
        f"{map_column} IS NOT NULL AS usable",
        f"posexplode_outer({map_column}) AS (place, name, entry)",
    )
    return entries_df.groupBy("doc_id", "usable", key).agg(
        F.max_by(value, "place").alias("value")
    )


def parse_label_entries(documents_df: DataFrame) -> DataFrame:
    """Parse {"target": {id: label}} into `transaction_id` and `is_fraud` (1 or 0). Invalid IDs become null."""
    transaction_id = F.expr(
        r"if(name RLIKE r'\A[0-9]{1,18}\z', bigint(name), NULL) AS transaction_id"
    )
    parsed_df = _parse_strict_json(documents_df, "struct<target: map<string, string>>")
    entries_df = _deduplicate_entries(
        parsed_df,
        "content.target",
        transaction_id,
        is_fraud_label("entry").cast("bigint"),
    )
    return entries_df.withColumnRenamed("value", "is_fraud")


def parse_mcc_entries(documents_df: DataFrame) -> DataFrame:
    """Parse {code: description} into string columns `mcc_code` and `mcc_description`. Non-string values become null."""
    # Parsed as strings, "12" and 12 are identical, so prefix each JSON string with a marker no other value starts with.
    prefixed_df = documents_df.withColumn(
        "body", F.regexp_replace("body", r'(?s)"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    )
    description = F.expr("if(startswith(entry, 's'), substr(entry, 2), NULL)")
    parsed_df = _parse_strict_json(prefixed_df, "map<string, string>")
    entries_df = _deduplicate_entries(
        parsed_df, "content", F.expr("substr(name, 2) AS mcc_code"), description
    )
    return entries_df.withColumnRenamed("value", "mcc_description")


def read_mcc_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the MCC lookup file with numeric codes. Evaluation fails if the file is not a JSON object."""
    documents_df = spark.read.text(path, wholetext=True).selectExpr(
        "0L AS doc_id", "value AS body"
    )
    entries_df = parse_mcc_entries(documents_df).where(
        "if(usable, mcc_code IS NOT NULL, raise_error('Unusable category file'))"
    )
    return entries_df.selectExpr("bigint(mcc_code) AS mcc_code", "mcc_description")


def _write_conversion_outputs(
    entries_df: DataFrame,
    csv_df: DataFrame,
    output_dir: str,
    name: str,
    by: tuple[str, ...] = (),
) -> None:
    """Write the CSV output and the IDs of unusable documents, and report both row counts."""
    spark = entries_df.sparkSession
    csv_dir = f"{output_dir}/{name}/{get_run_timestamp()}"
    unusable_table = VersionedTable(spark, f"{output_dir}/unusable_{name}_documents")
    results = run_concurrently(
        spark,
        {
            "csv": lambda: write_csv(csv_df, csv_dir, by),
            "rows": csv_df.count,
            "unusable": lambda: unusable_table.write(
                entries_df.where("NOT usable").select("doc_id")
            ).count(),
        },
    )
    report(
        spark,
        output_dir,
        name,
        folder=csv_dir,
        rows_written=results["rows"],
        unusable_documents=results["unusable"],
    )


def convert_label_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the label documents into transaction IDs with a 0/1 fraud flag, and write them as CSV."""
    output_dir = output_dir or new_temp_path(spark, "convert_label_json")
    entries_df = materialize(
        parse_label_entries(read_raw(spark, data_dir, "label_documents")),
        "label_entries",
    )
    labels_df = entries_df.where("transaction_id IS NOT NULL").select(
        "doc_id", "transaction_id", "is_fraud"
    )
    _write_conversion_outputs(
        entries_df, labels_df.drop("doc_id"), output_dir, "fraud_labels"
    )
    return labels_df


def convert_mcc_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each version of the MCC lookup into its own CSV file, sorted lexicographically by code."""
    output_dir = output_dir or new_temp_path(spark, "convert_mcc_json")
    entries_df = materialize(
        parse_mcc_entries(read_raw(spark, data_dir, "mcc_documents")), "mcc_entries"
    )
    codes_df = entries_df.where("mcc_code IS NOT NULL").select(
        "doc_id", "mcc_code", "mcc_description"
    )
    sorted_df = codes_df.repartition("doc_id").sortWithinPartitions(
        "doc_id", "mcc_code"
    )
    _write_conversion_outputs(
        entries_df, sorted_df, output_dir, "mcc_codes", by=("doc_id",)
    )
    # Each document arrived as a single value, so its window partition fits in one task.
    position = F.row_number().over(Window.partitionBy("doc_id").orderBy("mcc_code"))
    return codes_df.withColumn("sort_position", position.cast("bigint"))
