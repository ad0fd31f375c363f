"""Load the five source datasets for a build from any supported input format."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardmart.model.staging import stage_fraud_labels
from cardmart.session import run_concurrently
from cardmart.sources import schemas
from cardmart.sources.csv_files import read_csv
from cardmart.sources.extract import read_raw
from cardmart.sources.json_documents import read_mcc_file
from cardmart.sources.label_file import read_label_file

# Source file names. Each CSV may also be a directory of part files.
TRANSACTIONS_CSV = "transactions_data.csv"
USERS_CSV = "users_data.csv"
CARDS_CSV = "cards_data.csv"
MCC_JSON = "mcc_codes.json"
LABELS_JSON = "train_fraud_labels.json"
MCC_CSV = "mcc_codes.csv"
LABELS_CSV = "fraud_labels.csv"


@dataclass(frozen=True)
class BuildInputs:
    """Raw transactions, users and cards, the MCC lookup, and one `is_fraud` flag per labelled transaction."""

    transactions: DataFrame
    users: DataFrame
    cards: DataFrame
    mcc: DataFrame
    fraud_labels: DataFrame

    @classmethod
    def from_extract(cls, spark: SparkSession, data_dir: str) -> BuildInputs:
        """Load inputs from a directory of Parquet tables."""
        tables = ("raw_transactions", "raw_users", "raw_cards", "mcc_codes")
        return cls(
            *(read_raw(spark, data_dir, table) for table in tables),
            stage_fraud_labels(spark, data_dir),
        )

    @classmethod
    def from_raw_files(
        cls, spark: SparkSession, raw_dir: str, *, multiline: Collection[str] = ()
    ) -> BuildInputs:
        """Load inputs from the three CSV and two JSON source files.

        `multiline` lists the CSV files whose fields may contain line breaks. All other CSV files remain splittable.
        """
        readers = {
            "csv": partial(_read_csv_sources, spark, raw_dir, multiline),
            "labels": partial(read_label_file, spark, f"{raw_dir}/{LABELS_JSON}"),
        }
        results = run_concurrently(spark, readers)
        return cls(
            *results["csv"],
            read_mcc_file(spark, f"{raw_dir}/{MCC_JSON}"),
            results["labels"],
        )

    @classmethod
    def from_csv_files(
        cls, spark: SparkSession, raw_dir: str, *, multiline: Collection[str] = ()
    ) -> BuildInputs:
        """Load inputs from five CSV files. The two JSON sources must already be converted to CSV."""
        labels_df = read_csv(spark, f"{raw_dir}/{LABELS_CSV}", schemas.CONVERTED_LABELS)
        return cls(
            *_read_csv_sources(spark, raw_dir, multiline),
            read_csv(
                spark,
                f"{raw_dir}/{MCC_CSV}",
                schemas.MCC_CODES,
                multiline=MCC_CSV in multiline,
            ),
            labels_df.selectExpr("transaction_id", "boolean(is_fraud) AS is_fraud"),
        )


def _read_csv_sources(
    spark: SparkSession, raw_dir: str, multiline: Collection[str]
) -> list[DataFrame]:
    source_schemas = {
        TRANSACTIONS_CSV: schemas.TRANSACTIONS,
        USERS_CSV: schemas.USERS,
        CARDS_CSV: schemas.CARDS,
    }
    readers = {
        name: partial(
            read_csv, spark, f"{raw_dir}/{name}", columns, multiline=name in multiline
        )
        for name, columns in source_schemas.items()
    }
    # Open the sources concurrently, since each triggers a small Spark job to read its header.
    return list(run_concurrently(spark, readers).values())
