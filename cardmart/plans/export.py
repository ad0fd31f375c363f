"""Export the star schema as typed Parquet and compute report metrics from the exported files.

Each table has a fixed path, `export/<table>`, that any tool can read. A new export is written and validated in a
temporary directory, then moved into place. The previous export is archived under `former_exports`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import count_sum, money_sum
from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.fact import FACT_CODEC, sort_by_date
from cardmart.model.star import ANALYSIS_TABLES, FACT_TABLE, STAR_TABLES, StarSchema
from cardmart.operators.differences import WEIGHT_COLUMN, diff_rows, fingerprint
from cardmart.plans.stages import checks_to_dataframe
from cardmart.plans.warehouse import CheckResult, Warehouse
from cardmart.quality.keys import require_unique_keys
from cardmart.reports.measures import FRAUD_KPIS, VALUE_KPIS
from cardmart.reports.overview import REPORT_SLICERS, compute_measures_by_slicer
from cardmart.rules import SENSITIVE_COLUMNS
from cardmart.session import run_concurrently, sortable_splits
from cardmart.sources import files
from cardmart.sources.schemas import quote_identifier
from cardmart.workspace import get_run_timestamp

# The column in each table that sums to the total portfolio value.
VALUE_COLUMNS = {
    FACT_TABLE: "amount",
    "customer_value": "total_value",
    "monthly_trend": "monthly_value",
}


def write_export(warehouse: Warehouse, star: StarSchema) -> list[CheckResult]:
    """Replace the export of all seven tables, validating the written files against the model.

    If any write fails, the previous export is left unchanged.
    """
    spark = warehouse.spark
    run_timestamp = get_run_timestamp()
    temp_dir = f"{warehouse.layer('export_drafts')}/{run_timestamp}"
    checks: dict[str, CheckResult] = {}

    def export_and_validate(name: str, source: StarSchema) -> None:
        checks[name] = _validate_exported_table(
            source.table(name),
            name,
            temp_dir,
            _export_table(source.table(name), name, temp_dir),
        )

    def export_analysis() -> None:
        # Analysis tables that would be derived from the raw extract use the exported fact table instead.
        analysis_star = star.with_facts(
            spark.read.schema(star.fact_transactions.schema).parquet(
                f"{temp_dir}/{FACT_TABLE}"
            )
        )
        run_concurrently(
            spark,
            {
                name: partial(export_and_validate, name, analysis_star)
                for name in ANALYSIS_TABLES
            },
        )

    def export_fact_then_analysis() -> None:
        written_fingerprint = _export_table(
            star.fact_transactions, FACT_TABLE, temp_dir
        )
        validate_fact = partial(
            _validate_exported_table,
            star.fact_transactions,
            FACT_TABLE,
            temp_dir,
            written_fingerprint,
        )
        checks[FACT_TABLE] = run_concurrently(
            spark, {"fact": validate_fact, "analysis": export_analysis}
        )["fact"]

    with sortable_splits(spark):
        run_concurrently(
            spark,
            {"fact": export_fact_then_analysis}
            | {n: partial(export_and_validate, n, star) for n in DIMENSION_KEYS},
        )
    for name in STAR_TABLES:
        if files.exists(spark, warehouse.export_folder(name)):
            files.move(
                spark,
                warehouse.export_folder(name),
                f"{warehouse.layer('former_exports')}/{run_timestamp}/{name}",
            )
        files.move(spark, f"{temp_dir}/{name}", warehouse.export_folder(name))
    return warehouse.report("export", [checks[name] for name in STAR_TABLES])


def _export_table(model: DataFrame, name: str, folder: str) -> dict[str, object]:
    """Write a table as Parquet and return the fingerprint of the written rows."""
    sensitive_columns = sorted(set(model.columns) & set(SENSITIVE_COLUMNS))
    if sensitive_columns:
        raise ValueError(f"Refusing to export {sensitive_columns} in {name}")
    write_observation = Observation()
    observed_df = (sort_by_date(model) if name == FACT_TABLE else model).observe(
        write_observation, *fingerprint(model)
    )
    observed_df.write.parquet(
        f"{folder}/{name}", compression=FACT_CODEC if name == FACT_TABLE else "snappy"
    )
    return write_observation.get


def _validate_exported_table(
    model: DataFrame, name: str, folder: str, written: dict[str, object]
) -> CheckResult:
    """Compare an exported table with the model, inferring its schema from the Parquet files as a reporting tool would."""
    spark = model.sparkSession
    exported_df = spark.read.parquet(f"{folder}/{name}")
    value_total = money_sum(VALUE_COLUMNS.get(name, "NULL")).alias("value_total")
    exported_stats = (
        exported_df.agg(
            *fingerprint(exported_df), value_total, *label_count_exprs(name)
        )
        .first()
        .asDict()
    )
    diff_count = 0
    if not written.items() <= exported_stats.items():
        diff_count = (
            diff_rows(model, exported_df)
            .agg(count_sum(f"abs({WEIGHT_COLUMN})"))
            .first()[0]
        )
    metrics = exported_stats | {
        "column_names": ",".join(exported_df.columns),
        "codec": files.get_parquet_codec(spark, max(exported_df.inputFiles())),
        "differing_rows": diff_count,
    }
    return CheckResult(
        "round_trip",
        name,
        diff_count == 0 and exported_df.dtypes == model.dtypes,
        metrics,
    )


def label_count_exprs(name: str) -> list[Column]:
    """Return the `labelled_txns` and `fraud_txns` aggregates for the fact table, or nulls for any other table."""
    labelled_sql, fraud_sql = (
        ("count(is_fraud)", "count_if(is_fraud)")
        if name == FACT_TABLE
        else ("bigint(NULL)",) * 2
    )
    return [
        F.expr(f"{labelled_sql} AS labelled_txns"),
        F.expr(f"{fraud_sql} AS fraud_txns"),
    ]


def summarize_export(spark: SparkSession, checks: Sequence[CheckResult]) -> DataFrame:
    """Summarize export checks: row counts, value totals (which must match across tables) and fact label counts."""
    schema = "table_name string, row_count bigint, value_total decimal(38,2), labelled_txns bigint, fraud_txns bigint"
    return checks_to_dataframe(spark, checks, "round_trip", schema)


def register_export_views(warehouse: Warehouse, database: str) -> None:
    """Register a catalog view for each exported table. The views always point to the latest export."""
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name in STAR_TABLES:
        view = f"{quote_identifier(database)}.{name}"
        folder = quote_identifier(warehouse.export_folder(name))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{folder}"
        )


def write_kpi_report(warehouse: Warehouse) -> DataFrame:
    """Load the exported star schema and write the KPIs for each report slicer, plus a grand total."""
    star = warehouse.exported_star()
    tables = {name: star.table(name) for name in STAR_TABLES}
    primary_keys = DIMENSION_KEYS | {"customer_value": "client_id"}
    require_unique_keys(
        {name: (tables[name], key) for name, key in primary_keys.items()}
    )
    kpis_df = compute_measures_by_slicer(
        star, [*VALUE_KPIS, *FRAUD_KPIS], REPORT_SLICERS, total=True
    )
    return warehouse.table("report", "page_figures").write(kpis_df)


def export_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema and return each table's row count, columns, codec and number of differing rows."""
    checks = write_export(
        Warehouse(spark, output_dir), StarSchema.open(spark, data_dir)
    )
    schema = "table_name string, row_count bigint, column_names string, codec string, differing_rows bigint"
    return checks_to_dataframe(spark, checks, "round_trip", schema)


def refresh_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema, then compute the report KPIs using only the exported files."""
    warehouse = Warehouse(spark, output_dir)
    write_export(warehouse, StarSchema.open(spark, data_dir))
    return write_kpi_report(warehouse)
