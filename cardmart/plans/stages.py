"""The four warehouse load stages. Each overwrites its tables, then validates the written data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import money_sum, money_total
from cardmart.model import analysis, dimensions, staging
from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.fact import FACT_CODEC, write_fact
from cardmart.model.star import FACT_TABLE, StarSchema
from cardmart.plans.inputs import BuildInputs
from cardmart.plans.warehouse import CheckResult, Warehouse
from cardmart.quality.domains import band_distribution
from cardmart.quality.keys import dimensions_by_key, foreign_key_summary
from cardmart.quality.labels import COVERAGE_COUNTS, with_coverage_rates
from cardmart.quality.unreadable import build_quarantine_rows, with_parse_errors
from cardmart.rules import SNAPSHOT_DATE
from cardmart.session import (
    create_empty_dataframe,
    run_concurrently,
    create_small_dataframe,
)
from cardmart.sources.extract import read_raw
from cardmart.workspace import materialize

STAGING_TABLES = ("transactions", "users", "cards", "mcc", "fraud_labels")

# Staging tables that need type casting, mapped to (raw table, cast function, money column to sum).
TYPED_TABLES = {
    "transactions": ("raw_transactions", staging.typed_transactions, "amount"),
    "users": ("raw_users", staging.typed_users, "yearly_income"),
    "cards": ("raw_cards", staging.typed_cards, "credit_limit"),
}

# Merge keys of the non-fact tables that feeds are merged into. Each table is partitioned by its merge key.
MERGE_KEYS = {
    "fraud_labels": "transaction_id",
    "dim_customer": "client_id",
    "dim_card": "card_id",
}

# For each dimension, the attribute whose most frequent value is reported as a sanity check.
CHECKED_ATTRIBUTES = {
    "dim_customer": "income_band",
    "dim_card": "card_type",
    "dim_mcc": "mcc_group",
    "dim_date": "day_name",
}


def checks_to_dataframe(
    spark: SparkSession, checks: Sequence[CheckResult], name: str, schema: str
) -> DataFrame:
    """Return one row per check matching `name`, with its metrics, `passed`, and its subject as `table_name`."""
    rows = [
        {"table_name": c.subject, "passed": c.passed, **c.figures}
        for c in checks
        if c.name == name
    ]
    return create_small_dataframe(spark, rows, schema)


def build_staging(
    warehouse: Warehouse,
    inputs: BuildInputs,
    expected: Mapping[str, int] | None = None,
    *,
    strict: bool = False,
) -> list[CheckResult]:
    """Write the five staging tables and quarantine values that fail to parse.

    Written row counts are reconciled against `expected`, the control totals supplied with the data, falling back to
    the number of rows read. With `strict`, a parse error fails the stage before any table is overwritten.
    """

    def stage_table(name: str) -> CheckResult:
        source_observation = Observation()
        write_observation = Observation()
        df = getattr(inputs, name).observe(
            source_observation, F.count("*").alias("rows")
        )
        money_column = "NULL"
        if name in TYPED_TABLES:
            _, cast_columns, money_column = TYPED_TABLES[name]
            df = cast_columns(df)
        agg_exprs = F.count("*").alias("row_count"), money_sum(money_column).alias(
            "money_total"
        )
        stored_df = warehouse.table("staging", name).write(
            df,
            key=MERGE_KEYS.get(name),
            compression=FACT_CODEC if name == "transactions" else "snappy",
            observe=lambda output_df: output_df.observe(write_observation, *agg_exprs),
        )
        expected_count = (expected or {}).get(
            name, source_observation.get.get("rows", 0)
        )
        metrics = {
            **write_observation.get,
            "expected": expected_count,
            "column_count": len(stored_df.columns),
        }
        return CheckResult(
            "row_count", name, metrics["row_count"] == expected_count, metrics
        )

    def quarantine_parse_errors() -> CheckResult:
        error_dfs = [
            build_quarantine_rows(
                with_parse_errors(getattr(inputs, name), raw_name, strict=strict),
                raw_name,
            )
            for name, (raw_name, _, _) in TYPED_TABLES.items()
        ]
        if strict:
            # Materialize sequentially so that the same input always fails on the same table.
            error_dfs = [materialize(df, "unreadable") for df in error_dfs]
        stored_df = warehouse.table("quarantine", "unreadable_values").write(
            reduce(DataFrame.union, error_dfs)
        )
        error_counts = dict(stored_df.groupBy("column_name").count().collect())
        return CheckResult("readable", "staging", not error_counts, error_counts)

    tasks = {name: partial(stage_table, name) for name in STAGING_TABLES}
    if strict:
        checks = [
            quarantine_parse_errors(),
            *run_concurrently(warehouse.spark, tasks).values(),
        ]
    else:
        checks = list(
            run_concurrently(
                warehouse.spark, tasks | {"quarantine": quarantine_parse_errors}
            ).values()
        )
    return warehouse.report("staging", checks)


def summarize_staging(spark: SparkSession, checks: Sequence[CheckResult]) -> DataFrame:
    """Return the row-count reconciliation from `build_staging` as a DataFrame."""
    schema = """table_name string, row_count bigint, expected bigint, passed boolean, column_count bigint,
                money_total decimal(38,2)"""
    return checks_to_dataframe(spark, checks, "row_count", schema)


def store_dimensions(
    warehouse: Warehouse,
    users_df: DataFrame,
    cards_df: DataFrame,
    mcc_df: DataFrame,
    snapshot: date = SNAPSHOT_DATE,
) -> list[CheckResult]:
    """Write the four dimensions from staged data, then check row counts, key uniqueness and band distribution."""
    spark = warehouse.spark
    dimension_specs = {
        "dim_customer": (dimensions.build_customer_dimension(users_df), users_df.count),
        "dim_card": (
            dimensions.build_card_dimension(cards_df, snapshot),
            cards_df.count,
        ),
        "dim_mcc": (dimensions.build_mcc_dimension(mcc_df), mcc_df.count),
        "dim_date": (
            dimensions.build_date_dimension(spark, last=snapshot),
            lambda: dimensions.count_calendar_days(last=snapshot),
        ),
    }
    tasks = {
        name: partial(_build_dimension, warehouse, name, *spec)
        for name, spec in dimension_specs.items()
    }
    checks = list(run_concurrently(spark, tasks).values())
    star = warehouse.star()
    bands = band_distribution(star.dim_customer, star.dim_mcc).collect()
    for attribute in sorted({row.attribute for row in bands}):
        attribute_bands = [row for row in bands if row.attribute == attribute]
        checks.append(
            CheckResult(
                "bands",
                attribute,
                not any(r.suspicious for r in attribute_bands),
                {r.band: r.members for r in attribute_bands},
            )
        )
    return warehouse.report("dimensions", checks)


def _build_dimension(
    warehouse: Warehouse, name: str, rows: DataFrame, count_source: Callable[[], int]
) -> CheckResult:
    stored_df = warehouse.table("model", name).write(rows, key=MERGE_KEYS.get(name))
    attribute = CHECKED_ATTRIBUTES[name]
    counts_df = stored_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(DIMENSION_KEYS[name]).alias("distinct_keys"),
    )
    frequency_df = (
        stored_df.dropna(subset=attribute)
        .groupBy(attribute)
        .count()
        .orderBy(F.desc("count"), attribute)
    )
    results = run_concurrently(
        warehouse.spark,
        {
            "counts": counts_df.first,
            "expected": count_source,
            "top": frequency_df.first,
        },
    )

    counts = {**results["counts"].asDict(), "expected": results["expected"]}
    top_value, top_count = results["top"] or (None, None)
    metrics = {**counts, "top_member": top_value, "top_member_rows": top_count}
    return CheckResult("row_count", name, len(set(counts.values())) == 1, metrics)


def _check_row_count(
    name: str, table: str, row_count: int, expected: int
) -> CheckResult:
    return CheckResult(
        name,
        table,
        row_count == expected,
        {"row_count": row_count, "expected": expected},
    )


def store_fact(
    warehouse: Warehouse,
    transactions_df: DataFrame,
    labels_df: DataFrame,
    lookups: Mapping[str, DataFrame],
) -> list[CheckResult]:
    """Write the fact table from staged data, then check join fan-out, label coverage and keys missing from `lookups`."""
    source_observation = Observation()
    write_observation = Observation()
    fact_df = write_fact(
        warehouse.table("model", FACT_TABLE),
        transactions_df.observe(source_observation, F.count("*").alias("rows")),
        labels_df,
        observe=lambda output_df: output_df.observe(
            write_observation, *map(F.expr, COVERAGE_COUNTS)
        ),
    )
    counts_df = create_small_dataframe(
        warehouse.spark,
        [write_observation.get],
        "fact_rows bigint, labelled bigint, fraud_yes bigint",
    )
    coverage = with_coverage_rates(counts_df).first().asDict()
    fk_summary = foreign_key_summary(fact_df, lookups).first().asDict()
    source_count = source_observation.get.get("rows", 0)
    # The source is observed before a shuffle, so tasks rerun after an executor loss are double-counted.
    if source_count != coverage["fact_rows"]:
        source_count = transactions_df.count()
    checks = [
        _check_row_count("fan_out", FACT_TABLE, coverage["fact_rows"], source_count),
        CheckResult("label_coverage", FACT_TABLE, coverage["labelled"] > 0, coverage),
        CheckResult("foreign_keys", FACT_TABLE, fk_summary.pop("passed"), fk_summary),
    ]
    return warehouse.report("fact", checks)


def store_analysis(
    warehouse: Warehouse, snapshot: date = SNAPSHOT_DATE
) -> list[CheckResult]:
    """Write `customer_value` and `monthly_trend` from the stored fact table and reconcile them against it."""
    fact_table = warehouse.table("model", FACT_TABLE)
    fact_version = fact_table.version().number
    customer_totals_df, month_totals_df = analysis.aggregate_customer_and_month_totals(
        fact_table.read()
    )

    def write_customer_value() -> dict[str, object]:
        customer_value_df = analysis.customer_value_from_totals(
            customer_totals_df, snapshot
        )
        stored_df = warehouse.table("model", "customer_value").write(
            customer_value_df, batch_id=fact_version
        )
        return (
            stored_df.agg(
                F.expr("count(*) AS customers"),
                F.expr("count_if(value_decile = 1) AS top_decile_customers"),
                analysis.top_decile_pct().alias("top_decile_pct_of_value"),
                money_sum("total_value").alias("customer_total"),
            )
            .first()
            .asDict()
        )

    def write_monthly_trend() -> dict[str, object]:
        trend_df = analysis.with_trend(month_totals_df)
        stored_df = warehouse.table("model", "monthly_trend").write(
            trend_df, batch_id=fact_version
        )
        final_value_sql = (
            "max_by(running_value, struct(year_month IS NULL, year_month))"
        )
        return (
            stored_df.agg(
                F.expr("count(*) AS months"),
                money_total(final_value_sql).alias("final_running_value"),
            )
            .first()
            .asDict()
        )

    count_tasks = {
        "fact_customers": customer_totals_df.count,
        "fact_months": month_totals_df.count,
    }
    results = run_concurrently(
        warehouse.spark,
        {
            "customers": write_customer_value,
            "months": write_monthly_trend,
            **count_tasks,
        },
    )
    summary = results["customers"] | results["months"]
    checks = [
        _check_row_count(
            "row_count",
            "customer_value",
            summary["customers"],
            results["fact_customers"],
        ),
        _check_row_count(
            "row_count", "monthly_trend", summary["months"], results["fact_months"]
        ),
        CheckResult(
            "totals",
            "analysis",
            summary["customer_total"] == summary["final_running_value"],
            summary,
        ),
    ]
    return warehouse.report("analysis", checks)


def build_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the four dimensions, and return each one's counts and most frequent attribute value."""
    checks = store_dimensions(
        Warehouse(spark, output_dir),
        staging.stage_users(spark, data_dir),
        staging.stage_cards(spark, data_dir),
        read_raw(spark, data_dir, "mcc_codes"),
    )
    schema = """table_name string, row_count bigint, expected bigint, distinct_keys bigint, passed boolean,
                top_member string, top_member_rows bigint"""
    return checks_to_dataframe(spark, checks, "row_count", schema)


def build_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, write and validate the transaction fact table, and return the stored data."""
    warehouse = Warehouse(spark, output_dir)
    store_fact(
        warehouse,
        staging.stage_transactions(spark, data_dir),
        staging.stage_fraud_labels(spark, data_dir),
        dimensions_by_key(StarSchema(spark, data_dir)),
    )
    return warehouse.star().fact_transactions


def build_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write both analysis tables, and return their totals and the top decile's share of value.

    Uses the fact table in `output_dir`. If it does not exist, an unlabelled fact table is written first.
    """
    warehouse = Warehouse(spark, output_dir)
    fact_table = warehouse.table("model", FACT_TABLE)
    if not fact_table.exists():
        empty_labels_df = create_empty_dataframe(
            spark, "transaction_id bigint, is_fraud boolean"
        )
        write_fact(
            fact_table, staging.stage_transactions(spark, data_dir), empty_labels_df
        )
    schema = """customers bigint, months bigint, top_decile_customers bigint, top_decile_pct_of_value double,
                customer_total decimal(38,2), final_running_value decimal(38,2)"""
    return checks_to_dataframe(spark, store_analysis(warehouse), "totals", schema)
