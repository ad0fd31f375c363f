"""Month-end pipeline: merge all feeds into the stored model, advance the snapshot, validate and export."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import money_sum
from cardmart.incremental.cards import merge_cards
from cardmart.incremental.customers import merge_customers
from cardmart.incremental.live_fact import IncrementalFactTable
from cardmart.incremental.refresh import FEED_SNAPSHOT_DATE, advance_snapshot
from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.star import FACT_TABLE, STAR_TABLES, StarSchema
from cardmart.plans.build import Build
from cardmart.plans.export import VALUE_COLUMNS, label_count_exprs, write_export
from cardmart.plans.inputs import BuildInputs
from cardmart.plans.warehouse import CheckResult, Warehouse
from cardmart.quality.keys import (
    INVALID_FK_COUNT_COLUMNS,
    dimensions_by_key,
    foreign_key_summary,
    check_key_uniqueness,
)
from cardmart.quality.labels import label_coverage
from cardmart.session import run_concurrently, sortable_splits
from cardmart.sources.extract import read_raw_tables

FEEDS = ("transaction_feed", "label_feed", "user_feed", "card_feed")

# Per-table summary columns: the monetary column to sum and the elapsed time (as of the snapshot) to average.
MONEY_COLUMNS = VALUE_COLUMNS | {
    "dim_customer": "yearly_income",
    "dim_card": "credit_limit",
}
ELAPSED_COLUMNS = {"dim_card": "account_tenure_years", "customer_value": "recency_days"}


def close_month(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame],
    snapshot: date,
    *,
    export: bool = True,
) -> list[CheckResult]:
    """Merge any subset of FEEDS into an existing model, advance it to `snapshot`, validate and optionally export it.

    Returns the check results. Idempotent for the same feeds, so an interrupted run can be completed by rerunning it.
    """
    spark, merge_tasks = warehouse.spark, {}
    if "user_feed" in feeds:
        merge_tasks["customers"] = lambda: merge_customers(
            warehouse.table("model", "dim_customer"), feeds["user_feed"]
        )
    if "card_feed" in feeds:
        merge_tasks["cards"] = lambda: merge_cards(
            warehouse.table("model", "dim_card"), feeds["card_feed"], snapshot
        )
    if "transaction_feed" in feeds or "label_feed" in feeds:
        merge_tasks["facts"] = lambda: IncrementalFactTable.of(warehouse).merge(
            feeds.get("transaction_feed"), feeds.get("label_feed")
        )
    with sortable_splits(spark):
        run_concurrently(spark, merge_tasks)
    advance_snapshot(warehouse, snapshot)
    checks = warehouse.report("month_end", _run_model_checks(warehouse.star()))
    return checks + (write_export(warehouse, warehouse.star()) if export else [])


def _run_model_checks(star: StarSchema) -> list[CheckResult]:
    results = run_concurrently(
        star.spark,
        {
            "grain": check_key_uniqueness(star).collect,
            "coverage": label_coverage(star.fact_transactions).first,
            "keys": lambda: foreign_key_summary(
                star.transactions, dimensions_by_key(star)
            ).first(),
        },
    )
    return [
        *(
            CheckResult("unique_keys", row.table_name, row.passed, row.asDict())
            for row in results["grain"]
        ),
        CheckResult(
            "label_coverage",
            FACT_TABLE,
            results["coverage"].labelled > 0,
            results["coverage"].asDict(),
        ),
        CheckResult(
            "foreign_keys", FACT_TABLE, results["keys"].passed, results["keys"].asDict()
        ),
    ]


def summarize_star(star: StarSchema) -> DataFrame:
    """Return each table's row count, plus monetary total, mean elapsed time, label and orphan counts if applicable."""
    orphan_counts = (
        foreign_key_summary(star.transactions, dimensions_by_key(star)).first().asDict()
    )

    def summarize_table(name: str) -> DataFrame:
        return star.table(name).select(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            money_sum(MONEY_COLUMNS.get(name, "NULL")).alias("money_total"),
            F.expr(f"avg(double({ELAPSED_COLUMNS.get(name, 'NULL')})) AS mean_elapsed"),
            *label_count_exprs(name),
            F.lit(
                orphan_counts.get(
                    INVALID_FK_COUNT_COLUMNS.get(DIMENSION_KEYS.get(name))
                )
            )
            .cast("bigint")
            .alias("orphan_facts"),
        )

    return reduce(DataFrame.union, map(summarize_table, STAR_TABLES))


def refresh_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot: date = FEED_SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh the model and its export from all four feeds, and return a summary of the exported tables.

    If the model in `output_dir` is missing or incomplete, the remaining stages are first built from the extract.
    """
    warehouse = Warehouse(spark, output_dir)
    Build(warehouse, BuildInputs.from_extract(spark, data_dir), resume=True).run()
    close_month(warehouse, read_raw_tables(spark, data_dir, *FEEDS), snapshot)
    return summarize_star(warehouse.exported_star())
