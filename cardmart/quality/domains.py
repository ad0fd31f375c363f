"""Validate column values against the data dictionary and check band distributions for skew."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import count_sum, ratio
from cardmart.model.star import StarSchema
from cardmart.rules import CALENDAR_START, CUSTOMER_BANDS, MCC_GROUPS, SNAPSHOT_DATE
from cardmart.sources.extract import read_raw_tables

# Ranges and allowed values from the data dictionary, as predicates that non-null values must satisfy.
DOMAIN_RULES = {
    "raw_transactions": {
        "date": f"date(date) BETWEEN DATE '{CALENDAR_START}' AND DATE '{SNAPSHOT_DATE}'",
        "amount": "startswith(amount, '$')",
        "use_chip": "use_chip IN ('Swipe Transaction', 'Chip Transaction', 'Online Transaction')",
    },
    "raw_users": {
        "current_age": "current_age BETWEEN 18 AND 101",
        "gender": "gender IN ('Female', 'Male')",
        "credit_score": "credit_score BETWEEN 480 AND 850",
    },
    "raw_cards": {
        "card_type": "card_type IN ('Credit', 'Debit', 'Debit (Prepaid)')",
        "has_chip": "has_chip IN ('YES', 'NO')",
    },
}

# A band containing more than this share of its dimension's rows is not useful for reporting.
BAND_CONCENTRATION_THRESHOLD = 0.9


def compute_column_metrics(
    tables: Mapping[str, DataFrame],
    metrics: Mapping[str, Mapping[str, Mapping[str, str]]],
) -> DataFrame:
    """Return one row of aggregates per table and column, scanning each table once.

    `metrics` maps table -> column -> metric name -> SQL expression. All columns must define the same metric names.
    """
    metric_dfs = []
    for table, columns in metrics.items():
        struct_exprs = [
            f"struct('{column}' AS column_name, {', '.join(f'{sql} AS {name}' for name, sql in column_metrics.items())})"
            for column, column_metrics in columns.items()
        ]
        summary_df = tables[table].selectExpr(
            f"array({', '.join(struct_exprs)}) AS figures"
        )
        metric_dfs.append(
            summary_df.selectExpr(f"'{table}' AS table_name", "inline(figures)")
        )
    return reduce(DataFrame.unionByName, metric_dfs)


def count_domain_violations(
    tables: Mapping[str, DataFrame],
    domains: Mapping[str, Mapping[str, str]] = DOMAIN_RULES,
) -> DataFrame:
    """Count the checked rows, nulls and violations for each domain rule."""
    metrics = {
        table: {
            column: {
                "checked_rows": "count(*)",
                "null_rows": f"count_if({column} IS NULL)",
                "violations": f"count_if(NOT ({rule}))",
            }
            for column, rule in rules.items()
        }
        for table, rules in domains.items()
    }
    return compute_column_metrics(tables, metrics).selectExpr(
        "*", "violations = 0 AS passed"
    )


def band_distribution(customers_df: DataFrame, mcc_df: DataFrame) -> DataFrame:
    """Count the members of every defined band and merchant group, flagging empty or over-concentrated ones.

    `null_inputs` counts the members that defaulted to a band because their source value is null.
    """
    stack_args = ", ".join(
        f"'{name}', {name}, {banding.source} IS NULL"
        for name, banding in CUSTOMER_BANDS.items()
    )
    members_df = customers_df.selectExpr(
        f"stack({len(CUSTOMER_BANDS)}, {stack_args}) AS (attribute, band, defaulted)"
    ).union(mcc_df.selectExpr("'mcc_group'", "mcc_group", "false"))
    labels_by_attribute = {
        name: banding.labels for name, banding in CUSTOMER_BANDS.items()
    } | {"mcc_group": MCC_GROUPS}
    values_sql = ", ".join(
        f"('{attribute}', '{label}')"
        for attribute, labels in labels_by_attribute.items()
        for label in labels
    )
    all_bands_df = customers_df.sparkSession.sql(
        f"SELECT *, CAST(NULL AS BOOLEAN) FROM VALUES {values_sql}"
    )
    counts_df = (
        members_df.union(all_bands_df)
        .groupBy("attribute", "band")
        .agg(
            F.expr("count(defaulted) AS members"),
            count_sum("int(defaulted)").alias("null_inputs"),
        )
    )
    shares_df = counts_df.select(
        "*",
        ratio("members", "sum(members) OVER (PARTITION BY attribute)").alias("share"),
        F.expr(
            "bigint(row_number() OVER (PARTITION BY attribute ORDER BY members DESC, band)) AS size_rank"
        ),
    )
    return shares_df.selectExpr(
        "*", f"members = 0 OR share > {BAND_CONCENTRATION_THRESHOLD}D AS suspicious"
    )


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw columns against the ranges and allowed values in the data dictionary."""
    return count_domain_violations(read_raw_tables(spark, data_dir, *DOMAIN_RULES))


def check_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers by band and MCCs by group, flagging empty or over-concentrated ones."""
    star = StarSchema.open(spark, data_dir)
    return band_distribution(star.dim_customer, star.dim_mcc)
