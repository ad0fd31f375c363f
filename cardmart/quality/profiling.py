"""Raw column profiling for the data dictionary. Strings are compared without normalisation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import count_sum, ratio
from cardmart.functions.banding import quoted
from cardmart.functions.sketches import hll_sketch
from cardmart.operators.joins import find_frequent_values
from cardmart.operators.ranking import rank_rows
from cardmart.quality.domains import compute_column_metrics
from cardmart.rules import SENSITIVE_COLUMNS
from cardmart.session import create_small_dataframe
from cardmart.sources.extract import read_raw, read_raw_tables

CATEGORICAL_COLUMNS = {
    "raw_transactions": ("use_chip", "errors"),
    "raw_users": ("gender",),
    "raw_cards": ("card_brand", "card_type", "has_chip"),
    "fraud_labels": ("label",),
}
KEY_COLUMNS = ("client_id", "card_id", "merchant_id", "mcc")
DISPLAY_VALUE_COLUMNS = ("min_value", "max_value", "top_value")

# Keys in at least 1% of rows must be reported and keys below 0.5% must not, so use the midpoint.
DOMINANT_SHARE = 0.0075


def _count_values(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the `row_count` per `value` for (table, column) pairs of the same data type.

    Each column is identified by `place`, its index in `columns`, which is much cheaper to shuffle than the
    table and column names.
    """
    stacked_dfs = []
    for table, df in tables.items():
        stack_args = [
            f"{index}, {name}"
            for index, (source_table, name) in enumerate(columns)
            if source_table == table
        ]
        if stack_args:
            stacked_dfs.append(
                df.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
                )
            )
    return (
        reduce(DataFrame.union, stacked_dfs)
        .groupBy("place", "value")
        .agg(F.expr("count(*) AS row_count"))
    )


def _resolve_column_names(
    df: DataFrame, columns: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace the `place` index with the corresponding `table_name` and `column_name`."""
    tables_sql, columns_sql = (", ".join(map(quoted, names)) for names in zip(*columns))
    resolved_df = df.selectExpr(
        f"array({tables_sql})[place] AS table_name",
        f"array({columns_sql})[place] AS column_name",
        "*",
    )
    return resolved_df.drop("place")


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts, min, max and most frequent value for each column.

    Columns of the same data type are aggregated together without casting, so each is read once and numbers
    sort numerically. Sensitive columns are counted, but their values are masked.
    """
    columns_by_type = defaultdict(list)
    for table, df in tables.items():
        for name, dtype in df.dtypes:
            columns_by_type[dtype].append((table, name))
    return reduce(
        DataFrame.union,
        [
            _profile_columns_of_type(tables, columns, dtype)
            for dtype, columns in columns_by_type.items()
        ],
    )


def _profile_columns_of_type(
    tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]], dtype: str
) -> DataFrame:
    counts = _count_values(tables, columns)
    # Add zero-count placeholder rows so that columns of empty tables still appear in the output.
    placeholders = counts.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    profiles = (
        counts.union(placeholders)
        .groupBy("place")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            count_sum("if(value IS NULL, row_count, 0)").alias("null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr(
                "min_by(value, if(value IS NOT NULL, struct(-row_count, value), NULL)) AS top_value"
            ),
            F.expr("max(if(value IS NOT NULL, row_count, 0)) AS top_count"),
        )
    )

    def format_and_mask(column: str) -> Column:
        string_sql = (
            f"substring_index(string({column}), '.', 1)"
            if dtype.startswith("timestamp")
            else f"string({column})"
        )
        return F.expr(f"if(column_name IN {SENSITIVE_COLUMNS}, NULL, {string_sql})")

    return _resolve_column_names(profiles, columns).withColumns(
        {name: format_and_mask(name) for name in DISPLAY_VALUE_COLUMNS}
    )


def classify_column_variation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Classify each column as 'empty', 'constant' or 'varying', with its non-null count in `filled_rows`.

    Hashes are much faster to compare than strings, and two distinct hashes prove that a column varies. Only
    columns with a single hash are rescanned, comparing actual values to rule out collisions.
    """
    metric_exprs = {
        table: {
            name: _variation_exprs(f"if({name} IS NULL, NULL, hash({name}))")
            for name in df.columns
        }
        for table, df in tables.items()
    }
    hash_metrics = compute_column_metrics(tables, metric_exprs)
    classified_rows = []
    recheck_exprs = defaultdict(dict)
    for row in hash_metrics.collect():
        if row.verdict == "constant":
            recheck_exprs[row.table_name][row.column_name] = _variation_exprs(
                row.column_name
            )
        else:
            classified_rows.append(row.asDict())
    classified_df = create_small_dataframe(
        hash_metrics.sparkSession, classified_rows, hash_metrics.schema.toDDL()
    )
    return (
        classified_df.union(compute_column_metrics(tables, recheck_exprs))
        if recheck_exprs
        else classified_df
    )


def _variation_exprs(expr: str) -> dict[str, str]:
    variation_sql = f"""CASE WHEN count({expr}) = 0 THEN 'empty'
                       WHEN min({expr}) = max({expr}) THEN 'constant'
                       ELSE 'varying' END"""
    return {"verdict": variation_sql, "filled_rows": f"count({expr})"}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of the transactions, users and cards for the data dictionary."""
    return column_profiles(read_raw_tables(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify constant raw columns, which carry no signal and can be dropped from the model."""
    return classify_column_variation(read_raw_tables(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each categorical raw column. Comma-separated errors are not split."""
    columns = [
        (table, name) for table, names in CATEGORICAL_COLUMNS.items() for name in names
    ]
    counts = _resolve_column_names(
        _count_values(read_raw_tables(spark, data_dir, *CATEGORICAL_COLUMNS), columns),
        columns,
    )
    # A corrupt column can have one distinct value per row, so avoid ranking it in a single window partition.
    order = [F.desc("row_count"), F.asc_nulls_last("value")]
    return rank_rows(
        counts, order, within=["table_name", "column_name"], totals=["row_count"]
    ).select(
        "table_name",
        "column_name",
        F.expr("value AS raw_value"),
        "row_count",
        ratio("row_count", "row_count_overall").alias("share"),
        F.expr("coalesce(contains(value, ','), false) AS multi_valued"),
        F.expr("position AS frequency_rank"),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every transaction column in a single pass that shuffles only sketches."""
    transactions = read_raw(spark, data_dir, "raw_transactions")
    # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
    sketches = {
        name: hll_sketch(f"if({name} IS NULL, NULL, xxhash64({name}))")
        for name in transactions.columns
    }
    metric_exprs = {
        name: {
            "row_count": "count(*)",
            "null_count": f"count_if({name} IS NULL)",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
        }
        for name, sketch in sketches.items()
    }
    return compute_column_metrics(
        {"raw_transactions": transactions}, {"raw_transactions": metric_exprs}
    ).drop("table_name")


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers, cards, merchants and categories with about 1% or more of all transactions."""
    hot_keys = find_frequent_values(
        read_raw(spark, data_dir, "raw_transactions"), KEY_COLUMNS, DOMINANT_SHARE
    )
    return hot_keys.where("value IS NOT NULL").withColumnRenamed("value", "key_value")
