"""Primary key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.functions.arithmetic import sum_amount, count_sum
from cardmart.model.dimensions import DIMENSION_KEYS
from cardmart.model.star import FACT_TABLE, StarSchema
from cardmart.operators.joins import join_lookups

INVALID_FK_COUNT_COLUMNS = {
    "client_id": "bad_customer_fk",
    "card_id": "bad_card_fk",
    "mcc_code": "bad_mcc_fk",
    "date_key": "bad_date_fk",
}


class DuplicateKeyError(ValueError):
    """Raised when a table has multiple rows with the same key."""


def require_unique_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> None:
    """Raise if any of the named (table, key column) pairs has duplicate keys. All are checked in one job."""
    key_dfs = [
        df.selectExpr(f"'{name}' AS name", f"{_key_as_bigint_sql(key)} AS key")
        for name, (df, key) in tables.items()
    ]
    duplicates_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("name", "key")
        .count()
        .where("count > 1")
    )
    duplicate_counts = duplicates_df.groupBy("name").count().collect()
    if duplicate_counts:
        raise DuplicateKeyError(
            ", ".join(
                f"{name} has {count} repeated keys"
                for name, count in sorted(duplicate_counts)
            )
        )


def dimensions_by_key(star: StarSchema) -> dict[str, DataFrame]:
    """Map each of the four dimension key columns to its dimension table."""
    return {key: star.table(name) for name, key in DIMENSION_KEYS.items()}


def _key_as_bigint_sql(key: str) -> str:
    """Return SQL that represents a key as a bigint, so that all keys can share one column."""
    return "bigint(unix_date(date_key))" if key == "date_key" else key


def _find_invalid_foreign_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each null or orphaned foreign key value, with aggregates of the affected fact rows.

    All keys are aggregated in one pass before the join, so a hot key is looked up only once.
    """
    numeric_keys_df = fact_df.selectExpr(
        "transaction_id",
        "amount",
        *(f"{_key_as_bigint_sql(key)} AS {key}" for key in dimensions),
    )
    key_usage_df = (
        numeric_keys_df.unpivot(
            ["transaction_id", "amount"], list(dimensions), "foreign_key", "key"
        )
        .groupBy("foreign_key", "key")
        .agg(
            F.expr("count(*) AS txn_count"),
            sum_amount().alias("total_value"),
            F.expr("min(transaction_id) AS first_transaction_id"),
        )
    )
    dim_key_dfs = [
        df.selectExpr(f"'{key}' AS foreign_key", f"{_key_as_bigint_sql(key)} AS key")
        for key, df in dimensions.items()
    ]
    return key_usage_df.join(
        reduce(DataFrame.union, dim_key_dfs), ["foreign_key", "key"], "left_anti"
    )


def foreign_key_summary(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row counting the fact rows with a null or orphaned value for each of the four foreign keys.

    The fact table is scanned once. The date dimension has no gaps and MCCs have four digits, so both keys are checked
    during the scan. Customer and card keys are joined after aggregation, so a hot key is looked up only once.
    """
    min_date, max_date = (
        dimensions["date_key"].selectExpr("min(date_key)", "max(date_key)").first()
    )
    mcc_codes = [
        str(code)
        for (code,) in dimensions["mcc_code"].select("mcc_code").dropna().collect()
    ]
    agg_exprs = {
        "fact_rows": F.count("*"),
        "bad_mcc_fk": F.expr(
            f"count_if((mcc_code IN ({', '.join(mcc_codes) or 'NULL'})) IS NOT TRUE)"
        ),
        "bad_date_fk": F.expr(
            f"count_if((date_key BETWEEN DATE '{min_date}' AND DATE '{max_date}') IS NOT TRUE)"
        ),
    }
    join_keys = ("client_id", "card_id")
    key_usage_df = (
        fact_df.groupBy(*join_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .unpivot(list(agg_exprs), list(join_keys), "foreign_key", "key")
        .groupBy("foreign_key", "key")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    dim_key_dfs = [
        dimensions[key].selectExpr(
            f"'{key}' AS foreign_key", f"{key} AS key", "true AS known"
        )
        for key in join_keys
    ]
    joined_df = key_usage_df.join(
        reduce(DataFrame.union, dim_key_dfs).distinct(), ["foreign_key", "key"], "left"
    )
    count_exprs = {
        name: f"if(foreign_key = 'client_id', {name}, 0)" for name in agg_exprs
    }
    count_exprs |= {
        INVALID_FK_COUNT_COLUMNS[
            key
        ]: f"if(foreign_key = '{key}' AND known IS NULL, fact_rows, 0)"
        for key in join_keys
    }
    summary_df = joined_df.agg(
        *(
            count_sum(count_exprs[name]).alias(name)
            for name in ("fact_rows", *INVALID_FK_COUNT_COLUMNS.values())
        )
    )
    return summary_df.selectExpr(
        "*", f"{' + '.join(INVALID_FK_COUNT_COLUMNS.values())} = 0 AS passed"
    )


def check_key_uniqueness(star: StarSchema) -> DataFrame:
    """Count rows, distinct keys and null keys per fact and dimension table. A table passes if keys are unique and non-null."""
    tables = {FACT_TABLE: (star.transactions, "transaction_id")}
    tables |= {name: (star.table(name), key) for name, key in DIMENSION_KEYS.items()}
    count_dfs = [
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
            f"count_if({key} IS NULL) AS null_keys",
        )
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.union, count_dfs).selectExpr(
        "*",
        "row_count - distinct_keys - null_keys AS surplus_rows",
        "row_count = distinct_keys AS passed",
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the grain of the fact table and each dimension: one row per key and no null keys."""
    return check_key_uniqueness(StarSchema.open(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose customer, card, merchant category or date is missing from its dimension."""
    star = StarSchema.open(spark, data_dir)
    return foreign_key_summary(star.transactions, dimensions_by_key(star))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each null or orphaned foreign key value with its transaction count and total amount, for remediation."""
    star = StarSchema.open(spark, data_dir)
    return _find_invalid_foreign_keys(
        star.transactions, dimensions_by_key(star)
    ).selectExpr(
        "foreign_key",
        "if(foreign_key = 'date_key', string(date_from_unix_date(int(key))), string(key)) AS key_value",
        "txn_count",
        "total_value",
        "first_transaction_id",
    )


def check_card_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards whose owner is unknown, or whose transactions are booked to another customer."""
    star = StarSchema.open(spark, data_dir)
    customers_df = star.dim_customer.selectExpr("client_id", "true AS known")
    owners_df = join_lookups(
        star.dim_card.select("card_id", "client_id"), {"client_id": customers_df}
    )
    # Union the owners instead of joining them to avoid skew when many customers use the same card.
    card_clients_df = (
        star.transactions.selectExpr(
            "card_id", "client_id", "1L AS txns", "CAST(NULL AS BOOLEAN) AS owner_known"
        )
        .unionByName(
            owners_df.selectExpr(
                "card_id", "client_id", "0L AS txns", "known IS NOT NULL AS owner_known"
            )
        )
        .groupBy("card_id", "client_id")
        .agg(F.expr("sum(txns) AS txns"), F.expr("max(owner_known) AS owner_known"))
    )
    is_non_owner = "owner_known IS NULL AND client_id IS NOT NULL"
    cards_df = card_clients_df.groupBy("card_id").agg(
        F.expr("max(if(owner_known IS NOT NULL, client_id, NULL)) AS owner_id"),
        F.expr("NOT max(owner_known) AS owner_missing"),
        F.expr("sum(txns) AS txn_count"),
        F.expr(f"sum(if({is_non_owner}, txns, 0)) AS foreign_txns"),
        F.expr(f"count_if({is_non_owner}) AS foreign_clients"),
    )
    # Non-owner usage is not counted for cards with a null owner.
    ownership_df = cards_df.where("owner_missing IS NOT NULL").withColumns(
        {
            name: F.expr(f"if(owner_id IS NULL, 0, {name})")
            for name in ("foreign_txns", "foreign_clients")
        }
    )
    return ownership_df.where("owner_missing OR foreign_txns > 0")


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive calendar days with no transactions."""
    star = StarSchema.open(spark, data_dir)
    missing_dates_df = star.dim_date.join(
        star.transactions.select("date_key").distinct(), "date_key", "left_anti"
    )
    # Gaps and islands: date minus row number is constant for consecutive days. The global window covers only dim_date rows.
    islands_df = missing_dates_df.selectExpr(
        "date_key",
        "date_sub(date_key, row_number() OVER (ORDER BY date_key)) AS stretch",
    )
    gaps_df = islands_df.groupBy("stretch").agg(
        F.expr("min(date_key) AS gap_start"),
        F.expr("max(date_key) AS gap_end"),
        F.expr("count(*) AS gap_days"),
    )
    return gaps_df.drop("stretch")
