"""Reconciliation tests for metrics that different jobs compute in different ways."""

from collections import Counter
from datetime import date

import pytest

from cardmart.incremental.month_end import FEEDS, close_month, refresh_model
from cardmart.jobs import JOBS
from cardmart.model.analysis import (
    build_customer_value_table,
    build_monthly_trend_table,
)
from cardmart.model.star import STAR_TABLES
from cardmart.plans.warehouse import Warehouse
from cardmart.rules import CUSTOMER_BANDS
from cardmart.sources.extract import read_raw_tables
from tests.support import assert_matches_sql, assert_same_rows

MONTH_END = date(2019, 11, 30)


@pytest.fixture(scope="module")
def overview(spark, small_dir):
    return JOBS["kpi_overview"](spark, small_dir).first()


@pytest.mark.parametrize(
    ("job", "column", "measure"),
    [
        ("customer_value", "total_value", "total_value"),
        ("monthly_trend", "monthly_value", "total_value"),
        ("segment_growth", "total_value", "total_value"),
        ("refund_netting", "net_value", "total_value"),
        ("value_by_age_band", "active_customers", "active_customers"),
        ("channel_shift", "txn_count", "txn_count"),
        ("fraud_by_amount_band", "fraud_exposure", "fraud_exposure"),
    ],
)
def test_report_total_matches_kpi_overview(
    spark, small_dir, overview, job, column, measure
):
    assert (
        sum(row[column] or 0 for row in JOBS[job](spark, small_dir).collect())
        == overview[measure]
    )


def test_segment_growth_yearly_totals_match_calendar_kpis(spark, small_dir):
    totals_by_year = Counter()
    for row in JOBS["segment_growth"](spark, small_dir).collect():
        totals_by_year[row.year] += row.total_value or 0
    yearly_kpis = (
        JOBS["kpis_by_calendar"](spark, small_dir).where("grain = 'year'").collect()
    )
    assert dict(totals_by_year) == {row.year: row.total_value for row in yearly_kpis}


def test_current_band_history_matches_upserted_customers(spark, small_dir):
    current_df = JOBS["customer_band_history"](spark, small_dir).where(
        "valid_to IS NULL"
    )
    upserted_df = JOBS["upsert_dim_customer"](spark, small_dir)
    assert_same_rows(
        *(
            df.select("client_id", *CUSTOMER_BANDS).collect()
            for df in (current_df, upserted_df)
        )
    )


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("refreshed")))
    assert_matches_sql(
        refresh_model(spark, small_dir, warehouse.root), refresh_model, small_dir
    )
    return warehouse


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, small_dir, refreshed):
    star = refreshed.exported_star()
    first_run = {name: star.table(name).collect() for name in STAR_TABLES}
    assert_same_rows(
        first_run["customer_value"],
        build_customer_value_table(star.transactions, MONTH_END).collect(),
    )
    assert_same_rows(
        first_run["monthly_trend"],
        build_monthly_trend_table(star.transactions).collect(),
    )

    checks = close_month(
        refreshed, read_raw_tables(spark, small_dir, *FEEDS), MONTH_END
    )
    assert {check.name for check in checks if not check.passed} <= {"foreign_keys"}
    for name in STAR_TABLES:
        assert_same_rows(
            refreshed.exported_star().table(name).collect(), first_run[name]
        )


def test_retention_reports_include_merged_month(spark, refreshed):
    facts = [
        f
        for f in refreshed.star().fact_transactions.collect()
        if f.client_id is not None and f.date_key
    ]
    retention_rows = (
        JOBS["cohort_retention"](spark, refreshed.layer("model"))
        .where("year = 2019")
        .collect()
    )
    expected_total = sum(
        fact.amount or 0
        for fact in facts
        if date(2019, 1, 1) <= fact.date_key <= MONTH_END
    )
    assert sum(row.total_value for row in retention_rows) == expected_total

    fraud_events = sorted(
        (f.date_key, f.client_id)
        for f in facts
        if f.is_fraud and f.date_key.year >= 2010
    )
    first_fraud_dates = {client_id: day for day, client_id in reversed(fraud_events)}
    eligible_dates = [
        day for day in first_fraud_dates.values() if date(2010, 1, 1) < day < MONTH_END
    ]
    assert max(eligible_dates) > date(2019, 10, 31)
    deciles = JOBS["spend_after_fraud"](
        spark, refreshed.layer("model"), days=1
    ).collect()
    assert sum(row.customers for row in deciles) == len(eligible_dates)
