"""Check that an incremental refresh of the analysis tables matches a full rebuild."""

from datetime import date
from decimal import Decimal

import pytest

from cardmart.incremental.refresh import (
    FEED_SNAPSHOT_DATE,
    refreshed_customer_value,
    refreshed_monthly_trend,
)
from cardmart.model.analysis import (
    aggregate_by_customer,
    aggregate_by_month,
    customer_value_from_totals,
    with_trend,
)
from cardmart.operators.differences import union_with_weights
from tests.support import assert_same_rows, make_dataframe

FACT_SCHEMA = "client_id bigint, date_key date, amount decimal(12,2)"
JAN, FEB, MAR, APR, MAY = (date(2019, month, 1) for month in range(1, 6))
TEN = Decimal(10)

UNCHANGED_ROWS = [
    (1, JAN, TEN),
    (2, FEB, None),
    (4, None, TEN),
    (None, JAN, TEN),
    (5, MAR, TEN),
    (6, JAN, TEN),
]
# The last transaction date moves earlier for customers 1 and null, and becomes null for customer 4.
# Customer 2 and February lose their only non-null amount; customer 3 and April lose all their rows.
# Customer 5 loses one of two transactions on their latest date.
DELETED_ROWS = [
    (1, MAR, TEN),
    (None, MAR, TEN),
    (4, MAR, TEN),
    (2, FEB, TEN),
    (3, APR, TEN),
    (5, MAR, TEN),
]
INSERTED_ROWS = [(7, None, -TEN), (6, MAR, None)]
# Inserted by one batch and deleted by the next.
TRANSIENT_ROWS = [(6, MAY, TEN)]


@pytest.fixture
def states(spark):
    """Return the original facts, the change set and the updated facts."""
    changes_df = union_with_weights(
        make_dataframe(spark, FACT_SCHEMA, *DELETED_ROWS, *TRANSIENT_ROWS),
        make_dataframe(spark, FACT_SCHEMA, *INSERTED_ROWS, *TRANSIENT_ROWS),
    )
    return (
        make_dataframe(spark, FACT_SCHEMA, *UNCHANGED_ROWS, *DELETED_ROWS),
        changes_df,
        make_dataframe(spark, FACT_SCHEMA, *UNCHANGED_ROWS, *INSERTED_ROWS),
    )


def test_customer_value_refresh_matches_full_rebuild(states):
    before_df, changes_df, after_df = states
    refreshed_df = refreshed_customer_value(
        customer_value_from_totals(aggregate_by_customer(before_df)),
        changes_df,
        after_df,
        FEED_SNAPSHOT_DATE,
    )
    assert_same_rows(
        refreshed_df.collect(),
        customer_value_from_totals(
            aggregate_by_customer(after_df), FEED_SNAPSHOT_DATE
        ).collect(),
    )


def test_monthly_trend_refresh_matches_full_rebuild(states):
    before_df, changes_df, after_df = states
    refreshed_df = refreshed_monthly_trend(
        with_trend(aggregate_by_month(before_df)), changes_df
    )
    assert_same_rows(
        refreshed_df.collect(), with_trend(aggregate_by_month(after_df)).collect()
    )


def test_refresh_skips_fact_scan_unless_latest_transaction_is_deleted(spark):
    stored_df = customer_value_from_totals(
        aggregate_by_customer(
            make_dataframe(spark, FACT_SCHEMA, (1, JAN, TEN), (1, FEB, TEN))
        )
    )
    changes_df = union_with_weights(
        make_dataframe(spark, FACT_SCHEMA, (1, JAN, TEN)),
        make_dataframe(spark, FACT_SCHEMA, (1, MAR, 2 * TEN)),
    )
    fail_on_read_df = make_dataframe(spark, FACT_SCHEMA, (1, FEB, TEN)).where(
        "assert_true(client_id = 0) IS NULL"
    )
    refreshed_df = refreshed_customer_value(
        stored_df, changes_df, fail_on_read_df, FEED_SNAPSHOT_DATE
    )
    assert refreshed_df.select(
        "txn_count", "total_value", "last_txn_date"
    ).collect() == [(2, 3 * TEN, MAR)]
