"""Check that each approximate result is within its error tolerance of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cardmart.equivalent_sql import VIEWS_SQL_PATH
from cardmart.quality.profiling import (
    KEY_COLUMNS,
    approx_column_profile,
    approx_dominant_keys,
)
from cardmart.reports.estimates import (
    approx_active_customers,
    approx_amount_quantiles,
    approx_value_deciles,
)
from tests.support import run_duckdb_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    return run_duckdb_sql(data_dir, VIEWS_SQL_PATH.read_text() + query)[1]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    columns = pq.read_table(f"{data_dir}/raw_transactions.parquet").to_pydict()
    profile = approx_column_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(columns)
    for name, row_count, null_count, estimate in profile:
        assert (row_count, null_count) == (
            len(columns[name]),
            columns[name].count(None),
        )
        assert is_close_count(estimate, len(set(columns[name]) - {None}))


def test_approx_active_customers_counts_distinct_at_every_grain(spark, data_dir):
    groups = defaultdict(list)
    query = "SELECT date_key, channel, client_id FROM facts WHERE date_key NOTNULL"
    for day, channel, client_id in run_reference_query(data_dir, query):
        month = f"{day:%Y-%m}"
        rollup_keys = [
            ("month", month, None),
            ("year", month[:4], None),
            ("all", None, None),
        ]
        for key in [("month_channel", month, channel), *rollup_keys]:
            groups[key].append(client_id)
    actual = {
        row[:3]: row[3:] for row in approx_active_customers(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, client_ids in groups.items():
        assert actual[key][0] == len(client_ids)
        assert is_close_count(actual[key][1], len(set(client_ids) - {None}))


def test_approx_value_deciles_are_within_tolerance(spark, data_dir):
    query = "SELECT client_id, total_value FROM customer_values WHERE client_id + total_value NOTNULL"
    totals = dict(run_reference_query(data_dir, query))
    actual = approx_value_deciles(spark, data_dir).collect()
    assert {row.client_id: row.total_value for row in actual} == totals
    sorted_totals = sorted(totals.values())
    count = len(totals)
    for _, total, decile in actual:
        assert 1 - bisect_right(sorted_totals, total) / count <= decile / 10 + 0.01
        assert 1 - bisect_left(sorted_totals, total) / count >= (decile - 1) / 10 - 0.01
    value_decile_pairs = sorted(
        {(-row.total_value, row.value_decile) for row in actual}
    )
    assert len(value_decile_pairs) == len(set(sorted_totals))
    assert [decile for _, decile in value_decile_pairs] == sorted(
        decile for _, decile in value_decile_pairs
    )


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    fraud_statuses = {True: "fraud", False: "legitimate", None: "unlabelled"}
    query = (
        "SELECT channel, is_fraud, amount FROM facts WHERE amount NOTNULL ORDER BY 3"
    )
    for channel, is_fraud, amount in run_reference_query(data_dir, query):
        groups[channel, fraud_statuses[is_fraud]].append(amount)
    actual = {
        row[:2]: row for row in approx_amount_quantiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, amounts in groups.items():
        row, count = actual[key], len(amounts)
        assert row[2:5] == (count, amounts[0], amounts[-1])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count - 1


def test_approx_dominant_keys_finds_heavy_hitters(spark, data_dir):
    table = pq.read_table(f"{data_dir}/raw_transactions.parquet")
    counts = Counter(
        (name, value)
        for name in KEY_COLUMNS
        for value in table[name].to_pylist()
        if value is not None
    )
    actual = {row[:2]: row for row in approx_dominant_keys(spark, data_dir).collect()}
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(table)
    } <= actual.keys()
    for key, row in actual.items():
        assert counts[key] >= 0.005 * len(table)
        assert abs(row.approx_rows - counts[key]) <= max(0.005 * len(table), 1)
        assert row.total_rows == len(table)
