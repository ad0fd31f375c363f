"""Compare each job that has an equivalent SQL query against that query's result in DuckDB."""

import re

import pytest

from cardmart.equivalent_sql import get_equivalent_sql
from cardmart.jobs import JOBS
from tests.support import assert_matches_sql, get_executed_plan

JOBS_WITH_EQUIVALENT_SQL = [
    name for name, job in JOBS.items() if get_equivalent_sql(job)
]

# Together, these jobs cover every join and ranking pattern.
SHUFFLING_JOBS = [
    "star_wide_table",
    "kpi_sliced",
    "kpi_cube",
    "decile_migration",
    "retention_leverage",
]
SUMMARY_JOBS = [
    "kpi_overview",
    "kpi_sliced",
    "check_label_coverage",
    "retention_leverage",
    "date_gaps",
]


@pytest.mark.parametrize("name", JOBS_WITH_EQUIVALENT_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, JOBS[name], awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.mark.parametrize("name", SHUFFLING_JOBS)
def test_job_matches_sql_without_broadcast_joins(
    spark, as_on_a_cluster, small_dir, name
):
    assert_matches_sql(JOBS[name](spark, small_dir), JOBS[name], small_dir)


@pytest.mark.parametrize("name", SUMMARY_JOBS)
def test_summary_matches_sql_on_empty_input(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), JOBS[name], empty_dir)


@pytest.mark.parametrize(
    ("name", "columns", "figures"),
    [
        ("constant_columns", 39, ("empty", 0)),
        ("profile_columns", 39, (0, 0, 0, None, None, None, 0)),
        ("check_value_domains", 8, (0, 0, 0, True)),
    ],
)
def test_columns_of_empty_tables_are_still_listed(
    spark, empty_dir, name, columns, figures
):
    # The equivalent SQL derives the column list from the rows, so it can't serve as a reference for empty tables.
    assert [row[2:] for row in JOBS[name](spark, empty_dir).collect()] == [
        figures
    ] * columns
