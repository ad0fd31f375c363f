"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import json
import math
import random
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cardmart.equivalent_sql import get_equivalent_sql
from cardmart.session import create_small_dataframe
from cardmart.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path, table_name, rows):
    """Write dict rows to a Parquet file using a raw table's schema. Missing columns are null."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in schemas.TABLES[table_name].items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extract(folder, **tables):
    """Write a Parquet extract and return its path. Unspecified tables are written empty."""
    for name in schemas.TABLES:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_wide_transactions(num_rows, width):
    """Generate transactions with a synthetic city of ``width`` random characters, to resist shuffle compression."""
    rng = random.Random(0)
    return [
        {"id": n, "amount": "$10", "merchant_city": rng.randbytes(width // 2).hex()}
        for n in range(num_rows)
    ]


def make_dataframe(spark, schema, *rows):
    """Create a DataFrame from row tuples."""
    columns = spark.createDataFrame([], schema).columns
    return create_small_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def _row_sort_key(row):
    return [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]


def assert_same_rows(actual, expected):
    """Assert that rows match in type and value, ignoring order. Floats use a small relative tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert [type(value) for value in actual_row] == [
            type(value) for value in expected_row
        ], (actual_row, expected_row)
        for a, b in zip(actual_row, expected_row):
            assert (
                math.isclose(a, b, rel_tol=1e-12) if isinstance(a, float) else a == b
            ), (actual_row, expected_row)


def assert_matches_sql(result_df, job, data_dir):
    columns, rows = run_duckdb_sql(data_dir, get_equivalent_sql(job))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def read_latest_report(output_dir, job_name):
    return json.loads(
        max(Path(output_dir, "reports").glob(f"{job_name}-*.json")).read_text()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_records_read(spark, action):
    """Run ``action`` and return the number of records its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark, action):
    """Run ``action`` and return the metrics for each stage of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
