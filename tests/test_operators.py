import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardmart.operators.bursts import sessionize_events
from cardmart.operators.components import find_connected_components
from cardmart.operators.differences import diff_rows, fingerprint
from cardmart.operators.joins import join_lookups, filter_by_keys
from cardmart.operators.latest import get_latest_records
from cardmart.operators.ranking import rank_rows, ntile_from_rank
from cardmart.operators.running import with_preceding_aggregates
from tests.support import assert_same_rows, make_dataframe, get_executed_plan


@pytest.mark.parametrize("count", [7, 1219])
def test_rank_rows_matches_window_functions(spark, as_on_a_cluster, count):
    rng = random.Random(count)
    rows = [
        (
            n,
            rng.choice([None, 2010, 2011]),
            rng.choice([None, 5, 5, 5, rng.randint(-9, 99)]),
        )
        for n in range(count)
    ]
    df = make_dataframe(spark, "id bigint, year int, value bigint", *rows)
    order_by = [F.desc_nulls_last("value"), F.asc("id")]
    ranked_df = rank_rows(
        df, order_by, within=["year"], totals=["value"], running=["value"]
    )

    year_window = Window.partitionBy("year")
    expected_df = df.select(
        "id",
        F.row_number().over(year_window.orderBy(*order_by)),
        F.ntile(10).over(year_window.orderBy(*order_by)),
        F.sum("value").over(year_window),
        F.coalesce(F.sum("value").over(year_window.orderBy(*order_by)), F.lit(0)),
    )
    actual_df = ranked_df.select(
        "id", "position", ntile_from_rank(10), "value_overall", "value_running"
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_get_latest_records_keeps_whole_rows_and_treats_null_as_oldest(spark):
    versions = [(1, "old", None), (1, None, -5), (2, "only", None), (None, "x", 1)]
    df = make_dataframe(spark, "k int, v string, version int", *versions)
    assert set(get_latest_records(df, ["k"], "version").collect()) == {
        (1, None, -5),
        (2, "only", None),
        (None, "x", 1),
    }


@pytest.mark.parametrize("match_nulls", [False, True])
def test_join_lookups_distributes_skewed_key_and_preserves_rows(
    spark, as_on_a_cluster, match_nulls
):
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN 7 WHEN 2 THEN id END AS k"
    df = spark.range(24000, numPartitions=1).selectExpr("id", key_expr)
    lookup_df = spark.range(10000).selectExpr("nullif(id, 0) AS k", "-id AS v")
    joined = (
        join_lookups(df, {"k": lookup_df}, match_nulls=match_nulls)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    def get_expected_value(k):
        return (0 if match_nulls else None) if k is None else -k if k < 10000 else None

    assert sorted(row.id for row in joined) == list(range(24000))
    assert all(row.v == get_expected_value(row.k) for row in joined)
    assert max(Counter(row.task for row in joined if row.k == 7).values()) <= 12000 / 2


def test_join_lookups_broadcasts_only_small_tables(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "10000")
    df = spark.range(100_000).withColumnRenamed("id", "k")
    assert "Broadcast" in get_executed_plan(
        join_lookups(df, {"k": spark.range(10).selectExpr("id AS k", "id AS v")})
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookups(df, {"k": spark.range(10_000).selectExpr("id AS k", "id AS v")})
    )


def test_preceding_aggregates_match_window_functions(spark):
    rng = random.Random(2)
    steps = [None, *range(-40, 200, 3)]
    rows = [
        (rng.choice([1, 1, 2, None]), step, rng.choice([None, *range(99)]))
        for step in steps
    ]
    df = make_dataframe(spark, "k int, step bigint, v bigint", *rows)
    window = (
        Window.partitionBy("k")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregates(
        df, "k", "step", chunk_bits=4, total=("sum", "v"), most=("max", "v")
    )
    assert_same_rows(
        actual_df.collect(),
        df.select("*", F.sum("v").over(window), F.max("v").over(window)).collect(),
    )


def test_connected_components_handle_long_chains(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100, 1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1990, 2040)),
        (-1, 5),
        (5, -1),
        (9, 9),
    ]
    roots = dict(
        find_connected_components(
            make_dataframe(spark, "a bigint, b bigint", *edges)
        ).collect()
    )
    expected = (
        {node: min(chain) for node in chain}
        | {leaf: 1990 for leaf in range(1990, 2040)}
        | {5: -1}
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_sessionize_events_matches_sequential_scan(spark):
    rng, gap = random.Random(4), timedelta(minutes=30)
    timestamps = []
    current_time = datetime(1969, 12, 31, 20)
    for _ in range(300):
        current_time += rng.choice(
            [
                timedelta(0),
                timedelta(minutes=11),
                gap,
                gap + datetime.resolution,
                3 * gap,
            ]
        )
        timestamps.append(current_time)
    expected = []
    for timestamp in timestamps:
        if expected and timestamp - expected[-1][2] <= gap:
            expected[-1] = (1, expected[-1][1], timestamp, expected[-1][3] + 1)
        else:
            expected.append((1, timestamp, timestamp, 1))
    events_df = make_dataframe(
        spark,
        "k int, at timestamp_ntz, n int",
        *((1, timestamp, 1) for timestamp in timestamps),
    )
    assert_same_rows(
        sessionize_events(events_df, ["k"], "at", 30, ["n"]).collect(), expected
    )


def test_diff_rows_and_fingerprint_distinguish_null_positions(spark):
    old_df = make_dataframe(spark, "a int, b int", (1, None), (2, 2), (2, 2))
    new_df = make_dataframe(spark, "a int, b int", (None, 1), (2, 2), (2, 2))
    assert set(diff_rows(old_df, new_df).collect()) == {(1, None, -1), (None, 1, 1)}
    assert (
        old_df.agg(*fingerprint(old_df)).first()
        != new_df.agg(*fingerprint(new_df)).first()
    )
    assert (
        old_df.agg(*fingerprint(old_df)).first()
        == old_df.repartition(3).agg(*fingerprint(old_df)).first()
    )


@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_keys_is_exact_across_files_and_splits(
    spark, as_on_a_cluster, settings, tmp_path, keep
):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "nullif(id % 7001, 5) AS k", "id"
    )
    df.write.option("parquet.block.size", 16_384).parquet(str(tmp_path / "rows"))
    settings("spark.sql.files.maxPartitionBytes", "32k")
    filter_keys = {None, -1, *range(0, 7001, 3)}
    keys_df = make_dataframe(spark, "k bigint", *[(key,) for key in filter_keys] * 2)
    actual_df = filter_by_keys(
        spark.read.parquet(str(tmp_path / "rows")), keys_df, keep=keep
    )
    assert_same_rows(
        actual_df.collect(),
        [row for row in df.collect() if (row.k in filter_keys) == keep],
    )
