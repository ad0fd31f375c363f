from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from cardmart import workspace
from cardmart.incremental.upserts import split_into_batches, upsert_counts, upsert
from cardmart.session import (
    SORTABLE_SPLIT_BYTES,
    MAX_PARTITION_BYTES_KEY,
    sortable_splits,
)
from cardmart.sources import tables
from cardmart.sources.tables import (
    MAX_PARTITIONS,
    RANGE_BITS,
    TableNotFoundError,
    VersionedTable,
    join_by_key_range,
)
from tests.support import assert_same_rows, make_dataframe

MESSAGE_SCHEMA = "k bigint, v string, message_id bigint"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"))


def test_failed_write_preserves_previous_version(spark, table):
    with pytest.raises(TableNotFoundError):
        table.read()
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert table.read().count() == 3


def test_overwrite_from_same_table_retains_previous_version(spark, table):
    original_df = table.write(spark.range(3))
    table.write(table.read().where("id > 0"))
    assert (original_df.count(), table.read().count()) == (3, 2)
    assert [Path(version_dir).name for version_dir in table.superseded()] == ["v000001"]


def test_upsert_keeps_latest_message_regardless_of_arrival_order(spark, table):
    table.write(
        make_dataframe(
            spark,
            "k bigint, v string",
            (1, "extract"),
            (2, "extract"),
            (None, "extract"),
        )
    )
    upsert(
        table,
        make_dataframe(
            spark,
            MESSAGE_SCHEMA,
            (1, None, 5),
            (1, None, 5),
            (3, "new", 6),
            (None, "feed", 7),
        ),
        "k",
    )
    stale_changes_df = upsert(
        table,
        make_dataframe(spark, MESSAGE_SCHEMA, (1, "older", 4), (3, "new", 6)),
        "k",
    )
    assert stale_changes_df.isEmpty()
    assert set(table.read().collect()) == {
        (1, None, 5),
        (2, "extract", None),
        (3, "new", 6),
        (None, "feed", 7),
    }
    assert table.changes_since(1).groupBy().sum("weight").first()[0] == 1


def test_batch_replay_is_idempotent_and_only_overwrite_invalidates_change_feed(
    spark, table
):
    batches = [[(1, 2), (2, 1)], [(1, 1)], [(2, -1)], [(2, 4)]]
    for batch_id, deltas in enumerate(batches):
        batch_df = make_dataframe(spark, "k bigint, txn_count bigint", *deltas)
        changes = [
            set(upsert_counts(table, batch_df, ["k"], batch_id).collect())
            for _ in range(2)
        ]
        assert changes[0] == changes[1]
    assert set(table.read().collect()) == {(1, 3), (2, 4)}
    assert len(table.superseded()) == 3
    assert table.changes_since(1).selectExpr("sum(weight * txn_count)").first()[0] == 4
    table.write(table.read())
    assert table.changes_since(1) is None


def test_partition_count_is_bounded_for_sparse_keys_and_empty_partitions_are_dropped(
    spark, table
):
    keys = [
        1,
        1 + (MAX_PARTITIONS << RANGE_BITS),
        1 - (MAX_PARTITIONS << RANGE_BITS),
        2**63 - 1,
    ]
    upsert_counts(
        table,
        make_dataframe(
            spark, "k bigint, txn_count bigint", *((key, 1) for key in keys)
        ),
        ["k"],
    )
    assert len(table.locations()) == 2
    upsert_counts(
        table,
        make_dataframe(spark, "k bigint, txn_count bigint", (keys.pop(), -1)),
        ["k"],
    )
    assert len(table.locations()) == 1
    assert sorted(row.k for row in table.read().collect()) == sorted(keys)


@pytest.mark.parametrize("crowded_from", [1, tables.CROWDED_SLICE_ROWS])
def test_join_by_key_range_matches_left_join(spark, table, monkeypatch, crowded_from):
    monkeypatch.setattr(tables, "CROWDED_SLICE_ROWS", crowded_from)
    keys = [None, 1, 1, -7, 2**20, 2**RANGE_BITS, 2**63 - 1]
    left_df = make_dataframe(
        spark, "k bigint, a bigint", *((key, n) for n, key in enumerate([*keys, 2]))
    )
    right_df = make_dataframe(
        spark, "k bigint, b bigint", *((key, n) for n, key in enumerate([*keys, 3]))
    )
    stored_df = table.write(join_by_key_range(left_df, right_df, "k"), key="k")
    assert_same_rows(stored_df.collect(), left_df.join(right_df, "k", "left").collect())


@pytest.mark.parametrize("own", [None, "1g", "1m"])
def test_sortable_splits_caps_split_size_and_restores_config(spark, settings, own):
    if own:
        settings(MAX_PARTITION_BYTES_KEY, own)
    with sortable_splits(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == (
            "1m" if own == "1m" else str(SORTABLE_SPLIT_BYTES)
        )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == own


@pytest.mark.parametrize("count", [0, 1, 100])
def test_split_into_batches_includes_each_message_exactly_once(spark, count):
    feed_df = spark.range(count).withColumnRenamed("id", "message_id")
    ids_by_batch = [
        [row.message_id for row in batch_df.collect()]
        for batch_df in split_into_batches(feed_df, 3)
    ]
    assert len(ids_by_batch) == 3
    assert sorted(sum(ids_by_batch, [])) == list(range(count))


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
