"""Check that the fact table is partitioned by id range, regardless of its size or how it was created."""

from datetime import datetime
from pathlib import Path

import pytest

from cardmart.incremental.live_fact import IncrementalFactTable, upsert_fact
from cardmart.model.fact import FACT_COLUMNS
from cardmart.plans.warehouse import Warehouse
from cardmart.sources.extract import read_raw
from cardmart.sources.tables import RANGE_BITS
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    collect_stage_metrics,
    make_wide_transactions,
    write_extract,
)

RANGE_SIZE = 2**RANGE_BITS
SENT_AT = datetime(2019, 11, 2)


@pytest.fixture
def data_dir(tmp_path):
    """Write facts in four id ranges, and a feed with an update in the first range and an insert in a fifth."""
    return write_extract(
        tmp_path / "extract",
        raw_transactions=[
            {"id": n * RANGE_SIZE + offset, "amount": "$10"}
            for n in range(4)
            for offset in (0, 1)
        ],
        fraud_labels=[
            {"entry_no": n, "transaction_id": n * RANGE_SIZE, "label": "Yes"}
            for n in range(4)
        ],
        transaction_feed=[
            {"message_id": n, "sent_at": SENT_AT, "id": n * RANGE_SIZE, "date": SENT_AT}
            for n in (0, 4)
        ],
    )


@pytest.fixture
def live(spark, tmp_path):
    return IncrementalFactTable.of(Warehouse(spark, str(tmp_path / "warehouse")))


def test_merge_does_not_read_unaffected_partitions(spark, data_dir, live):
    assert live.load(data_dir).dtypes == list(FACT_COLUMNS.items())
    unaffected_dirs = [
        path
        for table in (live.facts, live.verdicts)
        for path in table.locations()
        if path[-2:] != "=0"
    ]
    contents = {
        file: file.read_bytes()
        for path in unaffected_dirs
        for file in Path(path).glob("*.parquet")
    }
    assert len(contents) == 6

    # Temporarily corrupt these files so that the merge fails if it reads any of them.
    for file in contents:
        file.write_bytes(b"not parquet")
    live.merge(read_raw(spark, data_dir, "transaction_feed"))
    for file, content in contents.items():
        file.write_bytes(content)

    assert live.facts.version().partitions == {
        f"key_range={n}": 2 if n in (0, 4) else 1 for n in range(5)
    }
    assert_matches_sql(live.facts.read(), upsert_fact, data_dir)
    assert live.facts.superseded() == [f"{live.facts.path}/v000001/rows/key_range=0"]


def test_load_shuffles_facts_once_and_merge_shuffles_only_affected_rows(
    spark, as_on_a_cluster, tmp_path, live
):
    num_rows, row_width = 10_000, 512
    messages = [
        {"message_id": n, "sent_at": SENT_AT}
        for n in (0, 63, 4096, num_rows, RANGE_SIZE)
    ]
    data_dir = write_extract(
        tmp_path / "extract",
        raw_transactions=make_wide_transactions(num_rows, row_width),
        fraud_labels=[
            {"entry_no": n, "transaction_id": n, "label": "Yes"}
            for n in range(0, num_rows, 3)
        ],
        transaction_feed=[
            message | {"id": message["message_id"], "date": SENT_AT}
            for message in messages
        ],
    )

    def measure_shuffle_ratio(action):
        return sum(
            stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
        ) / (num_rows * row_width)

    assert measure_shuffle_ratio(lambda: live.load(data_dir)) < 1.5
    assert (
        measure_shuffle_ratio(
            lambda: live.merge(read_raw(spark, data_dir, "transaction_feed"))
        )
        < 0.2
    )
    assert_matches_sql(live.facts.read(), upsert_fact, data_dir)


def test_read_after_merge_is_a_single_file_scan(spark, data_dir):
    plan = get_executed_plan(upsert_fact(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan
    assert "Exchange" not in plan


def test_merge_without_initial_load_uses_same_layout(spark, data_dir, live):
    live.merge(read_raw(spark, data_dir, "transaction_feed"))
    version = live.facts.version()
    assert (version.compression, sorted(version.partitions)) == (
        "zstd",
        ["key_range=0", "key_range=4"],
    )
