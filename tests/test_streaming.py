"""Test streaming jobs with out-of-order delivery, duplicates across batches and mid-batch failures."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardmart.model.star import StarSchema
from cardmart.sources import files
from cardmart.streaming.daily_kpis import DailyChannelKpis, stream_daily_channel_kpis
from cardmart.streaming.fact_load import FactLoad, stream_fact_load
from cardmart.streaming.feed_checks import FeedChecks, stream_feed_checks
from cardmart.streaming.segment_fraud import SegmentFraud, stream_segment_fraud
from cardmart.streaming.velocity_bursts import VelocityBursts, stream_velocity_bursts
from cardmart.workspace import get_checkpoint_dir
from tests.faults import CrashingWarehouse
from tests.support import assert_matches_sql, write_table

# (job factory, last table written in each batch, query function whose SQL defines the expected result)
STREAMS = [
    (
        lambda star, output_dir: FactLoad(star.spark, output_dir),
        "fact_transactions",
        stream_fact_load,
    ),
    (
        lambda star, output_dir: DailyChannelKpis(star.spark, output_dir),
        "daily_channel_kpis",
        stream_daily_channel_kpis,
    ),
    (SegmentFraud, "segment_fraud", stream_segment_fraud),
    (FeedChecks, "feed_checks", stream_feed_checks),
    (
        lambda star, output_dir: VelocityBursts(star.spark, output_dir),
        "bursts",
        stream_velocity_bursts,
    ),
]


@pytest.mark.parametrize(
    ("make", "last_table", "query"), STREAMS, ids=[stream[1] for stream in STREAMS]
)
def test_stream_handles_out_of_order_messages_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, make, last_table, query
):
    star = StarSchema(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")

    def write_batch(batch_id):
        for feed in make(star, output_dir).feeds:
            # The edge-case feeds are stored in random order, so duplicates and versions of a record span both batches.
            messages = pq.read_table(f"{awkward_dir}/{feed}.parquet").to_pylist()
            write_table(
                landing_dir / feed / f"{batch_id}.parquet", feed, messages[batch_id::2]
            )

    write_batch(0)
    make(star, output_dir).catch_up(str(landing_dir))
    write_batch(1)
    failing_job = make(star, output_dir)
    failing_job.warehouse = CrashingWarehouse(spark, output_dir, last_table)
    with pytest.raises(StreamingQueryException):
        failing_job.catch_up(str(landing_dir))

    job = make(star, output_dir)
    job.catch_up(str(landing_dir))
    assert_matches_sql(job.result(), query, awkward_dir)


@pytest.mark.parametrize("query", [query for *_, query in STREAMS])
def test_rerun_resumes_previous_run_and_leaves_no_temp_tables(
    spark, awkward_dir, tmp_path, query
):
    scratch_dir = f"{get_checkpoint_dir(spark)}/cardmart"
    names_before = files.list_names(spark, scratch_dir)
    for _ in range(2):
        assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), query, awkward_dir)
    assert files.list_names(spark, scratch_dir) == names_before


def test_concurrent_jobs_in_shared_warehouse_do_not_conflict(
    spark, awkward_dir, tmp_path
):
    for feed in FactLoad.feeds:
        messages = pq.read_table(f"{awkward_dir}/{feed}.parquet").to_pylist()
        write_table(tmp_path / "landing" / feed / "all.parquet", feed, messages)
    jobs = {
        query: make(StarSchema(spark, awkward_dir), str(tmp_path / "shared"))
        for make, _, query in STREAMS
    }
    for stream in [job.start(str(tmp_path / "landing")) for job in jobs.values()]:
        stream.awaitTermination()
    for query, job in jobs.items():
        assert_matches_sql(job.result(), query, awkward_dir)


def test_late_rows_merge_bursts_and_corrections_split_them(spark, tmp_path):
    noon = datetime(2019, 11, 5, 12)
    job = VelocityBursts(spark, str(tmp_path / "output"))

    def process_batch(batch_id, minutes_by_id):
        messages = [
            {
                "message_id": 100 * batch_id + txn_id,
                "sent_at": noon,
                "id": txn_id,
                "card_id": 1,
                "date": noon + timedelta(minutes=minutes),
            }
            for txn_id, minutes in minutes_by_id.items()
        ]
        write_table(
            tmp_path / "landing" / "transaction_feed" / f"{batch_id}.parquet",
            "transaction_feed",
            messages,
        )
        job.catch_up(str(tmp_path / "landing"))
        bursts = job.result().collect()
        return sorted(
            ((row.burst_start - noon) / timedelta(minutes=1), row.txn_count)
            for row in bursts
        )

    assert process_batch(0, {1: 0, 2: 30, 3: 60, 4: 90, 5: 120, 6: 180, 7: 210}) == [
        (0, 5)
    ]
    assert process_batch(1, {8: 150}) == [(0, 8)]
    assert process_batch(2, {4: 900}) == [(0, 3), (120, 4)]
