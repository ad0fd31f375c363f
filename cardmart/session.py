"""SparkSession creation and related utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE uses a shuffled hash join, avoiding sorts, when every partition on one side is at most this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build or a single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts. Disabling isolation lets cloned streaming sessions share the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Stored facts expand about 15x in memory, so a task can sort a split of this size without spilling.
SORTABLE_SPLIT_BYTES = 2**25


def create_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("cardmart").config(
        map={**DEFAULT_SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so small jobs can use cores that a large job leaves idle.

    Waits for all tasks before returning or raising, so no writes are still in progress after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size so each task can sort its partition in memory."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        <= SORTABLE_SPLIT_BYTES
    ):
        yield
        return
    previous_value = spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, SORTABLE_SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(MAX_PARTITION_BYTES_KEY)
        else:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, previous_value)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer recognize it as empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)
